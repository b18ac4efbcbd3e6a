"""Tests for the built-in jobs against reference SQL, ground-truth labels or invariants."""

import html
import re

import pytest

from classbins.llm import jobs
from tests.oracle import assert_tables_equal, run_query


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.ngram_jaccard_join, jobs.NGRAM_JACCARD_JOIN_SQL),
        (jobs.line_dedup, jobs.LINE_DEDUP_SQL),
        (jobs.benchmark_decontamination, jobs.BENCHMARK_DECONTAMINATION_SQL),
    ],
    ids=["jaccard join", "line dedup", "decontamination"],
)
def test_job_matches_reference_sql(spark, tables, job, sql):
    assert_tables_equal(job(spark, str(tables)).toArrow(), run_query(tables, sql))


@pytest.mark.parametrize(
    ("job", "predicted", "truth", "least_recall"),
    [
        (jobs.quality_classifier, "predicted", "quality AS truth FROM labels", 0.95),
        (jobs.toxicity, "predicted", "toxic AS truth FROM labels", 0.9),
        (jobs.language_id, "lang_pred", "lang AS truth FROM documents", 0.95),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_per_class_recall_meets_minimum_on_held_out_documents(
    spark, data_dir, job, predicted, truth, least_recall
):
    predictions = job(spark, str(data_dir / "sf0.1")).toPandas()
    assert predictions.score.between(0, 1).all()
    labels = run_query(data_dir / "sf0.1", f"SELECT doc_id, {truth}").to_pandas()
    held_out = predictions[predictions.held_out].merge(labels)
    recalls = (held_out[predicted] == held_out.truth).groupby(held_out.truth).mean()
    assert recalls.min() >= least_recall
    assert recalls[held_out.truth.mode()[0]] >= 0.98


def test_substring_dedup_removes_long_duplicates_and_preserves_unique_documents(
    spark, tables
):
    def extract_ngrams(text: str, n: int) -> list[tuple[str, ...]]:
        words = text.split()
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    cleaned = {
        row.doc_id: row.text
        for row in jobs.substring_dedup(spark, str(tables)).collect()
    }
    seen_before, seen_after = set(), set()
    for row in run_query(
        tables, "FROM documents WHERE text NOTNULL ORDER BY doc_id"
    ).to_pylist():
        before = extract_ngrams(row["text"], 20)
        after = extract_ngrams(cleaned[row["doc_id"]], 50)
        if seen_before.isdisjoint(before) and len(set(before)) == len(before):
            assert cleaned[row["doc_id"]] == row["text"]
        assert seen_after.isdisjoint(after)
        seen_before.update(before)
        seen_after.update(after)


def test_mixture_matches_target_weights(spark, tables):
    plan_rows = jobs.mix_to_target_weights(spark, str(tables)).collect()
    total_tokens = sum(row.n_tokens for row in plan_rows)
    assert {
        domain: sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in plan_rows
        )
        / total_tokens
        for domain in jobs.DOMAIN_WEIGHTS
    } == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.001)


def test_extracted_text_matches_article_element_blocks(spark, tables):
    expected = {}
    for page in run_query(tables, "FROM pages").to_pylist():
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    actual = jobs.html_extraction(spark, str(tables)).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
