"""Tests that each pipeline stage affects only the documents constructed to trigger it."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from classbins.plans.storage import store
from tests.helpers import rows, table
from tests.llm.corpora import random_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, texts, labels, benchmark_items) -> None:
    documents = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    for name, records, schema in [
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ]:
        table(spark, records, schema).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_prose(rng, 12) for _ in range(40)]
    footer = "All rights are reserved by the owner."
    benchmark_text = random_prose(rng, 2)
    # Use a made-up insult as the toxic content.
    texts = [
        *enumerate(clean_texts),
        *[(n, f"You snorkhead. {random_prose(rng, 9)}") for n in range(40, 60)],
    ]
    texts += [(60, f"One.\n{footer}"), (61, f"Two.\n{footer}"), (62, clean_texts[0])]
    texts += [
        (63, f"{clean_texts[1]} Ok."),
        (64, f"{random_prose(rng, 5)} {benchmark_text}"),
    ]
    texts += [(65, None), (66, ""), (None, "No id."), (2, clean_texts[2])]
    labels = [(doc_id, 1, int(doc_id >= 40)) for doc_id in range(59)]
    write_tables(spark, tmp_path, texts, labels, [(0, benchmark_text)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs = docs.withColumns(
        {name: lit(name) for name in ("score", "whole", "n_removed_lines")}
    )
    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for (doc_id,) in rows(docs, "doc_id")]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [range(40, 60), [62], [2, 63], [64]], strict=True
    ):
        docs = store(stage(spark, docs, str(tmp_path)), columnar=True).table
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (docs.dtypes, [doc_id for (doc_id,) in rows(docs, "doc_id")]) == (
            expected_dtypes,
            expected_ids,
        )
    assert rows(
        docs.filter("doc_id IN (3, 61)"), "doc_id", "text", "n_chars", "score"
    ) == [
        (3, clean_texts[3], len(clean_texts[3]), "score"),
        (61, "Two.", 4, "score"),
    ]

    sampled_rows = mix_stage(spark, docs, str(tmp_path)).collect()
    assert [row.rate for row in sampled_rows] == pytest.approx(
        [0.4] * len(sampled_rows)
    )
    assert 5 < len(sampled_rows) < 30


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
