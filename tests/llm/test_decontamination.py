"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, inline, spark_partition_id

from classbins.llm import decontamination
from classbins.llm.decontamination import drop_contaminated, find_contamination, winnow
from classbins.plans import storage
from classbins.plans.limits import BROADCAST_BYTES
from tests.helpers import limits, plan, rows, table
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, words

ITEMS_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "a b c d e f g h i j k l"


@pytest.fixture
def steps(monkeypatch):
    """Capture materialized DataFrames, re-executing each so its final plan is available."""
    captured_dfs = []
    original_as_parquet = storage._as_parquet

    def spy_as_parquet(df):
        result = original_as_parquet(df)
        df.collect()
        captured_dfs.append(df)
        return result

    monkeypatch.setattr(storage, "_as_parquet", spy_as_parquet)
    return captured_dfs


def test_hits_match_brute_force_search(spark, either_plan):
    rng = random.Random(0)
    items = [rng.choices("ab", k=length) for length in (7, 9, 10, 11, 14, 25)]
    items += [["c"], ["d", "d"], ["a"] * 12]
    texts = [
        rng.choices("abcd", [50, 50, 1, 4], k=rng.randint(0, 60)) for _ in range(200)
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        hits, item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(len(item), 10)
            windows = [item[i : i + width] for i in range(len(item) - width + 1)]
            for start in (
                i for i in range(len(text)) if text[i : i + width] in windows
            ):
                hits.update(range(start, start + width))
                item_ids.add(item_id)
        expected.append(
            (doc_id, len(text), len(hits), sorted(hits), sorted(item_ids), bool(hits))
        )

    docs = make_corpus(spark, enumerate(map(" ".join, texts)))
    report_df = find_contamination(
        docs, table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    hit_positions = expr(
        "flatten(transform(hit_spans, span -> sequence(span.start, span.stop - 1)))"
    )
    assert rows(report_df.withColumn("hit_spans", hit_positions)) == expected


def test_winnowing_covers_all_windows_with_few_fingerprints(spark):
    words_df = table(spark, [(words(random.Random(1), 3_000),)], "words array<string>")
    fingerprints = words_df.select(inline(winnow(col("words"), 10))).collect()
    assert [
        i for row in fingerprints for i in range(row["first"], row["last"] + 1)
    ] == list(range(2_991))
    assert len(fingerprints) < 3_000 / 3


def test_handles_edge_case_rows(spark):
    long_text = "filler " * 150_000 + "Où est-il?"
    texts = [
        (1, None),
        (2, ""),
        (3, "OÙ EST IL"),
        (4, "Où_EST\n[il]"),
        (4, "Où_EST\n[il]"),
    ]
    texts += [
        (4, "clean"),
        (None, "où est il"),
        (None, "clean"),
        (5, long_text),
        (6, "no\0name"),
    ]
    items = [(10, "où est il"), (10, "où est il"), (9, "est il")]
    items += [(7, None), (8, "?"), (None, "name")]
    docs = make_corpus(spark, texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    assert rows(
        find_contamination(docs, benchmark), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        *[
            (None, 1, 0, []),
            (None, 3, 3, [9, 10]),
            (1, 0, 0, []),
            (2, 0, 0, []),
            (3, 3, 2, [9]),
        ],
        *[
            (4, 1, 0, []),
            (4, 3, 3, [9, 10]),
            (4, 3, 3, [9, 10]),
            (5, 150_003, 3, [9, 10]),
        ],
        (6, 2, 1, []),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (4, "clean"),
    ]
    assert_extra_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_corpus(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    report_df = find_contamination(
        make_corpus(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert rows(report_df) == [(1, 1, 0, [], [], False)]


@pytest.mark.parametrize(
    "limit", [10_000, 100, 0], ids=["both", "fingerprints only", "neither"]
)
def test_handles_edge_case_rows_across_broadcast_thresholds(spark, limit):
    texts = [(1, None), (2, ""), (3, "?!"), (4, "a b c d e f g h i"), (None, None)]
    texts += [
        (5, TWELVE_WORDS),
        (5, TWELVE_WORDS),
        (5, "z"),
        (None, f"z z {TWELVE_WORDS}"),
    ]
    texts += [(None, "x y z X-Y"), (6, "z b c d e f g h i j k z")]
    items = [(1, TWELVE_WORDS), (1, TWELVE_WORDS), (None, "x y"), (2, None)]
    docs = make_corpus(spark, texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    with limits(spark, {BROADCAST_BYTES: limit}):
        report_df = find_contamination(docs, benchmark)
        clean_df = drop_contaminated(docs, benchmark)
    assert rows(report_df, "doc_id", "n_words", "hit_spans", "item_ids") == [
        *[
            (None, 0, [], []),
            (None, 5, [(0, 2), (3, 5)], []),
            (None, 14, [(2, 14)], [1]),
        ],
        *[
            (1, 0, [], []),
            (2, 0, [], []),
            (3, 0, [], []),
            (4, 9, [], []),
            (5, 1, [], []),
        ],
        *[(5, 12, [(0, 12)], [1]), (5, 12, [(0, 12)], [1]), (6, 12, [(1, 11)], [1])],
    ]
    assert rows(clean_df, "doc_id") == [(None,), (1,), (2,), (3,), (4,), (5,)]


def test_texts_are_winnowed_once_and_neither_shuffled_nor_copied(spark, steps, capsys):
    docs = make_corpus(spark, [(1, f"z {TWELVE_WORDS} z"), (2, "clean")])
    report_df = find_contamination(
        docs, table(spark, [(1, TWELVE_WORDS)], ITEMS_SCHEMA)
    )
    for df in [*steps, report_df]:
        df.explain("formatted")
    exchanges = re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    exchange_columns = set(re.findall(r"(\w+)#", " ".join(exchanges)))
    assert exchange_columns & {"doc", "text", "words"} == {"doc"}

    search_plan = plan(steps[-1]).partition("Initial Plan")[0]
    assert search_plan.count("translate(") == search_plan.count("least(") == 1
    assert re.search(r"\*\(\d+\) Generate inline\(own", search_plan)


@pytest.mark.parametrize(
    ("doc_id", "parts"),
    [("id", 1), ("7", 20)],
    ids=["hits in one part", "one repeated row"],
)
def test_skewed_hits_are_distributed_across_partitions(
    spark, monkeypatch, doc_id, parts
):
    partition_sizes = Counter()
    original_summarize = decontamination._summarize

    def spy_summarize(matches):
        partition_sizes.update(matches.select(spark_partition_id()).collect())
        return original_summarize(matches)

    monkeypatch.setattr(decontamination, "_summarize", spy_summarize)
    docs = spark.range(0, 400, 1, parts).selectExpr(
        f"{doc_id} doc_id", f"'{TWELVE_WORDS}' text"
    )
    report_df = find_contamination(
        docs, table(spark, [(1, TWELVE_WORDS)], ITEMS_SCHEMA)
    )
    assert rows(report_df, "n_hit") == [(12,)] * 400
    assert max(partition_sizes.values()) < partition_sizes.total() / 2
