"""Tests for spot signatures against a reference implementation and brute-force matching."""

import random
import re

import pytest
from pyspark.sql.functions import col, size

from classbins.llm.spot_signatures import (
    SpotRule,
    fingerprint_text,
    likeness,
    matches,
    cluster_by_spot_signatures,
    with_signatures,
)
from tests.helpers import rows, table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    brute_force_clusters,
    make_corpus,
    apply_random_edits,
    random_prose,
)


def signatures(text: str, rule: SpotRule = SpotRule()) -> set[tuple[str, ...]]:
    tokens = re.findall(r"\w+|\n", "\n" + text.lower())
    anchors = rule.anchors | {"\n"}
    signature_set = set()
    for i, token in enumerate(tokens):
        content_words = [
            word for word in tokens[i:] if word not in anchors | rule.function_words
        ]
        chain = content_words[rule.distance - 1 :: rule.distance][: rule.chain]
        if token in anchors and chain:
            signature_set.add((token, *chain))
    return signature_set


@pytest.mark.parametrize("rule", [SpotRule(), SpotRule(chain=3, distance=2)])
def test_signature_similarity_matches_reference_jaccard(spark, rule):
    rng = random.Random(0)
    vocabulary = ["The", "the", "is", "of", "\n", "cat,", "dog", "Été", "été"]
    pairs = [
        [" ".join(rng.choices(vocabulary, k=length)) for _ in "ab"]
        for length in range(60)
    ]
    records = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = table(spark, records, "n int, a string, b string")
    left = rule.signatures(col("a"))
    right = rule.signatures(col("b"))
    result_df = pairs_df.select(
        "n", size(left), likeness(left, right), matches(left, right, 0.25)
    )

    expected = []
    for i, (a, b) in enumerate(
        [signatures(text, rule) for text in pair] for pair in pairs
    ):
        similarity = len(a & b) / len(a | b) if a | b else 1
        expected.append((i, len(a), similarity, similarity >= 0.25))
    assert rows(result_df.toDF("n", "size", "likeness", "matches")) == expected


@pytest.mark.parametrize("cell_sets", [64, 3])
def test_clusters_match_brute_force(spark, cell_sets):
    rng, texts = random.Random(cell_sets), []
    for n_sentences, copies, max_edits in [(1, 10, 2), (8, 60, 6), (40, 30, 30)]:
        original = random_prose(rng, n_sentences).split()
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(copies)
        ]
    texts += [original[:length] for length in (40, 48, 64, 80, 104, 128)]
    texts_by_id = dict(enumerate(map(" ".join, texts)))

    signatures_by_id = {
        doc_id: signatures(text) for doc_id, text in texts_by_id.items()
    }
    expected = brute_force_clusters(signatures_by_id, 0.8)
    result_df = cluster_by_spot_signatures(
        make_corpus(spark, texts_by_id.items()), cell_sets=cell_sets
    )
    assert rows(result_df) == [
        (doc_id, len(signatures_by_id[doc_id]), expected[doc_id])
        for doc_id in texts_by_id
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"the w{i}" for i in range(50_000))
    texts = [
        (1, None),
        (2, ""),
        (3, "of the"),
        (4, "a cat"),
        (4, "a cat"),
        (None, "a cat"),
    ]
    docs = make_corpus(
        spark, [*texts, (5, "A cat!"), (6, long_text), (7, f"{long_text} is over")]
    )
    assert rows(cluster_by_spot_signatures(docs)) == [
        *[
            (None, 2, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 2, 4),
            (4, 2, 4),
            (5, 2, 4),
        ],
        *[(6, 50_001, 6), (7, 50_002, 6)],
    ]
    signatures_df = with_signatures(docs)
    fingerprints = rows(
        signatures_df.select("doc_id", fingerprint_text(col("signatures")).alias("hex"))
    )
    assert [len(text) // 16 for _, text in fingerprints] == [
        2,
        0,
        0,
        0,
        2,
        2,
        2,
        50_001,
        50_002,
    ]
    assert_extra_columns_preserved(signatures_df)


def test_handles_empty_corpus(spark):
    assert cluster_by_spot_signatures(make_corpus(spark, [])).isEmpty()
