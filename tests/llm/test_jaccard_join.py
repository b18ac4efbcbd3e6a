"""Tests for the Jaccard join and its helpers against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from classbins.llm import jaccard_join
from classbins.llm.components import connected_components
from classbins.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    shingle_sets,
)
from classbins.llm.partenum import PartEnum
from tests.helpers import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    brute_force_clusters,
    make_corpus,
    apply_random_edits,
    words,
)


def shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    tokens = text.encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\0\xa0 \t\n\x1f"), min_size=1, max_size=5), st.integers(1, 4)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets([text.encode() for text in texts], width)
    ]
    raw = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 3_000), st.sampled_from(["0.3", "0.8", "0.9", "1"]), st.floats(0, 1)
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    n_shared, threshold_str, left_fraction
):
    threshold = Fraction(threshold_str)
    rng = np.random.default_rng(n_shared)
    shared_hashes = rng.integers(0, 1 << 64, n_shared, dtype=np.uint64)
    # Evenly spaced differences are the worst case: they change the most signatures.
    n_diffs = int(n_shared / threshold) - n_shared
    diff_hashes = np.arange(n_diffs, dtype=np.uint64) * np.uint64(
        (1 << 64) // (n_diffs + 2)
    )
    diffs_per_set = np.split(diff_hashes, [int(left_fraction * n_diffs)])
    pair = [np.sort(np.append(shared_hashes, diffs)) for diffs in diffs_per_set]
    scheme = PartEnum(threshold)
    shared_signatures = np.intersect1d(*map(scheme.signatures, pair))
    bands = scheme.bands(len(pair[0]))
    assert any(
        (shared_signatures % 2 == parity).sum() > band.spare
        for parity, band in enumerate(bands)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "cell_sets"), [(3, 0.9, 1_024), (5, 0.8, 4)]
)
def test_components_match_brute_force(spark, width, threshold, cell_sets):
    rng, texts = random.Random(width), []
    for length, copies, max_edits in [
        (2, 6, 1),
        (12, 20, 1),
        (60, 70, 3),
        (400, 30, 25),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(copies)
        ]
    long_text = words(rng, 200)
    texts += [long_text[start : start + 100] for start in range(0, 100, 4)]
    texts += [long_text[:40] + words(rng, rng.randint(1, 15)) for _ in range(60)]
    rng.shuffle(texts)
    texts_by_id = {i - 50: " ".join(text) for i, text in enumerate(texts)}

    shingles_by_id = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    result_df = jaccard_components(
        make_corpus(spark, texts_by_id.items()),
        shingle_words=width,
        threshold=threshold,
        cell_sets=cell_sets,
    )
    expected = brute_force_clusters(shingles_by_id, threshold)
    assert rows(result_df) == [
        (doc_id, len(shingles_by_id[doc_id]), expected[doc_id])
        for doc_id in texts_by_id
    ]


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_cells(
    spark, monkeypatch
):
    cell_sizes = []
    original_compare_cells = jaccard_join._compare_cells

    def spy_compare_cells(cells, threshold):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("cell").count().collect()
        )
        return original_compare_cells(cells, threshold)

    monkeypatch.setattr(jaccard_join, "_compare_cells", spy_compare_cells)
    text = concat(lit(" ".join(words(random.Random(0), 150))), lit(" "), "id")
    near_duplicates_df = spark.range(1_500, numPartitions=2).withColumn("text", text)
    result_df = jaccard_components(near_duplicates_df, cell_sets=100, id_col="id")
    assert rows(result_df, "component_id") == [(0,)] * 1_500
    assert max(cell_sizes) < 200
    assert sum(cell_sizes) < 5 * 1_500


def test_handles_edge_case_rows(spark):
    ten_words = "a b c d e f g h i j"
    long_text = " ".join(map(str, range(200_000)))
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ten_words),
        (4, ten_words),
        (None, ten_words),
        (5, ten_words.upper()),
    ]
    texts += [
        (6, ten_words[2:]),
        (7, ten_words[:-4] + " x"),
        (8, long_text),
        (9, long_text + " end"),
    ]
    texts += [(10, "É"), (11, "é"), (12, ten_words), (12, "other")]
    docs = make_corpus(spark, texts)
    options = {"shingle_words": 1, "threshold": 0.9}
    assert rows(jaccard_components(docs, **options)) == [
        (None, 10, None),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        *[(4, 10, 4), (4, 10, 4), (5, 10, 4), (6, 9, 4), (7, 9, 7)],
        *[
            (8, 200_000, 8),
            (9, 200_001, 8),
            (10, 1, 10),
            (11, 1, 11),
            (12, 1, 12),
            (12, 10, 4),
        ],
    ]
    deduped_df = drop_near_duplicates(docs, **options)
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        7,
        8,
        10,
        11,
        12,
    ]
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_corpus(spark):
    result_df = jaccard_components(make_corpus(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        jaccard_components(make_corpus(spark, []), threshold=0)


def test_connected_components_on_permuted_path_and_star_graphs(spark):
    path_edges = spark.range(60).selectExpr("id * 7 % 61", "(id + 1) * 7 % 61")
    star_edges = spark.range(100, 400).selectExpr("399", "id")
    expected = [(node, 0) for node in range(1, 61)] + [
        (node, 100) for node in range(101, 400)
    ]
    assert rows(connected_components(path_edges.union(star_edges))) == expected
