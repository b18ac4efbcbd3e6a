"""Exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from classbins.llm.batches import (
    RangeHasher,
    to_list_array,
    apply_text_udf,
    sorted_distinct,
    tokenize,
    text_chunks,
)
from classbins.llm.frames import (
    document_key,
    disable_broadcast,
    keyed_texts,
    anti_join_findings,
)
from classbins.llm.linking import (
    SimilarityLinker,
    assign_document_classes,
    exact_threshold,
)
from classbins.llm.partenum import PartEnum
from classbins.llm.shared_keys import Entries, entries_with_shared_key
from classbins.plans.storage import materialize_result, scratch, store

_CELL_SHINGLES = 500_000
_MATRIX_COLUMNS = 1_024


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each document is represented by
    its distinct shingles of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. Texts are never
    truncated and no link is missed, though shingles are compared by 64-bit hash. ``cell_sets`` is
    roughly how many documents a task compares at once and does not affect the result.

    A null, empty or blank text has no shingles and forms its own component. Rows with a null id get
    a null component. Duplicate rows get the same result, and other columns are not read.
    """
    with scratch(docs.sparkSession):
        texts = keyed_texts(docs, id_col, text_col)
        clusters = materialize_result(
            _cluster_documents(texts, shingle_words, threshold, cell_sets)
        )
    return clusters.select("doc.id", "size", "class_id").toDF(
        id_col, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each :func:`jaccard_components` component to one row with the smallest id.

    All columns are returned unchanged. Rows with a null id are always kept.
    """
    key = document_key(id_col, text_col)
    with scratch(docs.sparkSession):
        clusters = _cluster_documents(
            keyed_texts(docs, id_col, text_col), shingle_words, threshold, cell_sets
        )
        duplicates = materialize_result(
            clusters.filter("doc.id IS NOT NULL")
            .groupBy("doc", expr("doc.id = class_id AS is_first"))
            .count()
            .filter("NOT is_first OR count > 1")
        )
    unique_docs = anti_join_findings(docs, key, duplicates)
    repeated_keys = duplicates.filter("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    keyed_rows = docs.select(key.alias("doc"), struct("*").alias("whole"))
    deduplicated = keyed_rows.join(repeated_keys, "doc", "semi").dropDuplicates(["doc"])
    return unique_docs.union(deduplicated.select("whole.*"))


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize([text.lower() for text in texts])
    offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    starts = np.arange(len(words.owners))
    stops = np.minimum(starts + shingle_words, offsets[words.owners + 1])
    valid = np.flatnonzero(
        (stops - starts == shingle_words) | (starts == offsets[words.owners])
    )
    shingles = RangeHasher(words.hashes)(valid, stops[valid])
    return [
        sorted_distinct(hashes)
        for hashes in np.split(shingles, valid.searchsorted(offsets[1:-1]))
    ]


def _cluster_documents(
    texts: DataFrame, shingle_words: int, threshold: float, cell_sets: int
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Shingles are larger than the source text, so each step recomputes them. Only the shingles of
    candidate documents are materialized.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    min_similarity = exact_threshold(threshold)
    scheme = PartEnum(min_similarity)
    linker = SimilarityLinker(
        min_similarity,
        partial(_compare_cells, threshold=min_similarity),
        cell_sets,
        _CELL_SHINGLES,
    )

    profiles = store(
        _build_document_profiles(texts, shingle_words, scheme), shingles="sum(size)"
    )
    expected_signatures = scheme.signatures_per_element * (
        profiles.figures["shingles"] or 0
    )
    postings = store(
        _signature_postings(
            texts, shingle_words, scheme, int(expected_signatures) + 2 * profiles.rows
        )
    )
    distinct_profiles = store(
        profiles.table.filter("doc.id IS NOT NULL").dropDuplicates(["set_id"])
    ).table
    members = linker.neighbourhoods(postings.table, distinct_profiles)
    candidate_keys = store(
        distinct_profiles.join(members.select("set_id"), "set_id", "semi").select("doc")
    ).table
    candidates = texts.join(
        disable_broadcast(candidate_keys), "doc", "semi"
    ).dropDuplicates(["doc"])
    sets = store(_shingle_sets(candidates, shingle_words))
    return assign_document_classes(profiles.table, linker.classes(members, sets.table))


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([elements.sum() for elements in sets], np.uint64).view(np.int64)


def _build_document_profiles(
    texts: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    def profile_chunk(chunk: list[bytes]) -> dict:
        sets = shingle_sets(chunk, shingle_words)
        spare_counts = [
            [band.spare for band in scheme.bands(len(elements))] for elements in sets
        ]
        return {
            "set_id": _hash_shingle_sets(sets),
            "size": list(map(len, sets)),
            "spare": spare_counts,
        }

    profile = apply_text_udf(
        col("text"), profile_chunk, "set_id long, size long, spare array<long>"
    )
    return texts.select("doc", profile.alias("found")).select("doc", "found.*")


def _signature_postings(
    texts: DataFrame, shingle_words: int, scheme: PartEnum, expected_entries: int
) -> DataFrame:
    def generate_postings(batch: pa.RecordBatch) -> Iterator[Entries]:
        for _, chunk in text_chunks(batch["text"]):
            sets = shingle_sets(chunk, shingle_words)
            signatures = [scheme.signatures(elements) for elements in sets]
            yield {
                "key": np.concatenate(signatures).view(np.int64),
                "set_id": np.repeat(
                    _hash_shingle_sets(sets), list(map(len, signatures))
                ),
            }

    shared = entries_with_shared_key(
        texts.select("text"),
        generate_postings,
        "key long, set_id long",
        expected_entries,
    )
    return shared.withColumnRenamed("key", "signature").distinct()


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: list[bytes]) -> dict:
        sets = shingle_sets(chunk, shingle_words)
        elements = to_list_array(
            np.concatenate(sets).view(np.int64), list(map(len, sets))
        )
        return {"set_id": _hash_shingle_sets(sets), "elements": elements}

    shingle_set = apply_text_udf(
        col("text"), shingle_chunk, "set_id long, elements array<long>"
    )
    return texts.select(shingle_set.alias("found")).select("found.*")


def _compare_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        ids = cell["set_id"].to_numpy()
        roots = ids[
            _component_roots(
                _similarity_adjacency(cell["elements"].combine_chunks(), threshold)
            )
        ]
        return pa.table({"set_id": ids[ids != roots], "root": roots[ids != roots]})

    return cells.groupBy("cell").applyInArrow(
        build_spanning_forest, "set_id long, root long"
    )


def _similarity_adjacency(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of a cell's sets under the Jaccard threshold.

    Intersection sizes are computed as dot products of rows of the set-element incidence matrix.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    is_repeat = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    splits = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1
    for block_rows, block_columns in zip(
        np.split(rows, splits), np.split(columns, splits)
    ):
        matrix = np.zeros((len(sizes), _MATRIX_COLUMNS), np.float32)
        matrix[block_rows, block_columns % _MATRIX_COLUMNS] = 1
        np.add(overlaps, matrix @ matrix.T, out=overlaps, casting="unsafe")
    numerator, denominator = threshold.as_integer_ratio()
    scale = np.int64(numerator + denominator)
    return np.array(
        [
            row * scale >= numerator * (size + sizes)
            for row, size in zip(overlaps, sizes)
        ]
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
