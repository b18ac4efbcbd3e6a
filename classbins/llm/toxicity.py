"""A toxicity classifier on character n-grams, each scaled by its naive Bayes log-count ratio.

The scaling (Wang and Manning, ACL 2012) lets a regularized linear model favor the n-grams that
are most informative under naive Bayes, while correcting for correlated features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from classbins.llm.batches import (
    ODD_MULTIPLIER,
    to_list_array,
    apply_text_udf,
    mix64,
    sorted_distinct,
    text_chunks,
)
from classbins.llm.frames import text_or_empty, with_derived_columns
from classbins.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from classbins.plans.storage import scratch, store

# N-gram lengths in bytes: those extracted throughout the text, and those at a word's leading space.
_NGRAM_LENGTHS = (4, 5)
_WORD_START_NGRAM_LENGTHS = range(6, 13)

_HASH_BITS = 23
_BUCKETS = 1 << _HASH_BITS
_BUCKETS_PER_BATCH = 1 << 18
_PUNCTUATION_AS_SPACE = bytes(
    c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)
)
# Counts in texts longer than this are length-normalized, so an n-gram must recur to count fully.
_PAGE_BYTES = 2_000
# Different insults often share a stem, so a second occurrence per page still adds signal.
_MAX_COUNT_PER_PAGE = 2
_PSEUDO_COUNT = 2


@dataclass(frozen=True)
class NgramFeatures:
    """The hash buckets of the selected n-grams and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled document-feature matrix as COO (rows, columns, values), sorted by row.

        Term frequency is measured per page. Frequencies below 1 are replaced by their square root
        so that a toxic passage is not overly diluted in a long document.
        """
        flat_indices = []
        for doc_indices, buckets in _hash_char_ngrams(texts):
            column_numbers = self._column_by_bucket.take(buckets)
            matched = np.flatnonzero(column_numbers)
            flat_indices.append(
                doc_indices[matched] * _BUCKETS + column_numbers[matched] - 1
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(unique_indices, _BUCKETS)
        num_pages = np.maximum(np.array([len(text) for text in texts]) / _PAGE_BYTES, 1)
        term_freqs = np.minimum(counts / num_pages[rows], _MAX_COUNT_PER_PAGE)
        return (
            rows,
            columns,
            np.maximum(term_freqs, np.sqrt(term_freqs)) * self.ratios[columns],
        )

    @cached_property
    def _column_by_bucket(self) -> np.ndarray:
        """Lookup array from hash bucket to 1-based feature column, with 0 for unused buckets."""
        columns = np.zeros(_BUCKETS, np.min_scalar_type(len(self.buckets)))
        columns[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return columns


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression model on the scaled n-gram features."""

    features: NgramFeatures
    intercept: float
    weights: np.ndarray

    def score(
        self, docs: DataFrame, *, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_col`` with a toxicity score from 0 to 1.

        The score depends only on the row's full text. Null or empty text has no n-grams and is
        scored by the intercept alone.
        """
        score_struct = apply_text_udf(
            text_or_empty(text_col), self._probabilities, "score double"
        )
        return with_derived_columns(
            docs, score_struct, lambda result: {output_col: result["score"]}
        )

    def _probabilities(self, texts: list[bytes]) -> dict:
        rows, columns, values = self.features.of(texts)
        margins = np.bincount(rows, values * self.weights[columns], len(texts))
        return {"score": sigmoid(self.intercept + margins)}


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_training_rows: int = 20_000,
    max_features: int = 1_000,
    min_evidence: float = 15.0,
    lasso: float = 0.1,
    ridge: float = 2.0,
    miss_cost: float = 4.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityClassifier:
    """Train on at most ``max_training_rows`` labelled documents, treating label 1 as toxic.

    Selects the top ``max_features`` n-grams by G statistic, which must be at least
    ``min_evidence``. The predicted odds are multiplied by ``miss_cost``, the cost of a false
    negative (keeping a toxic text) relative to a false positive (dropping a clean one).

    Null labels are ignored. If no n-gram separates the classes, every text is scored with the
    smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    with scratch(docs.sparkSession):
        sample_df = sample_labelled_documents(
            docs, labels, label_col, max_training_rows, id_col, text_col
        )
        sample_df = sample_df.selectExpr("id", "text", "int(label) = 1 AS toxic")
        features = _select_informative_features(
            _count_document_frequencies(sample_df), max_features, min_evidence
        )
        matrix, is_toxic = _build_training_matrix(sample_df, features)
    intercept, weights = fit_logistic(matrix, is_toxic, lasso, ridge)
    return ToxicityClassifier(
        features, intercept + np.log(miss_cost) * weights.any(), weights
    )


def _hash_char_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (document indices, hash buckets) for each n-gram length.

    ASCII letters are lowercased and ASCII punctuation is replaced with spaces before hashing.
    """
    padding = b"\0" * _WORD_START_NGRAM_LENGTHS.stop
    normalized = (text.lower().translate(_PUNCTUATION_AS_SPACE) for text in texts)
    padded = [b" %b %b" % (text, padding) for text in normalized]
    data = np.frombuffer(b"".join([*padded, padding]), np.uint8)
    doc_index_by_byte = np.repeat(np.arange(len(texts)), list(map(len, padded)))
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_to_buckets(packed: np.ndarray) -> np.ndarray:
        return (packed * ODD_MULTIPLIER >> 64 - _HASH_BITS).view(np.int64)

    def take_prefix(packed: np.ndarray, length: int) -> np.ndarray:
        return packed & np.uint64((1 << 8 * min(max(length, 0), 8)) - 1)

    ngram_starts = np.flatnonzero(data[1:] > 0x20)
    head = uint64_windows[ngram_starts]
    doc_indices = doc_index_by_byte[ngram_starts]
    for length in _NGRAM_LENGTHS:
        yield doc_indices, hash_to_buckets(take_prefix(head, length))
    word_starts = ngram_starts[data[ngram_starts] == 0x20]
    head = uint64_windows[word_starts]
    tail = uint64_windows[word_starts + 8]
    doc_indices = doc_index_by_byte[word_starts]
    for length in _WORD_START_NGRAM_LENGTHS:
        yield doc_indices, hash_to_buckets(
            mix64(take_prefix(head, length)) + take_prefix(tail, length - 8)
        )


def _count_document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain an n-gram in each ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _BUCKETS), np.int32)
        for batch in batches:
            labels = batch["toxic"].cast(pa.int64()).to_numpy()
            for rows, chunk in text_chunks(batch["text"]):
                for doc_indices, buckets in _hash_char_ngrams(chunk):
                    distinct_pairs = sorted_distinct(doc_indices * _BUCKETS + buckets)
                    pair_docs = distinct_pairs >> _HASH_BITS
                    pair_buckets = distinct_pairs & _BUCKETS - 1
                    flat_indices = labels[rows][pair_docs] * _BUCKETS + pair_buckets
                    np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
        for start in range(0, _BUCKETS, _BUCKETS_PER_BATCH):
            used_buckets = start + np.flatnonzero(
                counts[:, start : start + _BUCKETS_PER_BATCH].any(axis=0)
            )
            yield pa.record_batch(
                [used_buckets, *counts[:, used_buckets]], ["bucket", "clean", "toxic"]
            )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    return partial_counts_df.groupBy("bucket").agg(
        *[F.sum(name).alias(name) for name in ("clean", "toxic")]
    )


def _select_informative_features(
    counts_df: DataFrame, max_features: int, min_evidence: float
) -> NgramFeatures:
    stored = store(counts_df, toxic="sum(toxic)", clean="sum(clean)")
    if not all(stored.figures.values()):
        return NgramFeatures(np.empty(0, np.int64), np.empty(0))
    class_fractions = {
        name: n / sum(stored.figures.values()) for name, n in stored.figures.items()
    }
    bucket_total = col("toxic") + col("clean")
    g_statistic, log_rates = lit(0.0), {}
    for name, fraction in class_fractions.items():
        g_statistic += (
            2 * col(name) * log(greatest(name, lit(1)) / (bucket_total * fraction))
        )
        log_rates[name] = log(col(name) / fraction + _PSEUDO_COUNT)
    selected = (
        stored.table.filter(g_statistic >= min_evidence)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", (log_rates["toxic"] - log_rates["clean"]).alias("ratio"))
        .toArrow()
    )
    return NgramFeatures(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())


def _build_training_matrix(
    sample_df: DataFrame, features: NgramFeatures
) -> tuple[np.ndarray, np.ndarray]:
    def to_sparse_rows(texts: list[bytes]) -> dict:
        rows, columns, values = features.of(texts)
        row_lengths = np.bincount(rows, minlength=len(texts))
        return {
            "columns": to_list_array(columns.astype(np.int32), row_lengths),
            "values": to_list_array(values.astype(np.float32), row_lengths),
        }

    sparse_row = apply_text_udf(
        col("text"), to_sparse_rows, "columns array<int>, values array<float>"
    )
    rows = (
        sample_df.withColumn("row", sparse_row)
        .select("id", "toxic", "row.*")
        .toArrow()
        .sort_by("id")
    )
    matrix = np.zeros((len(rows), len(features.buckets)), np.float32)
    for dense_row, columns, values in zip(matrix, rows["columns"], rows["values"]):
        dense_row[columns.values.to_numpy()] = values.values.to_numpy()
    return matrix, rows["toxic"].to_numpy()
