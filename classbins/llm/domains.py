"""Soft domain classification using a naive Bayes model over hashed word features."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from classbins.functions.values import named
from classbins.llm.batches import (
    matrix_to_list_array,
    apply_text_udf,
    tokenize,
    text_chunks,
)
from classbins.llm.training import sample_labelled_documents, softmax
from classbins.plans.storage import scratch

_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
# Weight of the background (all-domain) word distribution when smoothing each domain's distribution.
_SMOOTHING_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with sorted domain names, log priors and per-bucket log likelihoods."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def membership(self, text: Column) -> Column:
        """Score the full text, returning a struct of ``n_tokens`` and per-domain ``posteriors``.

        Words are far from independent, so the log likelihood is divided by the square root of the
        word count, ``n_tokens``.
        """
        return apply_text_udf(
            text, self._membership, "n_tokens long, posteriors array<double>"
        )

    def _membership(self, texts: list[bytes]) -> dict:
        text_idx, buckets = _hash_words_to_buckets(texts)
        n_tokens = np.bincount(text_idx, minlength=len(texts))
        scores = [
            np.bincount(text_idx, row[buckets], len(texts))
            for row in self.log_likelihoods
        ]
        logits = self.log_priors + (scores / np.sqrt(np.maximum(n_tokens, 1))).T
        return {
            "n_tokens": n_tokens,
            "posteriors": matrix_to_list_array(softmax(logits)),
        }


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Collection[str],
    *,
    label_col: str = "domain",
    max_training_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainClassifier:
    """Train a classifier on up to ``max_training_rows`` documents labelled with one of ``domains``.

    Unknown and null labels are ignored. A domain with no training examples gets zero probability.
    If there are no examples at all, every text gets a uniform distribution over the domains.
    """
    names = tuple(sorted(domains))
    if not names:
        raise ValueError("There must be at least one domain")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(names) * _NUM_BUCKETS, np.int64)
        for batch in batches:
            for rows, chunk in text_chunks(batch["text"]):
                text_idx, buckets = _hash_words_to_buckets(chunk)
                np.add.at(
                    counts,
                    batch["domain"][rows].to_numpy()[text_idx] * _NUM_BUCKETS + buckets,
                    1,
                )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    with scratch(docs.sparkSession):
        valid_labels = labels.filter(named(label_col).cast("string").isin(*names))
        sample = sample_labelled_documents(
            docs, valid_labels, label_col, max_training_rows, id_col, text_col
        )
        domain_idx = array_position(lit(list(names)), col("label").cast("string")) - 1
        train_df = sample.select(domain_idx.alias("domain"), "text")
        word_counts = (
            train_df.mapInArrow(count_words, "slot long, n long")
            .groupBy("slot")
            .sum("n")
            .toArrow()
        )
        doc_counts = _to_dense(train_df.groupBy("domain").count().toArrow(), len(names))

    counts = _to_dense(word_counts, len(names) * _NUM_BUCKETS).reshape(
        len(names), _NUM_BUCKETS
    )
    background_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_BUCKETS)
    domain_probs = (counts + background_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    with np.errstate(divide="ignore"):
        log_priors = (
            np.log(doc_counts / doc_counts.sum())
            if doc_counts.any()
            else np.zeros(len(names))
        )
    return DomainClassifier(
        names,
        log_priors,
        np.log(
            (1 - _SMOOTHING_WEIGHT) * domain_probs
            + _SMOOTHING_WEIGHT * background_probs
        ),
    )


def _hash_words_to_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize(texts)
    return tokens.owners, (tokens.hashes >> 64 - _HASH_BITS).view(np.int64)


def _to_dense(sparse: pa.Table, size: int) -> np.ndarray:
    values = np.zeros(size)
    values[sparse[0].to_numpy()] = sparse[1].to_numpy()
    return values
