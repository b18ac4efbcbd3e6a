"""Language identification using the cross-entropy of per-language character models."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, pmod, when, xxhash64

from classbins.functions.values import named
from classbins.llm.batches import matrix_to_list_array, apply_text_udf, text_chunks
from classbins.llm.frames import (
    skew_join_aggregate,
    text_or_empty,
    with_derived_columns,
)
from classbins.llm.kneser_ney import KneserNey, extract_char_ngrams
from classbins.llm.training import softmax
from classbins.plans.storage import scratch, store

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 10, 40)
# Below roughly this many characters, sampling noise affects cross-entropy more than topic does.
_SHRINKAGE_LENGTH = 200


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling and rejection parameters, fitted on held-out cross-entropies."""

    sharpness: float
    usual_entropy: np.ndarray
    most_excess: float

    @classmethod
    def lenient(cls, n_languages: int) -> Self:
        """Return a fallback that rejects nothing, for use when there is no calibration data."""
        return cls(1.0, np.zeros(n_languages), math.inf)

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejections: float,
    ) -> Self:
        """Fit the calibration. With too few texts to estimate a threshold, nothing is rejected."""
        n_texts, n_languages = entropies.shape
        if not n_texts:
            return cls.lenient(n_languages)
        label_entropies = entropies[np.arange(n_texts), labels]
        medians = pd.Series(label_entropies).groupby(labels).median()
        baseline = medians.reindex(
            range(n_languages), fill_value=label_entropies.max()
        ).to_numpy()
        excess = np.sort(
            np.append(
                _excess_entropy(label_entropies, baseline[labels], lengths), math.inf
            )
        )
        rank = min(math.ceil((1 - false_rejections) * (n_texts + 1)) - 1, n_texts)

        def log_loss(inverse_temperature: float) -> float:
            label_probs = _posteriors(entropies, lengths, inverse_temperature)[
                np.arange(n_texts), labels
            ]
            return inverse_temperature - np.log(label_probs + 1e-6).sum()

        return cls(min(_INVERSE_TEMPERATURE_GRID, key=log_loss), baseline, excess[rank])


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, sorted by language name, and their calibration."""

    models: Mapping[str, KneserNey]
    calibration: Calibration

    def predict(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add or replace the prediction columns, computed solely from each row's full text.

        ``nearest_language`` has the lowest ``cross_entropy`` in bits per character, with ties
        broken by name, and ``score`` is its probability among the known languages. A text that fits
        even that language unusually poorly is ``rejected``, and its ``language`` is ``und``.

        Null texts and texts without letters are rejected, with ``und`` in both language columns, a
        score of 0 and a null cross-entropy. The same applies to all texts if there are no models.
        """
        schema = "nearest_language string, score double, cross_entropy double, rejected boolean"

        def build_columns(prediction: Column) -> dict[str, Column]:
            language = when(prediction["rejected"], UNDETERMINED).otherwise(
                prediction["nearest_language"]
            )
            names = ("nearest_language", "score", "cross_entropy", "rejected")
            return {"language": language} | {name: prediction[name] for name in names}

        return with_derived_columns(
            docs,
            apply_text_udf(text_or_empty(text_col), self._identify, schema),
            build_columns,
        )

    def _identify(self, texts: list[bytes]) -> dict:
        entropies, lengths = cross_entropies(self.models, texts)
        scorable = (lengths > 0) & bool(self.models)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.zeros(len(texts))
        rejected = ~scorable
        if scorable.any():
            entropies = entropies[scorable]
            lengths = lengths[scorable]
            calibration = self.calibration
            best = entropies.argmin(axis=1)
            languages[scorable] = np.array(list(self.models), object)[best]
            scores[scorable] = _posteriors(
                entropies, lengths, calibration.sharpness
            ).max(axis=1)
            min_entropies[scorable] = entropies.min(axis=1)
            excess = _excess_entropy(
                min_entropies[scorable], calibration.usual_entropy[best], lengths
            )
            rejected[scorable] = excess > calibration.most_excess
        return {
            "nearest_language": pa.array(languages, pa.string()),
            "score": scores,
            "cross_entropy": pa.array(min_entropies, mask=~scorable),
            "rejected": rejected,
        }


def train_language_identifier(
    docs: DataFrame,
    *,
    max_ngrams: int = 200_000,
    max_calibration_rows: int = 20_000,
    false_rejections: float = 0.01,
    language_col: str = "lang",
    text_col: str = "text",
) -> LanguageIdentifier:
    """Train on all rows with a language label and at least one letter, including duplicates.

    N-grams are counted over all texts, and each language keeps its ``max_ngrams`` most frequent.
    For calibration, a tenth of the texts are held out, and up to ``max_calibration_rows`` of them
    are scored by models trained on the rest. The rejection threshold is set to give a false
    rejection rate of ``false_rejections`` on that sample.
    """
    labelled = docs.select(
        named(language_col).cast("string").alias("language"),
        (pmod(xxhash64(text_or_empty(text_col)), lit(_CALIBRATION_FOLDS)) == 0).alias(
            "held_back"
        ),
        text_or_empty(text_col).alias("text"),
    ).where("language IS NOT NULL")
    with scratch(docs.sparkSession):
        top_ngrams = _select_top_ngrams(
            store(_count_ngrams_by_language(labelled)).table, max_ngrams
        )
        counts = top_ngrams.toArrow().to_pandas()
    models = _models(counts, "total")
    calibration_models = _models(counts, "seen")
    if not calibration_models:
        return LanguageIdentifier(models, Calibration.lenient(len(models)))
    held_out = labelled.where(
        col("held_back") & col("language").isin(list(calibration_models))
    )
    scored = _score_sample(held_out, models | calibration_models, max_calibration_rows)
    return LanguageIdentifier(models, Calibration.fit(*scored, false_rejections))


def cross_entropies(
    models: Mapping[str, KneserNey], texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text and model, and each text's normalized length."""
    ngrams, lengths = extract_char_ngrams(texts)
    codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 15)
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    bits = np.zeros((len(texts), len(models)))
    for column, model in enumerate(models.values()):
        surprisal = -np.log2(model.probabilities(unique_ngrams))
        bits[lengths > 0, column] = np.add.reduceat(surprisal.take(codes), starts)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Convert cross-entropies to posterior probabilities over the languages.

    Characters are strongly correlated, so logits scale only with the square root of the length.
    """
    return softmax(-inverse_temperature * np.sqrt(lengths)[:, None] * entropies)


def _excess_entropy(
    entropy: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropy - baseline) / np.sqrt(1 + _SHRINKAGE_LENGTH / lengths)


def _count_ngrams_by_language(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, including (``total``) and excluding (``seen``) held-out texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.drop_columns("text")
                .to_pandas()
                .groupby(["language", "held_back"])
            )
            for (language, held_out), rows in groups.indices.items():
                counts = _count_ngrams(batch["text"].take(rows))
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(counts)),
                        "gram": counts.index.to_numpy(np.uint64).view(np.int64),
                        "total": counts.to_numpy(),
                        "seen": counts.to_numpy() * (not held_out),
                    }
                )

    partial_counts = labelled.mapInArrow(
        count_partition, "language string, gram long, total long, seen long"
    )
    sums = [F.sum(name).alias(name) for name in ("total", "seen")]
    return partial_counts.groupBy("language", "gram").agg(*sums)


def _count_ngrams(texts: pa.Array) -> pd.Series:
    chunk_counts = []
    for _, chunk in text_chunks(texts):
        ngrams, counts = np.unique(extract_char_ngrams(chunk)[0], return_counts=True)
        chunk_counts.append(pd.Series(counts, ngrams))
    return pd.concat(chunk_counts).groupby(level=0).sum()


def _select_top_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Keep approximately the ``max_ngrams`` most frequent n-grams per language.

    The frequency cutoff comes from a histogram of counts, which avoids ranking every n-gram.
    N-grams tied at the cutoff are sampled by hash to fill the remaining capacity.
    """
    by_frequency = Window.partitionBy("language").orderBy(desc("total"))
    capacity = max_ngrams - F.sum("count").over(by_frequency) + col("count")
    histogram = (
        counts.groupBy("language", "total")
        .count()
        .withColumn("room", capacity)
        .where("room > 0")
    )
    candidates = skew_join_aggregate(counts, histogram, "language", "total")
    return candidates.where("pmod(xxhash64(gram), count) < room").select(
        *counts.columns
    )


def _models(counts: pd.DataFrame, count_col: str) -> dict[str, KneserNey]:
    return {
        language: KneserNey.of_counts(
            group["gram"].to_numpy(np.uint64), group[count_col].to_numpy()
        )
        for language, group in counts[counts[count_col] > 0].groupby("language")
    }


def _score_sample(
    labelled: DataFrame, models: Mapping[str, KneserNey], max_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return cross-entropies, lengths and label indices for up to ``max_rows`` texts."""

    def score_chunk(texts: list[bytes]) -> dict:
        entropies, lengths = cross_entropies(models, texts)
        return {"entropies": matrix_to_list_array(entropies), "length": lengths}

    scores = apply_text_udf(
        col("text"), score_chunk, "entropies array<double>, length long"
    )
    sample = (
        labelled.select(F.hash("text").alias("draw"), "language", inline(array(scores)))
        .where("length > 0")
        .orderBy("draw", "language")
        .limit(max_rows)
        .toArrow()
    )
    entropies = (
        sample["entropies"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(models))
    )
    labels = pd.Index(list(models)).get_indexer(sample["language"].to_pylist())
    return entropies, sample["length"].to_numpy(), labels
