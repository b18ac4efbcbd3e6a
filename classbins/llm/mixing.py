"""Resample a corpus to target domain weights using probabilistic domain membership.

Document i has t_i tokens, posteriors p_i and a sampling rate r_i, its expected number of copies.
Rates are fitted by least squares so that the expected tokens per domain, the sum of r_i t_i p_i,
match the targets. A projected gradient step adds p_i . s to each rate for one short vector s, then
clips it. Only these vectors are stored, so each step is one aggregation and shuffles no documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from classbins.functions.sql import nested_double_array_sql
from classbins.llm.domains import DomainClassifier
from classbins.llm.frames import (
    document_key,
    indices,
    let,
    text_or_empty,
    with_derived_columns,
)
from classbins.plans.storage import scratch, store

_RANDOM_BITS = 53
_TOKEN_UNIT = 2.0**-24
# Relative pseudoinverse cutoff: directions where the posteriors vary less cannot be controlled.
_MIN_VARIATION = 1e-7


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, stored as an initial rate and a sequence of gradient steps."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...] = ()

    def of(self, posteriors: Column) -> Column:
        """Return the sampling rate for a document with the given posteriors."""

        def apply_step(rate: Column, step: Column) -> Column:
            delta = sum(posteriors[i] * step[i] for i in range(len(self.steps[0])))
            return least(greatest(rate + delta, lit(0.0)), lit(self.max_rate))

        initial_rate = lit(min(self.start, self.max_rate))
        steps = expr(nested_double_array_sql(self.steps))
        return (
            aggregate(steps, initial_rate, apply_step) if self.steps else initial_rate
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates with the target and expected token counts per domain."""

    classifier: DomainClassifier
    rates: SamplingRates
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def plan(
        self,
        docs: DataFrame,
        *,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add or replace ``n_tokens``, ``posteriors``, ``domain``, ``rate`` and ``copies``.

        ``domain`` is the most probable domain, with ties broken by name. ``copies`` is the rate
        stochastically rounded using a hash of id, text and seed, so task retries and duplicate rows
        get the same result. Null, empty and blank texts have no tokens and rate 0.
        """
        domain_names = lit(list(self.classifier.domains))

        def build_columns(membership: Column) -> dict[str, Column]:
            posteriors = membership["posteriors"]
            return {
                "n_tokens": membership["n_tokens"],
                "posteriors": map_from_arrays(domain_names, posteriors),
                "domain": domain_names[
                    array_position(posteriors, array_max(posteriors)) - 1
                ],
                "rate": when(
                    membership["n_tokens"] > 0, self.rates.of(posteriors)
                ).otherwise(0.0),
            }

        doc_hash = xxhash64(document_key(id_col, text_col), lit(seed))
        uniform_draw = (
            shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) / 2.0**_RANDOM_BITS
        )
        rates_df = with_derived_columns(
            docs, self.classifier.membership(text_or_empty(text_col)), build_columns
        )
        return rates_df.withColumn(
            "copies", floor(col("rate") + uniform_draw).cast("int")
        )

    def sample(
        self,
        docs: DataFrame,
        *,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Repeat each row of :meth:`plan` ``copies`` times, adding a zero-based ``copy`` index."""
        plan_df = self.plan(docs, seed=seed, id_col=id_col, text_col=text_col)
        return plan_df.withColumn("copy", explode(indices(col("copies"))))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates that split ``total_tokens`` across domains according to ``weights``.

    The total defaults to the corpus token count, and omitted domains have weight 0. Rates are
    clipped to [0, ``max_rate``]. Fitting converges when a step changes the expected counts by at
    most ``tolerance`` times the total. Infeasible targets, such as for an empty domain or corpus,
    are approximated as closely as possible; ``expected_tokens`` reports the result. Every row is
    counted, including duplicates.
    """
    domain_names = classifier.domains
    if (
        set(weights) - set(domain_names)
        or not any(weights.values())
        or min(weights.values()) < 0
    ):
        raise ValueError(
            f"Weights must be for domains in {domain_names}, not negative, and not all 0"
        )
    proportions = np.array([weights.get(name, 0) for name in domain_names]) / sum(
        weights.values()
    )

    with scratch(docs.sparkSession):
        classified_df = docs.select(
            classifier.membership(text_or_empty(text_col)).alias("found")
        )
        membership_df = store(classified_df.select("found.*")).table
        moments = _second_moments(membership_df, len(domain_names))
        corpus_tokens = moments.sum()
        targets = proportions * (
            corpus_tokens if total_tokens is None else total_tokens
        )
        # With this preconditioner, a full step is stable, and exact unless a rate is clipped.
        preconditioner = np.linalg.pinv(moments, _MIN_VARIATION, hermitian=True)

        rates = SamplingRates(
            float(targets.sum() / corpus_tokens) if corpus_tokens else 0.0,
            float(max_rate),
        )
        expected = _expected_tokens(membership_df, rates, len(domain_names))
        for _ in range(max_steps):
            step = tuple((preconditioner @ (targets - expected)).tolist())
            rates = replace(rates, steps=(*rates.steps, step))
            previous, expected = expected, _expected_tokens(
                membership_df, rates, len(domain_names)
            )
            if np.abs(expected - previous).sum() <= tolerance * targets.sum():
                break
    tokens_by_domain = [
        dict(zip(domain_names, tokens.tolist())) for tokens in (targets, expected)
    ]
    return Mixture(classifier, rates, *tokens_by_domain)


def _second_moments(membership_df: DataFrame, num_domains: int) -> np.ndarray:
    """Return the token-weighted second moment matrix, the sum of t p p^T over all documents."""
    products = "flatten(transform(posteriors, p -> transform(posteriors, q -> n_tokens * p * q)))"
    return _sum_arrays(
        membership_df, expr(products), num_domains * num_domains
    ).reshape(num_domains, num_domains)


def _expected_tokens(
    membership_df: DataFrame, rates: SamplingRates, num_domains: int
) -> np.ndarray:
    sampled_tokens = rates.of(col("posteriors")) * col("n_tokens")
    tokens_by_domain = let(
        sampled_tokens, lambda tokens: transform("posteriors", lambda p: p * tokens)
    )
    return _sum_arrays(membership_df, tokens_by_domain, num_domains)


def _sum_arrays(df: DataFrame, array: Column, size: int) -> np.ndarray:
    """Sum arrays element-wise in fixed point, so the result is independent of partitioning."""
    exploded_df = df.select(posexplode(array).alias("at", "amount"))
    fixed_point = (
        (col("amount") / _TOKEN_UNIT + 0.5).cast("long").cast("decimal(28, 0)")
    )
    totals = np.zeros(size)
    for index, total in exploded_df.groupBy("at").agg(F.sum(fixed_point)).collect():
        totals[index] = float(total) * _TOKEN_UNIT
    return totals
