"""Tests for fitted sampling rates against token targets and a NumPy gradient descent reference."""

import random

import numpy as np
import pytest

from classbins.llm.domains import train_domain_classifier
from classbins.llm.mixing import fit_mixture
from tests.helpers import rows, table
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus

VOCABULARY = {
    "code": "def for if x y",
    "law": "court act if of",
    "talk": "hi lol of you",
}
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed toward "talk": 60 single-domain documents, then two-domain blends."""
    rng, domains = random.Random(0), list(VOCABULARY)
    blends = [[domains[doc_id % 3]] for doc_id in range(60)]
    blends += [rng.choices(domains, [1, 2, 7], k=2) for _ in range(1_500)]
    word_pools = [" ".join(map(VOCABULARY.get, blend)).split() for blend in blends]
    texts = [" ".join(rng.choices(pool, k=rng.randint(3, 30))) for pool in word_pools]
    return make_corpus(spark, enumerate(texts))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, list(VOCABULARY)[doc_id % 3]) for doc_id in range(60)]
    labels += [(61, None), (None, "law"), (62, "unknown"), (0, "code")]
    return train_domain_classifier(
        docs, table(spark, labels, LABELS_SCHEMA), [*VOCABULARY, "verse"]
    )


def collect_matrices(plan_df) -> tuple[np.ndarray, ...]:
    plan_rows = plan_df.selectExpr(
        "map_values(posteriors)", "n_tokens", "rate", "copies"
    ).collect()
    return tuple(map(np.array, zip(*plan_rows)))


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 2, "law": 1, "talk": 1}, total_tokens=20_000
    )
    posteriors, tokens, rates, copies = collect_matrices(mixture.plan(docs))
    targets = [10_000, 5_000, 5_000, 0]
    assert (posteriors.max(axis=1) < 0.9).mean() > 0.1
    assert rates.min() >= 0
    assert (rates * tokens) @ posteriors == pytest.approx(targets, rel=0.005)
    assert list(mixture.expected_tokens.values()) == pytest.approx(
        (rates * tokens) @ posteriors
    )
    assert (copies * tokens) @ posteriors == pytest.approx(targets, rel=0.15)
    assert np.abs(copies - rates).max() < 1
    assert (
        mixture.sample(docs).select("doc_id", "copy").distinct().count() == copies.sum()
    )


def test_infeasible_targets_yield_least_squares_rates(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 8, "talk": 1, "verse": 1}, max_rate=2
    )
    posteriors, tokens, rates, _ = collect_matrices(mixture.plan(docs))
    targets = np.array(list(mixture.target_tokens.values()))
    metric = np.linalg.pinv(posteriors.T * tokens @ posteriors)

    def residual(candidate_rates: np.ndarray) -> np.ndarray:
        return targets - (candidate_rates * tokens) @ posteriors

    optimal_rates = np.ones(len(rates))
    for _ in range(5_000):
        optimal_rates = np.clip(
            optimal_rates + posteriors @ metric @ residual(optimal_rates), 0, 2
        )
    assert (rates.min(), rates.max()) == (0, 2)
    assert residual(rates) @ metric @ residual(rates) < 1.01 * residual(
        optimal_rates
    ) @ metric @ residual(optimal_rates)


def test_handles_edge_case_rows(spark, classifier):
    texts = [(1, None), (2, " "), (3, "hi you"), (3, "hi you"), (None, "act")]
    texts += [(4, "def x " * 200_000)]
    edge_case_df = make_corpus(spark, texts).selectExpr("*", "'old' AS rate")
    plan_df = fit_mixture(
        edge_case_df, classifier, {"code": 1, "talk": 1}, max_rate=3
    ).plan(edge_case_df)
    actual = rows(plan_df, "doc_id", "n_tokens", "copies")
    assert actual[1:5] == [(1, 0, 0), (2, 0, 0), (3, 2, 3), (3, 2, 3)]
    assert actual[5][:2] == (4, 400_000)
    assert_extra_columns_preserved(plan_df)


def test_handles_empty_corpus_or_labels(spark, docs, classifier):
    empty_df = make_corpus(spark, [])
    assert fit_mixture(empty_df, classifier, {"law": 1}).sample(empty_df).isEmpty()
    untrained = train_domain_classifier(
        docs, table(spark, [], LABELS_SCHEMA), VOCABULARY
    )
    _, _, rates, _ = collect_matrices(
        fit_mixture(docs, untrained, {"law": 1}).plan(docs)
    )
    assert rates == pytest.approx(1)


@pytest.mark.parametrize(
    "weights", [{}, {"law": 0}, {"law": -1, "code": 2}, {"other": 1}]
)
def test_rejects_invalid_weights(docs, classifier, weights):
    with pytest.raises(ValueError, match="Weights"):
        fit_mixture(docs, classifier, weights)
