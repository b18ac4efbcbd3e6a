"""Tests for the quality and toxicity classifiers: held-out data, edge cases and the shared solver."""

import random

import numpy as np
import pytest

from classbins.llm.quality import train_quality_classifier
from classbins.llm.text_statistics import compute_statistics
from classbins.llm.toxicity import train_toxicity_classifier
from classbins.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from tests.helpers import rows, table
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, random_prose

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TRAINERS = [train_quality_classifier, train_toxicity_classifier]


# The low-quality text and insults are synthetic test data.
def junk(chance: random.Random) -> str:
    text = random_prose(chance, chance.randint(2, 9))
    return chance.choice([text.upper(), text.replace(" ", " #$ "), text[:9] * 30])


def abuse(chance: random.Random) -> str:
    tokens = random_prose(chance, chance.randint(2, 9)).split()
    insult = chance.choice(["Gribble,", "snorkhead", "snorkface"])
    tokens.insert(chance.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_labelled_corpus(spark, make_bad_text, num_docs: int, seed: int):
    """Return documents and labels, with every fourth document labelled low-quality and toxic."""
    rng = random.Random(seed)
    bad_flags = [doc_id % 4 == 0 for doc_id in range(num_docs)]
    texts = [
        make_bad_text(rng) if is_bad else random_prose(rng, rng.randint(2, 9))
        for is_bad in bad_flags
    ]
    labels = [
        (doc_id, int(not is_bad), int(is_bad))
        for doc_id, is_bad in enumerate(bad_flags)
    ]
    return make_corpus(spark, enumerate(texts)), table(spark, labels, LABELS_SCHEMA)


def test_quality_classifier_generalizes_with_few_rules_and_scores_match_model(spark):
    classifier = train_quality_classifier(
        *make_labelled_corpus(spark, junk, 300, seed=0)
    )
    scored_rows = classifier.score(
        make_labelled_corpus(spark, junk, 100, seed=1)[0]
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scored_rows)
    assert 0 < len(classifier.weights) == str(classifier).count(" if ") < 15
    for row in scored_rows:
        statistics = compute_statistics(row.text)._asdict()
        matched_weights = [
            weight
            for rule, weight in classifier.weights.items()
            if rule.holds(statistics)
        ]
        assert row.score == pytest.approx(
            sigmoid(classifier.intercept + sum(matched_weights))
        )


def test_detects_toxicity_in_unseen_texts_and_at_end_of_long_text(spark):
    classifier = train_toxicity_classifier(
        *make_labelled_corpus(spark, abuse, 300, seed=0)
    )
    scored_rows = classifier.score(
        make_labelled_corpus(spark, abuse, 100, seed=1)[0]
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 4 == 0) for row in scored_rows)

    clean_text = random_prose(random.Random(2), 3_000)
    texts = [
        (0, clean_text),
        (1, clean_text + " you snorkhead" * 40),
        (2, "What a SNORKBRAIN!"),
    ]
    scores = rows(classifier.score(make_corpus(spark, texts)), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [False, True, True]


def test_toxicity_score_increases_then_saturates_with_repeated_insults(spark):
    classifier = train_toxicity_classifier(
        *make_labelled_corpus(spark, abuse, 300, seed=0)
    )
    texts = [(repeats, "a snorkhead " * repeats) for repeats in (1, 3, 30)]
    scored_rows = rows(classifier.score(make_corpus(spark, texts)), "doc_id", "score")
    score_1x, score_3x, score_30x = (score for _, score in scored_rows)
    assert score_1x < score_3x == score_30x


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_scores_depend_only_on_text(spark, train):
    docs, labels_df = make_labelled_corpus(
        spark, lambda chance: abuse(chance).upper(), 80, seed=3
    )
    edge_case_df = make_corpus(
        spark, [(101, None), (102, ""), (103, "é\0"), (103, "é\0"), (None, "é\0")]
    )
    edge_case_df = edge_case_df.union(make_corpus(spark, [(104, "word " * 400_000)]))
    edge_case_labels = [(101, 0, 0), (102, None, None), (103, 0, 1), (103, 1, 0)]
    edge_case_labels += [(None, 1, 1), (999, 1, 1)]
    classifier = train(
        docs.union(edge_case_df),
        labels_df.union(table(spark, edge_case_labels, LABELS_SCHEMA)),
    )

    scored_df = classifier.score(edge_case_df.selectExpr("*", "'old' AS score"))
    scores = [score for _, score in rows(scored_df, "doc_id", "score")]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] and scores[0] == scores[3] == scores[4]
    assert_extra_columns_preserved(scored_df)
    assert classifier.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_are_constant_with_fewer_than_two_classes(spark, train):
    docs = make_corpus(spark, [(1, "one text"), (2, "ANOTHER ###")])
    for labels, expected_score in [([], 0.5), ([(1, 1, 1)], 0.75)]:
        classifier = train(docs, table(spark, labels, LABELS_SCHEMA))
        assert [row.score for row in classifier.score(docs).collect()] == pytest.approx(
            [expected_score] * 2
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs, labels_df = make_labelled_corpus(spark, abuse, 60, seed=4)
    repartitioned = [(docs.repartition(n), labels_df.repartition(n)) for n in (1, 5)]
    samples = [
        rows(sample_labelled_documents(*inputs, "toxic", 25, "doc_id", "text"))
        for inputs in repartitioned
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 25


def test_fit_logistic_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3_000, 30))
    labels = rng.random(3_000) < sigmoid(features[:, 0] - 2 * features[:, 1] + 1)
    intercept, weights = fit_logistic(features, labels, lasso=60, ridge=1)

    residuals = sigmoid(intercept + features @ weights) - labels
    gradient = residuals @ features + weights
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *gradient[:2]] == pytest.approx([0, -60, 60], abs=0.05)
    assert np.abs(gradient[2:]).max() <= 60
