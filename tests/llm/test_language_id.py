"""Tests for Kneser-Ney probabilities and for language identification on unseen texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from classbins.llm.kneser_ney import KneserNey, extract_char_ngrams
from classbins.llm.language_id import train_language_identifier
from tests.helpers import rows, table
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_corpus,
    words,
)

# Synthetic languages; the first two share an alphabet.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жи ра но ту".split(),
}
TEXTS_SCHEMA = "lang string, text string"


def packed(gram: str) -> int:
    return int.from_bytes(gram.encode("utf-16-be"))


def make_language_samples(
    seed: int, samples_per_language: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, " ".join(words(rng, rng.randint(4, 40), syllables)))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(samples_per_language)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, "unlabelled"), ("dd", "123"), ("dd", None)]
    return train_language_identifier(
        table(
            spark, make_language_samples(0, 700) + invalid_rows, TEXTS_SCHEMA
        ).coalesce(2)
    )


def test_ngrams_normalize_case_and_separators():
    ngrams, counts = extract_char_ngrams([b"", "1. Éa, -b".encode(), b"42", b"c"])
    assert counts.tolist() == [0, 5, 0, 2]
    expected = ["   é", "  éa", " éa ", "éa b", "a b ", "   c", "  c "]
    assert ngrams.tolist() == list(map(packed, expected))


def test_probabilities_match_formula_and_sum_to_one():
    text = "   abra cadabra abba "
    counts_by_order = {4: Counter(text[i : i + 4] for i in range(len(text) - 3))}
    for order in (3, 2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def compute_expected_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65_536
        counts = counts_by_order[len(ngram)]
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_expected_probability(ngram[1:])
        backoff_mass = (
            discount * len(context_counts) * compute_expected_probability(ngram[1:])
        )
        return (max(counts[ngram] - discount, 0) + backoff_mass) / sum(context_counts)

    ngrams, _ = extract_char_ngrams([text.encode()])
    model = KneserNey.of_counts(ngrams, np.ones(len(ngrams)))
    queries = ["abra", "dabb", "xxab", "abrx", "xyzw", "   a"]
    actual = model.probabilities(np.array(list(map(packed, queries)), np.uint64))
    assert actual.tolist() == pytest.approx(
        list(map(compute_expected_probability, queries)), rel=1e-5
    )
    for context in ("abr", "xab", "xyz"):
        continuations = np.uint64(packed(context + "\0")) + np.arange(
            65_536, dtype=np.uint64
        )
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_classifies_unseen_texts_with_low_rejection_rate(spark, identifier):
    predictions = identifier.predict(
        table(spark, make_language_samples(1, 100), TEXTS_SCHEMA).coalesce(2)
    ).collect()
    assert list(identifier.models) == list(SYLLABLES_BY_LANGUAGE)
    assert all(
        row.nearest_language == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert sum(row.language != row.lang for row in predictions) < 0.05 * len(
        predictions
    )


def test_handles_edge_case_rows(spark, identifier):
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (4, "quixotic rhythms"),
        (4, "quixotic rhythms"),
    ]
    docs = make_corpus(spark, [*texts, (None, "1 " * 500_000 + "жира нотура")])
    predictions_df = identifier.predict(docs.withColumn("score", lit("old")))
    assert (
        rows(
            predictions_df.filter("doc_id < 4"),
            "nearest_language",
            "score",
            "cross_entropy",
        )
        == [("und", 0, None)] * 3
    )
    unknown_language_df = predictions_df.filter(
        "doc_id = 4 AND nearest_language != 'und'"
    )
    assert rows(unknown_language_df, "language") == [("und",)] * 2
    assert rows(predictions_df.filter("doc_id IS NULL"), "nearest_language") == [
        ("cc",)
    ]
    assert_extra_columns_preserved(predictions_df)
    assert identifier.predict(make_corpus(spark, [])).isEmpty()


def test_limits_model_size_and_breaks_ties_alphabetically(spark):
    tied_df = table(
        spark,
        [(lang, text) for _, text in make_language_samples(2, 30) for lang in "ba"],
        TEXTS_SCHEMA,
    )
    identifier = train_language_identifier(tied_df.coalesce(1), max_ngrams=500)
    assert 450 < len(identifier.models["a"].shares[-1].hashes) < 550
    predictions_df = identifier.predict(tied_df.coalesce(1))
    assert set(rows(predictions_df, "nearest_language", "score")) == {("a", 0.5)}


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_language_identifier(table(spark, [], TEXTS_SCHEMA))
    predictions_df = identifier.predict(make_corpus(spark, [(1, "text")]))
    assert rows(predictions_df, "language", "score") == [("und", 0)]
