"""Tests for substring deduplication using a reference implementation and injected duplicates."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from classbins.llm import shared_keys
from classbins.llm.batches import tokenize
from classbins.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.helpers import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    random_prose,
    words,
)


def test_three_sentence_span_dedup_matches_reference(spark):
    rng = random.Random(0)
    sentence_pool = [random_prose(rng, 1) for _ in range(5)] + ["Où?", 'He said "no!"']
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(80)]

    seen, expected = set(), []
    for doc_id, sentences in enumerate(texts):
        removed_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            removed_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        retained_sentences = [
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ]
        expected.append((doc_id, " ".join(retained_sentences)))

    docs = make_corpus(spark, reversed(list(enumerate(map(" ".join, texts)))))
    deduped_df = remove_repeated_spans(
        docs, SpanRule(sentences=3, min_words=0, sentence_words=None)
    )
    assert rows(deduped_df, "doc_id", "text") == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**9), st.sampled_from([0, 0.03, 0.1, 0.6]))
def test_48_word_passage_yields_shared_span_in_any_context(seed, period_probability):
    rng = random.Random(seed)

    def generate_words(count: int) -> list[str]:
        return [
            word + "." * (rng.random() < period_probability)
            for word in words(rng, count)
        ]

    passage, spans = generate_words(48), []
    for _ in range(2):
        text = (
            generate_words(rng.randint(0, 20))
            + passage
            + generate_words(rng.randint(0, 20))
        )
        starts, stops = SpanRule().spans(tokenize([" ".join(text).encode()]))
        spans.append({tuple(text[start:stop]) for start, stop in zip(starts, stops)})
    assert spans[0] & spans[1]


def test_preserves_first_occurrence_and_short_repeats(spark):
    rng = random.Random(1)
    passage = random_prose(rng, 7)
    unique_texts = [random_prose(rng, 2) for _ in range(3)]
    texts = [
        (1, f"{unique_texts[0]} {passage} No. No. No."),
        (2, f"Né. {unique_texts[1]} {passage.replace(' a ', '  a ')}\n\nNo. No. No."),
        (3, f"{passage}\n{unique_texts[2]} "),
    ]
    actual = (
        remove_repeated_spans(make_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        texts[0][1],
        f"Né. {unique_texts[1]}",
        f"{unique_texts[2]} ",
    ]
    assert [list(map(tuple, row.removed)) for row in actual] == [
        [],
        [(len(unique_texts[1]) + 5, len(texts[1][1]))],
        [(0, len(passage))],
    ]
    assert [row.n_removed_chars + len(row.text) for row in actual] == [
        len(t) for _, t in texts
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    text = random_prose(rng, 4)
    long_text = random_prose(rng, 30_000)
    unchanged_rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, long_text),
    ]
    rows_to_dedup = [(6, text), (6, "Other."), (7, f"One.\n{long_text} Two.")]
    deduped_df = remove_repeated_spans(
        make_corpus(spark, unchanged_rows + rows_to_dedup).selectExpr(
            "*", "1 AS removed"
        )
    )
    assert rows(deduped_df, "doc_id", "text") == [
        *unchanged_rows,
        (6, ""),
        (6, "Other."),
        (7, "One.\nTwo."),
    ]
    assert deduped_df.columns.count("removed") == 1
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_corpus(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).isEmpty()


def test_hot_key_is_distributed_across_shards():
    entries = {
        "key": np.where(np.arange(9_000) % 3, np.arange(9_000), 7),
        "n": np.arange(9_000),
    }
    shard_sizes = (
        shared_keys._pack_by_shard(entries, shards=31)["key"].value_lengths().to_numpy()
    )
    assert shard_sizes.sum() == 9_000
    assert shard_sizes.max() < 1.5 * shard_sizes.mean()
