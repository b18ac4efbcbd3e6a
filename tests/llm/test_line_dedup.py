"""Tests for the suffix array and line deduplication against naive reference implementations."""

import random

import pytest

from classbins.llm.line_dedup import remove_repeated_lines
from classbins.llm.suffix_array import find_maximal_repeats, suffix_array
from tests.helpers import rows, table
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus


def test_ranks_match_sorted_suffixes_and_repeats_are_maximal(spark, monkeypatch):
    monkeypatch.setattr("classbins.llm.suffix_array._SMALL_INTERVAL", 20)
    rng = random.Random(0)
    alphabet = [-(2**62), -1, 5, 2**62]
    sequences = [rng.choices(alphabet, k=rng.randint(1, 7)) for _ in range(40)]
    sequences += [sequences[0], [5] * 7, [5] * 6]
    records = [
        (doc, *entry)
        for doc, symbols in enumerate(sequences)
        for entry in enumerate(symbols)
    ]
    symbols_df = table(spark, records, "doc int, pos int, symbol long")
    ranks_df = suffix_array(symbols_df)

    sorted_suffixes = sorted(sequences[doc][pos:] for doc, pos, _ in records)
    assert rows(ranks_df, "doc", "pos", "rank") == [
        (doc, pos, sorted_suffixes.index(sequences[doc][pos:]))
        for doc, pos, _ in records
    ]
    covered = set()
    for doc, pos, length, source in find_maximal_repeats(
        symbols_df, ranks_df
    ).collect():
        suffix = sequences[doc][pos:] + ["end"]
        source_suffix = sequences[source.doc][source.pos :] + [None]
        assert tuple(source) < (doc, pos)
        assert (
            suffix[:length] == source_suffix[:length]
            and suffix[length] != source_suffix[length]
        )
        covered.update((doc, i) for i in range(pos, pos + length))
    assert len(covered) == len(records) - len(alphabet)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 20), (3, None)])
def test_line_dedup_matches_reference(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [*"abcdefg", "a line that is long enough"]
    texts = [
        [
            rng.choice([*line_pool, f"own {rng.random()}"])
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(150)
    ]

    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        removed_indices = set()
        for start, line in enumerate(lines):
            run = tuple(lines[start : start + min_lines])
            if len(run) == min_lines and run in seen:
                removed_indices.update(range(start, start + min_lines))
            if min_chars and len(line) >= min_chars and line in seen:
                removed_indices.add(start)
            seen.update([run, line])
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        expected.append((doc_id, "\n".join(retained_lines), len(removed_indices)))

    docs = make_corpus(spark, reversed(list(enumerate(map("\n".join, texts)))))
    deduped_df = remove_repeated_lines(docs, min_lines=min_lines, min_chars=min_chars)
    assert rows(deduped_df, "doc_id", "text", "n_removed_lines") == expected


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    unchanged_rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, run),
        (4, run),
        (5, "\n \n\n"),
    ]
    rows_to_dedup = [
        (6, run),
        (6, "b\nx"),
        (7, "y\n\n a\r\n\nb\t\n\nz"),
        (8, f"{long_text}\nb\nc"),
    ]
    docs = make_corpus(spark, unchanged_rows + rows_to_dedup).selectExpr(
        "*", "'old' AS repeated_runs"
    )
    deduped_df = remove_repeated_lines(docs)
    expected_deduped = [(6, ""), (6, "b\nx"), (7, "y\n\n\nz"), (8, long_text)]
    assert rows(deduped_df, "doc_id", "text") == unchanged_rows + expected_deduped
    [[last_run]] = deduped_df.filter("doc_id = 8").select("repeated_runs").first()
    assert last_run.asDict() == dict(
        first_line=50_000, n_lines=2, source_id=4, source_line=1
    )
    assert_extra_columns_preserved(deduped_df)


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()
