"""Language-independent, document-level statistics for text quality filtering."""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from classbins.llm.batches import apply_text_udf


class TextStatistics(NamedTuple):
    """Quality statistics for one text. Ratios are 0 when the denominator is 0."""

    words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_triple_share: float
    words_per_line: float
    repeated_line_share: float
    closed_line_share: float
    stops_per_word: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    symbol_share: float


def text_statistics(text: Column) -> Column:
    """Return a struct column of :class:`TextStatistics` for a non-null text column."""
    field_names = TextStatistics._fields

    def compute_batch(texts: list[bytes]) -> dict:
        rows = [
            compute_statistics(raw_text.decode(errors="replace")) for raw_text in texts
        ]
        return dict(zip(field_names, np.array(rows, np.float64).T))

    return apply_text_udf(
        text, compute_batch, ", ".join(f"{name} double" for name in field_names)
    )


def compute_statistics(text: str) -> TextStatistics:
    """Compute the statistics for a single text."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    non_space_chars = np.frombuffer("".join(words).encode("utf-32-le"), "<U1")
    num_letters = np.count_nonzero(np.char.isalpha(non_space_chars))
    num_digits = np.count_nonzero(np.char.isdigit(non_space_chars))
    num_symbols = (
        len(non_space_chars) - num_letters - num_digits - sum(map(text.count, ".,"))
    )
    num_terminators = sum(map(text.count, ".!?"))
    num_trigrams = max(len(words) - 2, 0)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return TextStatistics(
        words=len(words),
        mean_word_length=_safe_ratio(len(non_space_chars), len(words)),
        short_word_share=_safe_ratio(np.count_nonzero(word_lengths <= 3), len(words)),
        distinct_word_share=_safe_ratio(len(word_counts), len(words)),
        top_word_share=_safe_ratio(max(word_counts.values(), default=0), len(words)),
        repeated_triple_share=_safe_ratio(
            num_trigrams - len(set(zip(words, words[1:], words[2:]))), num_trigrams
        ),
        words_per_line=_safe_ratio(len(words), len(lines)),
        repeated_line_share=_safe_ratio(len(lines) - len(set(lines)), len(lines)),
        closed_line_share=_safe_ratio(
            sum(line[-1] in '.!?"' for line in lines), len(lines)
        ),
        stops_per_word=_safe_ratio(num_terminators, len(words)),
        letter_share=_safe_ratio(num_letters, len(non_space_chars)),
        upper_case_share=_safe_ratio(
            np.count_nonzero(np.char.isupper(non_space_chars)), num_letters
        ),
        digit_share=_safe_ratio(num_digits, len(non_space_chars)),
        symbol_share=_safe_ratio(num_symbols, len(non_space_chars)),
    )


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
