"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), backed by sorted arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from classbins.llm.batches import mix64

# Each n-gram is packed into a 64-bit integer, with its last character in the lowest 16 bits.
ORDER = 4
_BITS_PER_CHAR = 16
_SPACE = 0x20
_START_PADDING = " " * (ORDER - 1)


def extract_char_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and the number of n-grams per text.

    Letters are lowercased, and each run of non-letters after a letter collapses to one space, so a
    text without letters has no n-grams. Code points are truncated to 16 bits and may collide.
    """
    padded = [
        f"{_START_PADDING}{text.decode(errors='replace').lower()} " for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *map(len, padded)])[:-1]
    is_letter = np.char.isalpha(code_points.view("<U1"))
    is_target = is_letter | np.roll(is_letter, 1)
    keep_mask = is_target.copy()
    keep_mask[offsets[:, None] + np.arange(len(_START_PADDING))] = True

    symbols = np.where(is_letter, code_points, _SPACE).astype(">u2")[keep_mask]
    ngrams = np.ndarray(
        len(symbols) - len(_START_PADDING), ">u8", symbols, strides=(2,)
    )
    counts = np.add.reduceat(is_target, offsets, dtype=np.int64)
    return ngrams.astype(np.uint64)[is_target[keep_mask][len(_START_PADDING) :]], counts


@dataclass(frozen=True)
class SortedHashArray:
    """Maps n-grams to values using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> Self:
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        query_hashes = mix64(ngrams)
        positions = np.minimum(
            self.hashes.searchsorted(query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == query_hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class KneserNey:
    """Character language model with lookup tables for each n-gram order, starting at 1.

    ``shares`` holds the discounted n-gram probabilities, and ``passed_down`` holds the backoff
    weight of each context.
    """

    shares: tuple[SortedHashArray, ...]
    passed_down: tuple[SortedHashArray, ...]

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a model from highest-order n-gram counts. Requires at least one n-gram."""
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        counts = np.bincount(inverse, counts)
        discounted_probs, backoffs = [], []
        for length in range(ORDER, 0, -1):
            n_singletons = (counts == 1).sum()
            n_doubletons = (counts == 2).sum()
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                ngrams >> _BITS_PER_CHAR, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            backoff_weights = discount * np.bincount(context_ids) / totals
            discounted_probs.insert(
                0, SortedHashArray.of(ngrams, (counts - discount) / totals[context_ids])
            )
            backoffs.insert(0, SortedHashArray.of(contexts, backoff_weights))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(_last(ngrams, length - 1), return_counts=True)
        return cls(tuple(discounted_probs), tuple(backoffs))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 0.5**_BITS_PER_CHAR)
        for length, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.passed_down), 1
        ):
            suffixes = _last(ngrams, length)
            probs = (
                discounted_probs.get(suffixes, 0)
                + backoffs.get(suffixes >> _BITS_PER_CHAR, 1) * probs
            )
        return probs


def _last(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _BITS_PER_CHAR * length) - 1)
