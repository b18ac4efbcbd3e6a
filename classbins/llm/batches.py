"""Executor-side helpers for chunking Arrow text batches and vectorized tokenization and hashing."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Vectorized code uses tens of bytes of memory per input byte, so split batches into small chunks.
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive chunks of whole texts as (row slice, UTF-8 bytes). Nulls are not allowed."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        if stop > start:
            yield slice(start, stop), texts[start:stop].cast(
                pa.large_binary()
            ).to_pylist()


def apply_text_udf(
    text: Column, chunk_fn: Callable[[list[bytes]], Mapping[str, Sequence]], fields: str
) -> Column:
    """Apply ``chunk_fn`` as an Arrow UDF. It must return one value per text for each struct field."""

    @arrow_udf(f"struct<{fields}>")
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.record_batch(chunk_fn(chunk)) for _, chunk in text_chunks(texts)]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return process_batch(text)


def to_list_array(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Split flat ``values`` into an Arrow list array with row lengths given by ``sizes``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), [matrix.shape[1]] * len(matrix))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums modulo 2^64, with a leading zero."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


class RangeHasher:
    """Polynomial rolling hash (modulo 2^64) that hashes any range of a sequence in O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
        self._sums = prefix_sums(
            values * np.cumprod(np.full(len(values), ODD_MULTIPLIER))
        )
        self._inverse_powers = np.cumprod(np.full(len(values), inverse))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the concatenated bytes of the newline-terminated texts, and ``origins`` holds
    each text's start offset. The other arrays have one element per token; ``owners`` maps each
    token to the index of its text.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


def tokenize(texts: list[bytes]) -> TokenizedTexts:
    """Split the texts on ASCII whitespace and hash each token."""
    data = np.frombuffer(b"\n".join([*texts, b" " * 8]), np.uint8)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts, stops = boundaries[0::2], boundaries[1::2]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return TokenizedTexts(
        data, offsets, starts, stops, text_idx, _hash_bytes(data, starts, stops)
    )


def _hash_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte lanes. ``data`` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = stops - starts
    lanes = (lengths + 7) // 8
    bounds = np.concatenate([[0], np.cumsum(lanes)])
    offsets = 8 * (np.arange(bounds[-1]) - np.repeat(bounds[:-1], lanes))
    remaining = (np.repeat(lengths, lanes) - offsets).astype(np.uint64)
    content = uint64_view[np.repeat(starts, lanes) + offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.diff(prefix_sums(mix64(mix64(content) + remaining))[bounds])
