"""Substring deduplication using a sliding window of sentences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    octet_length,
    sort_array,
    struct,
)

from classbins.functions.values import named
from classbins.llm.batches import (
    RangeHasher,
    TokenizedTexts,
    prefix_sums,
    tokenize,
    text_chunks,
)
from classbins.llm.frames import (
    document_key,
    skew_join_aggregate,
    keyed_texts,
    text_or_empty,
    join_findings,
)
from classbins.llm.shared_keys import Entries, entries_with_shared_key
from classbins.plans.storage import materialize_result, scratch, store

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_SPAN_FIELDS = "key long, checksum int, id long, variant int, start int, length int"
_TEXT_BYTES_PER_SPAN = 24
_INDEX_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as a minimal run of at least ``sentences`` sentences and ``min_words`` words.

    Every sentence starts one span and ends one. A sentence ends at a line break or at a word ending
    in ``.``, ``!`` or ``?``. Sentences longer than ``sentence_words`` words are split after the
    word with the minimum hash in each window of that length, so duplicates are split identically.
    With the defaults, every duplicate passage of 48 words contains a duplicate span, even if it was
    pasted into the middle of a sentence or has no punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    sentence_words: int | None = 12

    def __post_init__(self) -> None:
        if (
            self.sentences < 1
            or self.sentence_words is not None
            and self.sentence_words < 1
        ):
            raise ValueError(
                "A span needs at least one sentence, and a sentence one word"
            )

    def spans(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and stop (exclusive) word indices of every span."""
        stops = np.flatnonzero(self._ends_sentence(words)) + 1
        starts = np.concatenate([[0], stops])[:-1]
        sentence_idx = np.arange(len(stops))
        min_offset = self.sentences - 1
        last_idx = np.maximum(
            sentence_idx + min_offset, stops.searchsorted(starts + self.min_words)
        )
        first_idx = np.minimum(
            sentence_idx - min_offset,
            starts.searchsorted(stops - self.min_words, "right") - 1,
        )
        forward_mask = last_idx < len(stops)
        backward_mask = (first_idx >= 0) & (
            last_idx[np.maximum(first_idx, 0)] != sentence_idx
        )
        span_starts = np.concatenate(
            [starts[forward_mask], starts[first_idx[backward_mask]]]
        )
        span_stops = np.concatenate(
            [stops[last_idx[forward_mask]], stops[backward_mask]]
        )
        single_doc_idx = np.flatnonzero(
            words.owners[span_starts] == words.owners[span_stops - 1]
        )
        sorted_idx = single_doc_idx[
            np.argsort(span_starts[single_doc_idx], kind="stable")
        ]
        return span_starts[sorted_idx], span_stops[sorted_idx]

    def _ends_sentence(self, words: TokenizedTexts) -> np.ndarray:
        last_byte_idx = words.stops - 1
        last_byte_idx = last_byte_idx - np.isin(
            words.data[last_byte_idx], _CLOSING_PUNCTUATION
        )
        is_boundary = np.isin(words.data[last_byte_idx], _SENTENCE_TERMINATORS)
        line_end_idx = (
            words.stops.searchsorted(np.flatnonzero(words.data == 0x0A), "right") - 1
        )
        is_boundary[line_end_idx[line_end_idx >= 0]] = True
        if self.sentence_words:
            # Existing boundaries sort lowest, so only windows without one add a new boundary.
            window_min = (words.hashes | _INDEX_MASK + 1) * ~is_boundary & ~_INDEX_MASK
            window_min |= np.arange(len(is_boundary), dtype=np.uint64)
            for _ in range(self.sentence_words - 1):
                window_min = np.minimum(window_min[:-1], window_min[1:])
            is_boundary[window_min & _INDEX_MASK] = True
        return is_boundary


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence in a span that has an earlier occurrence anywhere in the corpus.

    Spans are compared by their words and ordered by document id, then position. Adds ``removed``,
    the removed passages as zero-based, half-open code point ranges in the original text, and
    ``n_removed_chars``, the reduction in text length.

    Texts are never truncated. Null, empty and short texts, and rows with a null id, are unchanged.
    A fully removed text becomes empty. Duplicate rows count as one document and are not
    deduplicated against each other. Input columns with the same names as added ones are replaced.
    """
    with scratch(docs.sparkSession):
        texts_df = keyed_texts(docs, id_col, text_col).filter("doc.id IS NOT NULL")
        duplicates_df = materialize_result(
            _find_duplicate_ranges(store(_find_candidate_spans(texts_df, rule)).table)
        )

    def build_columns(ranges: Column) -> dict[str, Column]:
        cleaned = _remove_byte_ranges(
            text_or_empty(text_col), ranges["starts"], ranges["stops"]
        )
        return {
            text_col: coalesce(cleaned["text"], named(text_col)),
            "removed": cleaned["removed"],
            "n_removed_chars": cleaned["n_removed_chars"],
        }

    return join_findings(
        docs, document_key(id_col, text_col), duplicates_df, build_columns
    )


def _find_candidate_spans(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return spans with a duplicate hash, each with a 32-bit checksum and its byte range."""

    def extract_spans(batch: pa.RecordBatch) -> Iterator[Entries]:
        for rows, chunk in text_chunks(batch["text"]):
            words = tokenize(chunk)
            starts, stops = rule.spans(words)
            doc_idx = words.owners[starts]
            hash_sums = prefix_sums(words.hashes)
            yield {
                "key": RangeHasher(words.hashes)(starts, stops).view(np.int64),
                "checksum": ((hash_sums[stops] - hash_sums[starts]) >> 32).astype(
                    np.int32
                ),
                "id": batch["id"][rows].to_numpy()[doc_idx],
                "variant": batch["variant"][rows].to_numpy()[doc_idx],
                "start": (words.starts[starts] - words.origins[doc_idx]).astype(
                    np.int32
                ),
                "length": (words.stops[stops - 1] - words.starts[starts]).astype(
                    np.int32
                ),
            }

    text_bytes = texts_df.select(F.sum(octet_length("text"))).first()[0] or 0
    estimated_spans = text_bytes // _TEXT_BYTES_PER_SPAN
    return entries_with_shared_key(
        texts_df.select("doc.*", "text"), extract_spans, _SPAN_FIELDS, estimated_spans
    )


def _find_duplicate_ranges(spans_df: DataFrame) -> DataFrame:
    """Return span ``starts`` and ``stops`` per document, excluding each first occurrence."""
    location = struct("id", "variant", "start")
    first_occurrences_df = spans_df.groupBy("key", "checksum").agg(
        F.min(location).alias("first")
    )
    ranges = sort_array(collect_set(expr("struct(start, start + length AS stop)")))
    return (
        skew_join_aggregate(spans_df, first_occurrences_df, "key", "checksum")
        .filter(location != col("first"))
        .groupBy("id", "variant")
        .agg(ranges.alias("ranges"))
        .selectExpr(
            "struct(id, variant) AS doc",
            "ranges.start AS starts",
            "ranges.stop AS stops",
        )
    )


def _remove_byte_ranges(text: Column, starts: Column, stops: Column) -> Column:
    """Remove byte ranges, returning the new text (null if no ranges) and removal details."""
    range_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    fields = {
        "text": pa.string(),
        "removed": pa.list_(range_type),
        "n_removed_chars": pa.int64(),
    }
    result_ddl = (
        "text string, removed array<struct<start int, stop int>>, n_removed_chars long"
    )

    @arrow_udf(f"struct<{result_ddl}>")
    def remove_ranges(
        texts: pa.Array, batch_starts: pa.Array, batch_stops: pa.Array
    ) -> pa.Array:
        results = [
            (
                _remove_ranges_from_text(
                    doc_text.as_buffer().to_pybytes(),
                    doc_starts.as_py(),
                    doc_stops.as_py(),
                )
                if doc_starts.is_valid
                else (None, [], 0)
            )
            for doc_text, doc_starts, doc_stops in zip(texts, batch_starts, batch_stops)
        ]
        return pa.array(results, pa.struct(fields))

    return remove_ranges(text, starts, stops)


def _remove_ranges_from_text(
    data: bytes, starts: list[int], stops: list[int]
) -> tuple[str, list[tuple], int]:
    """Remove byte ranges, keeping the whitespace on whichever side has more line breaks."""
    bounds = [0, starts[0], stops[0]]
    for start, stop in zip(starts, stops):
        if data[bounds[-1] : start].strip():
            bounds += [start, stop]
        else:
            bounds[-1] = max(bounds[-1], stop)
    parts = [
        data[a:b].decode(errors="replace") for a, b in zip(bounds, [*bounds[1:], None])
    ]
    offsets = np.cumsum([len(part) for part in parts]).tolist()

    output_parts: list[str] = []
    for index, part in enumerate(parts[0::2]):
        if not part.strip():
            continue
        leading = part[: -len(part.lstrip())]
        trailing = part[len(part.rstrip()) :]
        if output_parts:
            output_parts[-1] = max(
                output_parts[-1], leading, key=lambda whitespace: whitespace.count("\n")
            )
        output_parts += [part.rstrip() if index == 0 else part.strip(), trailing]
    text = "".join(output_parts if parts[-1].strip() else output_parts[:-1])
    return text, list(zip(offsets[0::2], offsets[1::2])), offsets[-1] - len(text)
