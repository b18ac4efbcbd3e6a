"""Detect benchmark contamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The fingerprint of a word window is its minimum k-gram hash, where k is half the window width.
Adjacent windows usually share a fingerprint, which keeps the join small. A window that appears in
both a document and a benchmark item has the same fingerprint in each, so there are no false
negatives. Each candidate match is then expanded into its windows, which are verified by exact match.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from classbins.functions.values import named
from classbins.llm.frames import (
    document_key,
    disable_broadcast,
    indices,
    keyed_texts,
    let,
    text_or_empty,
    join_findings,
    anti_join_findings,
)
from classbins.plans.joins import LookupTable
from classbins.plans.storage import materialize_result, scratch, store

# All non-alphanumeric ASCII characters. Listing them individually matches much faster than ranges.
_SEPARATORS = "".join(chr(code) for code in range(0x80) if not chr(code).isalnum())
_WORD = "[^" + "".join(f"\\x{ord(separator):02X}" for separator in _SEPARATORS) + "]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report the benchmark overlap of each row.

    The output has the ID column, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and
    ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a run of digits, ASCII
    letters (case-insensitive) and non-ASCII characters. An item's windows are its n-grams of
    ``window_words`` words, or the whole item if it is shorter. A word counts as a hit if a matching
    window covers it. ``hit_spans`` holds the maximal runs of hits (zero-based, ``stop`` exclusive),
    and ``item_ids`` holds the sorted IDs of the matching items.

    Texts are never truncated. Null and empty texts have no words, in either input. Items with a
    null ID produce hits but are omitted from ``item_ids``, and duplicate items are listed once.
    Duplicate rows get the same result, rows with a null ID are also checked, and other columns are
    not read.
    """
    texts = keyed_texts(docs, id_col, text_col)
    n_words = regexp_count("text", lit(_WORD)).cast("long")
    word_counts = texts.select("doc", n_words.alias("n_words"))
    report = join_findings(
        word_counts,
        col("doc"),
        _find_overlaps(texts, benchmark, window_words),
        lambda overlap: {
            "n_hit": coalesce(overlap["n_hit"], lit(0)).cast("long"),
            "hit_spans": coalesce(overlap["hit_spans"], F.array()),
            "item_ids": coalesce(overlap["item_ids"], F.array()),
            "contaminated": overlap.isNotNull(),
        },
    )
    return report.select(col("doc.id").alias(id_col), *report.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    overlaps = _find_overlaps(
        keyed_texts(docs, id_col, text_col), benchmark, window_words
    )
    return anti_join_findings(docs, document_key(id_col, text_col), overlaps)


def tokenize_column(text: Column) -> Column:
    """Split text into an array of words, lowercasing ASCII letters only."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def winnow(words: Column, width: int) -> Column:
    """Return each ``fingerprint`` with the ``first`` and ``last`` window that select it."""
    k = (width + 1) // 2
    kgrams_per_window = width - k + 1

    def compute_window_minima(hashes: Column) -> Column:
        if kgrams_per_window == 1:
            return hashes
        windows = indices(size(hashes) - kgrams_per_window + 1)
        return transform(
            windows,
            lambda pos: least(*_consecutive_elements(hashes, pos, kgrams_per_window)),
        )

    def run_length_encode(minima: Column) -> Column:
        def build_fingerprints(run_starts: Column) -> Column:
            return transform(
                run_starts,
                lambda first, i: struct(
                    minima[first].alias("fingerprint"),
                    lit(width).alias("width"),
                    first.alias("first"),
                    (coalesce(get(run_starts, i + 1), size(minima)) - 1).alias("last"),
                ),
            )

        windows = indices(size(minima))
        run_starts = F.filter(
            windows, lambda pos: ~minima[pos].eqNullSafe(get(minima, pos - 1))
        )
        return let(run_starts, build_fingerprints)

    kgram_starts = indices(size(words) - k + 1)
    hashes = transform(
        kgram_starts, lambda pos: xxhash64(*_consecutive_elements(words, pos, k))
    )
    return let(let(hashes, compute_window_minima), run_length_encode)


def _consecutive_elements(array: Column, start: Column, length: int) -> list[Column]:
    return [array[start], *(array[start + offset] for offset in range(1, length))]


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Materialize an overlap summary for each document that contains a benchmark window."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    with scratch(texts.sparkSession):
        items = store(
            benchmark.select(
                named("item_id"), tokenize_column(text_or_empty("text")).alias("words")
            )
            .withColumn("width", least(size("words"), lit(window_words)))
            .filter("width > 0"),
            widths="collect_set(width)",
        )
        widths = sorted(items.figures["widths"]) or [window_words]
        hits = _find_fingerprint_matches(texts, items.table, widths)
        windows = LookupTable.of(_item_windows(items.table))
        # A salted join needs no repartition, but it reads its input twice, so materialize instead.
        hits = _repartition_matches(hits) if windows.small else store(hits).table
        return materialize_result(
            _summarize(windows.join(_explode_match_windows(hits), ["window"]))
        )


def _find_fingerprint_matches(
    texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each ``passage`` that shares a fingerprint with an item, and its offset ``first``."""
    join_keys = ["fingerprint", "width"]
    words = tokenize_column(col("text"))
    # Each word appears in several k-grams, and rereading its hash is cheaper than its text.
    word_hashes = transform("words", lambda word: xxhash64(word))
    by_width = [
        when(col("width") == w, let(word_hashes, partial(winnow, width=w)))
        for w in widths
    ]
    item_lookup = LookupTable.of(
        items.select(inline(coalesce(*by_width))).select(join_keys).distinct()
    )
    doc_fingerprints = let(
        word_hashes, lambda hashes: concat(*[winnow(hashes, w) for w in widths])
    )
    winnowed = texts.withColumn("words", words).withColumn("own", doc_fingerprints)
    # Exploding the fingerprints from a column uses codegen, which avoids copying the words per row.
    # Without `outer`, Spark would recompute the winnowing just to filter out empty arrays.
    fingerprints = winnowed.select("doc", "words", inline_outer("own"))
    if item_lookup.small:
        return _extract_passages(item_lookup.join(fingerprints, join_keys, "semi"))

    # A shuffle would copy the words for each fingerprint, so drop them and rejoin the text later.
    hits = store(
        item_lookup.join(fingerprints.drop("words"), join_keys, "semi")
        .groupBy("doc")
        .agg(collect_set(struct("width", "first", "last")).alias("hits"))
    ).table
    hit_texts = texts.join(disable_broadcast(hits), "doc").withColumn("words", words)
    return _extract_passages(hit_texts.select("doc", "words", inline("hits")))


def _extract_passages(hits: DataFrame) -> DataFrame:
    """Extract the slice of ``words`` covered by windows ``first`` through ``last``."""
    covered = F.slice(
        "words", col("first") + 1, col("last") - col("first") + col("width")
    )
    return hits.select(
        "doc", "width", "first", array_join(covered, " ").alias("passage")
    )


def _repartition_matches(hits: DataFrame) -> DataFrame:
    """Repartition hits to reduce skew from heavily contaminated files and highly duplicated rows.

    The partition count is explicit because a short passage can match many items: adaptive query
    execution sees only the size of the passages, and would coalesce their partitions.
    """
    num_partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hits.repartition(num_partitions, "doc", spark_partition_id())


def _sliding_windows(words: Column, offset: Column, width: Column) -> Column:
    """Return all sliding windows over ``words``, which start at ``offset`` in the source text."""
    return transform(
        indices(size(words) - width + 1),
        lambda pos: struct(
            array_join(F.slice(words, pos + 1, width), " ").alias("window"),
            (offset + pos).alias("start"),
            (offset + pos + width).alias("stop"),
        ),
    )


def _item_windows(items: DataFrame) -> DataFrame:
    windows = _sliding_windows(col("words"), lit(0), col("width"))
    return items.select(
        "item_id", explode(windows["window"]).alias("window")
    ).distinct()


def _explode_match_windows(hits: DataFrame) -> DataFrame:
    def build_windows(words: Column) -> Column:
        return _sliding_windows(words, col("first"), col("width"))

    return hits.select("doc", inline(let(split("passage", " "), build_windows)))


def _summarize(matches: DataFrame) -> DataFrame:
    def compute_coverage(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        stops = transform(ends, lambda end: end + 1)
        spans = arrays_zip(starts, stops).cast("array<struct<start int, stop int>>")
        return struct(size(positions).alias("n_hit"), spans.alias("hit_spans"))

    covered = transform(
        "ranges", lambda span: sequence(span["start"], span["stop"] - 1)
    )
    hit_positions = sort_array(array_distinct(flatten(covered)))
    return (
        matches.groupBy("doc")
        .agg(
            collect_set(struct("start", "stop")).alias("ranges"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "doc", "item_ids", inline(F.array(let(hit_positions, compute_coverage)))
        )
    )
