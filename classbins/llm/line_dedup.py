"""Deduplicate runs of lines across a corpus using a suffix array over line hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from classbins.functions.values import named
from classbins.llm.frames import (
    document_key,
    indices,
    skew_join_aggregate,
    keyed_texts,
    let,
    text_or_empty,
    with_derived_columns,
    join_findings,
)
from classbins.llm.suffix_array import find_maximal_repeats, suffix_array
from classbins.plans.storage import materialize_result, scratch, store

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 2,
    min_chars: int | None = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that occurs earlier in the corpus.

    Short lines repeat by chance, so a duplicate line outside such a run is removed only if it has
    at least ``min_chars`` characters; pass None to keep all such lines. Occurrences are ordered by
    document id, then position, and the first occurrence of each line is always kept. Leading and
    trailing whitespace is ignored. Blank lines neither count towards a run nor interrupt it, and
    are removed if they fall inside one.

    Adds ``n_removed_lines`` and ``repeated_runs``, which lists the maximal duplicate runs with
    ``first_line`` (0-based, excluding blank lines), ``n_lines``, ``source_id`` and ``source_line``.

    Texts are never truncated. Null texts, empty texts and rows with a null id are left unchanged. A
    text becomes empty if all its lines are removed. Duplicate rows count as one document and are
    not deduplicated against each other. Input columns named like the added ones are replaced.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line")
    with scratch(docs.sparkSession):
        texts = keyed_texts(docs, id_col, text_col).filter("doc.id IS NOT NULL")
        lines = store(_find_duplicate_lines(texts)).table
        runs = materialize_result(
            _group_runs_by_document(
                find_maximal_repeats(lines, suffix_array(lines, min_lines))
            )
        )

    docs_with_runs = join_findings(
        docs,
        document_key(id_col, text_col),
        runs,
        lambda findings: {"repeated_runs": coalesce(findings["runs"], array())},
    )
    repeated_runs = col("repeated_runs")
    deduplicated = let(
        split(text_or_empty(text_col), "\n"),
        lambda all_lines: _remove_runs(all_lines, repeated_runs, min_lines, min_chars),
    )
    return with_derived_columns(
        docs_with_runs,
        when(size(repeated_runs) > 0, deduplicated),
        lambda result: {
            text_col: coalesce(result["text"], named(text_col)),
            "n_removed_lines": coalesce(result["removed"], lit(0)).cast("long"),
        },
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _find_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Return the positions and hashes of duplicate lines. Unique lines cannot be in a repeat."""
    non_blank = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = transform(non_blank, lambda line: xxhash64(line))
    lines = store(texts.select("doc", posexplode(hashes).alias("pos", "symbol"))).table
    duplicate_hashes = lines.groupBy("symbol").count().filter("count > 1")
    return skew_join_aggregate(lines, duplicate_hashes, "symbol", how="semi").distinct()


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    run = struct(
        col("pos").alias("first_line"),
        col("length").alias("n_lines"),
        col("source.doc.id").alias("source_id"),
        col("source.pos").alias("source_line"),
    )
    return runs.groupBy("doc").agg(sort_array(collect_list(run)).alias("runs"))


def _remove_runs(
    lines: Column, runs: Column, min_lines: int, min_chars: int | None
) -> Column:
    """Return a struct of the deduplicated ``text`` and the number of lines ``removed``."""
    line_indices = indices(size(lines))

    def is_long(index: Column) -> Column:
        return (
            lit(False)
            if min_chars is None
            else length(_trim_line(lines[index])) >= min_chars
        )

    def get_run_deletions(run: Column) -> Column:
        span = sequence(run[0], element_at(run, -1))
        return when(size(run) >= min_lines, span).otherwise(F.filter(run, is_long))

    def get_deletions(non_blank: Column) -> Column:
        run_indices = transform(
            runs, lambda run: F.slice(non_blank, run["first_line"] + 1, run["n_lines"])
        )
        return flatten(transform(run_indices, get_run_deletions))

    def build_result(kept_indices: Column) -> Column:
        text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
        return struct(
            text.alias("text"), (size(lines) - size(kept_indices)).alias("removed")
        )

    non_blank = F.filter(line_indices, lambda index: _trim_line(lines[index]) != "")
    return let(array_except(line_indices, let(non_blank, get_deletions)), build_result)
