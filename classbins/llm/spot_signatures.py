"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stop words such as articles are common in prose and rare in menus or adverts. Each occurrence
anchors a *spot signature*: the anchor and a short chain of the content words after it. A text's
fingerprint is the set of its signatures, and fingerprints are compared by Jaccard similarity.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from classbins.llm.frames import (
    disable_broadcast,
    indices,
    keyed_texts,
    let,
    text_or_empty,
    with_derived_columns,
)
from classbins.llm.linking import (
    SimilarityLinker,
    band_ratio,
    assign_document_classes,
    exact_threshold,
)
from classbins.plans.storage import materialize_result, scratch, store

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be
    der die das den dem ein eine ist sind
    le la les un une des est sont
    el los las una es son
    """.split())
# Other function words of the same languages.
FUNCTION_WORDS = frozenset("""
    and as at by for from in it not of on or that this to with
    als auf für im mit nicht sich und von zu
    au avec dans de du en et pas pour que qui sur
    al con del lo no para por se su y
    """.split())

_TOKEN = r"[\p{L}\p{M}\p{N}]+|\n"
_CELL_SIGNATURES = 100_000
# Indexing extra signatures lets a set skip those that come from boilerplate.
_PREFIX_SLACK_RATIO = 0.05
_MIN_PREFIX_SLACK = 12


@dataclass(frozen=True)
class SpotRule:
    """Defines a chain as ``chain`` content words, taking every ``distance``-th after the anchor.

    The start of a line is also an anchor, so that lists and texts in other languages have
    signatures. Words are lowercased. Chains truncated by the end of the text are included.
    """

    chain: int = 2
    distance: int = 1
    anchors: frozenset[str] = ANCHORS
    function_words: frozenset[str] = FUNCTION_WORDS

    def __post_init__(self) -> None:
        if min(self.chain, self.distance) < 1:
            raise ValueError("The chain and its distance must be at least 1")

    def signatures(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct signatures. Null text has none."""
        anchors = sorted(self.anchors | {"\n"})
        stop_words = sorted(self.function_words.union(anchors))

        def extract_signatures(tokens: Column) -> Column:
            stop_word_positions = F.filter(
                indices(size(tokens)), lambda pos: tokens[pos].isin(stop_words)
            )

            def hash_chains(content_words: Column) -> Column:
                def build_signature(pos: Column, num_skipped: Column) -> Column:
                    offsets = range(
                        self.distance - 1, self.chain * self.distance, self.distance
                    )
                    chain = [
                        get(content_words, pos - num_skipped + offset)
                        for offset in offsets
                    ]
                    starts_chain = tokens[pos].isin(anchors) & chain[0].isNotNull()
                    return when(starts_chain, xxhash64(tokens[pos], *chain))

                return array_compact(transform(stop_word_positions, build_signature))

            return let(
                F.filter(tokens, lambda token: ~token.isin(stop_words)), hash_chains
            )

        normalized_text = concat(lit("\n"), lower(coalesce(text, lit(""))))
        hashes = let(
            regexp_extract_all(normalized_text, lit(_TOKEN), 0), extract_signatures
        )
        return sort_array(array_distinct(hashes))


def with_signatures(
    docs: DataFrame,
    rule: SpotRule = SpotRule(),
    *,
    text_col: str = "text",
    output_col: str = "signatures",
) -> DataFrame:
    """Add or replace ``output_col`` with the full text's fingerprint, a sorted signature array.

    The fingerprint depends only on the text, and is empty if that is null or has no content words.
    """
    return with_derived_columns(
        docs,
        rule.signatures(text_or_empty(text_col)),
        lambda hashes: {output_col: hashes},
    )


def fingerprint_text(signatures: Column) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per signature."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = size(left) + size(right)
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        let(
            intersection_size, lambda overlap: try_divide(overlap, total_size - overlap)
        ),
        lit(1.0),
    )


def matches(left: Column, right: Column, threshold: float | Fraction) -> Column:
    """Check whether Jaccard similarity meets the threshold, applying a length filter first."""
    numerator, denominator = exact_threshold(threshold).as_integer_ratio()
    sizes = size(left).cast("long"), size(right).cast("long")
    overlap = size(array_intersect(left, right)).cast("long")
    length_filter = least(*sizes) * denominator >= greatest(*sizes) * numerator
    return length_filter & (
        overlap * (numerator + denominator) >= (sizes[0] + sizes[1]) * numerator
    )


def cluster_by_spot_signatures(
    docs: DataFrame,
    rule: SpotRule = SpotRule(),
    *,
    threshold: float = 0.8,
    cell_sets: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_signatures`` and ``class_id``.

    ``class_id`` is the smallest id in the connected component of matching documents. Fingerprints
    are partitioned by length, so matches fall in the same or adjacent partitions, and are indexed
    using prefix filtering with some slack. There are no false negatives. A task compares about
    ``cell_sets`` fingerprints at a time, which does not affect the result.

    A document with an empty fingerprint is its own class, and a row with a null id has a null
    class. Duplicate rows get the same result. Only the id and text columns are read.
    """
    min_similarity = exact_threshold(threshold)
    linker = SimilarityLinker(
        min_similarity,
        partial(_compare_cells, threshold=min_similarity),
        cell_sets,
        _CELL_SIGNATURES,
    )
    with scratch(docs.sparkSession):
        signatures_df = with_signatures(
            keyed_texts(docs, id_col, text_col), rule, output_col="elements"
        )
        sets_df = store(
            signatures_df.selectExpr(
                "doc",
                "elements",
                "xxhash64(elements) AS set_id",
                "bigint(size(elements)) AS size",
            )
        ).table
        valid_df = sets_df.filter("size > 0 AND doc.id IS NOT NULL")
        index_df = store(
            _build_pruned_index(valid_df, min_similarity).dropDuplicates(["set_id"])
        ).table
        members_df = linker.neighbourhoods(
            _build_postings(index_df), index_df.select("set_id", "size", "spare")
        )
        representatives_df = index_df.join(
            members_df.select("set_id"), "set_id", "semi"
        ).select("doc")
        candidates_df = valid_df.join(
            disable_broadcast(representatives_df), "doc", "semi"
        )
        distinct_sets_df = store(
            candidates_df.select("set_id", "elements").dropDuplicates(["set_id"])
        ).table
        classes_df = materialize_result(
            assign_document_classes(
                sets_df, linker.classes(members_df, distinct_sets_df)
            )
        )
    return classes_df.select("doc.id", "size", "class_id").toDF(
        id_col, "n_signatures", "class_id"
    )


def _build_pruned_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's length ``partitions`` (even, then odd) and ``indexed`` signature prefix.

    At threshold t, a match lacks at most a fraction 1 - t of a set. Extending both hash-ordered
    prefixes ``spare`` + 1 signatures past that fraction guarantees an overlap of ``spare`` + 1.
    """
    numerator, denominator = threshold.as_integer_ratio()
    ratio = band_ratio(threshold)
    band = floor(log("size") / math.log(ratio))
    partitions = array(band - band % 2, band - 1 + band % 2)

    def compute_slack(partition: Column) -> Column:
        min_size = F.pow(lit(ratio), partition)
        target_slack = greatest(min_size * _PREFIX_SLACK_RATIO, lit(_MIN_PREFIX_SLACK))
        return floor(
            greatest(
                least(target_slack, min_size * numerator / denominator - 1), lit(0)
            )
        )

    slack = transform(partitions, compute_slack)
    prefix_length = (
        expr(f"size * {denominator - numerator} div {denominator}")
        + array_max(slack)
        + 1
    )
    return sets_df.select(
        "doc",
        "set_id",
        "size",
        partitions.alias("partitions"),
        slack.alias("spare"),
        F.slice("elements", 1, prefix_length).alias("indexed"),
    )


def _build_postings(index_df: DataFrame) -> DataFrame:
    return (
        index_df.select("set_id", "indexed", explode("partitions").alias("part"))
        .select("set_id", "part", explode("indexed").alias("spot"))
        .selectExpr(
            "set_id", "shiftleft(xxhash64(part, spot), 1) | pmod(part, 2) AS signature"
        )
    )


def _compare_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Find connected components per cell; each member in turn becomes root of those it matches."""
    members = col("members")

    def add_member(roots: Column, member: Column) -> Column:
        def merge_components(matched_roots: Column) -> Column:
            new_root = member["set_id"]
            return transform(
                roots,
                lambda r: when(array_contains(matched_roots, r), new_root).otherwise(r),
            )

        matched_roots = F.filter(
            roots,
            lambda _, i: matches(members[i]["elements"], member["elements"], threshold),
        )
        return concat(
            let(array_distinct(matched_roots), merge_components),
            array(member["set_id"]),
        )

    roots = aggregate(members, array().cast("array<long>"), add_member)
    return (
        cells.groupBy("cell")
        .agg(collect_list(struct("set_id", "elements")).alias("members"))
        .select(inline(arrays_zip(members["set_id"], roots)).alias("set_id", "root"))
    )
