"""Cluster sets by Jaccard similarity from their signatures, without materializing candidate pairs.

Sets that share a signature form a bucket, and buckets with the same smallest member form a
*neighbourhood*. A set belongs to few neighbourhoods however many signatures it shares, so it is
shuffled to few tasks. Each task compares the sets in one *cell* and emits only a spanning forest.

A small neighbourhood fits in one cell. A large one is partitioned into cells with a few sets
replicated across them, which connects large groups of near duplicates at linear cost. Unresolved
members are then compared block by block, so no link is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from classbins.llm.components import connected_components
from classbins.llm.frames import disable_broadcast, indices, skew_join_aggregate
from classbins.plans.storage import store

_REPLICATED_SETS = 8


def exact_threshold(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to an exact fraction, e.g. 0.8 to 4/5."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def band_ratio(threshold: Fraction) -> float:
    """Return the growth factor between size bands. Similar sets are at most one band apart."""
    return 1.001 / float(threshold)


@dataclass(frozen=True)
class SimilarityLinker:
    """Links distinct sets whose Jaccard similarity is at least ``threshold``.

    ``compare`` takes rows of ``cell``, ``set_id`` and ``elements`` and returns a two-column edge
    list of set ids connecting the linked sets in each cell. A cell holds up to a small multiple of
    ``cell_sets`` sets and ``cell_elements`` elements, unless individual sets are larger.
    """

    threshold: Fraction
    compare: Callable[[DataFrame], DataFrame]
    cell_sets: int
    cell_elements: int

    def neighbourhoods(self, postings: DataFrame, profiles: DataFrame) -> DataFrame:
        """Materialize and return the members of all neighbourhoods with more than one set.

        ``postings`` has distinct rows of ``set_id`` and ``signature``. Each set has signatures for
        two adjacent size bands, distinguished by the signature's lowest bit. ``profiles`` gives
        each ``set_id`` its ``size`` and a ``spare`` count indexed by that bit. Similar sets share
        more than ``spare`` signatures, so each can safely prune that many of its most frequent.
        """
        buckets = postings.groupBy("signature").agg(
            count("*").alias("holders"), F.min("set_id").alias("leader")
        )
        rarest_first = sort_array(
            collect_list(struct("holders", "signature", "leader"))
        )
        prefix_length = greatest(size("leaders") - col("spare")[col("side")], lit(0))
        members = store(
            skew_join_aggregate(postings, buckets.filter("holders > 1"), "signature")
            .groupBy("set_id", expr("int(signature & 1) AS side"))
            .agg(rarest_first["leader"].alias("leaders"))
            .join(profiles, "set_id")
            .select(
                "set_id",
                "size",
                explode(F.slice("leaders", 1, prefix_length)).alias("leader"),
            )
            .distinct()
        ).table
        neighbourhood_sizes = members.groupBy("leader").agg(
            count("*").alias("sets"), self._blocks(lit(True)).alias("blocks")
        )
        return store(
            skew_join_aggregate(
                members, neighbourhood_sizes.filter("sets > 1"), "leader"
            )
        ).table

    def classes(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ``set_id`` and component ``root`` of each linked set.

        ``sets`` must provide the ``elements`` of every member.
        """
        roots = connected_components(
            self._links(_assign_overlapping_cells(members), sets)
        )
        unresolved = store(_find_unresolved_members(members, roots))
        if unresolved.rows:
            cells = self._grid_cells(self._possible_partners(unresolved.table, sets))
            roots = connected_components(roots.union(self._links(cells, sets)))
        return roots.withColumnRenamed("node", "set_id")

    def _links(self, cells: DataFrame, sets: DataFrame) -> DataFrame:
        cells_with_elements = cells.join(disable_broadcast(sets), "set_id")
        return self.compare(cells_with_elements.select("cell", "set_id", "elements"))

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by members matching ``condition``."""
        min_weight = lit(self.cell_elements // self.cell_sets)
        weight = least(greatest("size", min_weight), lit(self.cell_elements))
        return ceil(F.sum(when(condition, weight)) / self.cell_elements)

    def _possible_partners(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune members with too many unique elements to match, and add a ``central`` flag.

        An element is unique if no other member has it. At threshold t, the symmetric difference of
        linked sets is at most (1 - t) / (1 + t) of their combined size. So in at least one of the
        two, flagged ``central``, unique elements make up at most that fraction of its size.
        """
        unique_counts = (
            sets.join(members.select("set_id"), "set_id", "semi")
            .select("set_id", explode("elements").alias("element"))
            .groupBy("element")
            .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("private"))
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        n_unique = coalesce("private", lit(0))
        bound = col("size").cast("long") * (denominator - numerator)
        return (
            members.join(unique_counts, "set_id", "left")
            .filter(n_unique * denominator <= bound)
            .withColumn("central", n_unique * (denominator + numerator) <= bound)
        )

    def _grid_cells(self, members: DataFrame) -> DataFrame:
        """Assign members to grid cells for blockwise comparison.

        Two members of a neighbourhood share a cell if at least one is central and at least one is
        outside the largest component. Grid 0 compares central members outside that component with
        all members. Grid 1 compares central members inside it with non-central members outside it.
        Both sides are hash-partitioned into blocks, and each pair of blocks forms a cell.
        """
        roles_expr = """inline(array(
            named_struct('grid', 0, 'is_row', true, 'plays', central AND NOT in_main),
            named_struct('grid', 0, 'is_row', false, 'plays', true),
            named_struct('grid', 1, 'is_row', true, 'plays', central AND in_main),
            named_struct('grid', 1, 'is_row', false, 'plays', NOT central AND NOT in_main)))"""
        assignments = store(
            members.selectExpr("leader", "set_id", "size", roles_expr).filter("plays")
        ).table
        is_row = col("is_row")
        grid_shapes = assignments.groupBy("leader", "grid").agg(
            self._blocks(is_row).alias("height"), self._blocks(~is_row).alias("width")
        )
        member_hash = xxhash64("set_id", "leader")
        opposite_block = col("across")
        row = when(is_row, pmod(member_hash, "height")).otherwise(opposite_block)
        column = when(is_row, opposite_block).otherwise(pmod(member_hash, "width"))
        return (
            skew_join_aggregate(assignments, grid_shapes.dropna(), "leader", "grid")
            .withColumn("across", explode(indices(expr("if(is_row, width, height)"))))
            .select("set_id", xxhash64("leader", "grid", row, column).alias("cell"))
            .distinct()
        )


def assign_document_classes(profiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each document a ``class_id``, the smallest document id in its component.

    ``profiles`` has rows of ``doc``, ``set_id`` and ``size``. Documents with identical sets share a
    component. A document with an empty set or a null id is not grouped with any other.
    """
    is_comparable = (col("size") > 0) & col("doc.id").isNotNull()
    docs_with_roots = store(
        profiles.filter(is_comparable)
        .join(roots, "set_id", "left")
        .select("doc", "size", coalesce("root", "set_id").alias("root"))
    ).table
    class_ids = docs_with_roots.groupBy("root").agg(F.min("doc.id").alias("class_id"))
    singletons = profiles.filter(~is_comparable).select(
        "doc", "size", col("doc.id").alias("class_id")
    )
    return (
        skew_join_aggregate(docs_with_roots, class_ids, "root")
        .drop("root")
        .unionByName(singletons)
    )


def _assign_overlapping_cells(members: DataFrame) -> DataFrame:
    is_replicated = pmod(xxhash64("leader", "set_id"), "sets") < _REPLICATED_SETS
    assigned_block = array(pmod(xxhash64("set_id", "leader"), "blocks"))
    blocks = when(is_replicated, indices(col("blocks"))).otherwise(assigned_block)
    assignments = members.withColumn("block", explode(blocks))
    return assignments.select("set_id", xxhash64("leader", "block").alias("cell"))


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-block neighbourhoods that still span several components.

    ``in_main`` flags members of the neighbourhood's largest component.
    """
    members_with_roots = (
        members.filter("blocks > 1")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("leader", "set_id", "size", coalesce("root", "set_id").alias("root"))
    )
    largest_components = (
        members_with_roots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            count("*").alias("classes"),
        )
    )
    unresolved = skew_join_aggregate(
        members_with_roots, largest_components.filter("classes > 1"), "leader"
    )
    return unresolved.selectExpr("leader", "set_id", "size", "root = main AS in_main")
