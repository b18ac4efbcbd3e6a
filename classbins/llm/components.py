"""Connected components via alternating large-star/small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from classbins.llm.frames import skew_join_aggregate
from classbins.plans.storage import MaterializedTable, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. The number of iterations is logarithmic in the component
    size. Each iteration is materialized, and none collects a node's adjacency list.
    """
    cols = pairs.columns
    edges = _store_distinct_edges(
        pairs.select(greatest(*cols).alias("high"), least(*cols).alias("low"))
    )
    while edges.rows:
        previous = edges
        edges = _store_distinct_edges(_small_stars(_large_stars(edges.table)))
        if (edges.rows, edges.figures) == (previous.rows, previous.figures):
            break
    return edges.table.toDF("node", "root")


def _store_distinct_edges(edges: DataFrame) -> MaterializedTable:
    distinct_edges = edges.filter("high != low").distinct()
    return store(distinct_edges, columnar=True, checksum="bit_xor(xxhash64(high, low))")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join_aggregate(edges, min_neighbours, "low", how="left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(edges, _min_neighbours(edges), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
