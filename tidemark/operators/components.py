"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in
O(log^2 n) iterations regardless of graph diameter, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tidemark.operators.joins import join_grouped
from tidemark.session import ScratchSpace, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component."""
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with ScratchSpace(edge_list.sparkSession, "component-passes") as scratch:
        edges = scratch.keep(edges.filter(col("node") != col("root")).distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return materialize(edges, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_grouped(edges, min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        join_grouped(edges, min_neighbours, "node")
        .select(relinked_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root, and no root points to another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count_if(col("end") == 0).alias("roots"), count("*").alias("edges")
    )
    return degrees.filter((col("roots") > 0) & (col("edges") > 1)).isEmpty()
