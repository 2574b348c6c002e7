"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shelfcast.runtime import materialize


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node ID in its component.

    Tasks use this to reduce their edges to at most one per node before emitting them.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_root_per_node(edges), "node")
    return materialize(
        joined.select(src.alias("node"), col("lowest").alias("root")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return materialize(
        joined.select("node", coalesce("lowest", "root").alias("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.max("is_larger").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum ID in its component.

    Roots and isolated nodes are omitted. No step collects a node's adjacency list: minima are
    partially aggregated before the shuffle, then materialized and joined back so that Spark can
    split the skewed partitions of high-degree nodes.
    """
    src_col, dst_col = edges.columns
    oriented = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges
