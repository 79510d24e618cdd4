"""Connected components, distributed over an edge DataFrame or computed locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.skew import salted_join
from modelyard.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest in its component.

    Root nodes are omitted. Large-star and small-star steps (Kiveris et al., 2014) converge in a
    logarithmic number of iterations even on long chains, and never collect a node's adjacency list.
    """
    ordered = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("node", "root")
    edges = materialize(ordered.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected ``(src, dst)`` edges."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    is_leaf = F.bool_or("points_down").alias("is_leaf")
    degrees = endpoints.groupBy("node").agg(is_leaf, F.count("*").alias("n"))
    return degrees.filter("is_leaf AND n > 1").count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, "node", spread_by="root")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, "root", spread_by="node", how="left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()
