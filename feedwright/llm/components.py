"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.storage.scratch import materialize


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each non-root ``node`` in ``input_edges`` (``left``, ``right``) to its ``root``, the component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star forest. The number of
    iterations is logarithmic in the longest path. Each step is an aggregation and a join, so no task has to hold all
    of a node's neighbours in memory. Every iteration is materialized to ``scratch_dir``.
    """
    edges = input_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialize(edges.where("node <> root").distinct(), scratch_dir)
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            min_neighbours = materialize(
                edges.groupBy("node").agg(F.min("root").alias("least")), scratch_dir
            )
            edges = materialize(step(edges, min_neighbours), scratch_dir)
    return edges


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one per non-root node, pointing to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(least.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(least, "node")
        .select(relinked_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(roots) > 0 AND count(*) > 1 AS open"))
        .where("open")
        .count()
        == 0
    )
