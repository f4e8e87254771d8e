"""Connected components over a distributed edge list.

Large-star and small-star steps alternate until every component is a star around its smallest
node (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize
from offerloom.llm.salting import salted_join


def compress_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while ((roots := root[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(root, roots.max(axis=0), roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return [nodes[has_parent], nodes[root[has_parent]]]


def with_min_parent(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``smallest``, the minimum parent of the node in column ``join_key``, or null if none.

    ``edges_df`` should be materialized. The join is salted by the other endpoint to spread the
    edges of high-degree nodes across tasks.
    """
    min_parents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF(join_key, "smallest")
    )
    degrees_df = edges_df.select(join_key, F.lit(1).alias("count"))
    return salted_join(
        edges_df, min_parents_df, [join_key], degrees_df, spread_by=["node", "parent"]
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its component, as ``parent``.

    ``edges_df`` has the same two columns, with ``parent < node``, and may contain duplicates. Root
    nodes get no output row. No step collects a whole component or a node's adjacency list.
    """
    edges_df = materialize(edges_df.distinct())
    while True:
        large_star_df = with_min_parent(edges_df, "parent").select(
            "node",
            F.coalesce("smallest", "parent").alias("parent"),
            F.col("smallest").isNotNull().alias("moved"),
        )
        joined_df = with_min_parent(materialize(large_star_df), "node")
        needs_relink = F.col("parent") != F.col("smallest")
        grouped_edges = joined_df.groupBy(
            F.when(needs_relink, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("parent"),
        )
        small_star_df = materialize(
            grouped_edges.agg(F.max(F.col("moved") | needs_relink).alias("moved"))
        )
        edges_df = small_star_df.drop("moved")
        if small_star_df.filter("moved").isEmpty():
            return edges_df
