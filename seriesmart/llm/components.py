"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from seriesmart.llm.batches import store


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's ``edges`` (a 2 x N array of node IDs) to one edge per non-root node.

    Each node is linked to the smallest node in its component, which preserves connectivity.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[root], nodes])[:, nodes[root] != nodes]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with the ``root`` that labels its component.

    Each iteration contracts every node into its smallest neighbor and materializes the smaller
    graph. Node IDs should be hashes, so the graph shrinks by a constant factor per iteration. Skew
    from high-degree nodes is handled by partial aggregation and AQE skew join splitting.
    """
    edges_df = _materialize_edges(edges_df)
    mappings = []
    while not edges_df.isEmpty():
        endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a")
        mappings.append(
            store(endpoints_df.groupBy("node").agg(F.min("a").alias("root")))
        )
        for endpoint_col in ("a", "b"):
            relabeled_df = edges_df.join(
                mappings[-1].toDF(endpoint_col, "root"), endpoint_col
            )
            edges_df = relabeled_df.drop(endpoint_col).withColumnRenamed(
                "root", endpoint_col
            )
        edges_df = _materialize_edges(edges_df)
    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(roots_df.toDF("root", "later"), "root", "left")
        roots_df = joined_df.select("node", coalesce("later", "root").alias("root"))
    return roots_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return store(canonical_df.filter(col("a") != col("b")).distinct())
