"""Distributed connected components, computed without collecting the graph to the driver.

Each task contracts the edges in its partition. Between contractions, a node's children are reattached to its smallest
neighbour (the large-star step of Kiveris et al., 2014), so long chains shrink geometrically.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from pressgauge.sources.files import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two long columns. Every iteration is materialized, so losing an executor costs at most one iteration.
    """
    edges = materialize(edges.toDF("node", "root"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        # Round-robin partitioning spreads skewed nodes across all tasks, and each task emits at most one row per node.
        edges = materialize(_contract_edges(edges.repartition(num_partitions)))
        if _has_converged(edges):
            return edges
        edges = materialize(_contract_edges(edges.repartition(num_partitions, "node")))
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        edges = edges.join(min_roots, "root", "left").select(
            "node", coalesce("least", "root").alias("root")
        )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root is itself a child."""
    endpoints = inline(
        array(struct("node", lit(1)), struct(col("root").alias("node"), lit(0)))
    )
    by_node = edges.select(endpoints.alias("node", "is_child")).groupBy("node")
    return (
        by_node.agg((F.max("is_child") * count("*")).alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if endpoints := [
            np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
            for batch in batches
        ]:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = _union_find_roots(len(nodes), *node_indices.reshape(2, -1))
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[is_child], "root": nodes[roots[is_child]]}
            )

    return edges.mapInArrow(contract_partition, "node long, root long")


def _union_find_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find each node's root with vectorized union-find: attach larger roots to smaller ones, then compress paths."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
