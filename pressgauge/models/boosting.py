"""Histogram-based gradient boosting that matches MLlib's splits and step sizes. Each tree level takes one Spark job.

Each row's log odds are cached with its binned features. Only the smaller of two sibling nodes is aggregated, since the
other's histogram can be derived by subtraction from the parent's. A row's count and residual are packed into one
integer, so a single addition accumulates both for two features at once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from pressgauge.models.bins import Binned, Block
from pressgauge.models.descent import stable_sigmoid
from pressgauge.models.growth import Sapling, best_splits, to_tree
from pressgauge.models.trees import Tree

# Residuals are quantized to integer multiples of this unit, so their sums are exact regardless of partitioning.
FIXED_POINT_UNIT = 2.0**-22
# Rows are cached in blocks that fit in the CPU cache. A block's row count must fit in COUNT_BITS bits.
PIECE_ROWS, COUNT_BITS = 2**16, 20
# Store the pickled blocks as is. With a serialized storage level, the JVM would copy them for each level of each tree.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# The lineage of the log odds RDD grows with every tree, so truncate it with a checkpoint after this many trees.
CHECKPOINT_INTERVAL = 50
# Up to this many tasks, histograms are collected directly. Above it, they are first reduced on the executors.
MAX_DIRECT_REDUCE_TASKS = 256

ScoredBlock = tuple[Block, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters: the number of trees, their maximum depth and the learning rate."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3


def fit_boosted_trees(data: Binned, settings: BoostingSettings) -> list[Tree]:
    """Fit trees whose leaf values sum to log odds. The SparkContext must have a checkpoint directory set."""
    bins, trees = 1 + max(map(len, data.edges)), []
    blocks = (
        data.blocks.flatMap(_enumerate_blocks)
        .partitionBy(data.blocks.getNumPartitions())
        .values()
    )
    scored = prev_scored = blocks.map(
        lambda block: (block, np.zeros(len(block.labels), np.float32))
    )
    try:
        for iteration in range(1, settings.trees + 1):
            sapling = _fit_to_residuals(scored, bins, settings.max_depth)
            # MLlib models half the log odds. It fits the first tree to 2x the residuals, and later trees to 4x the
            # residuals, weighted by the learning rate.
            scale = FIXED_POINT_UNIT * (8 * settings.learning_rate if trees else 4)
            trees.append(to_tree(sapling, data.edges, scale))
            prev_scored.unpersist()
            prev_scored, scored = scored, scored.map(
                partial(_update_log_odds, sapling, scale)
            )
            scored.persist(CACHE_LEVEL)
            if iteration % CHECKPOINT_INTERVAL == 0:
                scored.checkpoint()
    finally:
        prev_scored.unpersist()
        scored.unpersist()
    return trees


def _enumerate_blocks(shard: tuple[int, Block]) -> Iterator[tuple[int, Block]]:
    """Split a shard into smaller, indexed blocks to reduce skew, since each tree level waits for its slowest task."""
    shard_id, block = shard
    n_blocks = math.ceil(len(block.labels) / PIECE_ROWS)
    columns, labels = (
        map(np.ascontiguousarray, np.array_split(arr, n_blocks, axis=-1))
        for arr in block
    )
    return enumerate(map(Block, columns, labels), start=shard_id * n_blocks)


def _fit_to_residuals(scored: RDD, bins: int, max_depth: int) -> Sapling:
    sapling, nodes = Sapling(), np.zeros(1, int)
    reduce_on_driver = scored.getNumPartitions() <= MAX_DIRECT_REDUCE_TASKS

    def aggregate_histogram(leaves: np.ndarray) -> np.ndarray:
        partition_histograms = scored.mapPartitions(
            partial(_compute_partition_histogram, sapling, leaves, bins)
        )
        return (
            sum(partition_histograms.collect())
            if reduce_on_driver
            else partition_histograms.treeReduce(np.add)
        )

    histogram = aggregate_histogram(nodes)
    sapling.sums[0] = histogram[0, 0].sum(axis=0)
    for depth in range(1, max_depth + 1):
        splits = best_splits(histogram, np.indices(histogram.shape[:2])[1])
        children = sapling.split(nodes, splits)
        if depth == max_depth or not len(children):
            break
        left, right = children[::2], children[1::2]
        smaller, larger = np.where(
            sapling.sums[left, 0] <= sapling.sums[right, 0],
            [left, right],
            [right, left],
        )
        nodes = np.concatenate([smaller, larger])
        smaller_histogram = aggregate_histogram(smaller)
        histogram = np.concatenate(
            [smaller_histogram, histogram[splits.feature >= 0] - smaller_histogram]
        )
    return sapling


def _compute_partition_histogram(
    sapling: Sapling, leaves: np.ndarray, bins: int, pieces: Iterable[ScoredBlock]
) -> list[np.ndarray]:
    return [
        sum(_compute_block_histogram(sapling, leaves, bins, block) for block in pieces)
    ]


def _compute_block_histogram(
    sapling: Sapling, leaves: np.ndarray, bins: int, scored: ScoredBlock
) -> np.ndarray:
    (columns, labels), log_odds = scored
    leaf_idx = sapling.places(leaves, columns)
    if len(row_idx := np.flatnonzero(leaf_idx < len(leaves))) < len(leaf_idx):
        columns, labels, log_odds, leaf_idx = (
            arr.take(row_idx, axis=-1) for arr in (columns, labels, log_odds, leaf_idx)
        )
    packed_stats = np.rint(
        (labels - stable_sigmoid(log_odds)) / FIXED_POINT_UNIT
    ).astype(np.int64)
    packed_stats <<= COUNT_BITS
    packed_stats += 1

    leaf_offsets = leaf_idx.astype(np.min_scalar_type(len(leaves) * bins * bins)) * bins
    packed_sums = np.empty((len(leaves), len(columns), bins), np.int64)
    for first in range(0, len(columns), 2):
        second = (first + 1) % len(columns)
        joint_hist = np.zeros((len(leaves), bins, bins), np.int64)
        np.add.at(
            joint_hist.ravel(),
            (leaf_offsets + columns[first]) * bins + columns[second],
            packed_stats,
        )
        packed_sums[:, first], packed_sums[:, second] = np.einsum(
            "ijk->ij", joint_hist
        ), np.einsum("ijk->ik", joint_hist)
    return np.stack(
        [packed_sums % 2**COUNT_BITS, packed_sums >> COUNT_BITS], axis=-1, dtype=float
    )


def _update_log_odds(
    sapling: Sapling, scale: float, scored: ScoredBlock
) -> ScoredBlock:
    (block, log_odds), leaves = scored, np.flatnonzero(sapling.feature < 0)
    leaf_values = (scale * sapling.means()[leaves]).astype(log_odds.dtype)
    return block, log_odds + leaf_values.take(sapling.places(leaves, block.columns))
