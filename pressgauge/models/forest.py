"""Random forest on binned features. Each Spark job grows all trees by one level.

No state is stored per row and tree: every job regenerates the same bootstrap sample and routes the rows from the
root. Only histograms are shuffled, grouped by tree so that a single task selects each tree's splits.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast

from pressgauge.models.bins import Binned, Block
from pressgauge.models.growth import Sapling, Splits, best_splits, to_tree
from pressgauge.models.trees import Tree

# Inverse CDF of Poisson(1): maps each of 65,536 equally likely draws to a row's count in the bootstrap sample.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Nodes with less than ``min_split_share`` of the rows are not split, which bounds tree size on any dataset.
    Split thresholds are the edges of ``bins`` quantile bins, and each child must get at least ``min_leaf_share``
    of the rows.
    """

    trees: int = 100
    max_depth: int = 30
    min_split_share: float = 0.001
    min_leaf_share: float = 0.0004
    bins: int = 64


def fit_random_forest(data: Binned, settings: ForestSettings, seed: int) -> list[Tree]:
    """Fit trees on bootstrap samples of all rows, using Gini splits over sqrt(n_features) candidates per node."""
    trees = [
        _RandomTree(number, len(data.edges), settings, seed)
        for number in range(settings.trees)
    ]
    while active_trees := {tree.number: tree for tree in trees if len(tree.open)}:
        trees_bc = data.blocks.context.broadcast(active_trees)
        histograms_rdd = data.blocks.mapPartitions(
            partial(_compute_histograms, trees_bc)
        ).groupByKey(data.blocks.getNumPartitions())
        splits_rdd = histograms_rdd.map(partial(_choose_splits, trees_bc))
        for number, splits in splits_rdd.collect():
            trees[number].advance(splits)
        splits_rdd.cleanShuffleDependencies()
        trees_bc.destroy()
    return [to_tree(tree.sapling, data.edges) for tree in trees]


class _RandomTree:
    """Training state of one tree: its ``open`` (frontier) nodes, with the depth and candidate features of each."""

    def __init__(self, number: int, width: int, settings: ForestSettings, seed: int):
        self.number = number
        self.width = width
        self.settings = settings
        self.seed = seed % 2**64
        self.sapling, self.random = Sapling(), np.random.default_rng(
            [self.seed, number]
        )
        self._open(np.zeros(1, int), np.zeros(1, int))

    def histogram(self, shard_id: int, block: Block) -> np.ndarray:
        """Count the rows of the bootstrap sample by open node, feature, bin and label."""
        num_bins = self.settings.bins
        rng = np.random.default_rng([self.seed, self.number, 1 + shard_id])
        sample_counts = POISSON_LOOKUP.take(
            rng.integers(len(POISSON_LOOKUP), size=len(block.labels), dtype=np.uint16)
        )
        counts = np.zeros((*self.features.shape, 2, num_bins), np.int64)
        for node_idx, rows in self.sapling.route(
            self.open, block.columns, np.flatnonzero(sample_counts > 0)
        ):
            offsets = block.labels.take(rows) * np.intp(num_bins)
            weights = sample_counts.take(rows).astype(float)
            for feature_hist, feature in zip(
                counts[node_idx].reshape(-1, 2 * num_bins),
                self.features[node_idx].tolist(),
            ):
                feature_hist[:] = np.bincount(
                    offsets + block.columns[feature].take(rows), weights, 2 * num_bins
                )
        return counts.swapaxes(2, 3)

    def choose(self, counts: np.ndarray) -> Splits:
        sums = np.stack([counts[..., 0] + counts[..., 1], counts[..., 1]], axis=-1)
        sample_size = self.sapling.sums[0, 0] or sums[0, 0, :, 0].sum()
        min_leaf_rows = (
            max(self.settings.min_leaf_share * sample_size, 1)
            if self.settings.max_depth
            else math.inf
        )
        return best_splits(sums, self.features, min_leaf_rows)

    def advance(self, splits: Splits) -> None:
        children = self.sapling.split(self.open, splits)
        depths = self.depths[splits.feature >= 0].repeat(2) + 1
        row_counts, positives = self.sapling.sums[children].T
        has_min_rows = (
            row_counts >= self.settings.min_split_share * self.sapling.sums[0, 0]
        )
        can_split = (
            has_min_rows
            & (0 < positives)
            & (positives < row_counts)
            & (depths < self.settings.max_depth)
        )
        self._open(children[can_split], depths[can_split])

    def _open(self, nodes: np.ndarray, depths: np.ndarray) -> None:
        permutations = self.random.random((len(nodes), self.width)).argsort(axis=1)
        self.open, self.depths, self.features = (
            nodes,
            depths,
            permutations[:, : math.ceil(math.sqrt(self.width))],
        )


def _compute_histograms(
    trees: Broadcast, blocks: Iterable[tuple[int, Block]]
) -> Iterator[tuple[int, np.ndarray]]:
    if blocks := list(blocks):
        for number, tree in trees.value.items():
            counts = sum(tree.histogram(shard_id, block) for shard_id, block in blocks)
            yield number, counts.astype(np.min_scalar_type(counts.max()))


def _choose_splits(
    trees: Broadcast, group: tuple[int, Iterable[np.ndarray]]
) -> tuple[int, Splits]:
    number, histograms = group
    return number, trees.value[number].choose(
        sum(hist.astype(np.int64) for hist in histograms)
    )
