"""Synthetic decision trees and feature rows for tests. Many values fall exactly on a split threshold."""

import numpy as np

from pressgauge.models.trees import Tree

COLUMNS = tuple("abcde")


def random_tree(depth: int) -> Tree:
    """Build a random perfect binary tree in which a path may split on the same feature more than once."""
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    num_splits = 2**depth - 1
    feature = np.where(
        nodes < num_splits, rng.integers(len(COLUMNS), size=len(nodes)), -1
    )
    threshold = rng.integers(-3, 4, len(nodes)) / 4
    cover = rng.integers(1, 50, len(nodes))
    for node in reversed(range(num_splits)):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    return Tree(
        feature,
        threshold,
        2 * nodes + 1,
        2 * nodes + 2,
        rng.normal(size=len(nodes)),
        cover,
    )


def random_rows() -> np.ndarray:
    return np.random.default_rng(0).choice(
        [*np.arange(-4, 5) / 4, np.nan, np.inf, -np.inf], (500, len(COLUMNS))
    )
