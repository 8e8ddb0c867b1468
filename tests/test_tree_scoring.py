"""Tests that vectorized scoring of small trees matches per-row traversal, using synthetic trees and rows."""

import numpy as np

from pressgauge.models.trees import Tree, TreeEnsemble
from tests.made_up_trees import COLUMNS, random_rows, random_tree


def test_small_trees_score_batch_without_per_row_traversal(monkeypatch):
    trees = tuple(random_tree(depth) for depth in (1, 3, 6, 7))
    matrix = random_rows()
    expected = sum(tree.output(np.ascontiguousarray(matrix.T)) for tree in trees)
    monkeypatch.delattr(Tree, "output")
    np.testing.assert_array_equal(
        TreeEnsemble("boosted", COLUMNS, trees).output(matrix), expected
    )


def test_ensemble_supports_mix_of_single_leaf_small_and_large_trees():
    trees = tuple(random_tree(depth) for depth in (0, 4, 8))
    matrix = random_rows()
    expected = sum(tree.output(np.ascontiguousarray(matrix.T)) for tree in trees) / 3
    np.testing.assert_array_equal(
        TreeEnsemble("forest", COLUMNS, trees).output(matrix), expected
    )
