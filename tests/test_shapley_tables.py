"""Test lookup-table Shapley values against a full leaf traversal, using synthetic trees and rows."""

import numpy as np

from pressgauge.models import trees
from pressgauge.models.trees import Tree, TreeEnsemble
from tests.made_up_trees import COLUMNS, random_rows, random_tree


def predict_by_traversal(model: TreeEnsemble, matrix: np.ndarray) -> np.ndarray:
    totals = np.zeros(matrix.T.shape)
    for tree in model.trees:
        tree.add_shapley_values(matrix.T, totals)
    return totals.T


def test_shallow_tree_lookup_tables_are_reused_across_batches(monkeypatch):
    model = TreeEnsemble("boosted", COLUMNS, tuple(map(random_tree, (1, 3, 6, 7))))
    matrix = random_rows()
    expected = predict_by_traversal(model, matrix)
    first_batch = model.shapley_values(matrix[:100])
    monkeypatch.delattr(trees, "_leaf_shapley_values")
    np.testing.assert_allclose(
        [*first_batch, *model.shapley_values(matrix[100:])],
        expected,
        rtol=0,
        atol=1e-12,
    )


def test_deep_trees_and_trees_over_memory_budget_fall_back_to_traversal(monkeypatch):
    nodes = np.arange(21)
    is_split = (nodes % 2 == 0) & (nodes < 20)
    feature = np.where(is_split, nodes % 5, -1)
    cover = np.where(is_split, 11 - nodes // 2, 1)
    deep_tree = Tree(
        feature, nodes / 40 - 1, nodes + 1, nodes + 2, np.sin(nodes), cover
    )
    model = TreeEnsemble(
        "boosted", COLUMNS, (deep_tree, *map(random_tree, (0, 8, 2, 3)))
    )
    matrix = random_rows()
    monkeypatch.setattr(trees, "TABLE_BYTES", 1)
    np.testing.assert_allclose(
        model.shapley_values(matrix),
        predict_by_traversal(model, matrix),
        rtol=0,
        atol=1e-12,
    )
    assert [tables is not None for tables in model._shapley_tables] == [
        False,
        False,
        False,
        True,
        False,
    ]
