"""Loading, scoring and exact Shapley values for tree ensembles stored as tables.

A model table has one row per tree: ``tree_id``, ``family`` and ``nodes``, a list with the root first. A boosted
model sums its leaf values into log odds, and a forest averages its leaf probabilities.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from pressgauge.functions.numbers import sigmoid
from pressgauge.models.arrays import explode_attributions, apply_models
from pressgauge.sources.sizing import repartition_by_row_count

TREE_FAMILIES = ("boosted", "forest")
# Models are sent to every executor, so their total node count is capped (about 200 MB).
MAX_NODES = 5_000_000
EXPLAINED_ROWS_PER_TASK = 200_000
LEVELS_PER_STEP = 3
# Up to this many nodes, evaluating every split on all rows is faster than traversing the tree for each row.
SMALL_TREE_NODES = 256
# Trees trained on binned features share splits, so up to this many split results are cached per batch.
SPLIT_CACHE_SIZE = 1024
# A Shapley lookup table is indexed by one byte, with one bit per split. Once a model exceeds its memory budget, the
# remaining trees fall back to traversal.
TABLE_SPLITS, TABLE_BYTES = 8, 64 * 1024 * 1024

Quadrature = tuple[np.ndarray, np.ndarray]
# Maps a feature and threshold to a boolean mask of the rows in a batch that go left.
SplitTest = Callable[[int, float], np.ndarray]


def either(goes_left: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Branchless ``np.where`` for small integers, which avoids branch mispredictions."""
    selected = goes_left.view(np.uint8) * (left ^ right)
    selected ^= right
    return selected


class ShapleyTable(NamedTuple):
    """Per-feature Shapley contributions of a group of leaves. Index bit ``i`` is set if ``splits[i]`` goes right."""

    splits: list[int]
    values: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as one array per node attribute. ``feature`` is a column index, or -1 for a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def output(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each input row. ``columns`` has shape ``(num_features, num_rows)``."""
        num_rows = columns.shape[1]
        is_leaf = self.feature < 0
        # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.right, self.left]
        ).T.ravel()
        column_offsets = np.maximum(self.feature, 0) * num_rows
        values = np.empty(num_rows)
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        while len(rows):
            for _ in range(LEVELS_PER_STEP):
                goes_left = columns.take(
                    column_offsets.take(nodes) + rows
                ) <= self.threshold.take(nodes)
                nodes = children.take(2 * nodes + goes_left)
            values[rows] = self.value.take(nodes)
            active = np.flatnonzero(~is_leaf.take(nodes))
            rows = rows.take(active)
            nodes = nodes.take(active)
        return values

    @property
    def is_small(self) -> bool:
        """Whether the tree has at least one split and at most ``SMALL_TREE_NODES`` nodes."""
        return self.feature[0] >= 0 and len(self.feature) <= SMALL_TREE_NODES

    def small_output(self, goes_left: SplitTest) -> np.ndarray:
        """Compute :meth:`output` for a small tree by evaluating it bottom-up."""
        feature, threshold, left, right = (array.tolist() for array in self[:4])
        nodes, leaf_ids = [0], {}
        for node in nodes:
            if feature[node] >= 0:
                nodes += left[node], right[node]
            else:
                leaf_ids[node] = np.uint8(node)
        for node in reversed(nodes):
            if feature[node] >= 0:
                child_leaf_ids = leaf_ids[left[node]], leaf_ids[right[node]]
                leaf_ids[node] = either(
                    goes_left(feature[node], threshold[node]), *child_leaf_ids
                )
        return self.value.take(leaf_ids[0])

    def mean_output(self) -> float:
        is_leaf = self.feature < 0
        return float(np.average(self.value[is_leaf], weights=self.cover[is_leaf]))

    def add_shapley_values(self, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add the Shapley value of each feature and row to ``totals`` in place.

        A leaf's contribution depends only on which features on its path have a split condition that the row fails.
        The traversal tracks that set as a bitmask per row, and each leaf looks up its contributions by mask.
        """
        quadrature = _gauss_legendre_quadrature(len(columns))
        stack = [(0, [], np.ones(0), np.zeros(columns.shape[1], np.intp))]
        while stack:
            node, path, cover_fractions, fail_masks = stack.pop()
            feature = self.feature[node]
            if feature < 0:
                if 2 ** len(path) > len(fail_masks):
                    masks, fail_masks = np.unique(fail_masks, return_inverse=True)
                else:
                    masks = np.arange(2 ** len(path))
                table = self.value[node] * _leaf_shapley_values(
                    cover_fractions, masks, quadrature
                )
                for path_feature, by_mask in zip(path, table, strict=True):
                    totals[path_feature] += by_mask.take(fail_masks)
                continue
            if feature not in path:
                path = [*path, feature]
                cover_fractions = np.append(cover_fractions, 1.0)
            bit = path.index(feature)
            goes_right = (columns[feature] > self.threshold[node]) * (1 << bit)
            for child, fail_bits in (
                (self.left[node], goes_right),
                (self.right[node], (1 << bit) - goes_right),
            ):
                child_fractions = cover_fractions.copy()
                child_fractions[bit] *= self.cover[child] / self.cover[node]
                stack.append((child, path, child_fractions, fail_masks | fail_bits))

    def shapley_tables(self, width: int) -> list[ShapleyTable] | None:
        """Build lookup tables that sum to the tree's Shapley values, or return None if a path has too many splits.

        Adjacent leaves share most of their path, so one table and one lookup per row can cover several of them.
        """
        quadrature = _gauss_legendre_quadrature(width)
        outcomes = np.arange(2**TABLE_SPLITS)
        tables = []
        for *splits, leaf in self._paths():
            if len(splits) > TABLE_SPLITS:
                return None
            if not tables or len({*tables[-1].splits, *splits}) > TABLE_SPLITS:
                tables.append(ShapleyTable([], np.zeros((len(outcomes), width))))
            table, path_features = tables[-1], sorted(
                set(self.feature[splits].tolist())
            )
            table.splits.extend([node for node in splits if node not in table.splits])
            cover_fractions = np.ones(len(path_features))
            fail_masks = np.zeros_like(outcomes)
            for node, child in pairwise([*splits, leaf]):
                bit = path_features.index(self.feature[node])
                cover_fractions[bit] *= self.cover[child] / self.cover[node]
                fail_masks |= (
                    (outcomes >> table.splits.index(node) & 1)
                    ^ (child == self.right[node])
                ) << bit
            by_mask = self.value[leaf] * _leaf_shapley_values(
                cover_fractions, np.arange(2 ** len(path_features)), quadrature
            )
            table.values[:, path_features] += by_mask.T[fail_masks]
        return tables

    def _paths(self) -> Iterator[list[int]]:
        stack = [[0]]
        while stack:
            path = stack.pop()
            if self.feature[path[-1]] < 0:
                yield path
            else:
                stack += [*path, self.left.item(path[-1])], [
                    *path,
                    self.right.item(path[-1]),
                ]


def _make_split_test(columns: np.ndarray) -> SplitTest:
    return lru_cache(SPLIT_CACHE_SIZE)(
        lambda feature, threshold: columns[feature] <= np.float64(threshold)
    )


def _leaf_shapley_values(
    cover_fractions: np.ndarray, masks: np.ndarray, quadrature: Quadrature
) -> np.ndarray:
    """Return the Shapley value of each path feature, per mask, for a leaf with value 1.

    A known feature contributes a factor of 1 if the row passes its splits and 0 otherwise; an unknown feature
    contributes the fraction of training rows that pass. The leaf's expected value is the product of these factors, so
    by Owen's formula a Shapley value is the integral of a polynomial, which Gauss-Legendre quadrature gives exactly.
    """
    points, weights = quadrature
    passes = 1 - (masks >> np.arange(len(cover_fractions))[:, None] & 1)
    delta = passes - cover_fractions[:, None]
    factors = cover_fractions[:, None, None] + delta[:, None, :] * points[:, None]
    return delta * (weights @ (factors.prod(axis=0) / factors))


def _gauss_legendre_quadrature(features: int) -> Quadrature:
    """Return Gauss-Legendre points and weights on [0, 1] that are exact for polynomials up to degree ``features``."""
    points, weights = np.polynomial.legendre.leggauss(features // 2 + 1)
    return (points + 1) / 2, weights / 2


@dataclass(frozen=True)
class TreeEnsemble:
    family: str
    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, stored: DataFrame, features: Sequence[str]) -> "TreeEnsemble":
        (ensemble,) = load_ensembles(stored, features).values()
        return ensemble

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = Tree(*map(np.concatenate, zip(*self.trees, strict=True)))
        is_leaf = nodes.feature < 0
        fields = {
            "feature": pa.array(self.features).take(
                pa.array(nodes.feature, mask=is_leaf)
            ),
            "threshold": pa.array(nodes.threshold, mask=is_leaf),
            "left_child": pa.array(nodes.left.astype(np.int32), mask=is_leaf),
            "right_child": pa.array(nodes.right.astype(np.int32), mask=is_leaf),
            "leaf_value": pa.array(nodes.value, mask=~is_leaf),
            "cover": pa.array(nodes.cover.astype(np.int64)),
        }
        offsets = np.cumsum(
            [0, *(len(tree.feature) for tree in self.trees)], dtype=np.int32
        )
        node_lists = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )
        table = pa.table(
            {
                "tree_id": np.arange(len(node_lists)),
                "family": [self.family] * len(node_lists),
                "nodes": node_lists,
            }
        )
        return spark.createDataFrame(table)

    @property
    def tree_weight(self) -> float:
        return 1.0 if self.family == "boosted" else 1 / len(self.trees)

    @property
    def base_value(self) -> float:
        """The expected model output when no feature is known."""
        return self.tree_weight * sum(tree.mean_output() for tree in self.trees)

    def output(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        goes_left = _make_split_test(columns)
        total = sum(
            tree.small_output(goes_left) if tree.is_small else tree.output(columns)
            for tree in self.trees
        )
        return total if self.family == "boosted" else total / len(self.trees)

    def shapley_values(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        traversal_totals = np.zeros_like(columns)
        lookup_totals = np.zeros(matrix.shape)
        for tree, tables in zip(self.trees, self._shapley_tables, strict=True):
            if tables is None:
                tree.add_shapley_values(columns, traversal_totals)
                continue
            splits = np.flatnonzero(tree.feature >= 0).tolist()
            goes_right = {
                node: (columns[tree.feature[node]] > tree.threshold[node]).view(
                    np.uint8
                )
                for node in splits
            }
            for table in tables:
                outcomes = np.zeros(len(matrix), np.uint8)
                for node in reversed(table.splits):
                    outcomes += outcomes
                    outcomes += goes_right[node]
                lookup_totals += table.values.take(outcomes, axis=0)
        return self.tree_weight * (lookup_totals + traversal_totals.T)

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return score_ensembles(rows, {self.family: self}, self.features, keep).select(
            *keep, "probability"
        )

    def explain(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return explain_ensembles(rows, {self.family: self}, self.features, keep).drop(
            "family"
        )

    @cached_property
    def _shapley_tables(self) -> list[list[ShapleyTable] | None]:
        """The lookup tables for each tree, computed once per task and reused across batches."""
        tables_by_tree, remaining_bytes = [], TABLE_BYTES
        for tree in self.trees:
            tables_by_tree.append(
                tree.shapley_tables(len(self.features))
                if tree.is_small and remaining_bytes > 0
                else None
            )
            remaining_bytes -= sum(
                table.values.nbytes for table in tables_by_tree[-1] or ()
            )
        return tables_by_tree


def load_ensembles(
    stored: DataFrame, features: Sequence[str]
) -> dict[str, TreeEnsemble]:
    """Load a table's models by family. Raises ``ValueError`` if it is too large or has an unknown feature or family."""
    node_count = stored.agg(F.sum(size("nodes"))).first()[0] or 0
    if node_count > MAX_NODES:
        raise ValueError(
            f"The stored trees have {node_count:,} nodes, more than the limit of {MAX_NODES:,}"
        )
    table = stored.select("tree_id", "family", "nodes").toArrow().sort_by("tree_id")
    trees_by_family: dict[str, list[Tree]] = {}
    for family, tree in zip(table["family"].to_pylist(), table["nodes"], strict=True):
        if family not in TREE_FAMILIES:
            raise ValueError(f"Unknown tree family {family!r}")
        trees_by_family.setdefault(family, []).append(
            _parse_tree(tree.values, features)
        )
    return {
        family: TreeEnsemble(family, tuple(features), tuple(trees))
        for family, trees in trees_by_family.items()
    }


def score_ensembles(
    rows: DataFrame,
    models: Mapping[str, TreeEnsemble],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per input row and ``family``, with ``model_output`` and ``probability``."""
    output = col("values")[0]
    probability = when(col("model") == "boosted", sigmoid(output)).otherwise(output)
    return apply_models(rows, models, features, TreeEnsemble.output, keep).select(
        col("model").alias("family"),
        *keep,
        output.alias("model_output"),
        probability.alias("probability"),
    )


def explain_ensembles(
    rows: DataFrame,
    models: Mapping[str, TreeEnsemble],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per input row, ``family`` and feature, with its exact Shapley value and the ``base_value``.

    The ``keep`` columns must uniquely identify a row.
    """
    rows = repartition_by_row_count(rows, keep, EXPLAINED_ROWS_PER_TASK)
    shapley_df = apply_models(
        rows, models, features, TreeEnsemble.shapley_values, [*keep, *features]
    )
    base_values = (
        when(col("model") == family, model.base_value)
        for family, model in models.items()
    )
    base_value = coalesce(*base_values, lit(None).cast("double")).alias("base_value")
    return shapley_df.select(
        col("model").alias("family"),
        *keep,
        explode_attributions(features, col("values")),
        base_value,
    )


def _parse_tree(nodes: pa.StructArray, features: Sequence[str]) -> Tree:
    feature_names = nodes.field("feature")
    if unknown := set(feature_names.drop_null().unique().to_pylist()) - set(features):
        raise ValueError(
            f"A stored tree names unknown feature(s): {', '.join(sorted(unknown))}"
        )
    feature_indices = (
        pc.index_in(feature_names, pa.array(features))
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )
    threshold, left, right, value, cover = (
        nodes.field(name).fill_null(0).to_numpy()
        for name in ("threshold", "left_child", "right_child", "leaf_value", "cover")
    )
    return Tree(
        feature_indices,
        threshold,
        left.astype(np.intp),
        right.astype(np.intp),
        value,
        cover,
    )
