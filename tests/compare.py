"""Helpers for collecting Spark results, and slow but simple reference implementations to compare them against."""

import math
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pressgauge.models.arrays import create_small_df


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(query))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name} is null in other rows"
            actual_values, expected_values = (
                table[name].fill_null(0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_values, expected_values = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_values}\n{expected_values}")


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Sequence,
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_small_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def iter_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    """Yield the operators of a physical plan, including those inside adaptive query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(index))


def sum_plan_metric(df: DataFrame, operator: str, metric: str, column: str) -> int:
    """Sum a metric over the operators of one type that output ``column``. Call this after collecting ``df``."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node
        for node in nodes
        if node.nodeName().startswith(operator) and column in node.schema().fieldNames()
    )
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the ROC AUC by comparing every positive row with every negative row."""
    labels = np.asarray(labels)
    scores = np.round(np.asarray(scores), 6)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit L2-regularized logistic regression using a fixed Hessian bound and return its probability function."""
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    if len(set(labels)) == 1:
        return lambda samples: np.full(len(samples), labels[0])
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    inverse_hessian_bound, weights = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + penalty
    ), np.zeros(design_matrix.shape[1])
    for _ in range(2000):
        weights -= inverse_hessian_bound @ (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            + penalty @ weights
        )
    return lambda samples: 1 / (
        1 + np.exp(-weights[0] - np.asarray(samples, float) @ weights[1:])
    )


def subset_masks(num_players: int) -> np.ndarray:
    """Return a boolean mask for every subset, where row ``n`` holds the bits of ``n``."""
    return (np.arange(2**num_players)[:, None] >> np.arange(num_players) & 1).astype(
        bool
    )


def brute_force_shapley(coalition_values: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values, given the coalition value for every row of :func:`subset_masks`."""
    num_players = len(coalition_values).bit_length() - 1
    shapley_values = np.zeros(num_players)
    for subset, mask in enumerate(subset_masks(num_players)[:-1]):
        for player in np.flatnonzero(~mask):
            shapley_values[player] += (
                coalition_values[subset | 1 << player] - coalition_values[subset]
            ) / math.comb(num_players - 1, mask.sum())
    return shapley_values / num_players
