"""L2-regularized logistic regression, minimizing the total log loss plus half the sum of squared weights.

If the training data contains a single class, the intercept is infinite and the model always predicts that class.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pressgauge.columns import PAIR_BAR_KEY
from pressgauge.functions.numbers import sigmoid, weighted_sum
from pressgauge.models.arrays import explode_attributions, create_small_df, to_column
from pressgauge.models.newton import (
    LinearProblem,
    Search,
    compute_loss_sums,
    solve_problems,
)
from pressgauge.models.shards import cache_as_shards
from pressgauge.operators.series import ROWS_PER_TASK
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import (
    broadcast_if_small,
    collect_bounded,
    repartition_if_small,
)

# Convergence is quadratic, so the error after a final step of this size is roughly its square.
TOLERANCE = 1e-5
MAX_PARTS = 1_000
SOLVER_STATE_TYPE = "struct<point:array<double>,best_point:array<double>,best_objective:double,steps:bigint,done:boolean>"


def log_loss(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss and its first and second derivatives with respect to the log odds."""
    probability = (1 + np.tanh(log_odds / 2)) / 2
    return (
        np.logaddexp(0, log_odds) - labels * log_odds,
        probability - labels,
        probability * (1 - probability),
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with weights in ``features`` order. Scores and attributions are computed as column expressions."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def at(
        cls, coefficients: Sequence[float], features: Sequence[str]
    ) -> "LogisticModel":
        intercept, *weights = map(float, coefficients)
        return cls(tuple(features), intercept, tuple(weights))

    @classmethod
    def from_table(
        cls, model_df: DataFrame, features: Sequence[str]
    ) -> "LogisticModel":
        row = model_df.first()
        return cls.at([row["intercept"], *row["weights"]], features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [vars(self)],
            "features array<string>, intercept double, weights array<double>",
        )

    def probability(self) -> Column:
        return sigmoid(weighted_sum(self.features, self.weights, self.intercept))

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return df.select(*keep, self.probability().alias("probability"))

    def explain(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute closed-form Shapley values of the log odds, using the feature means of ``df`` as the baseline."""
        means = [mean or 0.0 for mean in df.agg(*map(avg, self.features)).first()]
        attributions = (
            w * (col(name) - mean)
            for name, w, mean in zip(self.features, self.weights, means, strict=True)
        )
        base_value = lit(self.intercept + float(np.dot(self.weights, means))).alias(
            "base_value"
        )
        return df.select(
            *keep, explode_attributions(self.features, array(*attributions)), base_value
        )


def fit_logistic(
    df: DataFrame, feature_sets: Sequence[Sequence[str]], label_col: str
) -> list[LogisticModel]:
    """Fit one model per feature set, sharing each pass over the data between all models."""
    columns = list(
        dict.fromkeys(name for features in feature_sets for name in features)
    )
    prior = df.agg(_prior_log_odds(label_col)).first()[0]
    problems = [
        LinearProblem(log_loss, [columns.index(name) for name in features], prior)
        for features in feature_sets
    ]
    with cache_as_shards(df, [*columns, label_col]) as shards:
        return list(
            map(
                LogisticModel.at,
                solve_problems(shards, problems, TOLERANCE),
                feature_sets,
            )
        )


def fit_logistic_per_subset(
    df: DataFrame, subset_col: str, features: Sequence[str], label_col: str
) -> dict[int, LogisticModel]:
    """Fit one model per value of an integer column that splits the data into a few large subsets, such as folds."""
    priors = dict(
        collect_bounded(
            df.groupBy(subset_col).agg(_prior_log_odds(label_col)), MAX_PARTS, "parts"
        )
    )
    feature_indices = range(1, len(features) + 1)
    problems = [
        LinearProblem(log_loss, feature_indices, prior, subset_id)
        for subset_id, prior in priors.items()
    ]
    with cache_as_shards(
        df, [subset_col, *features, label_col], identity=(subset_col, *PAIR_BAR_KEY)
    ) as shards:
        solutions = solve_problems(shards, problems, TOLERANCE)
    return {
        subset_id: LogisticModel.at(solution, features)
        for subset_id, solution in zip(priors, solutions, strict=True)
    }


def fit_logistic_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit one model per group, for any number of groups, and return the keys, ``intercept`` and ``weights``.

    Rows are packed into blocks of up to roughly ``rows_per_task`` rows. A single-block group is solved within one task.
    For larger groups, each Newton step aggregates across blocks, so no task has to hold the whole group in memory.
    """
    keys = list(keys)
    num_blocks = ceil(count("*") / rows_per_task).alias("blocks")
    groups_df = materialize(
        df.groupBy(*keys).agg(num_blocks, _prior_log_odds(label_col).alias("prior"))
    )
    initial_state = _initial_solver_state(col("prior"), len(features)).alias("search")
    blocks_df = (
        df.join(broadcast_if_small(groups_df), keys)
        .withColumn("block", pmod(xxhash64(*PAIR_BAR_KEY), "blocks"))
        .repartition(*keys, "block")
        .groupBy(*groups_df.columns, "block")
        .agg(flatten(collect_list(array(*features, label_col))).alias("cells"))
    )
    states_df = _solve_in_tasks(
        blocks_df.filter("blocks = 1").select(*keys, initial_state, "cells"), keys
    )
    large_groups_df = groups_df.filter("blocks > 1").select(*keys, initial_state)
    if not large_groups_df.isEmpty():
        large_blocks_df = repartition_if_small(
            materialize(blocks_df.filter("blocks > 1").select(*keys, "cells"))
        )
        states_df = states_df.union(
            _solve_across_blocks(large_blocks_df, large_groups_df, keys)
        )
    solution = col("search.point")
    return states_df.select(
        *keys,
        solution[0].alias("intercept"),
        F.slice(solution, 2, len(features)).alias("weights"),
    )


def score_per_group(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``probability`` column by scoring each row with its group's model."""
    terms = (col(name) * col("weights")[i] for i, name in enumerate(features))
    joined_df = df.join(
        broadcast_if_small(models_df), models_df.drop("intercept", "weights").columns
    )
    return joined_df.select(
        *df.columns, sigmoid(sum(terms, col("intercept"))).alias("probability")
    )


def _prior_log_odds(label_col: str) -> Column:
    """Return an aggregate expression for the optimal intercept of an intercept-only model."""
    positives = count_if(col(label_col) == 1)
    negatives = count_if(col(label_col) == 0)
    return (
        when(positives == 0, -math.inf)
        .when(negatives == 0, math.inf)
        .otherwise(log(positives / negatives))
    )


def _initial_solver_state(intercept: Column, num_features: int) -> Column:
    point = array_prepend(array_repeat(lit(0.0), num_features), intercept)
    return struct(
        point, point, lit(math.inf), lit(0), F.abs(intercept) == math.inf
    ).cast(SOLVER_STATE_TYPE)


def _compute_block_loss_sums(cells: pa.ListScalar, search: Search) -> np.ndarray:
    matrix = cells.values.to_numpy().reshape(-1, len(search.point))
    return compute_loss_sums(log_loss, matrix[:, :-1], matrix[:, -1], search.point)


def _solve_in_tasks(blocks_df: DataFrame, keys: list[str]) -> DataFrame:
    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            final_states = []
            for cells, initial_state in zip(
                batch["cells"], batch["search"].to_pylist(), strict=True
            ):
                state = Search(**initial_state)
                while not state.done:
                    state = state.advance(
                        _compute_block_loss_sums(cells, state), TOLERANCE
                    )
                final_states.append(state._asdict())
            yield batch.select(keys).append_column(
                "search", pa.array(final_states, batch["search"].type)
            )

    return blocks_df.mapInArrow(solve_batches, blocks_df.select(*keys, "search").schema)


def _solve_across_blocks(
    blocks_df: DataFrame, states_df: DataFrame, keys: list[str]
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = (Search(**state) for state in batch["search"].to_pylist())
            sums = np.array(list(map(_compute_block_loss_sums, batch["cells"], states)))
            yield batch.select([*keys, "search"]).append_column("sums", to_column(sums))

    def apply_newton_step(group: pa.Table) -> pa.Table:
        first_row = group.slice(0, 1)
        sums = np.sum(group["sums"].to_pylist(), axis=0)
        state = Search(**first_row["search"][0].as_py()).advance(sums, TOLERANCE)
        return first_row.select(keys).append_column(
            "search", pa.array([state._asdict()], first_row["search"].type)
        )

    sums_schema = StructType(
        states_df.schema.fields + StructType.fromDDL("sums array<double>").fields
    )
    while not (unsolved_df := states_df.filter("NOT search.done")).isEmpty():
        sums_df = blocks_df.join(unsolved_df, keys).mapInArrow(
            compute_partial_sums, sums_schema
        )
        updated_df = sums_df.groupBy(*keys).applyInArrow(
            apply_newton_step, states_df.schema
        )
        states_df = materialize(states_df.filter("search.done").union(updated_df))
    return states_df
