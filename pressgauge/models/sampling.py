"""Approximate Shapley values by permutation sampling, for any model that can score a matrix.

The background data for a row is its whole group. Each row gets its own background samples from that group: its
neighbours in a random ordering. For each sample, the row's features are substituted one at a time, following a random
permutation and its reverse, and the resulting change in output is that feature's marginal contribution.

The choice of background samples would dominate the variance of that estimate. To reduce it, the path is extended from
each sample to the group's mean row, and the group average of the result is subtracted, since a feature's exact values
average to zero. Each row's attributions then sum to its output minus the group's exact mean output, and only feature
interactions are approximated.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)

from pressgauge.models.arrays import explode_attributions, apply_models
from pressgauge.operators.series import SeriesWindows, Series
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_by_row_count, broadcast_if_small

DEFAULT_SAMPLES = 12
SEED = 42
# Explaining one row takes about a millisecond.
ROWS_PER_TASK = 50_000

Model = Callable[[np.ndarray], np.ndarray]


def explain_by_sampling(
    df: DataFrame,
    models: Mapping[str, Model],
    features: Sequence[str],
    group_cols: Sequence[str],
    keep: Sequence[str],
    num_samples: int = DEFAULT_SAMPLES,
) -> DataFrame:
    """Return one row per input row, ``model`` and feature, with its attribution and the group's ``base_value``.

    ``keep`` must uniquely identify a row and include ``group_cols``. Results do not depend on row order or
    partitioning.
    """
    group_cols = list(group_cols)
    num_features = len(features)
    rng = np.random.default_rng(SEED)
    permutations = [rng.permutation(num_features) for _ in range(num_samples)]

    def estimate_attributions(model: Model, matrix: np.ndarray) -> np.ndarray:
        """Return the model output followed by each feature's uncentred attribution."""
        inputs = matrix[:, :num_features]
        sizes = matrix[:, num_features]
        centroid, *backgrounds = np.split(
            matrix[:, num_features + 1 :], 1 + num_samples, axis=1
        )
        attributions = np.zeros(inputs.shape)
        for i, (background, ranks) in enumerate(
            zip(backgrounds, permutations, strict=True)
        ):
            # In small groups, background samples are repeated and some appear once more than others.
            repeats = (num_samples - i % sizes + sizes - 1) // sizes
            contributions = _compute_marginal_contributions(
                model, inputs, background, ranks
            ) + _compute_marginal_contributions(model, background, centroid, ranks)
            attributions += contributions / (sizes * repeats)[:, None]
        return np.column_stack([model(inputs), attributions])

    centroids_df = df.groupBy(*group_cols).agg(
        array(*(avg(name).cast("float") for name in features)).alias("centre")
    )
    samples_df = _with_background_samples(
        df, features, group_cols, keep, num_samples
    ).join(broadcast_if_small(materialize(centroids_df)), group_cols)
    samples_df = repartition_by_row_count(samples_df, keep, ROWS_PER_TASK, df.count())
    input_cols = [*features, "size", "centre", "partners"]
    estimates_df = materialize(
        apply_models(
            samples_df, models, input_cols, estimate_attributions, [*keep, *features]
        )
    )

    values, means = col("values"), col("means")
    means_agg = array(*(avg(values[i]) for i in range(num_features + 1))).alias("means")
    centred = array(*(values[i] - means[i] for i in range(1, num_features + 1)))
    group_means_df = broadcast_if_small(
        materialize(estimates_df.groupBy("model", *group_cols).agg(means_agg))
    )
    return estimates_df.join(group_means_df, ["model", *group_cols]).select(
        "model",
        *keep,
        explode_attributions(features, centred),
        means[0].alias("base_value"),
    )


def _with_background_samples(
    df: DataFrame,
    features: Sequence[str],
    group_cols: list[str],
    id_cols: Sequence[str],
    num_samples: int,
) -> DataFrame:
    """Add the features of the ``size`` nearest rows in hash order, repeated as needed to reach ``num_samples``."""
    radius = num_samples - 1

    def add_neighbours(chunk_df: DataFrame, windows: SeriesWindows) -> DataFrame:
        neighbours = collect_list(array(*features)).over(
            windows.window.rowsBetween(-radius, radius)
        )
        row_position = count("*").over(windows.trailing(num_samples))
        start = greatest(
            least(row_position - num_samples // 2, size(neighbours) - radius), lit(1)
        )
        return chunk_df.withColumn(
            "partners", F.slice(neighbours, start.cast("int"), num_samples)
        )

    hashed_df = df.withColumn("_draw", xxhash64(lit(SEED), *id_cols))
    samples_df = Series.measure(df, group_cols, ["_draw", *id_cols]).sliding(
        hashed_df, add_neighbours, before=radius, after=radius
    )
    repeated = F.slice(
        flatten(array_repeat(flatten("partners"), num_samples)),
        1,
        num_samples * len(features),
    )
    return samples_df.withColumns({"size": size("partners"), "partners": repeated})


def _compute_marginal_contributions(
    model: Model, inputs: np.ndarray, background: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each feature's marginal contribution, averaged over the order given by ``ranks`` and its reverse.

    Single precision is sufficient for a sampled estimate.
    """
    num_features = inputs.shape[1]
    forward_masks = ranks < np.arange(num_features + 1)[:, None]
    # The masks form a cycle: from the background to the input row, then back with the features in the same order.
    masks = np.concatenate([forward_masks, ~forward_masks[1:-1]])
    masked_inputs = np.where(
        masks,
        inputs.astype(np.float32)[:, None],
        background.astype(np.float32)[:, None],
    )
    outputs = model(masked_inputs.reshape(-1, num_features)).reshape(len(inputs), -1)
    deltas = np.roll(outputs, -1, axis=1) - outputs
    return (deltas[:, ranks] - deltas[:, num_features + ranks]) / 2
