"""Test model fits, gradients, scores and attributions on synthetic data against reference implementations."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pressgauge.columns import (
    FEATURE_COLUMNS,
    PAIR_KEY,
    PAIR_BAR_KEY,
    QUANTILE_COLUMNS,
    QUANTILE_LEVELS,
)
from pressgauge.models import attention, logistic, network, sampling, trees
from pressgauge.models.arrays import create_small_df
from pressgauge.models.descent import train_epoch
from pressgauge.models.selection import NetworkSettings
from pressgauge.models.shards import cache_as_shards
from pressgauge.operators.series import Series
from pressgauge.operators.splits import IS_TEST
from pressgauge.sources.files import materialize
from pressgauge.sources.schemas import get_schema_ddl
from pressgauge.sources.tables import Table
from tests.compare import (
    fit_reference_logistic,
    brute_force_shapley,
    subset_masks,
    collect_sorted_tuples,
)

NINE = list(FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Synthetic data where tone and RSI drive the label and the Goldstein score drives next-return volatility.

    The UP pair has only positive labels.
    """
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(6000, 9)).astype(np.float32).astype(float), columns=NINE
    )
    pdf["country"], pdf["symbol"] = "ZA", np.repeat(
        ["BIG", "SMALL", "UP"], [5600, 300, 100]
    )
    pdf["bar_time"] = pd.date_range(datetime(2024, 4, 1), periods=6000, freq="min")
    pdf["split"] = np.where(pdf.index % 5 == 0, "test", "train")
    is_up = 2 * pdf.avg_tone - pdf.momentum_rsi + rng.normal(size=6000) / 2 > 0
    pdf["label"] = (is_up | (pdf.symbol == "UP")).astype(int)
    pdf["next_return"] = (
        pdf.avg_tone + (3 + pdf.avg_goldstein / 2) * rng.normal(size=6000) / 3
    ) / 100
    pdf["bar_return"] = pdf.next_return.shift(fill_value=0.0)
    return pdf


@pytest.fixture(scope="module")
def rows(spark, planted):
    return materialize(spark.createDataFrame(pa.table(planted)))


def to_pandas_by_time(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values("bar_time", kind="stable", ignore_index=True)
    )


def test_tree_aggregation_over_shards_counts_each_row_once(rows, planted):
    with cache_as_shards(rows, NINE) as shards:
        for fan_in in (64, 2):
            sums, count = shards.sum(
                lambda _, matrix: [matrix.sum(axis=0), np.array([len(matrix)])], fan_in
            )
            np.testing.assert_allclose(sums, planted[NINE].sum())
            assert count == len(planted) and shards.count > 2


def test_epoch_is_deterministic_after_cache_eviction_or_row_reordering(rows):
    initial_learner = NetworkSettings().learner(len(NINE), seed=42)
    columns = [*NINE, "label"]
    with cache_as_shards(rows, columns, dtype=np.float32) as shards:
        (cached,) = train_epoch(shards, [initial_learner])
        shards.packed.unpersist(blocking=True)
        (recomputed,) = train_epoch(shards, [initial_learner])
    with cache_as_shards(
        rows.repartition(3).sortWithinPartitions("avg_tone"), columns, dtype=np.float32
    ) as shards:
        (reordered,) = train_epoch(shards, [initial_learner])
    np.testing.assert_array_equal(recomputed.state, cached.state)
    np.testing.assert_array_equal(reordered.state, cached.state)


def test_shared_shards_stay_cached_until_last_context_exits(rows, planted):
    with cache_as_shards(rows, NINE, dtype=np.float32) as outer_shards:
        with cache_as_shards(rows, NINE, dtype=np.float32) as inner_shards:
            assert inner_shards.sum(lambda _, matrix: [np.array([len(matrix)])]) == [
                len(planted)
            ]
        assert outer_shards.packed.storageLevel.useMemory
    assert not outer_shards.packed.storageLevel.useMemory


def test_pooled_logistic_models_match_reference_fit(rows, planted):
    for model in logistic.fit_logistic(rows, [NINE, NINE[4:6]], "label"):
        inputs = planted[list(model.features)]
        expected = fit_reference_logistic(inputs, planted.label)(inputs)
        np.testing.assert_allclose(
            to_pandas_by_time(model.score(rows, PAIR_BAR_KEY)).probability,
            expected,
            atol=1e-8,
        )


@pytest.mark.parametrize(
    "task_rows", [100_000, 1000], ids=["in one task", "across blocks"]
)
def test_per_group_logistic_models_match_reference_fit(rows, planted, task_rows):
    models = logistic.fit_logistic_per_group(rows, PAIR_KEY, NINE, "label", task_rows)
    actual = to_pandas_by_time(logistic.score_per_group(rows, models, NINE))
    for _, group in planted.groupby("symbol"):
        expected = fit_reference_logistic(group[NINE], group.label)(group[NINE])
        np.testing.assert_allclose(actual.probability[group.index], expected, atol=1e-8)


def test_tree_attributions_match_exact_shapley_values(spark, small_dir, planted):
    saved_trees = pq.read_table(small_dir / "saved_trees.parquet").to_pylist()
    masks = subset_masks(9)

    def compute_coalition_values(nodes, node_index, row):
        node = nodes[node_index]
        if node["feature"] is None:
            return np.full(len(masks), node["leaf_value"])
        column = NINE.index(node["feature"])
        children = (node["left_child"], node["right_child"])
        left, right = (
            compute_coalition_values(nodes, child, row) for child in children
        )
        weighted_mean = np.average(
            [left, right], axis=0, weights=[nodes[child]["cover"] for child in children]
        )
        return np.where(
            masks[:, column],
            left if row[column] <= node["threshold"] else right,
            weighted_mean,
        )

    matrix = planted[NINE].to_numpy()[:600]
    for family, model in trees.load_ensembles(
        create_small_df(spark, saved_trees, get_schema_ddl("saved_trees")), NINE
    ).items():
        combine = np.sum if family == "boosted" else np.mean
        batch_attributions = model.shapley_values(matrix)
        for row_index in (0, 599):
            coalition_values = combine(
                [
                    compute_coalition_values(tree["nodes"], 0, matrix[row_index])
                    for tree in saved_trees
                    if tree["family"] == family
                ],
                0,
            )
            np.testing.assert_allclose(
                batch_attributions[row_index],
                brute_force_shapley(coalition_values),
                atol=1e-12,
            )
            np.testing.assert_allclose(
                model.shapley_values(matrix[[row_index]])[0],
                batch_attributions[row_index],
                atol=1e-12,
            )
            assert (model.base_value, model.output(matrix)[row_index]) == pytest.approx(
                (coalition_values[0], coalition_values[-1])
            )


def predict_from_stored_weights(saved_network: dict, inputs: np.ndarray) -> np.ndarray:
    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    for layer in saved_network["layers"]:
        input_gate, _, candidate, output_gate = np.split(
            inputs @ np.array(layer["weights"]).T + layer["bias"], 4, axis=-1
        )
        inputs = sigmoid(output_gate) * np.tanh(
            sigmoid(input_gate) * np.tanh(candidate)
        )
    return sigmoid(inputs @ saved_network["head_weights"] + saved_network["head_bias"])


def test_saved_networks_match_reference_scores_and_approximate_shapley_values(
    spark, small_dir, rows, planted
):
    saved_networks = pq.read_table(small_dir / "saved_networks.parquet").to_pylist()
    networks = network.load_networks(
        create_small_df(spark, saved_networks, get_schema_ddl("saved_networks")), NINE
    )
    pair_df = rows.where(f"symbol = 'UP' AND {IS_TEST}")
    matrix = planted.query("symbol == 'UP' and split == 'test'")[NINE].to_numpy()
    scores = to_pandas_by_time(
        network.score_networks(pair_df, networks, NINE, PAIR_BAR_KEY)
    )
    attributions = to_pandas_by_time(
        network.explain_networks(pair_df, networks, NINE, PAIR_BAR_KEY)
    )

    for net in saved_networks:
        expected = predict_from_stored_weights(net, matrix)
        np.testing.assert_allclose(
            scores[scores.network_id == net["network_id"]].probability,
            expected,
            atol=1e-12,
        )
        net_attributions = attributions[attributions.network_id == net["network_id"]]
        coalition_values = (
            predict_from_stored_weights(
                net, np.where(subset_masks(9)[:, None], row, matrix)
            ).mean(axis=1)
            for row in matrix
        )
        estimates = net_attributions.pivot(
            index="bar_time", columns="feature", values="attribution"
        )[NINE].to_numpy()
        errors = np.abs(
            estimates - [brute_force_shapley(values) for values in coalition_values]
        )
        assert errors.mean() < 0.01 and np.quantile(errors, 0.99) < 0.05
        np.testing.assert_allclose(
            net_attributions.base_value, expected.mean(), atol=1e-12
        )


def test_loading_models_with_mismatched_features_raises(spark, small_dir):
    with pytest.raises(ValueError, match="trend_macd"):
        trees.load_ensembles(
            spark.read.parquet(f"{small_dir}/saved_trees.parquet"), NINE[:-1]
        )
    with pytest.raises(ValueError, match="shapes"):
        network.load_networks(
            spark.read.parquet(f"{small_dir}/saved_networks.parquet"), NINE[:-1]
        )


@pytest.mark.parametrize(
    ("architecture", "inputs"),
    [
        (network.GatedArchitecture(3, (4, 5)), 3),
        (attention.AttentionArchitecture(4, 3, 5, 0.0, QUANTILE_LEVELS), 12),
    ],
    ids=["gated", "attention"],
)
def test_gradients_match_finite_differences(architecture, inputs):
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(architecture.initial_parameters(rng))) / 2
    batch = rng.normal(size=(6, inputs + 1))
    batch[:, 2], batch[:, -1] = 1, batch[:, -1] > 0

    def loss(point):
        metrics = architecture.assess(point, batch)
        return (
            metrics[0]
            if isinstance(architecture, network.GatedArchitecture)
            else metrics.sum()
        ) / len(batch)

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    np.testing.assert_allclose(
        architecture.gradient(parameters, batch, rng), expected, atol=1e-6
    )


def assert_quantiles_calibrated(forecasts: pd.DataFrame) -> None:
    test_pdf = forecasts[forecasts.split == "test"]
    levels = np.array(QUANTILE_LEVELS)
    actual = test_pdf[["next_return"]].to_numpy()
    predicted = test_pdf[list(QUANTILE_COLUMNS)].to_numpy()

    def pinball_loss(forecast):
        return np.maximum(
            levels * (actual - forecast), (levels - 1) * (actual - forecast)
        ).mean()

    assert (np.diff(predicted, axis=1) >= 0).all()
    assert pinball_loss(predicted) < 0.8 * pinball_loss(np.quantile(actual, levels))
    np.testing.assert_allclose((actual <= predicted).mean(axis=0), levels, atol=0.05)


def test_attention_learns_lagged_signal(spark, planted):
    lagged_pdf = planted.assign(
        next_return=planted.next_return.shift(2, fill_value=0.0),
        bar_return=0.0,
        split=np.where(planted.index < 4500, "train", "test"),
    )
    df = materialize(spark.createDataFrame(pa.table(lagged_pdf)))
    series = Series.measure(df, PAIR_KEY, ["bar_time"])
    settings = attention.AttentionSettings(history_rows=4, learning_rate=0.01, epochs=8)
    fitted, losses = attention.fit_attention_forecaster(
        df, series, NINE, "next_return", settings, seed=42
    )
    assert len(losses) == 8 and losses[-1] < losses[0]
    reloaded = attention.AttentionForecaster.from_table(fitted.to_table(spark))
    assert_quantiles_calibrated(
        to_pandas_by_time(
            reloaded.forecast(df, series, ["bar_time", "split", "next_return"])
        )
    )


def test_background_samples_cover_every_row_of_a_pair(spark, planted):
    df = spark.createDataFrame(pa.table(planted[planted.symbol != "BIG"]))
    actual = (
        sampling._with_background_samples(
            df, ["avg_tone"], list(PAIR_KEY), PAIR_BAR_KEY, sampling.DEFAULT_SAMPLES
        )
        .toArrow()
        .to_pandas()
    )
    for _, pair in actual.groupby("symbol"):
        assert set(np.concatenate(list(pair.partners))) == set(pair.avg_tone)
        assert {len(set(samples)) for samples in pair.partners} == {
            sampling.DEFAULT_SAMPLES
        }
