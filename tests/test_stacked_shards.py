"""Test that shards in the same task batch their gradient steps without changing the model, using synthetic data."""

import numpy as np
from pyspark.sql.functions import spark_partition_id

from pressgauge.models import shards
from pressgauge.models.attention import AttentionArchitecture, with_history
from pressgauge.models.descent import Learner, train_epoch
from pressgauge.operators.series import Series
from tests.compare import collect_sorted_tuples

LAYERS = AttentionArchitecture(
    length=4, inputs=3, hidden=8, dropout=0.1, first_forecasts=[0.0] * 7
)


def test_stacked_training_batches_gradient_calls_and_matches_per_shard_states(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    calls = []
    original_gradient = AttentionArchitecture.gradient
    matrices = [rng.random((num_rows, 13), np.float32) for num_rows in (320, 321, 390)]
    learner = Learner.start(LAYERS, 1e-2, 32, seed=42)
    per_shard_states = [
        learner.states_after([shard_id], [matrix])[0]
        for shard_id, matrix in enumerate(matrices)
    ]

    monkeypatch.setattr(
        AttentionArchitecture,
        "gradient",
        lambda *args: calls.append(1) or original_gradient(*args),
    )
    np.testing.assert_array_equal(
        learner.states_after(range(3), matrices), per_shard_states
    )
    assert len(calls) == 10 + 1 + 3


def test_shard_sizes_and_model_are_independent_of_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(shards, "cores", lambda _: 1)
    columns = [f"x{i}" for i in range(13)]
    df = spark.range(12_000).selectExpr(
        "id", *(f"1.1 + sin(id * {i}) AS x{i}" for i in range(13))
    )

    def train(shards_per_task: int) -> tuple:
        with shards.cache_as_shards(
            df, columns, ["id"], np.float32, per_task=shards_per_task
        ) as cached:
            (learner,) = train_epoch(cached, [Learner.start(LAYERS, 1e-2, 32, seed=42)])
            return (
                cached.packed.rdd.getNumPartitions(),
                collect_sorted_tuples(cached.packed.select("shard", "rows")),
                learner.state,
            )

    partition_counts, shard_sizes, states = zip(train(1), train(3))
    assert partition_counts == (8, 3)
    assert (
        shard_sizes[0]
        == shard_sizes[1]
        == collect_sorted_tuples(
            shards.repartition_deterministically(df, 8, ["id"])
            .groupBy(spark_partition_id())
            .count()
        )
    )
    np.testing.assert_array_equal(*states)


def test_history_is_ordered_newest_first_and_zero_padded(spark):
    df = spark.range(4).selectExpr(
        "'A' AS symbol", "id AS bar_time", "sinh(id) AS tone", "sinh(-2) AS bar_return"
    )
    history_df = with_history(
        df, Series.measure(df, ["symbol"], ["bar_time"]), ["tone"], scale=1.0, length=3
    )
    expected = [
        [[row - lag, -2, 2, 1] if lag <= row else [0] * 4 for lag in range(3)]
        for row in range(4)
    ]
    histories = [
        history
        for _, history in collect_sorted_tuples(
            history_df.select("bar_time", "history")
        )
    ]
    np.testing.assert_allclose(histories, np.reshape(expected, (4, -1)), rtol=1e-6)
