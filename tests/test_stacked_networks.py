"""Test that training the gated network on stacked shards matches per-shard training, using synthetic data."""

import numpy as np

from pressgauge.models import selection, shards
from pressgauge.models.descent import train_epoch
from pressgauge.models.selection import NetworkSettings, fit_with_checkpointing


def test_stacked_training_matches_per_shard_states():
    rng = np.random.default_rng(0)
    learner = NetworkSettings().learner(9, seed=42)
    matrices = [rng.random((num_rows, 10), np.float32) for num_rows in (320, 321, 390)]
    per_shard_states = [
        learner.states_after([shard_id], [matrix])[0]
        for shard_id, matrix in enumerate(matrices)
    ]
    np.testing.assert_array_equal(
        learner.states_after(range(3), matrices), per_shard_states
    )


def test_training_stacks_shards_on_fewer_cores_without_changing_history(
    spark, monkeypatch
):
    key_exprs = "'ZA' AS country", "'A' AS symbol", "id AS bar_time"
    df = spark.range(6_000).selectExpr(
        *key_exprs, "sin(id) AS tone", "int(sin(id) > cos(3 * id)) AS label"
    )
    partition_counts = []

    def spy_train_epoch(train_shards, learners):
        partition_counts.append(train_shards.packed.rdd.getNumPartitions())
        return train_epoch(train_shards, learners)

    def get_training_history(cores: int) -> list:
        monkeypatch.setattr(shards, "cores", lambda _: cores)
        return fit_with_checkpointing(
            df, df, ["tone"], "label", NetworkSettings(epochs=2), 42, lambda *_: None
        )

    monkeypatch.setattr(selection, "train_epoch", spy_train_epoch)
    assert get_training_history(cores=1) == get_training_history(cores=4)
    assert partition_counts == [1, 1, 4, 4]
