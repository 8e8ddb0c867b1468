"""Gated network training: basic fitting, best-epoch checkpointing and hyperparameter search."""

import logging
import math
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame

from pressgauge.models.descent import (
    STACKED_SHARDS,
    Learner,
    assess,
    train_epoch,
    train_epochs,
)
from pressgauge.models.network import GatedArchitecture, GatedNetwork
from pressgauge.models.shards import Shards, cache_as_shards

logger = logging.getLogger(__name__)


DEFAULT_TRIALS = 20
TRIAL_EPOCHS = 10
# The first round is never pruned. Later rounds are pruned against the per-epoch median of all completed trials.
TRIALS_PER_ROUND = 5
# Hyperparameter search space. The learning rate is sampled log-uniformly.
HIDDEN_SIZES = (32, 128)
LAYER_COUNTS = (1, 3)
DROPOUTS = (0.0, 0.5)
LEARNING_RATES = (1e-5, 1e-2)


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    hidden_size: int = 64
    num_layers: int = 2
    dropout: float = 0.2
    learning_rate: float = 1e-3
    epochs: int = 30
    batch_rows: int = 32

    def learner(self, inputs: int, seed: int) -> Learner:
        architecture = GatedArchitecture(
            inputs, (self.hidden_size,) * self.num_layers, self.dropout
        )
        return Learner.start(architecture, self.learning_rate, self.batch_rows, seed)


@dataclass(frozen=True)
class Epoch:
    """Metrics for one epoch. ``saved`` is true if its validation accuracy exceeded that of all earlier epochs."""

    epoch: int
    validation_rows: int
    correct_rows: int
    accuracy: float
    train_loss: float
    saved: bool


@dataclass
class Trial:
    """A hyperparameter configuration and its number of correct validation predictions after each completed epoch."""

    trial_no: int
    settings: NetworkSettings
    validation_rows: int
    correct_by_epoch: list[int] = field(default_factory=list)

    @property
    def epochs_run(self) -> int:
        return len(self.correct_by_epoch)

    @property
    def pruned(self) -> bool:
        return self.epochs_run < self.settings.epochs


def fit_network(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: NetworkSettings,
    seed: int,
) -> GatedNetwork:
    """Train for the configured number of epochs and return the final network."""
    with cache_as_shards(rows, [*features, label], dtype=np.float32) as shards:
        learner = train_epochs(
            shards, settings.learner(len(features), seed), settings.epochs
        )[-1]
    return GatedNetwork(tuple(features), learner.architecture, learner.parameters)


def fit_with_checkpointing(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: NetworkSettings,
    seed: int,
    save_checkpoint: Callable[[GatedNetwork, int], object],
) -> list[Epoch]:
    """Train a network, calling ``save_checkpoint(network, epoch)`` whenever validation accuracy reaches a new best.

    Return the training history, which is empty if either DataFrame is empty.
    """
    history: list[Epoch] = []
    learner, best_correct = settings.learner(len(features), seed), 0
    columns = [*features, label]
    with (
        cache_as_shards(
            train_df, columns, dtype=np.float32, per_task=STACKED_SHARDS
        ) as train_shards,
        cache_as_shards(validation_df, columns) as val_shards,
    ):
        while train_shards.rows and val_shards.rows and learner.epoch < settings.epochs:
            (learner,) = train_epoch(train_shards, [learner])
            (loss, _), (_, correct) = (
                assess(shards, [learner])[0] for shards in (train_shards, val_shards)
            )
            accuracy = correct / val_shards.rows
            logger.info(
                "Epoch %d of %d: validation accuracy %.4f",
                learner.epoch,
                settings.epochs,
                accuracy,
            )
            improved, best_correct = bool(correct > best_correct), max(
                correct, best_correct
            )
            if improved:
                save_checkpoint(
                    GatedNetwork(
                        tuple(features), learner.architecture, learner.parameters
                    ),
                    learner.epoch,
                )
            history.append(
                Epoch(
                    learner.epoch,
                    val_shards.rows,
                    int(correct),
                    accuracy,
                    loss / train_shards.rows,
                    improved,
                )
            )
    return history


def search_hyperparameters(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    label: str,
    base: NetworkSettings,
    seed: int,
    num_trials: int = DEFAULT_TRIALS,
) -> list[Trial]:
    """Run a random search with concurrent trials and median pruning. Return no trials if either DataFrame is empty."""
    rng = np.random.default_rng(seed)
    columns = [*features, label]
    with (
        cache_as_shards(train_df, columns, dtype=np.float32) as train_shards,
        cache_as_shards(validation_df, columns) as val_shards,
    ):
        if not train_shards.rows or not val_shards.rows:
            return []
        trials = [
            Trial(trial_no, _sample_settings(base, rng), val_shards.rows)
            for trial_no in range(1, num_trials + 1)
        ]
        for start in range(0, num_trials, TRIALS_PER_ROUND):
            completed_scores = (
                trial.correct_by_epoch for trial in trials[:start] if not trial.pruned
            )
            thresholds = [
                statistics.median(counts) for counts in zip(*completed_scores)
            ] or [0] * TRIAL_EPOCHS
            _run_trials(
                trials[start : start + TRIALS_PER_ROUND],
                train_shards,
                val_shards,
                len(features),
                seed,
                thresholds,
            )
    return trials


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the completed trial with the highest final accuracy. Ties go to the earliest trial."""
    completed = (trial for trial in trials if not trial.pruned)
    return max(completed, key=lambda trial: trial.correct_by_epoch[-1], default=None)


def _sample_settings(
    base: NetworkSettings, rng: np.random.Generator
) -> NetworkSettings:
    return replace(
        base,
        hidden_size=int(rng.integers(*HIDDEN_SIZES, endpoint=True)),
        num_layers=int(rng.integers(*LAYER_COUNTS, endpoint=True)),
        dropout=rng.uniform(*DROPOUTS),
        learning_rate=math.exp(rng.uniform(*map(math.log, LEARNING_RATES))),
        epochs=TRIAL_EPOCHS,
    )


def _run_trials(
    trials: Sequence[Trial],
    train_shards: Shards,
    val_shards: Shards,
    inputs: int,
    seed: int,
    thresholds: Sequence[float],
) -> None:
    """Train the trials in shared passes, pruning any whose correct prediction count is below the epoch's threshold."""
    running = [(trial, trial.settings.learner(inputs, seed)) for trial in trials]
    for threshold in thresholds:
        if not running:
            return
        learners = train_epoch(train_shards, [learner for _, learner in running])
        for (trial, _), (_, correct) in zip(
            running, assess(val_shards, learners), strict=True
        ):
            trial.correct_by_epoch.append(int(correct))
        updated = zip((trial for trial, _ in running), learners, strict=True)
        running = [
            (trial, learner)
            for trial, learner in updated
            if trial.correct_by_epoch[-1] >= threshold
        ]
