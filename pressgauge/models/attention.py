"""An attention-based sequence forecaster with seven quantile outputs.

The model is a compact variant of the Temporal Fusion Transformer (Lim et al., 2021): learned gates perform variable
selection at each time step, the latest step attends to the recent ones, and a gated residual unit feeds the quantile
head. Spark builds each row's history with a window, and training is data-parallel over all (history, target) pairs.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, asinh, coalesce, col, concat, lit

from pressgauge.columns import QUANTILE_COLUMNS, QUANTILE_LEVELS
from pressgauge.models.arrays import create_small_df, with_computed_columns
from pressgauge.models.descent import (
    EVAL_BATCH_ROWS,
    STACKED_SHARDS,
    Learner,
    assess,
    stable_sigmoid,
    unflatten_parameters,
    train_epoch,
)
from pressgauge.models.quantiles import outcome_quantiles
from pressgauge.models.shards import cache_as_shards
from pressgauge.operators.series import SeriesWindows, Series
from pressgauge.operators.splits import IS_TEST, IS_TRAIN

logger = logging.getLogger(__name__)

LEVELS = np.array(QUANTILE_LEVELS, np.float32)


@dataclass(frozen=True)
class AttentionSettings:
    history_rows: int = 16
    hidden_size: int = 16
    dropout: float = 0.1
    learning_rate: float = 1e-3
    epochs: int = 30
    batch_rows: int = 32


class _ForwardCache(NamedTuple):
    """Activations from the forward pass, cached for backpropagation."""

    steps: np.ndarray
    selection: np.ndarray
    selected: np.ndarray
    encoded: np.ndarray
    query: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    gate: np.ndarray
    update: np.ndarray
    fused: np.ndarray
    forecasts: np.ndarray


@dataclass(frozen=True)
class AttentionArchitecture:
    """The forecaster's network. A history has ``length`` time steps of ``inputs`` values each, latest first.

    The last value of a step is the padding mask: 1 normally, or 0 before the start of the series. It also serves as
    the bias input.
    """

    length: int
    inputs: int
    hidden: int
    dropout: float
    first_forecasts: Sequence[float]

    @cached_property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the selection, encoding, position, query, fusion and head weight matrices."""
        inputs, hidden = self.inputs, self.hidden
        fusion_shape = (2 * hidden + 1, 2 * hidden)
        head_shape = (hidden + 1, len(LEVELS))
        return [
            (inputs, inputs),
            (inputs, hidden),
            (self.length, hidden),
            (hidden, hidden),
            fusion_shape,
            head_shape,
        ]

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        """Return random weights, with the output head initialized to the best constant forecast."""
        *backbone, head = (
            rng.uniform(-1, 1, shape) / np.sqrt(shape[0]) for shape in self.shapes
        )
        head[:-1], head[-1] = 0, self.first_forecasts
        return np.concatenate([weights.ravel() for weights in (*backbone, head)])

    def forward(
        self,
        parameters: np.ndarray,
        histories: np.ndarray,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> _ForwardCache:
        w_select, w_encode, w_position, w_query, w_fuse, w_head = unflatten_parameters(
            parameters, self.shapes
        )
        sequence_shape = (*histories.shape[:-1], self.length)
        steps = histories.reshape(*histories.shape[:-2], -1, self.inputs)
        selection = _sigmoid_in_place(steps @ w_select)
        selected = selection * steps
        encoded = (selected @ w_encode).reshape(*sequence_shape, self.hidden)
        encoded += w_position[..., None, :, :]
        latest = np.tanh(encoded, out=encoded)[..., 0, :]
        query = latest @ w_query / self.hidden**0.5
        scores = np.where(
            steps[..., -1].reshape(sequence_shape) > 0,
            (encoded @ query[..., None])[..., 0],
            -np.inf,
        )
        attention = np.exp(scores - scores.max(axis=-1, keepdims=True))
        attention /= attention.sum(axis=-1, keepdims=True)
        context = np.concatenate(
            [(attention[..., None, :] @ encoded)[..., 0, :], latest], axis=-1
        )
        projected = context @ w_fuse[..., :-1, :] + w_fuse[..., -1:, :]
        gate = stable_sigmoid(projected[..., : self.hidden])
        update = projected[..., self.hidden :]
        fused = latest + dropout_mask * gate * update
        forecasts = fused @ w_head[..., :-1, :] + w_head[..., -1:, :]
        return _ForwardCache(
            steps,
            selection,
            selected,
            encoded,
            query,
            attention,
            context,
            gate,
            update,
            fused,
            forecasts,
        )

    def assess(self, parameters: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return the total pinball loss for each quantile level."""
        errors = matrix[:, -1:] - self.forward(parameters, matrix[:, :-1]).forecasts
        return np.maximum(LEVELS * errors, (LEVELS - 1) * errors).sum(axis=0)

    def gradient(
        self, parameters: np.ndarray, batch: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the gradient of the pinball loss, summed over quantile levels and averaged over the batch."""
        hidden = self.hidden
        batch_shape = batch.shape[:-1]
        _, w_encode, _, w_query, w_fuse, w_head = unflatten_parameters(
            parameters, self.shapes
        )
        dropout_mask = (
            rng.random((*batch_shape, hidden), np.float32) >= self.dropout
        ) / np.float32(1 - self.dropout)
        cache = self.forward(parameters, batch[..., :-1], dropout_mask)
        gradient = np.empty_like(parameters)
        dw_select, dw_encode, dw_position, dw_query, dw_fuse, dw_head = (
            unflatten_parameters(gradient, self.shapes)
        )

        d_forecasts = ((cache.forecasts > batch[..., -1:]) - LEVELS) / batch_shape[-1]
        dw_head[..., :-1, :], dw_head[..., -1, :] = (
            cache.fused.mT @ d_forecasts,
            d_forecasts.sum(axis=-2),
        )
        d_fused = d_forecasts @ w_head[..., :-1, :].mT
        d_update = d_fused * dropout_mask * cache.gate
        d_projected = np.concatenate(
            [d_update * cache.update * (1 - cache.gate), d_update], axis=-1
        )
        dw_fuse[..., :-1, :], dw_fuse[..., -1, :] = (
            cache.context.mT @ d_projected,
            d_projected.sum(axis=-2),
        )
        d_context = d_projected @ w_fuse[..., :-1, :].mT

        d_attention = (cache.encoded @ d_context[..., :hidden, None])[..., 0]
        d_scores = cache.attention * (
            d_attention - (cache.attention * d_attention).sum(axis=-1, keepdims=True)
        )
        d_query = (d_scores[..., None, :] @ cache.encoded)[..., 0, :] / hidden**0.5
        dw_query[:] = cache.encoded[..., 0, :].mT @ d_query
        d_encoded = np.einsum(
            "...i,...j->...ij", cache.attention, d_context[..., :hidden]
        )
        d_encoded += np.einsum("...i,...j->...ij", d_scores, cache.query)
        d_encoded[..., 0, :] += d_fused + d_context[..., hidden:] + d_query @ w_query.mT

        # From here on, the largest cached activations are overwritten and reused as scratch buffers.
        encoded_squared = np.square(cache.encoded, out=cache.encoded)
        d_encoded *= np.subtract(1, encoded_squared, out=encoded_squared)
        dw_position[:] = d_encoded.sum(axis=-3)
        d_encoded = d_encoded.reshape(*batch_shape[:-1], -1, hidden)
        dw_encode[:] = cache.selected.mT @ d_encoded
        d_selection = d_encoded @ w_encode.mT
        d_selection *= cache.selected
        d_selection *= np.subtract(1, cache.selection, out=cache.selection)
        dw_select[:] = cache.steps.mT @ d_selection
        return gradient


def _sigmoid_in_place(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to ``logits`` in place."""
    logits *= 0.5
    np.tanh(logits, out=logits)
    logits *= 0.5
    logits += 0.5
    return logits


def with_history(
    df: DataFrame, series: Series, features: Sequence[str], scale: float, length: int
) -> DataFrame:
    """Add a zero-padded ``history`` column: the features, return and absolute return of this and preceding rows.

    Inputs are transformed with ``asinh`` so that a single outlier bar cannot dominate.
    """
    bar_return = asinh(col("bar_return") / scale)
    step_cols = [*map(asinh, features), bar_return, F.abs(bar_return), lit(1.0)]
    padding = array_repeat(lit(0).cast("float"), len(step_cols))

    def add_history(part_df: DataFrame, windows: SeriesWindows) -> DataFrame:
        steps_df = part_df.withColumn("history", array(*step_cols).cast("array<float>"))
        lagged_steps = (
            coalesce(windows.lag("history", offset), padding)
            for offset in range(1, length)
        )
        return steps_df.withColumn("history", concat("history", *lagged_steps))

    return series.route(
        df, lambda part_df, plan: plan.sliding(part_df, add_history, before=length - 1)
    )


@dataclass(frozen=True)
class AttentionForecaster:
    """A fitted forecaster that operates on returns divided by ``scale``."""

    features: tuple[str, ...]
    scale: float
    layers: AttentionArchitecture
    parameters: np.ndarray

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "AttentionForecaster":
        row = model_df.first()
        architecture = AttentionArchitecture(**row["layers"].asDict())
        return cls(
            tuple(row["features"]),
            row["scale"],
            architecture,
            np.array(row["parameters"], np.float32),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        layers_ddl = "struct<length:int,inputs:int,hidden:int,dropout:double,first_forecasts:array<double>>"
        schema = f"features array<string>, scale double, layers {layers_ddl}, parameters array<float>"
        return create_small_df(spark, [asdict(self)], schema)

    def forecast(self, df: DataFrame, series: Series, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the seven quantile forecasts of the next return, in ascending order."""

        def predict_quantiles(histories: np.ndarray) -> np.ndarray:
            batches = np.split(
                histories, range(EVAL_BATCH_ROWS, len(histories), EVAL_BATCH_ROWS)
            )
            forecasts = np.concatenate(
                [
                    self.layers.forward(self.parameters, batch).forecasts
                    for batch in batches
                ]
            )
            return self.scale * np.sort(forecasts, axis=1).T

        history_df = with_history(
            df, series, self.features, self.scale, self.layers.length
        )
        output_ddl = ", ".join(f"{name} double" for name in QUANTILE_COLUMNS)
        return with_computed_columns(
            history_df, ["history"], output_ddl, predict_quantiles, keep
        )


def fit_attention_forecaster(
    df: DataFrame,
    series: Series,
    features: Sequence[str],
    target_col: str,
    settings: AttentionSettings,
    seed: int,
) -> tuple[AttentionForecaster, list[float]]:
    """Fit a forecaster on the training split of ``df``, which must contain the features and each row's ``bar_return``.

    Also return the mean pinball loss on the test split after each epoch. That loss never affects training.
    """
    baseline_quantiles, scale = outcome_quantiles(df.filter(IS_TRAIN), target_col)
    length = settings.history_rows
    n_inputs = len(features) + 3
    initial_forecasts = [quantile / scale for quantile in baseline_quantiles]
    architecture = AttentionArchitecture(
        length, n_inputs, settings.hidden_size, settings.dropout, initial_forecasts
    )
    learner = Learner.start(
        architecture, settings.learning_rate, settings.batch_rows, seed
    )
    history_df = with_history(df, series, features, scale, length).withColumn(
        "_scaled", col(target_col) / scale
    )
    columns = ["history", "_scaled"]
    width = length * n_inputs + 1
    losses = []
    cache_shards = partial(
        cache_as_shards,
        columns=columns,
        dtype=np.float32,
        width=width,
        per_task=STACKED_SHARDS,
    )
    with cache_shards(history_df.filter(IS_TRAIN)) as train_shards, cache_shards(
        history_df.filter(IS_TEST)
    ) as test_shards:
        # The pinball loss gradient does not vanish near the optimum, so the learning rate must decay to converge.
        for rate in np.linspace(
            settings.learning_rate, 0, settings.epochs, endpoint=False
        ):
            (learner,) = train_epoch(
                train_shards, [replace(learner, learning_rate=float(rate))]
            )
            for quantile_losses in assess(test_shards, [learner]):
                losses.append(float(scale * quantile_losses.mean() / test_shards.rows))
                logger.info(
                    "Epoch %d of %d: validation loss %.6g",
                    learner.epoch,
                    settings.epochs,
                    losses[-1],
                )
    return (
        AttentionForecaster(tuple(features), scale, architecture, learner.parameters),
        losses,
    )
