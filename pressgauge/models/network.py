"""Gated network: stacked LSTM cells with a sigmoid head, treating each row as a sequence of length one.

The initial state is zero, so the forget gate has no effect and each layer computes
``sigmoid(output) * tanh(sigmoid(input) * tanh(candidate))``. Model tables store all four gates in the standard
order: input, forget, candidate, output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, size

from pressgauge.columns import PAIR_KEY
from pressgauge.models.arrays import apply_models, create_small_df
from pressgauge.models.descent import (
    EVAL_BATCH_ROWS,
    stable_sigmoid,
    unflatten_parameters,
)
from pressgauge.models.sampling import explain_by_sampling
from pressgauge.sources.schemas import get_schema_ddl

# Models are sent to every executor, so cap the total number of weights in a table (about 200 MB).
MAX_WEIGHTS = 25_000_000


@dataclass(frozen=True)
class GatedArchitecture:
    """The layer sizes of a network. Dropout is applied between layers.

    Each layer's parameters form a matrix with the bias in the last column and rows for the input gates, output
    gates and candidates. Activations have one column per example, so each gate is a contiguous block.
    """

    inputs: int
    units: tuple[int, ...]
    dropout: float = 0.0

    @cached_property
    def shapes(self) -> list[tuple[int, int]]:
        widths = (self.inputs, *self.units)
        return [
            *((3 * units, width + 1) for width, units in zip(widths, self.units)),
            (1, widths[-1] + 1),
        ]

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        bounds = [units**-0.5 for units in (*self.units, self.units[-1])]
        layer_params = (
            rng.uniform(-bound, bound, shape)
            for bound, shape in zip(bounds, self.shapes, strict=True)
        )
        return np.concatenate([params.ravel() for params in layer_params])

    def log_odds(self, parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        *layers, head = unflatten_parameters(parameters, self.shapes)
        activations = inputs.T
        for layer in layers:
            _, output_gate, _, cell = _compute_gates(layer, activations)
            activations = output_gate * cell
        return head[0, :-1] @ activations + head[0, -1]

    def assess(self, parameters: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return the total cross-entropy and correct prediction count. The forward pass uses ``matrix``'s dtype."""
        log_odds = self.log_odds(
            parameters.astype(matrix.dtype), matrix[:, :-1]
        ).astype(float)
        labels = matrix[:, -1]
        return np.array(
            [
                np.sum(np.logaddexp(0, log_odds) - labels * log_odds),
                np.sum((log_odds > 0) == labels),
            ]
        )

    def gradient(
        self, parameters: np.ndarray, batch: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the batch's mean cross-entropy by backpropagation."""
        *layers, head = unflatten_parameters(parameters, self.shapes)
        activations, cache = batch[..., :-1].mT, []
        for depth, layer in enumerate(layers):
            dropout_mask = None
            if depth and self.dropout:
                dropout_mask = (
                    rng.random(activations.shape, np.float32) >= self.dropout
                ) / np.float32(1 - self.dropout)
                activations = activations * dropout_mask
            gates = _compute_gates(layer, activations)
            cache.append((activations, dropout_mask, gates))
            activations = gates[1] * gates[3]

        gradient = np.empty_like(parameters)
        *layer_grads, head_grad = unflatten_parameters(gradient, self.shapes)
        delta = (
            stable_sigmoid(head[..., :-1] @ activations + head[..., -1:])
            - batch[..., -1:].mT
        ) / batch.shape[-2]
        head_grad[..., :-1], head_grad[..., -1] = delta @ activations.mT, delta.sum(
            axis=-1
        )
        output_grad = _backprop_to_inputs(head, delta)
        output_mask = None
        for layer, layer_grad, (activations, dropout_mask, gates) in zip(
            layers[::-1], layer_grads[::-1], cache[::-1], strict=True
        ):
            output_grad *= gates[1]
            if output_mask is not None:
                output_grad *= output_mask
            delta = _backprop_through_gates(output_grad, *gates)
            np.matmul(delta, activations.mT, out=layer_grad[..., :-1])
            layer_grad[..., -1] = delta.sum(axis=-1)
            if layer is not layers[0]:
                output_grad = _backprop_to_inputs(layer, delta)
                output_mask = dropout_mask
        return gradient


def _backprop_to_inputs(layer: np.ndarray, delta: np.ndarray) -> np.ndarray:
    weights = layer[..., :-1].mT
    return weights.dot(delta) if weights.ndim == 2 else weights @ delta


def _backprop_through_gates(
    output_grad: np.ndarray,
    input_gate: np.ndarray,
    output_gate: np.ndarray,
    candidate: np.ndarray,
    cell: np.ndarray,
) -> np.ndarray:
    """Backpropagate through the outputs of :func:`_compute_gates`, overwriting the gates' shared buffer in place."""
    delta = candidate.base
    candidate_grad = cell * cell
    np.subtract(1, candidate_grad, out=candidate_grad)
    candidate_grad *= output_grad
    candidate_grad *= input_gate
    input_gate_factor = candidate_grad * candidate
    output_grad *= cell
    candidate *= candidate
    np.subtract(1, delta, out=delta)
    input_gate *= input_gate_factor
    output_gate *= output_grad
    candidate *= candidate_grad
    return delta


def _compute_gates(
    layer: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a layer's input gate, output gate, candidate and tanh of the cell state."""
    units = layer.shape[-2] // 3
    preactivations = layer[..., :-1] @ inputs
    preactivations += layer[..., -1:]
    # Sigmoid is a rescaled tanh, so a single in-place tanh call covers both gates and the candidate.
    gates = preactivations[..., : 2 * units, :]
    candidate = preactivations[..., 2 * units :, :]
    gates *= 0.5
    np.tanh(preactivations, out=preactivations)
    gates *= 0.5
    gates += 0.5
    input_gate = gates[..., :units, :]
    output_gate = gates[..., units:, :]
    cell = input_gate * candidate
    return input_gate, output_gate, candidate, np.tanh(cell, out=cell)


@dataclass(frozen=True)
class GatedNetwork:
    """A fitted network and its feature names in input order."""

    features: tuple[str, ...]
    layers: GatedArchitecture
    parameters: np.ndarray

    @classmethod
    def from_table(cls, model_df: DataFrame, features: Sequence[str]) -> "GatedNetwork":
        (network,) = load_networks(model_df, features).values()
        return network

    def to_table(self, spark: SparkSession, network_id: str = "network") -> DataFrame:
        *layers, head = unflatten_parameters(
            self.parameters.astype(float), self.layers.shapes
        )
        layer_records = []
        for layer in layers:
            input_gate, output_gate, candidate = np.split(layer, 3)
            lstm_params = np.concatenate(
                [input_gate, np.zeros_like(input_gate), candidate, output_gate]
            )
            layer_records.append(
                {"weights": lstm_params[:, :-1].tolist(), "bias": lstm_params[:, -1]}
            )
        row = {
            "network_id": network_id,
            "layers": layer_records,
            "head_weights": head[0, :-1],
            "head_bias": head[0, -1],
        }
        return create_small_df(spark, [row], get_schema_ddl("saved_networks"))

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of the positive class (a rise), computed in ``matrix``'s dtype."""
        parameters = self.parameters.astype(matrix.dtype)
        batches = np.split(matrix, range(EVAL_BATCH_ROWS, len(matrix), EVAL_BATCH_ROWS))
        return stable_sigmoid(
            np.concatenate(
                [self.layers.log_odds(parameters, batch) for batch in batches]
            )
        )

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return score_networks(df, {"network": self}, self.features, keep).drop(
            "network_id"
        )

    def explain(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return explain_networks(df, {"network": self}, self.features, keep).drop(
            "network_id"
        )


def load_networks(
    models_df: DataFrame, features: Sequence[str]
) -> dict[str, GatedNetwork]:
    """Load networks keyed by ID. Raise ``ValueError`` if the table is too large or a network has mismatched shapes."""
    num_weights = (
        models_df.agg(F.sum(size(flatten(flatten("layers.weights"))))).first()[0] or 0
    )
    if num_weights > MAX_WEIGHTS:
        raise ValueError(
            f"The stored networks have {num_weights:,} weights, more than the limit of {MAX_WEIGHTS:,}"
        )
    rows = models_df.toArrow().sort_by("network_id").to_pylist()
    return {row["network_id"]: _parse_network(row, tuple(features)) for row in rows}


def score_networks(
    df: DataFrame,
    networks: Mapping[str, GatedNetwork],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the predicted ``probability`` for each input row and ``network_id``."""
    scored_df = apply_models(df, networks, features, GatedNetwork.probability, keep)
    return scored_df.select(
        col("model").alias("network_id"), *keep, col("values")[0].alias("probability")
    )


def explain_networks(
    df: DataFrame,
    networks: Mapping[str, GatedNetwork],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Estimate Shapley values of each network's probability, using rows of the same pair as background data."""
    predict_fns = {
        network_id: network.probability for network_id, network in networks.items()
    }
    return explain_by_sampling(
        df, predict_fns, features, PAIR_KEY, keep
    ).withColumnRenamed("model", "network_id")


def _parse_network(row: dict, features: tuple[str, ...]) -> GatedNetwork:
    shape_error = ValueError(
        f"The shapes of network {row['network_id']!r} do not fit each other or the features"
    )
    width, units, layer_params = len(features), [], []
    for layer in row["layers"]:
        weights, bias = layer["weights"], layer["bias"]
        if (
            not bias
            or len(bias) % 4
            or len(weights) != len(bias)
            or any(len(weight_row) != width for weight_row in weights)
        ):
            raise shape_error
        input_gate, _, candidate, output_gate = np.split(
            np.column_stack([weights, bias]), 4
        )
        layer_params.append(
            np.concatenate([input_gate, output_gate, candidate]).ravel()
        )
        width = len(input_gate)
        units.append(width)
    if len(row["head_weights"]) != width:
        raise shape_error
    parameters = np.concatenate(
        [*layer_params, row["head_weights"], [row["head_bias"]]]
    )
    return GatedNetwork(
        features, GatedArchitecture(len(features), tuple(units)), parameters
    )
