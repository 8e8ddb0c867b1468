"""Data-parallel mini-batch training with Adam.

In each epoch, every shard trains a model replica on its own rows, and the replicas are then averaged, weighted by row
count. Each epoch is one Spark job, which several models can share. Mini-batches are so small that NumPy call overhead
rivals the arithmetic, so the shards in a task are stacked and updated together. This does not affect the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

from pressgauge.models.shards import Shards

# Adam defaults: the decay rates of the first and second moments, and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8
# Rows per forward pass when evaluating a whole shard, sized to fit in the CPU cache.
EVAL_BATCH_ROWS = 512
# Maximum number of shards a task holds at once. A higher value would use more memory for little speedup.
STACKED_SHARDS = 8


class Architecture(Protocol):
    """A differentiable model with a flat parameter array. The last column of an input matrix is the target.

    ``gradient`` also accepts stacked parameters with stacked batches, in which case its random draws are stacked too.
    """

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray: ...

    def gradient(
        self, parameters: np.ndarray, batch: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray: ...

    def assess(self, parameters: np.ndarray, matrix: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class _StackedRandom:
    """Random number generator that fills each slice along the first axis from a separate generator."""

    generators: Sequence[np.random.Generator]

    def random(self, shape: tuple[int, ...], dtype: type) -> np.ndarray:
        samples = np.empty(shape, dtype)
        for index, generator in enumerate(self.generators):
            generator.random(dtype=dtype, out=samples[index])
        return samples


@dataclass(frozen=True)
class Learner:
    """Training state after ``epoch`` epochs. The rows of ``state`` are the parameters and Adam's two moments."""

    architecture: Architecture
    learning_rate: float
    batch_rows: int
    seed: int
    state: np.ndarray
    epoch: int = 0

    @classmethod
    def start(
        cls,
        architecture: Architecture,
        learning_rate: float,
        batch_rows: int,
        seed: int,
    ) -> "Learner":
        parameters = architecture.initial_parameters(np.random.default_rng(seed))
        state = np.zeros((3, len(parameters)), np.float32)
        state[0] = parameters
        return cls(architecture, learning_rate, batch_rows, seed, state)

    @property
    def parameters(self) -> np.ndarray:
        return self.state[0]

    def states_after(
        self, shard_ids: Sequence[int], matrices: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each shard's state after one pass over its rows. A retried task samples the same batches."""
        batch_size = self.batch_rows
        rngs = [
            np.random.default_rng([self.seed, self.epoch, shard_id])
            for shard_id in shard_ids
        ]
        permutations = [
            rng.permutation(len(matrix))
            for rng, matrix in zip(rngs, matrices, strict=True)
        ]
        schedules = [
            self._rates(math.ceil(len(matrix) / batch_size)) for matrix in matrices
        ]
        states = np.stack([self.state] * len(matrices), axis=1)

        # Vectorize across shards while all of them have a full batch, then run each shard's remaining steps separately.
        n_stacked_steps = (
            min(map(len, matrices)) // batch_size if len(matrices) > 1 else 0
        )
        stacked_rng = _StackedRandom(rngs)
        for step, rate in enumerate(
            np.stack(
                [schedule[:n_stacked_steps, None] for schedule in schedules], axis=1
            )
        ):
            batch_slice = slice(step * batch_size, (step + 1) * batch_size)
            batches = np.array(
                [
                    matrix.take(perm[batch_slice], axis=0)
                    for matrix, perm in zip(matrices, permutations)
                ]
            )
            _adam_step(
                *states,
                self.architecture.gradient(states[0], batches, stacked_rng),
                rate
            )
        for state, matrix, perm, schedule, rng in zip(
            zip(*states), matrices, permutations, schedules, rngs
        ):
            for step in range(n_stacked_steps, len(schedule)):
                batch = matrix.take(
                    perm[step * batch_size : (step + 1) * batch_size], axis=0
                )
                _adam_step(
                    *state,
                    self.architecture.gradient(state[0], batch, rng),
                    schedule[step]
                )
        return states.swapaxes(0, 1)

    def _rates(self, n_steps: int) -> np.ndarray:
        """Return the learning rate for each step of this epoch, with Adam's bias correction applied."""
        timesteps = range(self.epoch * n_steps + 1, (self.epoch + 1) * n_steps + 1)
        rates = [
            self.learning_rate
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
            for step in timesteps
        ]
        return np.array(rates, self.state.dtype)


def _adam_step(
    parameters: np.ndarray,
    mean: np.ndarray,
    square: np.ndarray,
    gradient: np.ndarray,
    rate: np.ndarray | float,
) -> None:
    """Apply one Adam update in place. ``gradient`` is reused as a scratch buffer so the arrays stay in CPU cache."""
    delta = gradient - mean
    delta *= 1 - MEAN_DECAY
    mean += delta
    gradient *= gradient
    gradient -= square
    gradient *= 1 - SQUARE_DECAY
    square += gradient
    denominator = np.sqrt(square, out=gradient)
    denominator += EPSILON
    np.multiply(mean, rate, out=delta)
    delta /= denominator
    parameters -= delta


def train_epoch(shards: Shards, learners: Sequence[Learner]) -> list[Learner]:
    """Train each learner for one epoch over all rows and return the updated learners."""
    if not shards.rows:
        return [replace(learner, epoch=learner.epoch + 1) for learner in learners]

    def compute_weighted_states(
        shard_ids: Sequence[int], matrices: Sequence[np.ndarray]
    ) -> Iterator[list[np.ndarray]]:
        for learner in learners:
            yield [
                len(matrix) * state
                for matrix, state in zip(
                    matrices, learner.states_after(shard_ids, matrices)
                )
            ]

    weighted_sums = shards.sum_together(compute_weighted_states)
    return [
        replace(
            learner,
            state=(total / shards.rows).astype(np.float32).reshape(3, -1),
            epoch=learner.epoch + 1,
        )
        for learner, total in zip(learners, weighted_sums, strict=True)
    ]


def train_epochs(shards: Shards, learner: Learner, epochs: int) -> list[Learner]:
    """Train for ``epochs`` more epochs and return a snapshot of the learner after each one."""
    history = []
    for _ in range(epochs):
        (learner,) = train_epoch(shards, [learner])
        history.append(learner)
    return history


def assess(shards: Shards, learners: Sequence[Learner]) -> list[np.ndarray]:
    """Return each learner's evaluation metrics, as defined by its architecture and summed over all rows."""
    models = [(learner.architecture, learner.parameters) for learner in learners]

    def evaluate_shard(_: int, matrix: np.ndarray) -> list[np.ndarray]:
        batches = np.split(matrix, range(EVAL_BATCH_ROWS, len(matrix), EVAL_BATCH_ROWS))
        return [
            sum(architecture.assess(parameters, batch) for batch in batches)
            for architecture, parameters in models
        ]

    return shards.sum(evaluate_shard)


def unflatten_parameters(
    parameters: np.ndarray, shapes: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Split a flat parameter array, or a stack of them, into matrix views with the given shapes."""
    views = []
    offset = 0
    leading_dims = parameters.shape[:-1]
    for n_rows, n_cols in shapes:
        views.append(
            parameters[..., offset : offset + n_rows * n_cols].reshape(
                *leading_dims, n_rows, n_cols
            )
        )
        offset += n_rows * n_cols
    return views


def stable_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid via ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
