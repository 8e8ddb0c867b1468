"""Newton's method for linear models.

The loss, gradient and Hessian are sums over rows, so each step is one distributed aggregation. The solver converges
to near machine precision in about six passes over the data, and multiple models can share those passes.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from pressgauge.models.shards import Shards

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# Evaluate shards in chunks of this many rows so that intermediate arrays fit in the CPU cache.
CHUNK_ROWS = 1024

# Maps each row's linear predictor and target to its loss and the first and second derivatives w.r.t. the predictor.
LossFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


class Search(NamedTuple):
    """Solver state: the next ``point`` to evaluate (intercept first), and the best point and objective so far."""

    point: Sequence[float]
    best_point: Sequence[float]
    best_objective: float = math.inf
    steps: int = 0
    done: bool = False

    @classmethod
    def start(cls, intercept: float, num_features: int) -> "Search":
        """Initialize all weights to zero. An infinite intercept denotes a single-class model that needs no fitting."""
        point = [intercept, *[0.0] * num_features]
        return cls(point, point, done=math.isinf(intercept))

    def advance(self, sums: np.ndarray, tolerance: float) -> "Search":
        """Take a Newton step given the output of :func:`compute_loss_sums` at ``point``.

        The objective includes an L2 penalty of half the sum of squared weights. If it got worse, backtrack instead.
        """
        point = np.asarray(self.point)
        num_params = len(self.point)
        penalty = np.r_[0.0, np.ones(num_params - 1)]
        objective = sums[0] + penalty @ point**2 / 2
        if self.steps >= MAX_ITERATIONS:
            logger.warning(
                "A linear model had not converged after %d steps", MAX_ITERATIONS
            )
            return self._replace(point=self.best_point, done=True)
        if not objective <= self.best_objective * (1 + 1e-12):
            return self._replace(
                point=list((point + self.best_point) / 2), steps=self.steps + 1
            )
        hessian = sums[1 + num_params :].reshape(num_params, num_params) + np.diag(
            penalty + 1e-12
        )
        step = np.linalg.solve(hessian, sums[1 : 1 + num_params] + penalty * point)
        return Search(
            list(point - step),
            self.point,
            objective,
            self.steps + 1,
            bool(np.abs(step).max() < tolerance),
        )


def compute_loss_sums(
    loss_fn: LossFunction,
    inputs: np.ndarray,
    targets: np.ndarray,
    point: Sequence[float],
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian at ``point``, summed over the given rows."""
    design_matrix = np.column_stack([np.ones(len(inputs)), inputs])
    losses, grad, hess = loss_fn(design_matrix @ np.asarray(point), targets)
    return np.concatenate(
        [
            [losses.sum()],
            grad @ design_matrix,
            ((design_matrix.T * hess) @ design_matrix).ravel(),
        ]
    )


@dataclass(frozen=True)
class LinearProblem:
    """A linear model to fit on shards whose last column is the target.

    ``inputs`` are the feature column indices. If ``part`` is set, only rows with that value in the first column
    are used.
    """

    loss: LossFunction
    inputs: Sequence[int]
    first_intercept: float
    part: int | None = None

    def sums(self, matrix: np.ndarray, point: Sequence[float]) -> np.ndarray:
        rows = matrix if self.part is None else matrix[matrix[:, 0] == self.part]
        feature_indices = np.array(self.inputs, int)
        chunks = np.split(rows, range(CHUNK_ROWS, len(rows), CHUNK_ROWS))
        return sum(
            compute_loss_sums(self.loss, chunk[:, feature_indices], chunk[:, -1], point)
            for chunk in chunks
        )


def solve_problems(
    shards: Shards, problems: Sequence[LinearProblem], tolerance: float
) -> list[Sequence[float]]:
    """Return each problem's optimal coefficients, intercept first. Unsolved problems share each pass over the data."""
    states = [
        Search.start(problem.first_intercept, len(problem.inputs))
        for problem in problems
    ]
    while unsolved := [i for i, state in enumerate(states) if not state.done]:
        requests = [(problems[i], states[i].point) for i in unsolved]
        for i, sums in zip(
            unsolved, shards.sum(partial(_evaluate_problems, requests)), strict=True
        ):
            states[i] = states[i].advance(sums, tolerance)
    return [state.point for state in states]


def _evaluate_problems(
    requests: list[tuple[LinearProblem, Sequence[float]]], _: int, matrix: np.ndarray
) -> list[np.ndarray]:
    return [problem.sums(matrix, point) for problem, point in requests]
