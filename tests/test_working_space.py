"""Test peak memory of the inner training loops on synthetic data. Their speed depends on small temporary arrays."""

import tracemalloc

import numpy as np

from pressgauge.models import descent
from pressgauge.models.logistic import log_loss
from pressgauge.models.newton import LinearProblem, compute_loss_sums
from pressgauge.models.selection import NetworkSettings

LEARNER = NetworkSettings().learner(inputs=9, seed=42)


def make_labelled_rows(num_rows: int, width: int, dtype: type) -> np.ndarray:
    features = np.random.default_rng(0).normal(size=(num_rows, width))
    return np.column_stack([features, features[:, 0] > 0]).astype(dtype)


def measure_peak_bytes(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_evaluation_does_not_upcast_training_rows():
    evaluate = LEARNER.architecture.assess
    matrix = make_labelled_rows(512, 9, np.float32)
    float64_matrix = matrix.astype(float)
    np.testing.assert_allclose(
        evaluate(LEARNER.parameters, matrix),
        evaluate(LEARNER.parameters, float64_matrix),
        rtol=1e-7,
    )
    assert measure_peak_bytes(
        evaluate, LEARNER.parameters, matrix
    ) < 0.6 * measure_peak_bytes(evaluate, LEARNER.parameters, float64_matrix)


def test_adam_step_matches_reference_using_one_scratch_buffer():
    parameters, first_moment, second_moment, gradient = np.random.default_rng(0).random(
        (4, 10_000), np.float32
    )
    expected_first_moment = first_moment + (1 - descent.MEAN_DECAY) * (
        gradient - first_moment
    )
    expected_second_moment = second_moment + (1 - descent.SQUARE_DECAY) * (
        gradient * gradient - second_moment
    )
    expected_parameters = parameters - 0.01 * expected_first_moment / (
        np.sqrt(expected_second_moment) + descent.EPSILON
    )
    assert (
        measure_peak_bytes(
            descent._adam_step, parameters, first_moment, second_moment, gradient, 0.01
        )
        < 1.5 * parameters.nbytes
    )
    np.testing.assert_array_equal(
        [parameters, first_moment, second_moment],
        [expected_parameters, expected_first_moment, expected_second_moment],
    )


def test_forward_pass_applies_gate_activations_in_place():
    inputs = make_labelled_rows(512, 9, np.float32)[:, :-1]
    gate_bytes = 3 * 64 * 512 * 4
    assert (
        measure_peak_bytes(LEARNER.architecture.log_odds, LEARNER.parameters, inputs)
        < 3.5 * gate_bytes
    )


def test_backward_pass_reuses_gate_buffers_for_gradients():
    batch = make_labelled_rows(512, 9, np.float32)
    gate_bytes = 3 * 64 * 512 * 4
    peak_bytes = measure_peak_bytes(
        LEARNER.architecture.gradient,
        LEARNER.parameters,
        batch,
        np.random.default_rng(0),
    )
    assert peak_bytes < 5.5 * gate_bytes


def test_newton_step_aggregates_shard_without_copying():
    matrix = make_labelled_rows(50_000, 40, float)
    coefficients = np.linspace(-1, 1, 41)
    problem = LinearProblem(log_loss, range(40), first_intercept=0.0)
    np.testing.assert_allclose(
        problem.sums(matrix, coefficients),
        compute_loss_sums(log_loss, matrix[:, :-1], matrix[:, -1], coefficients),
    )
    assert measure_peak_bytes(problem.sums, matrix, coefficients) < matrix.nbytes / 4
