"""Numerical tests for the Newton solver on single batches."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.errors import TooLargeError
from modelyard.operators import newton
from modelyard.operators.newton import (
    Settings,
    Trial,
    loss_sums,
    search_batch,
    sums_length,
)
from tests.brute_force import Problem


def make_blobs(seed: int, n_rows: int, n_classes: int, separation: float):
    rng = np.random.default_rng(seed)
    codes = np.unique(rng.integers(n_classes, size=n_rows), return_inverse=True)[1]
    centres = separation * rng.normal(size=(n_classes, 3))
    values = centres[codes] + rng.standard_t(5, size=(n_rows, 3))
    return (values - values.mean(axis=0)) / values.std(axis=0), codes


def test_loss_sums_contain_loss_and_gradient():
    z, codes = make_blobs(0, 5000, 3, separation=1)
    coefficients = np.random.default_rng(1).normal(size=(3, 20)) / 10
    delta = np.zeros_like(coefficients)
    delta[1, 7] = 1e-6
    sums, sums_plus, sums_minus = loss_sums(
        z, 3, codes, [Trial(coefficients + k * delta) for k in (0, 1, -1)]
    )
    objective = Problem(z, codes, c=1).objective(
        coefficients[:, 0], coefficients[:, 1:]
    )
    assert len(sums) == sums_length(3, 3, 3)
    assert sums[0] == pytest.approx(objective - np.abs(coefficients[:, 1:]).sum())
    assert sums[3 + 20 + 7] == pytest.approx(
        (sums_plus[0] - sums_minus[0]) / 2e-6, rel=1e-5
    )


def test_loss_sums_are_additive_across_batches():
    z, codes = make_blobs(2, 300, 4, separation=1)
    coefficients = np.random.default_rng(3).normal(size=(4, 10))
    trials = [Trial(coefficients), Trial(coefficients, limit=2.0)]
    partial_sums = (
        loss_sums(z[rows], 2, codes[rows], trials)
        for rows in (slice(1), slice(1, None))
    )
    np.testing.assert_allclose(
        sum(partial_sums), loss_sums(z, 2, codes, trials), atol=1e-9
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    seed=st.integers(0, 1000),
    n_rows=st.sampled_from([2, 5, 40, 600]),
    n_classes=st.integers(1, 5),
    separation=st.sampled_from([0, 1, 10]),
    degree=st.integers(1, 4),
    c=st.sampled_from([0.001, 0.1, 1, 10]),
)
def test_solver_converges_near_reference_minimum(
    seed, n_rows, n_classes, separation, degree, c
):
    z, codes = make_blobs(seed, n_rows, n_classes, separation)
    result = search_batch(z, degree, codes, Settings(c))
    problem = Problem(z, codes, degree, c)
    objective = problem.objective(result.coefficients[:, 0], result.coefficients[:, 1:])
    assert result.history[-1] == pytest.approx(objective)
    assert result.history == sorted(result.history, reverse=True)
    assert result.converged and objective <= 1.005 * problem.solve().minimum + 1e-9


def test_solver_handles_constant_and_duplicate_inputs():
    z, codes = make_blobs(4, 400, 3, separation=2)
    z = np.column_stack([z[:, 0], z[:, 0], np.zeros(400), z[:, 1]])
    result = search_batch(z, 2, codes, Settings())
    assert result.history[-1] <= 1.005 * Problem(z, codes, 2).solve().minimum


@pytest.mark.parametrize("factor, n_outliers", [(10, 1), (30, 40), (100, 5)])
def test_misscaled_rows_do_not_stop_solver_early(factor, n_outliers):
    z, codes = make_blobs(7, 600, 3, separation=2)
    z[:n_outliers] *= factor
    result = search_batch(z, 3, codes, Settings())
    problem = Problem(z, codes)
    objective = problem.objective(result.coefficients[:, 0], result.coefficients[:, 1:])
    assert result.history[-1] == pytest.approx(objective)
    assert objective <= 1.005 * problem.solve().minimum


def test_extreme_outlier_does_not_degrade_fit_of_other_rows():
    z, codes = make_blobs(8, 600, 3, separation=2)
    z[0, 1] = 1e5
    inlier_minimum = Problem(z[1:], codes[1:]).solve().minimum
    assert (
        inlier_minimum
        <= search_batch(z, 3, codes, Settings()).history[-1]
        <= 1.01 * inlier_minimum
    )


@pytest.mark.parametrize(
    "sentinel, usable_degree", [(99_999, 3), (999_999, 2), (999_999_999, 1)]
)
@pytest.mark.parametrize("c", [0.1, 1])
def test_solver_fits_sentinel_rows_with_conflicting_labels(sentinel, usable_degree, c):
    z, codes = make_blobs(8, 600, 4, separation=2)
    z[:5], codes[:5] = 1000, [0, 0, 1, 1, 2]
    # Scaling these rows further in the same direction barely changes the minimum.
    baseline = search_batch(z, usable_degree, codes, Settings(c)).history[-1]
    z[:5] = sentinel
    result = search_batch(z, 3, codes, Settings(c))
    intercepts = result.coefficients[:, 0]
    weights = result.coefficients[:, 1:]
    objective = Problem(z, codes, 3, c).objective(intercepts, weights)
    assert result.converged and result.history[-1] == pytest.approx(
        objective, rel=0.005
    )
    assert (
        Problem(z[5:], codes[5:], 3, c).solve().minimum <= objective <= 1.01 * baseline
    )


@pytest.mark.parametrize("budget", [20, 50])
def test_alternating_panel_updates_reach_same_minimum(budget, monkeypatch):
    z, codes = make_blobs(9, 1500, 12, separation=1)
    minimum = Problem(z, codes, 2).solve().minimum
    monkeypatch.setattr(newton, "PANEL_COEFFICIENTS", budget)
    result = search_batch(z, 2, codes, Settings())
    assert len(loss_sums(z, 2, codes, [result.trial])[0]) == sums_length(12, 3, 2)
    assert result.converged and result.history[-1] <= 1.005 * minimum


def test_rejects_too_many_features():
    with pytest.raises(TooLargeError):
        sums_length(2, 100, 2)


def test_strong_regularization_zeroes_all_weights():
    z, codes = make_blobs(5, 100, 3, separation=2)
    assert not search_batch(z, 2, codes, Settings(c=1e-4)).coefficients[:, 1:].any()


def test_solver_stops_at_max_iter():
    z, codes = make_blobs(6, 400, 3, separation=2)
    result = search_batch(z, 2, codes, Settings(max_iter=2))
    assert len(result.history) == 3 and not result.converged


@pytest.mark.parametrize(
    "choice", [{"c": 0}, {"c": np.inf}, {"max_iter": -1}, {"tolerance": 0}]
)
def test_rejects_invalid_solver_settings(choice):
    with pytest.raises(ValueError, match="must be positive"):
        Settings(**choice)
