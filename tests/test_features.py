"""Tests for feature assembly, model fitting, standardization and polynomial expansion."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from modelyard.errors import InvalidRowsError, NoRowsError
from modelyard.flowers import MEASUREMENTS
from modelyard.models import FeatureModel
from modelyard.operators.features import (
    apply_feature_model,
    assemble,
    expand,
    fit_feature_model,
    standardize,
)
from modelyard.operators.moments import (
    compute_cumulative_profiles,
    profile_columns,
    profile_elements,
)
from tests import brute_force
from tests.examples import INF, MEASUREMENTS_SCHEMA, NAN


@pytest.fixture
def gappy(frame):
    rows = [(0, 1.0, 0), (1, None, 2), (2, NAN, 3), (3, -INF, -4)]
    return frame("id int, a double, b int", rows)


def features_by_id(df):
    return [row.features for row in df.orderBy("id").collect()]


def test_assemble_raises_on_missing_values_by_default(gappy):
    with pytest.raises(SparkRuntimeException, match="null or NaN"):
        assemble(gappy, ["a", "b"]).collect()


def test_assemble_skip_mode_drops_only_invalid_rows(gappy):
    assert features_by_id(assemble(gappy, ["b", "a"], on_invalid="skip")) == [
        [0, 1],
        [-4, -INF],
    ]


def test_assemble_keep_mode_converts_nulls_to_nan(gappy):
    vectors = features_by_id(assemble(gappy, ["a", "b"], on_invalid="keep"))
    np.testing.assert_array_equal(vectors, [[1, 0], [NAN, 2], [NAN, 3], [-INF, -4]])


def test_polynomial_expansion_term_order(frame):
    primes_df = frame("a int, b int, c int, d int", [(2, 3, 5, 7)])
    features = expand(primes_df, primes_df.columns, 3).first().features
    assert features[:10] == [2, 4, 8, 3, 6, 12, 9, 18, 27, 5]
    assert features[-5:] == [49, 98, 147, 245, 343]


@pytest.mark.parametrize("n_inputs, degree", [(1, 1), (4, 3), (4, 4), (6, 4), (13, 1)])
def test_fitted_model_matches_brute_force(frame, n_inputs, degree):
    values = np.random.default_rng(1).normal(50, 7, size=(40, n_inputs))
    input_cols = [f"x{position}" for position in range(n_inputs)]
    ddl = ", ".join(["id int", *(f"{name} double" for name in input_cols)])
    df = frame(ddl, [(index, *row) for index, row in enumerate(values.tolist())])
    model = fit_feature_model(df, input_cols, degree)
    z_scores = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
    assert model.n_rows == 40
    actual = features_by_id(apply_feature_model(df, model))
    np.testing.assert_allclose(actual, brute_force.expand(z_scores, degree), atol=1e-9)


def test_standardize_matches_reference_values(frame):
    # Means and standard deviations of the 150-row Iris dataset, and the z-scores of its first row.
    means = (
        5.843333333333333,
        3.053999999999999,
        3.758666666666667,
        1.1986666666666665,
    )
    stds = (
        0.8280661279778637,
        0.43359431136217375,
        1.764420419952262,
        0.7631607417008414,
    )
    expected = (
        -0.8976738791967642,
        1.0286112808972372,
        -1.3367940202882502,
        -1.3085928194379572,
    )
    df = frame("a double, b double, c double, d double", [(5.1, 3.5, 1.4, 0.2)])
    model = FeatureModel(tuple(df.columns), 3, means, stds)
    assert tuple(standardize(df, model, df.columns).first()) == pytest.approx(expected)


@pytest.mark.parametrize("count", [1, 50])
def test_constant_column_scales_to_zero(frame, count):
    df = frame("id int, a double", [(index, 0.1) for index in range(count)])
    model = fit_feature_model(df, ["a"], 2)
    assert (model.means, model.stds) == ((0.1,), (0.0,))
    assert features_by_id(apply_feature_model(df, model)) == [[0.0, 0.0]] * count


def test_std_is_numerically_stable_with_large_offset(frame):
    df = frame("a double, b double", [(x, x + 1e9) for x in (1.0, 2.0, 4.0, 8.0, 16.0)])
    base_std, offset_std = fit_feature_model(df, ["a", "b"]).stds
    assert offset_std == pytest.approx(base_std, rel=1e-7)


def test_supports_column_names_with_dots_spaces_and_keywords(frame):
    df = frame(
        "id int, `a.b` double, `from here` double", [(0, 1.0, 2.0), (1, 3.0, 6.0)]
    )
    model = fit_feature_model(df, ["a.b", "from here"], 1)
    assert features_by_id(apply_feature_model(df, model))[1] == pytest.approx(
        [0.5**0.5] * 2
    )


@pytest.mark.parametrize("copies", [1, 13])
def test_fit_requires_non_empty_input_and_finite_values(gappy, copies):
    with pytest.raises(NoRowsError):
        fit_feature_model(gappy.filter("id > 9"), ["a"] * copies, 1)
    for invalid_id in (1, 2, 3):
        with pytest.raises(InvalidRowsError):
            fit_feature_model(
                gappy.filter(f"id IN (0, {invalid_id})"), ["a"] * copies, 1
            )


def test_allow_empty_fits_and_transforms_empty_dataframe(gappy):
    empty_df = gappy.filter("id > 9")
    model = fit_feature_model(empty_df, ["a", "b"], allow_empty=True)
    assert features_by_id(apply_feature_model(empty_df, model)) == []


def test_cumulative_profiles_match_full_recomputation(frame):
    periods = np.repeat([1, 2, 4], [1, 30, 9])
    values = np.random.default_rng(2).normal(1e8, 3, size=40) + periods
    df = frame("period int, x double", zip(periods.tolist(), values.tolist()))
    profiles = compute_cumulative_profiles(
        profile_columns(df, ["x"], ["period"]), "period"
    ).collect()
    assert len(profiles) == 3
    for profile in profiles:
        history = values[periods <= profile.period]
        assert (profile.n_rows, profile.n_new) == (
            len(history),
            sum(periods == profile.period),
        )
        assert profile.mean == pytest.approx(history.mean(), rel=1e-14)
        assert profile.std == pytest.approx(
            history.std(ddof=1) if len(history) > 1 else 0
        )


def test_profile_elements_groups_by_key_including_null(frame):
    vectors = [
        ("a", [0.0, 0.1]),
        ("a", [-2.0, 0.1]),
        ("a", [2.0, 0.1]),
        (None, [7.0, 0.0]),
    ]
    profile_df = profile_elements(
        frame("kind string, x array<double>", vectors), "x", ["kind"]
    )
    assert {row[:2]: row[2:] for row in profile_df.collect()} == {
        ("a", 0): pytest.approx((3, 0, 2, -2, 2)),
        ("a", 1): (3, pytest.approx(0.1), 0, 0.1, 0.1),
        (None, 0): (1, 7, 0, 7, 7),
        (None, 1): (1, 0, 0, 0, 0),
    }


@pytest.mark.parametrize("degree", [5, 6])
def test_expand_propagates_null_as_nan_regardless_of_vector_size(frame, degree):
    values = [(None, 2.0, 3.0, 0.0), (1.0, 2.0, 3.0, 0.0)]
    df = expand(
        frame(MEASUREMENTS_SCHEMA, values, partitions=1), MEASUREMENTS, degree
    ).sort(*MEASUREMENTS)
    expected = brute_force.expand(np.array(values, dtype=float), degree)
    np.testing.assert_allclose([row.features for row in df.collect()], expected)
