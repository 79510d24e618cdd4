"""Tests for sampling- and sketch-based queries against exact results from the same tables."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from modelyard.queries import evaluation, features, scoring, splits
from tests import brute_force
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def specimens(tables):
    return brute_force.read(tables, "specimens")


def assert_quarter_held_out_per_group(
    assignments: pd.DataFrame, specimens: pd.DataFrame
) -> None:
    labelled = brute_force.labelled(specimens)
    joined = assignments.merge(
        labelled, on=["specimen_id", "class"], validate="one_to_one"
    )
    assert len(joined) == len(assignments) == len(labelled)
    for group_key in ("class", "site_id", joined.measured_at.dt.month):
        for _, group_splits in joined.groupby(group_key, dropna=False).split:
            assert abs(
                sum(group_splits == "test") - len(group_splits) / 4
            ) <= 2.5 * math.sqrt(len(group_splits))


def assert_quantile_rank(
    estimate: float, values: pd.Series, quantile: float, error: float
) -> None:
    assert estimate in values.to_numpy()
    assert sum(values < estimate) <= (quantile + error) * len(values) + 1
    assert sum(values <= estimate) >= (quantile - error) * len(values) - 1


def test_stratified_split(spark, tables, specimens):
    assignments = splits.stratified_split(spark, tables).toPandas()
    assert_quarter_held_out_per_group(assignments, specimens)
    assert Counter(
        assignments["class"][assignments.split == "test"]
    ) == brute_force.allocate_test_counts(assignments["class"])


def test_approx_stable_split(spark, tables, specimens):
    assignments = splits.approx_stable_split(spark, tables).toPandas()
    assert_quarter_held_out_per_group(assignments, specimens)
    is_earlier = assignments.specimen_id.isin(
        specimens.specimen_id[specimens.loaded_at < "2024-07-01"]
    )
    assert (assignments.earlier_split == assignments.split)[is_earlier].all()
    assert assignments.earlier_split[~is_earlier].isna().all()


def test_approx_measurement_quantiles(spark, tables, specimens):
    estimates = features.approx_measurement_quantiles(spark, tables).toPandas()
    unpivoted = specimens.melt("class", brute_force.INPUTS, "input_name")
    exact_groups = (
        unpivoted[np.isfinite(unpivoted.value)]
        .groupby(["class", "input_name"], dropna=False)
        .value
    )
    estimate_groups = estimates.sort_values("percent").groupby(
        ["class", "input_name"], dropna=False
    )
    for (_, quantiles), (_, values) in zip(estimate_groups, exact_groups, strict=True):
        assert (
            list(quantiles.percent) == [1, 25, 50, 75, 99]
            and quantiles.value.is_monotonic_increasing
        )
        for row in quantiles.itertuples():
            assert row.n_values == len(values)
            assert_quantile_rank(row.value, values, row.percent / 100, error=0.001)


def test_approx_macro_f1(spark, tables):
    estimates = evaluation.approx_macro_f1(spark, tables).toPandas().set_index("class")
    exact = run_sql(evaluation.MACRO_F1_SQL, tables).to_pandas().set_index("label")
    exact = exact[exact.n_true > 0]
    assert estimates.n_rows.to_dict() == exact.n_true.to_dict()
    assert estimates.n_sampled.to_dict() == exact.n_true.clip(upper=2000).to_dict()
    assert estimates.f1.to_dict() == pytest.approx(exact.f1.to_dict(), abs=0.04)
    np.testing.assert_allclose(estimates.macro_f1, exact.f1.mean(), atol=0.02)


def test_approx_request_load(spark, tables):
    load = scoring.approx_request_load(spark, tables).toPandas().sort_values("month")
    requests = brute_force.read(tables, "score_requests").drop_duplicates("request_id")
    requests_by_month = requests.groupby(requests.received_at.dt.strftime("%Y-%m"))
    for row, (month, month_requests) in zip(
        load.itertuples(), requests_by_month, strict=True
    ):
        assert (row.month, row.n_requests) == (month, len(month_requests))
        assert row.n_input_rows == sum(map(len, month_requests.input_data.dropna()))
        assert row.n_callers == pytest.approx(
            month_requests.caller_id.nunique(), rel=0.05, abs=1
        )
        delays_ms = (
            month_requests.received_at - month_requests.sent_at
        ).dropna() / pd.Timedelta(milliseconds=1)
        assert_quantile_rank(row.delay_p50_ms, delays_ms, 0.5, error=0.002)
        assert_quantile_rank(row.delay_p99_ms, delays_ms, 0.99, error=0.002)
