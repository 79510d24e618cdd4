"""Tests for the physical plans and size limits that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest

from modelyard import runtime
from modelyard.errors import ModelyardError, TooLargeError
from modelyard.operators.scoring import make_predict_function, broadcast_models
from modelyard.operators.splits import number_duplicates
from modelyard.plans.training_jobs import retrain_and_score
from modelyard.queries import (
    datasets,
    evaluation,
    features,
    jobs,
    scoring,
    splits,
    tracking,
)
from tests.examples import MODEL, SPECIMENS_SCHEMA, make_specimens


@pytest.fixture
def plan(spark, data_folder, capsys):
    """Return a function that captures a query's formatted physical plan."""

    def explain(query) -> str:
        query(spark, str(data_folder / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.features_fit_transform,
        scoring.class_probabilities,
        scoring.model_function_score,
        splits.approx_stable_split,
    ],
)
def test_applying_model_uses_only_scan_filter_and_project(plan, query):
    assert set(operators(plan(query))) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_stratified_split_avoids_shuffle(plan):
    assert not {"Exchange", "Window", "Sort"} & set(
        operators(plan(splits.stratified_split))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(evaluation.macro_f1)
    assert re.search(r"PushedFilters: .*LessThan\(petal_width_cm,Infinity\)", plan_text)
    assert "site_id" not in plan_text and "specimen_id" not in plan_text


@pytest.mark.parametrize(
    "query", [evaluation.confident_errors, tracking.best_runs_per_experiment]
)
def test_top_n_queries_use_partial_window_group_limit(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


@pytest.mark.parametrize(
    "query", [evaluation.macro_f1_by_site, features.scaler_fit_by_site]
)
def test_skewed_site_is_partially_aggregated_before_shuffle(plan, query):
    nodes = operators(plan(query))
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"


def test_all_saved_models_share_one_scan(plan):
    assert operators(plan(evaluation.stored_model_leaderboard)).count("Scan") == 1


def test_filtered_lines_are_parsed_only_once(plan):
    assert plan(jobs.score_from_raw_job).count("split(") == 1
    assert plan(datasets.spread_feature_columns).count("from_json(") == 1


def test_retrain_and_score_scans_source_six_times(spark, frame, workspace):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    retrain_and_score(
        workspace,
        frame(SPECIMENS_SCHEMA, make_specimens(90)).mapInArrow(
            count_rows, SPECIMENS_SCHEMA
        ),
        1,
    )
    assert n_read.value == 6 * 90


def test_number_duplicates_does_not_shuffle_unique_rows(spark, capsys):
    materialized_df = runtime.materialize(
        spark.range(100).selectExpr("greatest(id, 2) AS value")
    )
    numbered_df = number_duplicates(materialized_df)
    numbered_df.explain("formatted")
    new_files = set(numbered_df.inputFiles()) - set(materialized_df.inputFiles())
    assert "Exchange" not in operators(capsys.readouterr().out)
    assert sorted(spark.read.parquet(*new_files).collect()) == [(2, 0), (2, 1), (2, 2)]


def test_collect_at_most_enforces_row_limit(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        runtime.collect_at_most(spark.range(4), 3, "rows")


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_join_side_over_broadcast_limit_is_fully_materialized(
    spark, monkeypatch, limit
):
    assert runtime.broadcast_if_small(spark.range(100)).inputFiles() == []
    monkeypatch.setattr(runtime, limit, 99)
    large_df = runtime.broadcast_if_small(spark.range(100))
    assert large_df.inputFiles() and large_df.count() == 100


def test_broadcast_models_enforces_size_limit(spark):
    assert broadcast_models(spark, {"one": MODEL}).value == {"one": MODEL}
    with pytest.raises(TooLargeError):
        broadcast_models(spark, dict.fromkeys(range(100_000), MODEL))


def test_python_model_broadcast_enforces_size_limit(spark, monkeypatch):
    monkeypatch.setattr("modelyard.operators.scoring.MAX_PYTHON_MODEL_BYTES", 100)
    with pytest.raises(TooLargeError):
        make_predict_function(scoring.AbstainingModel(MODEL.classifier, min_lead=1.0))


def test_parallelism_uses_shuffle_partitions_on_initially_small_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert runtime.parallelism(spark) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(runtime.scratch_folder(spark, "rows").path).is_relative_to(
        checkpoint_dir
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ModelyardError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(spark, "rows")
