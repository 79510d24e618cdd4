"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from modelyard.operators.evaluation import rank_models
from modelyard.operators.traffic import latency_by_size
from modelyard.sources import datasets
from modelyard.sources.catalog import SCHEMAS, stream_table
from modelyard.streaming import features, monitoring, retraining, scoring
from modelyard.streaming.jobs import create_dataset_stream_job
from modelyard.tracking.registry import iter_scoring_models
from modelyard.tracking.runs import start_run
from tests.comparison import assert_same_rows
from tests.examples import (
    MODEL,
    NAN,
    EDGE_CASE_SPECIMENS,
    make_csv_lines,
    make_specimens,
    make_threshold_model,
)

SHORT = [1.0, 2.0, 3.0, 4.0]
LONG = [9.0, 2.0, 3.0, 4.0]
JANUARY = datetime(2024, 1, 1, 23)
DECEMBER = datetime(2024, 12, 1)


def make_request(
    request_id: int, rows: list | None, sent_at=JANUARY, received_at=JANUARY
) -> tuple:
    return (request_id, None, sent_at, received_at, None, rows)


DUPLICATE_REQUESTS = [make_request(1, [SHORT, LONG, LONG]), make_request(2, [])]

# Two synthetic input batches per table. The second includes duplicate and late-arriving rows.
DELIVERIES = {
    "score_requests": (
        [*DUPLICATE_REQUESTS, make_request(3, [LONG], None, DECEMBER)],
        [*DUPLICATE_REQUESTS, make_request(4, [LONG], JANUARY, DECEMBER)] * 2,
    ),
    "specimens": (
        make_specimens(60),
        make_specimens(30, seed=1, first_id=60) + EDGE_CASE_SPECIMENS,
    ),
    "specimen_lines": (
        [(index, "a.csv", line) for index, line in enumerate(make_csv_lines(5))],
        [
            (5, "b.csv", make_csv_lines(5)[0]),
            (6, "b.csv", "1,2,three,4,a"),
            (7, "b.csv", ""),
        ],
    ),
    "run_metrics": (
        [("r", "loss", 5, 1.0, 2), ("r", "f1", 5, 0.5, 0), ("s", "f1", 1, 0.1, 0)],
        [("r", "loss", 9, 7.0, 1), ("r", "f1", 5, NAN, 0), ("t", "f1", 1, 0.2, 0)],
    ),
}


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Provide a function that appends rows to a source table and returns it as a stream."""

    def append_rows(table: str, rows: list):
        frame(SCHEMAS[table], rows, 2).write.parquet(
            f"{tmp_path}/{table}.parquet", "append"
        )
        return stream_table(spark, str(tmp_path), table)

    return append_rows


def uncommit_last_batch(workspace) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the sink write."""
    commit_dirs = list(Path(workspace.folder).rglob("_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def to_comparable_table(df):
    has_vectors = "features" in df.columns
    converted_df = (
        df.withColumn("features", vector_to_array(F.col("features")))
        if has_vectors
        else df
    )
    return converted_df.toArrow()


@pytest.mark.parametrize(
    "build, table, takes_model, n_rows",
    [
        (scoring.online_scoring, "score_requests", True, 12),
        (scoring.routed_scoring, "score_requests", True, 4),
        (scoring.request_rejects, "score_requests", False, 1),
        (retraining.swapping_scoring, "score_requests", True, 12),
        (monitoring.daily_predictions, "score_requests", True, 3),
        (monitoring.monthly_quality, "specimens", True, 12),
        (monitoring.latest_metrics, "run_metrics", False, 4),
        (features.running_scaler, "specimens", False, 4),
        (features.continuous_features, "specimen_lines", True, 6),
    ],
)
def test_restarts_and_batches_do_not_change_the_result(
    workspace, tmp_path, deliver, save, build, table, takes_model, n_rows
):
    run_ids = [save()] if takes_model else []
    baseline_workspace = replace(workspace, folder=str(tmp_path / "other"))
    if takes_model:
        workspace.root.copy_to(baseline_workspace.root)
    first_batch, second_batch = DELIVERIES[table]
    build(workspace, deliver(table, first_batch), *run_ids).catch_up()
    uncommit_last_batch(workspace)
    stream = deliver(table, second_batch)
    resumed = to_comparable_table(build(workspace, stream, *run_ids).catch_up())
    assert resumed.num_rows == n_rows
    assert_same_rows(
        resumed,
        to_comparable_table(build(baseline_workspace, stream, *run_ids).catch_up()),
    )


def test_invalid_input_is_quarantined_without_stopping_stream(workspace, deliver, save):
    requests = deliver("score_requests", DELIVERIES["score_requests"][0])
    scoring.online_scoring(workspace, requests, save()).catch_up()
    (failure,) = workspace.stream_output("failed_requests").read().collect()
    assert (failure.request_id, failure.input_data, failure.reason) == (
        2,
        [],
        "no_rows",
    )
    lines = deliver("specimen_lines", DELIVERIES["specimen_lines"][1])
    features.continuous_features(workspace, lines, save()).catch_up()
    invalid_df = workspace.stream_output("unusable_lines").read()
    assert invalid_df.collect() == [(6, "b.csv", "1,2,three,4,a")]


def test_feature_stream_appends_gzip_files_to_uncompressed_output(
    workspace, deliver, save, monkeypatch
):
    def write_and_get_suffixes(lines):
        stream = deliver("specimen_lines", lines)
        output_df = features.continuous_features(
            workspace, stream, run_id, ["line_id"]
        ).catch_up()
        line_files = output_df.select("line_id", "_metadata.file_name").collect()
        return [Path(name).suffix for _, name in sorted(line_files)]

    run_id, (first_batch, second_batch) = save(), DELIVERIES["specimen_lines"]
    with monkeypatch.context() as patch:
        patch.setattr(datasets, "COMPRESSION", {})
        write_and_get_suffixes(first_batch)
    assert write_and_get_suffixes(second_batch) == [".json"] * 5 + [".gz"]


def test_feature_stream_uses_configured_compression_level(
    workspace, deliver, save, tmp_path, monkeypatch
):
    def measure_output_bytes(level):
        monkeypatch.setitem(datasets.COMPRESSION["json"], "zlib.compress.level", level)
        level_workspace = replace(workspace, folder=str(tmp_path / level))
        workspace.root.copy_to(level_workspace.root)
        output_df = features.continuous_features(
            level_workspace, stream, run_id, ["line_id"]
        ).catch_up()
        assert sorted(row.line_id for row in output_df.collect()) == [0, *range(200)]
        assert (
            level_workspace.stream_output("unusable_lines").read().collect()
            == [malformed] * 2
        )
        return sum(
            part.stat().st_size
            for part in Path(level_workspace.interim().folder.path).glob("part-*")
        )

    # Synthetic edge cases: a duplicate ID, a null line and a malformed line with a null ID.
    malformed = (None, None, "1,2,three,4,a")
    lines = [(index, "a.csv", line) for index, line in enumerate(make_csv_lines(200))]
    stream = deliver(
        "specimen_lines", [*lines, lines[0], (200, "a.csv", None), malformed, malformed]
    )
    run_id = save()
    original_conf = workspace.spark.conf.getAll
    assert 2 * measure_output_bytes("FOUR") < measure_output_bytes("NO_COMPRESSION")
    assert workspace.spark.conf.getAll == original_conf


def test_bulk_duplicates_are_dropped_before_state_store(workspace, deliver):
    requests = deliver(
        "score_requests", [make_request(1, [])] * 30_000 + [make_request(2, None)]
    )
    job = scoring.request_rejects(workspace, requests)
    with job.running(availableNow=True) as (query,):
        query.awaitTermination()
        (state,) = query.recentProgress[0].stateOperators
    assert sorted(row.request_id for row in job.read().collect()) == [1, 2]
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_stream_sets_state_partitions_without_changing_session_conf(
    workspace, deliver, save
):
    job = monitoring.monthly_quality(
        workspace, deliver("specimens", make_specimens(10)), save()
    )
    original_conf = workspace.spark.conf.getAll
    with job.running(availableNow=True) as (query,):
        query.awaitTermination()
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 4
    assert workspace.spark.conf.getAll == original_conf


def test_serve_raises_on_first_failure_and_stops_other_streams(
    spark, workspace, deliver
):
    metrics_df = deliver("run_metrics", [("r", "loss", 0, 1.0, 0)])
    failing_df = metrics_df.selectExpr("string(raise_error('out of order')) AS x")
    outputs = {
        workspace.stream_output("sound"): metrics_df,
        workspace.stream_output("faulty"): failing_df,
    }
    with pytest.raises(StreamingQueryException, match="out of order"):
        create_dataset_stream_job(outputs).serve()
    assert spark.streams.active == []


def test_latest_metrics_are_compacted(workspace, deliver, monkeypatch):
    monkeypatch.setattr(monitoring, "BATCHES_PER_COMPACTION", 2)
    for step in (1, 3, 2):
        metrics_df = deliver("run_metrics", [("r", "loss", 0, step / 10, step)])
        monitoring.latest_metrics(workspace, metrics_df).catch_up()
    assert workspace.table("latest_metrics").read().collect() == [
        ("r", "loss", 3, 0, 0.3)
    ]


def test_scoring_hot_swaps_to_better_model(workspace, deliver, save):
    def retrain(rows):
        policy = retraining.RetrainingPolicy(min_test_rows=50, degree=1)
        stream = deliver("specimens", rows)
        retraining.continuous_retraining(
            workspace, stream, initial_run_id, policy
        ).catch_up()

    initial_run_id = save()
    requests = deliver("score_requests", [make_request(1, [SHORT])])
    job = retraining.swapping_scoring(workspace, requests, initial_run_id)
    with job.running() as (query,):
        retrain(make_specimens(40))
        query.processAllAvailable()
        retrain(make_specimens(400, seed=1, first_id=40))
        deliver("score_requests", [make_request(2, [SHORT, SHORT])])
        query.processAllAvailable()
    uncommit_last_batch(workspace)
    retrain(make_specimens(10, seed=2, first_id=440))
    promoted_run_id = retraining.get_deployed_run_id(workspace, initial_run_id)
    assert sorted(job.read().drop("position").collect()) == [
        (1, "short", initial_run_id),
        *[(2, "a", promoted_run_id)] * 2,
    ]
    before, after = (
        retraining.get_deployment_history(workspace, initial_run_id)
        .orderBy("generation")
        .collect()
    )
    assert (before.n_answers, after.n_answers, after.n_train + after.n_test) == (
        1,
        2,
        440,
    )
    assert after.is_promoted and after.macro_f1 > after.incumbent_macro_f1
    assert workspace.table("labelled_rows").read().count() == 450
    assert (
        workspace.table("labelled_rows").latest().progress["waiting"]
        == "too_little_growth"
    )


def test_models_beyond_batch_limit_are_served_and_ranked(
    workspace, deliver, frame, save, monkeypatch
):
    monkeypatch.setattr("modelyard.operators.scoring.MAX_MODELS_PER_BATCH", 2)
    expected = {
        save(make_threshold_model(name, "c")): ("ok", [name]) for name in "abde"
    }
    with start_run(workspace.runs, "saved") as orphan_run:
        orphan_run.save_classifier(MODEL.classifier, feature_run_id=None)
    best_run_id, *_ = expected
    expected[orphan_run.run_id] = ("no_feature_model", None)
    specimens_df = frame(SCHEMAS["specimens"], make_specimens(60))
    ranked = (
        rank_models(specimens_df, iter_scoring_models(workspace.runs), "class")
        .sort("place")
        .collect()
    )
    assert (ranked[0].run_id, ranked[-1].run_id, len(ranked)) == (
        best_run_id,
        orphan_run.run_id,
        5,
    )
    expected |= dict.fromkeys(("", "8", "z"), ("unknown_model", None))
    requests = [
        (request_id, None, None, JANUARY, run_id, [SHORT])
        for request_id, run_id in enumerate(expected)
    ]
    responses_df = scoring.routed_scoring(
        workspace, deliver("score_requests", requests), best_run_id
    ).catch_up()
    assert {row.model_run_id: row[2:] for row in responses_df.collect()} == expected


def test_daily_predictions_do_not_use_arrow_udf(workspace, deliver, save, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", None)
    requests = deliver("score_requests", DELIVERIES["score_requests"][1])
    counts = monitoring.daily_predictions(workspace, requests, save()).catch_up()
    assert sorted(counts.drop("day").collect()) == [("long", 3, 2), ("short", 1, 1)]


def test_latency_is_recorded_for_every_scored_request(workspace, deliver, save):
    sizes = (0, 1, 2, 10, 11, 1000)
    requests = deliver(
        "score_requests", [make_request(size, [SHORT] * size) for size in sizes]
    )
    arrived_at = F.col("_metadata.file_modification_time")
    timings = scoring.score_with_latency(
        workspace, requests, save(), arrived_at
    ).catch_up()
    report = sorted(latency_by_size(timings).collect())
    assert [row[:3] for row in report] == [
        (1, 1, 1),
        (2, 10, 2),
        (11, 100, 1),
        (101, 1000, 1),
    ]
    assert all(0 < row.latency_p50_ms <= row.latency_max_ms < 600_000 for row in report)
