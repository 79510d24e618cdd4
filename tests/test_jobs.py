"""Tests for batch job side effects: outputs, run tracking, quarantine and validation errors."""

import gzip
import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from modelyard.errors import (
    ConvergenceWarning,
    DatasetExistsError,
    InvalidRowsError,
    MismatchedRunsError,
    MissingDatasetError,
    ModelyardError,
    UnknownRunError,
)
from modelyard.flowers import FLOWERS, MEASUREMENTS
from modelyard.operators.newton import Settings
from modelyard.plans.feature_jobs import build_features, train_features
from modelyard.plans.ingest import ingest_features, ingest_raw
from modelyard.plans.layers import build_layers
from modelyard.plans.model_selection import backtest, search_degrees, sweep_penalties
from modelyard.plans.scoring_jobs import (
    batch_score,
    import_model,
    score_new_rows,
    score_raw,
    upsert_predictions,
)
from modelyard.plans.training_jobs import (
    continue_training,
    load_group_model,
    retrain_and_score,
    train_final,
    train_from_features,
    train_group_classifiers,
)
from modelyard.runtime import configured
from modelyard.sources import datasets
from modelyard.tracking import reports
from modelyard.tracking.registry import (
    iter_scoring_models,
    load_feature_model,
    load_scoring_model,
)
from modelyard.tracking.runs import Status, get_run, start_run
from modelyard.tracking.store import RunStore
from tests import brute_force
from tests.examples import (
    EDGE_CASE_SPECIMENS,
    OTHER_MODEL,
    SPECIMENS_SCHEMA,
    make_csv_lines,
    make_random_model,
    make_specimens,
)

# Intentionally malformed test input.
INVALID_LINES = ["1,2,3", "1,NaN,3,4,a", "length,width,length,width,class"]
VALID_EDGE_CASE_LINES = [b"1,2,3,4", b"1,2,3,4,", b'"1", 2 ,3e0,-0.0,"a,b",extra']
INVALID_EDGE_CASE_LINES = [
    b",,,,",
    b"1,2,3,1e999,a",
    b'\xff\x00"\\,\r2',
    b'{"line":null}',
]


@pytest.fixture(scope="module")
def delivery(lines):
    return lines([*make_csv_lines(200), "", *INVALID_LINES])


@pytest.fixture(scope="module")
def rows(frame):
    return frame(SPECIMENS_SCHEMA, make_specimens(400) + EDGE_CASE_SPECIMENS)


def get_file_mtimes(dataset):
    return {
        path: path.stat().st_mtime_ns for path in Path(dataset.folder.path).rglob("*.*")
    }


def read_part_files(folder) -> list[bytes]:
    return [path.read_bytes() for path in Path(folder.path).rglob("part-*")]


def test_strict_mode_raises_on_invalid_lines_and_marks_run_failed(
    workspace, delivery, save
):
    ingest_raw(workspace, delivery)
    with pytest.raises(InvalidRowsError):
        train_features(workspace, strict=True)
    assert [run.status for run in workspace.runs.table("runs").collect()] == [
        Status.FAILED
    ]
    for job in (build_features, score_raw):
        with pytest.raises(InvalidRowsError):
            job(workspace, save(), strict=True)
    assert not workspace.interim().folder.exists()


@pytest.mark.parametrize("layer_format", ["json", "parquet"])
def test_end_to_end_pipeline_tracks_models_and_writes_predictions(
    workspace, delivery, layer_format
):
    workspace = replace(workspace, layer_format=layer_format)
    ingest_raw(workspace, delivery)
    feature_run_id = train_features(workspace, degree=2)
    assert build_features(workspace, feature_run_id).name == "interim/flower_features/2"
    assert sorted(
        row.line for row in workspace.read_set_aside("build_features").collect()
    ) == (INVALID_LINES)
    run = train_from_features(workspace, degree=2)
    record = get_run(workspace.runs, run.run_id)
    expected = {
        "C": "0.1",
        "penalty": "l1",
        "max_iter": "2000",
        "return_type": "string",
    }
    assert record.params == expected and record.tags["converged"] == "True"
    assert record.metrics == {"f1_score": run.macro_f1, "n_iter_": run.fit.n_iter}
    assert sum(score.n_test for score in run.label_scores) == 50 and run.macro_f1 > 0.8
    assert reports.audit_runs(workspace.runs).collect() == []
    batch_scored_df = batch_score(workspace, run.run_id, degree=2).read()
    raw_scored_df = score_raw(workspace, run.run_id).drop("class")
    assert batch_scored_df.columns == [*MEASUREMENTS, "prediction"]
    assert sorted(batch_scored_df.collect()) == sorted(raw_scored_df.collect())


def test_features_are_written_as_gzipped_json_with_max_records_per_file(
    workspace, delivery, save, monkeypatch
):
    monkeypatch.setitem(datasets.COMPRESSION["json"], "maxRecordsPerFile", 10)
    ingest_raw(workspace, delivery)
    parts = read_part_files(build_features(workspace, save()).folder)
    files = [gzip.decompress(part).splitlines() for part in parts]
    vectors = [
        json.loads(line)["features"]["values"] for file in files for line in file
    ]
    assert list(map(len, vectors)) == [34] * 200 and max(map(len, files)) == 10


def test_build_features_scans_raw_layer_once(workspace, delivery, save, rows_read):
    ingest_raw(workspace, delivery)
    assert 1 <= rows_read(build_features, workspace, save()) / delivery.count() < 1.1


def test_build_features_does_not_sort(workspace, delivery, save, peak_task_memory):
    ingest_raw(workspace, delivery)
    assert peak_task_memory(build_features, workspace, save()) == 0


@pytest.mark.parametrize(
    "usable", [[], VALID_EDGE_CASE_LINES * 2], ids=["no_rows", "rows"]
)
@pytest.mark.parametrize(
    "unusable", [[], INVALID_EDGE_CASE_LINES * 2], ids=["clean", "damaged"]
)
def test_edge_case_lines_are_routed_identically_for_json_and_parquet(
    workspace, frame, save, tmp_path, usable, unusable
):
    def build_and_verify(target_workspace):
        ingest_raw(target_workspace, source_df.selectExpr("string(line) AS line"))
        layer = build_features(target_workspace, run_id)
        quarantined_df = target_workspace.read_set_aside("build_features")
        assert (
            quarantined_df.dtypes == [("line", "string")] and layer.built_by() == run_id
        )
        assert (
            sorted(
                row[0] for row in quarantined_df.selectExpr("binary(line)").collect()
            )
            == expected
        )
        return layer.load_schema(), sorted(map(repr, layer.read().collect()))

    run_id, expected = save(), sorted(unusable)
    source_df = frame(
        "line binary", [(line,) for line in (None, b"", b" ", *usable, *unusable)]
    )
    parquet_workspace = replace(
        workspace, folder=str(tmp_path / "other"), layer_format="parquet"
    )
    workspace.root.copy_to(parquet_workspace.root)
    assert build_and_verify(workspace) == build_and_verify(parquet_workspace)
    stored_lines = gzip.decompress(
        b"".join(read_part_files(workspace.interim().folder))
    ).splitlines()
    fields = [json.loads(line).keys() - {"class"} for line in stored_lines]
    assert fields == [{*MEASUREMENTS, "features"}] * len(usable)
    assert batch_score(workspace, run_id).read().count() == len(usable)


def test_feature_success_marker_is_written_only_after_quarantine(
    workspace, delivery, save, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    run_id = save()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(workspace), "set_aside", raise_interrupted)
        build_layers(workspace, delivery, run_id, run_id, "interim")
    raw, interim = build_layers(workspace, None, run_id, run_id, "interim")
    assert (raw.action, interim.action, interim.dataset.read().count()) == (
        "skipped",
        "built",
        200,
    )
    assert workspace.read_set_aside("build_features").count() == len(INVALID_LINES)


def test_jobs_reject_unknown_runs_mismatched_degrees_and_existing_outputs(
    workspace, delivery, save
):
    run_id = save()
    build_layers(workspace, delivery, run_id, run_id)
    for job in (build_features, batch_score):
        with pytest.raises(UnknownRunError):
            job(workspace, "unknown")
        with pytest.raises(DatasetExistsError):
            job(workspace, run_id)
    with pytest.raises(ModelyardError, match="degree 2"):
        batch_score(workspace, run_id, degree=2)


def test_batch_score_quarantines_invalid_lines(workspace, lines, save):
    valid_line = '{"features":{"type":0,"size":34,"indices":[0],"values":[2.0]}}'
    # Intentionally malformed test input.
    invalid_lines = {
        valid_line[:30]: "broken",
        valid_line.replace("34", "14"): "wrong_width",
        "{}": "no_vector",
    }
    ingest_features(workspace, lines([valid_line, valid_line, " ", *invalid_lines]))
    assert (
        batch_score(workspace, save()).read().collect() == [(None,) * 4 + ("long",)] * 2
    )
    quarantined_df = workspace.read_set_aside("batch_score").select("line", "problem")
    assert dict(quarantined_df.collect()) == invalid_lines


def test_builds_only_layers_without_success_marker(workspace, delivery, save):
    def run_build(target="processed", source=delivery):
        return [
            result.action
            for result in build_layers(workspace, source, run_id, run_id, target)
        ]

    run_id = save()
    with pytest.raises(MissingDatasetError):
        run_build(source=None)
    assert run_build("interim") == ["built", "built"]
    assert run_build(source=None) == ["skipped", "skipped", "built"]
    initial_mtimes = get_file_mtimes(workspace.raw) | get_file_mtimes(
        workspace.processed()
    )
    Path(workspace.interim().folder.path, "_SUCCESS").unlink()
    assert run_build() == ["skipped", "built", "skipped"]
    assert workspace.interim().read().count() == 200
    assert (
        get_file_mtimes(workspace.raw) | get_file_mtimes(workspace.processed())
        == initial_mtimes
    )


def test_build_layers_avoids_redundant_run_store_lookups(
    workspace, delivery, save, monkeypatch
):
    def record_table_scan(store, name):
        scanned_tables.append(name)
        return original_table(store, name)

    run_id = save()
    original_table = RunStore.table
    scanned_tables = []
    monkeypatch.setattr(RunStore, "table", record_table_scan)
    build_layers(workspace, delivery, run_id, run_id)
    # One lookup each for the degree, classifier's feature run, feature model and classifier weights.
    assert scanned_tables == [
        "run_params",
        "classifier_models",
        "feature_models",
        "classifier_models",
    ]


def test_build_layers_accepts_duplicate_params_and_classifier_without_feature_run(
    workspace, delivery
):
    params = {"degree": OTHER_MODEL.features.degree}
    with start_run(workspace.runs, "saved", params) as run:
        run.log_params(params)
        run.save_feature_model(OTHER_MODEL.features)
        run.save_classifier(OTHER_MODEL.classifier, feature_run_id=None)
    *_, processed = build_layers(workspace, delivery, run.run_id, run.run_id)
    assert processed.dataset.read().count() == 200


def test_build_layers_rejects_mismatch_between_logged_and_saved_degree(
    workspace, delivery
):
    with start_run(workspace.runs, "saved", {"degree": 2}) as run:
        run.save_scoring_model(OTHER_MODEL)
    with pytest.raises(ModelyardError, match="logged degree 2 but saved degree 3"):
        build_layers(workspace, delivery, run.run_id, run.run_id)


def test_derived_layers_are_compressed_and_raw_layer_is_uncompressed(
    workspace, delivery, save
):
    run_id = save()
    raw, *derived_layers = (
        result.dataset for result in build_layers(workspace, delivery, run_id, run_id)
    )
    source_lines = sorted(row.line for row in delivery.collect())
    assert (
        sorted(b"".join(read_part_files(raw.folder)).decode().splitlines())
        == source_lines
    )
    for layer in derived_layers:
        assert (
            gzip.decompress(b"".join(read_part_files(layer.folder))).count(b"\n") == 200
        )


def test_rebuilt_layer_plus_stale_files_are_smaller_than_uncompressed_copy(
    workspace, delivery, save
):
    run_id = save(make_random_model(3, 2, seed=0))
    build_layers(workspace, delivery, run_id, run_id, "interim")
    Path(workspace.interim().folder.path, "_SUCCESS").unlink()
    build_layers(workspace, None, run_id, run_id, "interim")
    parts = read_part_files(workspace.interim().folder) + read_part_files(
        workspace.root / "set_aside/leftovers"
    )
    uncompressed_lines = [
        row.line for row in workspace.interim().read_lines().collect()
    ]
    assert len(uncompressed_lines) == 200 and sum(map(len, parts)) < sum(
        map(len, uncompressed_lines)
    )


def test_jobs_reject_mismatched_runs(workspace, delivery, save):
    run_id = save()
    compatible_run_id = save(OTHER_MODEL)
    mismatched_run_id = save(make_random_model(3, 2, seed=0))
    with pytest.raises(MismatchedRunsError):
        build_layers(workspace, delivery, run_id, mismatched_run_id)
    assert not workspace.raw.folder.exists()
    build_layers(workspace, delivery, run_id, run_id, "interim")
    with pytest.raises(MismatchedRunsError):
        build_layers(workspace, delivery, mismatched_run_id, mismatched_run_id)
    with pytest.raises(MismatchedRunsError):
        batch_score(workspace, mismatched_run_id)
    with pytest.raises(MismatchedRunsError):
        train_from_features(workspace, feature_run_id=mismatched_run_id)
    assert batch_score(workspace, compatible_run_id).read().count() == 200


def test_build_features_rejects_raw_layer_without_success_marker(
    workspace, delivery, save
):
    Path(ingest_raw(workspace, delivery).folder.path, "_SUCCESS").unlink()
    with pytest.raises(MissingDatasetError, match="marker"):
        build_features(workspace, save())
    assert not workspace.interim().folder.exists()


def test_loads_models_by_uri_from_another_workspace(workspace, delivery, tmp_path):
    source_workspace = replace(workspace, stand_in=str(tmp_path / "store"))
    target_workspace = replace(source_workspace, folder=str(tmp_path / "abroad"))
    for ws in (source_workspace, target_workspace):
        ingest_raw(ws, delivery)
    build_features(source_workspace, train_features(source_workspace, degree=1))
    expected = sorted(
        score_raw(
            source_workspace, train_from_features(source_workspace, degree=1).run_id
        ).collect()
    )
    locations = reports.model_locations(source_workspace.runs).first()
    classifier_uri = locations.classifier_location
    feature_uri = locations.feature_location
    assert (
        sorted(
            score_raw(
                target_workspace, classifier_uri, feature_run_id=feature_uri
            ).collect()
        )
        == expected
    )
    imported_run_id = import_model(target_workspace, classifier_uri, feature_uri)
    assert sorted(score_raw(target_workspace, imported_run_id).collect()) == expected
    with pytest.raises(UnknownRunError):
        score_raw(target_workspace, classifier_uri)


def test_artifact_uris_are_not_redirected_by_default(workspace):
    store = workspace.runs
    assert (
        store.locate("s3://bucket/runs/") / "model"
    ).path == "s3a://bucket/runs/model"
    assert store.locate("/mnt/runs").path == "/mnt/runs"


def test_artifact_root_override_maps_uris_to_distinct_subpaths(workspace, tmp_path):
    store = replace(workspace, stand_in=str(tmp_path)).runs
    uris = (
        "s3://a/b",
        "s3://a//b",
        "/a/b",
        "a/b",
        "file:/a/b",
        "hdfs://a:1/b",
        "s3://../..",
    )
    paths = {Path(store.locate(uri).path).resolve() for uri in uris}
    assert len(paths) == len(uris)
    assert all(path.is_relative_to(tmp_path) for path in paths)


def test_training_warns_when_solver_does_not_converge(workspace, rows):
    with pytest.warns(ConvergenceWarning, match="after 2 steps"):
        run = train_final(workspace, rows, settings=Settings(max_iter=2))
    record = get_run(workspace.runs, run.run_id)
    assert (record.tags["converged"], record.metrics["n_iter_"]) == ("False", 2)


def test_retrain_and_score_can_fit_feature_model_on_train_split_only(workspace, rows):
    result = retrain_and_score(workspace, rows, degree=2, fit_on="train")
    scored_pdf = result.predictions.read().toPandas()
    assert scored_pdf.split.value_counts().to_dict() == {
        "train": 300,
        "test": 100,
        "unlabelled": 1,
    }
    assert result.features.read().count() == 401
    assert workspace.read_set_aside("retrain_and_score").count() == 3
    means = scored_pdf[scored_pdf.split == "train"][brute_force.INPUTS].mean()
    assert load_feature_model(
        workspace.runs, result.feature_run_id
    ).means == pytest.approx([*means])
    model = load_scoring_model(workspace.runs, result.classifier_run_id)
    assert list(scored_pdf.prediction) == brute_force.predictions(
        model, scored_pdf[brute_force.INPUTS]
    )


def test_retrain_and_score_writes_zstd_compressed_parquet(workspace, rows):
    result = retrain_and_score(
        replace(workspace, layer_format="parquet"), rows, degree=2
    )
    for layer in (result.features, result.predictions):
        footers = [
            pq.read_metadata(path) for path in Path(layer.folder.path).glob("part-*")
        ]
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"} and len(layer.read().collect()) == 401


def test_penalty_sweep_logs_run_and_classifier_per_penalty(workspace, rows, save):
    for c, run in sweep_penalties(workspace, rows, save(), (0.01, 1.0)).items():
        assert get_run(workspace.runs, run.run_id).params["C"] == str(c)
        assert (
            load_scoring_model(workspace.runs, run.run_id).classifier
            == run.fit.classifier
        )


def test_degree_search_logs_run_per_degree_and_saves_best_model(workspace, rows):
    trials = search_degrees(workspace, rows, (2, 1))
    logged_runs = (
        reports.run_overview(workspace.runs)
        .select("run_id", "degree", "f1_score")
        .collect()
    )
    assert sorted(logged_runs) == sorted(
        (t.run_id, str(t.degree), t.macro_f1) for t in trials
    )
    assert [*dict(iter_scoring_models(workspace.runs))] == [
        t.run_id for t in trials if t.is_best
    ]


def test_continue_training_logs_every_step_and_preserves_base_model(
    workspace, rows, save
):
    model = make_random_model(2, 3, seed=1)
    base_run_id = save(model)
    run = continue_training(workspace, rows, base_run_id)
    metrics_df = (
        workspace.runs.table("run_metrics").where("key = 'objective'").orderBy("step")
    )
    assert tuple(point.value for point in metrics_df.collect()) == run.fit.history
    assert dict(iter_scoring_models(workspace.runs)) == {
        base_run_id: model,
        run.run_id: replace(model, classifier=run.fit.classifier),
    }


def test_loads_group_classifiers_by_group_key(workspace, rows, save):
    df = rows.replace(2, None, "site_id")
    for saved in train_group_classifiers(workspace, df, "site_id", save()).collect():
        loaded = load_group_model(workspace, "site_id", saved.site_id)
        assert list(loaded.classifier.intercepts) == saved.intercepts
    with pytest.raises(UnknownRunError):
        load_group_model(workspace, "site_id", 2)


def test_backtest_skips_cutoffs_with_empty_train_or_test_split(rows):
    cutoffs = [date(2023, 1, 1), *(date(2024, month, 1) for month in (1, 3, 5, 7))]
    scores_df = backtest(
        FLOWERS, rows.where("month(loaded_at) NOT IN (3, 4)"), "loaded_at", cutoffs, 1
    )
    assert {row.cutoff for row in scores_df.collect()} == {date(2024, 5, 1)}
    empty_df = backtest(FLOWERS, rows, "loaded_at", cutoffs[:3])
    assert empty_df.isEmpty() and empty_df.dtypes == scores_df.dtypes


def make_specimen(
    specimen_id: int, measured_month: int | None, loaded_month: int
) -> tuple:
    measured_at = measured_month and datetime(2024, measured_month, 1)
    return (
        specimen_id,
        0,
        measured_at,
        datetime(2024, loaded_month, 1),
        9.0,
        1.0,
        1.0,
        1.0,
        None,
    )


def test_new_rows_are_scored_once_and_partitioned_by_measurement_month(
    workspace, frame, save
):
    run_id = save()
    initial_rows = [make_specimen(1, 1, 1), make_specimen(2, 2, 2)]
    # Row 3 completes a load that was only partially visible at first; row 4 is late-arriving.
    all_rows = [*initial_rows, make_specimen(3, None, 2), make_specimen(4, 1, 3)]
    for snapshot in ([], initial_rows, all_rows, all_rows):
        table = score_new_rows(workspace, frame(SPECIMENS_SCHEMA, snapshot), run_id)
    assert sorted(
        table.read().select("specimen_id", "month", "scored_in").collect()
    ) == [
        (1, "2024-01", 2),
        (2, "2024-02", 2),
        (3, "unknown", 3),
        (4, "2024-01", 3),
    ]
    assert table.folder.glob("month=*") == [
        "month=2024-01",
        "month=2024-02",
        "month=unknown",
    ]


def test_out_of_order_rows_are_scored_once(workspace, rows, save):
    run_id = save()
    partial_df = rows.where("specimen_id % 2 = 0")
    for snapshot_df in (partial_df, rows, partial_df, rows):
        table = score_new_rows(workspace, snapshot_df, run_id)
    scored_rows = sorted(table.read().select("specimen_id", "scored_in").collect())
    assert scored_rows == [(key, 1 + key % 2) for key in (-4, *range(400))]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    workspace, frame, save
):
    old_run_id, new_run_id = save(), save(OTHER_MODEL)
    df = frame(
        SPECIMENS_SCHEMA,
        [make_specimen(1, 1, 1), *(make_specimen(key, 2, 2) for key in (2, 3, 4))],
    )
    upsert_predictions(workspace, df.where("specimen_id < 4"), old_run_id)
    assert sorted(
        upsert_predictions(workspace, df.where("specimen_id > 2"), new_run_id).collect()
    ) == [
        (1, "long", old_run_id, "kept"),
        (2, "long", old_run_id, "kept"),
        (3, "tall", new_run_id, "updated"),
        (4, "tall", new_run_id, "inserted"),
    ]
    rerun_df = upsert_predictions(workspace, df.where("specimen_id > 2"), new_run_id)
    assert [row.prediction for row in sorted(rerun_df.collect())] == [
        "long",
        "long",
        "tall",
        "tall",
    ]
    assert len(workspace.table("predictions").folder.glob("month=2024-01/*")) == 1


def make_skewed_month(frame, n_rows: int):
    template_df = frame(SPECIMENS_SCHEMA, [make_specimen(0, 1, 1)]).drop("specimen_id")
    return (
        template_df.sparkSession.range(n_rows)
        .toDF("specimen_id")
        .crossJoin(template_df.hint("broadcast"))
    )


def test_upsert_task_memory_is_bounded_for_skewed_month(
    workspace, frame, save, peak_task_memory, monkeypatch
):
    monkeypatch.setattr(
        "modelyard.plans.scoring_jobs._JOINED_ROWS_PER_TASK", 10_000, raising=False
    )
    run_id = save()
    small_df = make_skewed_month(frame, 99_000)
    large_df = make_skewed_month(frame, 800_000)
    upsert_predictions(workspace, make_skewed_month(frame, 1), run_id)
    small_peak, large_peak = (
        peak_task_memory(upsert_predictions, workspace, df, run_id)
        for df in (small_df, large_df)
    )
    assert (
        workspace.table("predictions").read().count() == 800_000
        and large_peak < 1.5 * small_peak
    )


def test_incremental_scoring_task_memory_is_bounded_for_skewed_month(
    workspace, frame, save, peak_task_memory
):
    run_id = save()
    small_df = make_skewed_month(frame, 50_000)
    large_df = make_skewed_month(frame, 800_000).where("specimen_id >= 50000")
    next_day_df = large_df.withColumn(
        "loaded_at", large_df.loaded_at + timedelta(days=1)
    )
    small_peak, large_peak = (
        peak_task_memory(score_new_rows, workspace, df, run_id)
        for df in (small_df, next_day_df)
    )
    assert (
        workspace.table("monthly_predictions").read().count() == 800_000
        and large_peak < 1.5 * small_peak
    )


def test_late_row_scoring_task_memory_is_bounded_for_skewed_load_date(
    workspace, frame, save, peak_task_memory, monkeypatch
):
    monkeypatch.setattr("modelyard.plans.scoring_jobs._JOINED_ROWS_PER_TASK", 30_000)
    run_id, peaks = save(), []
    # Use one shuffle partition to simulate a daily load too large for the configured partition count.
    with configured(workspace.spark, {"spark.sql.shuffle.partitions": "1"}):
        for n_rows in (120_000, 1_500_000):
            score_new_rows(workspace, make_skewed_month(frame, n_rows), run_id)
            with_late_row_df = make_skewed_month(frame, n_rows + 1)
            peaks.append(
                peak_task_memory(score_new_rows, workspace, with_late_row_df, run_id)
            )
    small_peak, large_peak = peaks
    assert workspace.table("monthly_predictions").read().count() == 1_500_001
    assert large_peak < 1.5 * small_peak
