"""Tests for merging a tracking directory into the run store and publishing staged artifacts."""

from dataclasses import replace
from pathlib import Path

import pytest

from modelyard.tracking.artifacts import publish_artifacts
from modelyard.tracking.imports import (
    import_experiments,
    import_metrics,
    import_params,
    import_run_records,
)
from modelyard.tracking.runs import Status, get_run_info, start_run
from tests.examples import INF

# All records and files in this module are synthetic, and some are intentionally malformed.


@pytest.fixture
def store(workspace):
    return workspace.runs


@pytest.fixture
def folder(frame):
    return lambda contents: frame("path string, content string", contents.items())


def make_run_metadata(run_id: str, **overrides: object) -> str:
    defaults = {
        "artifact_uri": f"s3://bucket/{run_id}",
        "end_time": "null",
        "experiment_id": "'0'",
        "lifecycle_stage": "active",
        "run_id": run_id,
        "start_time": 10,
        "status": 1,
    }
    return "".join(
        f"{name}: {value}\n" for name, value in (defaults | overrides).items()
    )


def test_upserts_run_records_and_quarantines_malformed_records(store, folder):
    import_run_records(
        store, folder({f"0/{run}/meta.yaml": make_run_metadata(run) for run in "abc"})
    )
    updates_df = folder(
        {
            "0/a/meta.yaml": make_run_metadata("a", status=4),
            "1/a/meta.yaml": make_run_metadata(
                "a", status=3, end_time=20, user_id="'null'"
            )
            + "status: 5\n",
            "0/b/meta.yaml": make_run_metadata("b", end_time="soon"),
            "0/c/meta.yaml": make_run_metadata("c", status="3.0"),
            "0/d/meta.yaml": make_run_metadata("d").replace("\n", "\r\n"),
            "0/e/meta.yaml": "",
            "0/f/meta.yaml.tmp": make_run_metadata("f"),
            "0/g/staged/meta.yaml": make_run_metadata("g"),
        }
    )
    result = import_run_records(store, updates_df)
    assert sorted(
        result.table.select("run_id", "status", "user_id", "action").collect()
    ) == [
        ("a", 3, "null", "updated"),
        ("b", 1, None, "unchanged"),
        ("c", 1, None, "unchanged"),
        ("d", 1, None, "inserted"),
    ]
    assert {row.path for row in result.quarantined.collect()} == {
        "0/c/meta.yaml",
        "0/e/meta.yaml",
    }
    assert {
        row.action for row in import_run_records(store, updates_df).table.collect()
    } == {"unchanged"}


def test_import_during_active_run_preserves_final_status(store, folder):
    with start_run(store, "trial") as run:
        import_run_records(store, folder({"0/a/meta.yaml": make_run_metadata("a")}))
    assert get_run_info(store, run.run_id)["status"] == Status.FINISHED
    assert store.table("runs").count() == 2


def test_import_params_is_insert_only(store, folder):
    store.log(
        "run_params", [{"run_id": "r", "key": key, "value": "0.1"} for key in "CCk"]
    )
    files_df = folder(
        {
            "0/r/params/C": "0.10",
            "0/r/params/c": "lesser path",
            "1/r/params/c": " greater path\n",
            "0/r/params/a/b": "",
            "0/r/params/": "no key",
            "0/r/staged/params/x": "a model file",
        }
    )
    result = import_params(store, files_df)
    assert sorted(result.table.drop("run_id").collect()) == [
        ("C", "0.1", "conflict"),
        ("a/b", "", "inserted"),
        ("c", " greater path\n", "inserted"),
        ("k", "0.1", "kept"),
    ]
    assert result.quarantined.collect() == [("r", "C", "0.1", "0.10")]
    assert import_params(store, files_df).table.filter("outcome = 'inserted'").isEmpty()


def test_import_metrics_appends_without_duplicates(store, folder):
    store.log(
        "run_metrics",
        [{"run_id": "r", "key": "a/b", "ts_ms": 1, "value": 5, "step": 0}] * 2,
    )
    malformed_lines = [
        "3 1.0",
        "3 1.0 2 extra",
        "3.5 1 2",
        "3 Infinity 2",
        "9" * 20 + " 1 2",
    ]
    content = "\n".join(["1 5e0 0", " 2\t-inf  0 ", "", "2 -inf 0", *malformed_lines])
    files_df = folder(
        {"0/r/metrics/a/b": content, "0/r/metrics/gap": "7 nan 1\n7 nan 1\n"}
    )
    result = import_metrics(store, files_df)
    assert sorted(
        result.table.filter("key = 'a/b'").drop("run_id", "key").collect()
    ) == [
        (1, 5.0, 0, False),
        (2, -INF, 0, True),
    ]
    assert sorted(row.line for row in result.quarantined.collect()) == sorted(
        malformed_lines
    )
    assert [row.is_new for row in import_metrics(store, files_df).table.collect()] == [
        False
    ] * 3


def test_import_experiments_enforces_unique_names_and_ids(store, folder):
    def make_experiment_files(*pairs):
        common_fields = "artifact_location: s3://bucket\nlifecycle_stage: active\n"
        return {
            f"{i}/meta.yaml": f"experiment_id: '{i}'\nname: {n}\n{common_fields}"
            for i, n in pairs
        }

    import_experiments(store, folder(make_experiment_files((0, "a"), (1, "b"))))
    updates = make_experiment_files((0, "a"), (1, "renamed"), (2, "a"), (3, "c")) | {
        "4/meta.yaml": "name: d"
    }
    result = import_experiments(store, folder(updates))
    assert sorted(row[:2] for row in result.table.collect()) == [
        ("0", "a"),
        ("1", "b"),
        ("3", "c"),
    ]
    assert sorted(row.path[0] for row in result.quarantined.collect()) == [
        "1",
        "2",
        "4",
    ]


def test_publishes_staged_artifacts_and_reports_skipped_runs(store, folder, tmp_path):
    files_df = folder(
        {
            "0/a/meta.yaml": "artifact_uri: 's3://bucket/runs/a//'\nstatus: cut o",
            "0/a/staged/model/_SUCCESS": "",
            "0/a/staged/model/Blüte 1.json": "花弁",
            "0/b/meta.yaml": make_run_metadata("b", artifact_uri="/local/folder"),
            "0/b/staged/x": "stays",
            "0/c/staged/y": "has no record",
        }
    )
    artifact_root = tmp_path / "objects"
    for _ in range(2):
        result = publish_artifacts(
            replace(store, stand_in=str(artifact_root)), files_df
        )
        assert dict(result.published.select("object_key", "n_bytes").collect()) == {
            "runs/a/model/_SUCCESS": 0,
            "runs/a/model/Blüte 1.json": 6,
        }
        assert sorted(result.skipped_runs.collect()) == [
            ("b", "/local/folder", 1),
            ("c", None, 1),
        ]
        assert len(list(filter(Path.is_file, artifact_root.rglob("*")))) == 2
    assert (artifact_root / "bucket/runs/a/model/Blüte 1.json").read_text() == "花弁"
