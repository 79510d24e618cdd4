"""Tests for exporting tracking tables to a folder of files and importing them back."""

import json
from dataclasses import replace

import pytest

from modelyard.cli import main
from modelyard.errors import DatasetExistsError
from modelyard.queries.inputs import tracked_runs
from modelyard.queries.tracking import export_tracking_folder_job
from modelyard.tracking.exports import describe_files, export_everything
from modelyard.tracking.imports import import_everything, import_run_records
from tests.examples import INF, NAN

# All records in this module are synthetic, and some are deliberately unsafe.


def make_run_row(run_id: str, **overrides: object) -> dict:
    defaults = {
        "experiment_id": "0",
        "status": 3,
        "start_time": 10,
        "lifecycle_stage": "deleted",
    }
    return {"run_id": run_id, "artifact_uri": "s3://b/r", **defaults, **overrides}


def make_key_value_rows(run_id: str, *keys: str, value: str = "") -> list[dict]:
    return [{"run_id": run_id, "key": key, "value": value} for key in keys]


def run_export(workspace):
    return export_everything(workspace.runs, workspace.root / "export")


def test_file_contents_are_sorted_and_deduplicated(workspace):
    store, max_ts_ms = workspace.runs, 10**9
    experiment = {
        "name": "two words",
        "artifact_location": "/b",
        "lifecycle_stage": "active",
    }
    store.log("experiments", [{"experiment_id": "e", **experiment}])
    store.log("runs", [make_run_row("r")])
    store.log("run_params", make_key_value_rows("r", "a/b", "a/b"))
    store.log("run_tags", make_key_value_rows("r", "note", value="two\nlines\n"))
    points = [
        (max_ts_ms, 1e-5, 0),
        (2, NAN, 1),
        (2, INF, 1),
        (2, -INF, 1),
        (2, 0.5, 0),
        (-max_ts_ms, 1.0, 9),
    ]
    metric_rows = [
        dict(zip(("ts_ms", "value", "step"), point), run_id="r", key="m")
        for point in points
    ]
    store.log("run_metrics", 2 * metric_rows)
    files = {
        path: tuple(rest)
        for path, *rest in describe_files(run_export(workspace).files).collect()
    }
    metric_content = f"-{max_ts_ms} 1.0 9\n2 0.5 0\n2 -inf 1\n2 inf 1\n2 nan 1\n{max_ts_ms} 1.0E-5 0\n"
    assert files == {
        "e/meta.yaml": (
            "experiment",
            4,
            "artifact_location: /b\nexperiment_id: 'e'\nlifecycle_stage: active\n"
            "name: 'two words'\n",
        ),
        "0/r/meta.yaml": (
            "run",
            9,
            "artifact_uri: s3://b/r\nend_time: null\nexperiment_id: '0'\nlifecycle_stage: deleted\n"
            "run_id: r\nsource_type: null\nstart_time: 10\nstatus: 3\nuser_id: null\n",
        ),
        "0/r/params/a/b": ("param", 1, ""),
        "0/r/tags/note": ("tag", 1, "two\nlines\n"),
        "0/r/metrics/m": ("metric", 6, metric_content),
    }
    with pytest.raises(DatasetExistsError):
        run_export(workspace)


def test_orphaned_and_unsafe_files_are_rejected(workspace):
    store = workspace.runs
    unsafe_keys = ("", ".", "a//b", "../a", "a/")
    store.log(
        "runs",
        [make_run_row("r"), make_run_row("a/b"), make_run_row("s", experiment_id="..")],
    )
    store.log("run_params", make_key_value_rows("r", *unsafe_keys, "...", "..\n"))
    store.log(
        "run_tags",
        make_key_value_rows("lost", "k")
        + make_key_value_rows("a/b", "k")
        + make_key_value_rows("s", "k"),
    )
    result = run_export(workspace)
    exported_paths = {row.path for row in result.files.collect()}
    assert exported_paths == {"0/r/meta.yaml", "0/r/params/...", "0/r/params/..\n"}
    assert set(result.set_aside.select("run_id", "name", "reason").collect()) == {
        ("lost", "tags/k", "unknown_run"),
        *(("a/b", name, "slash_in_id") for name in ("meta.yaml", "tags/k")),
        *(("s", name, "unsafe_path") for name in ("meta.yaml", "tags/k")),
        *(("r", f"params/{key}", "unsafe_path") for key in unsafe_keys),
    }


def test_arbitrary_text_in_run_records_round_trips(workspace, tmp_path):
    users = [
        None,
        "",
        "null",
        "12",
        " a ",
        "o'hara",
        "'a'",
        "'",
        '"a"',
        '"a\\n"',
        "a\\b",
        "花",
    ]
    users += ["a\nstatus: 9", "a\r", "[\t]", "a: #b", "a\u2028'b"]
    workspace.runs.log(
        "runs", [make_run_row(f"r{i}", user_id=user) for i, user in enumerate(users)]
    )
    target_store = replace(workspace, folder=str(tmp_path / "elsewhere")).runs
    import_run_records(target_store, run_export(workspace).files)
    assert set(target_store.table("runs").collect()) == set(
        workspace.runs.table("runs").collect()
    )


def test_import_restores_all_exported_records(spark, workspace, tables):
    source_store = tracked_runs(spark, tables)
    files_df = export_tracking_folder_job(spark, tables)
    for table_name, result in import_everything(
        workspace.runs, files_df.select("path", "content")
    ).items():
        expected_df = source_store.table(table_name).distinct()
        restored_df = workspace.runs.table(table_name)
        if table_name.startswith("run_"):
            expected_df = expected_df.join(source_store.table("runs"), "run_id", "semi")
        assert result.quarantined.isEmpty()
        assert (
            restored_df.count()
            == expected_df.count()
            == restored_df.intersect(expected_df).count()
            > 0
        )


def test_export_command_writes_directory_tree_with_empty_files(
    workspace, tmp_path, capsys
):
    workspace.runs.log("runs", [make_run_row("r")])
    workspace.runs.log("run_params", make_key_value_rows("r", "_m", "_m/a", ".."))
    command = ["export-runs", str(tmp_path / "table"), "--tree", str(tmp_path / "tree")]
    assert main(["--workspace", workspace.folder, *command]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "exported": 3,
        "set_aside": 1,
        "not_in_tree": 1,
    }
    assert (tmp_path / "tree/0/r/params/_m/a").read_text() == ""


def test_empty_tables_export_no_files(workspace):
    assert describe_files(run_export(workspace).files).collect() == []
