"""End-to-end CLI tests, from file ingestion to predictions."""

import json

import pytest

from modelyard import __version__
from modelyard.cli import RUN_REPORTS, main
from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN
from tests.examples import make_csv_lines


@pytest.fixture
def run(spark, workspace, capsys):
    """Return a CLI runner that asserts the exit status and returns stdout (stderr if nonzero)."""

    def run_command(*args: object, status: int = 0) -> str:
        assert main(["--workspace", workspace.folder, *map(str, args)]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).strip()

    return run_command


def test_version(capsys):
    with pytest.raises(SystemExit):
        main(["--version"])
    assert capsys.readouterr().out.strip() == __version__


def test_new_project_runs_from_csv_to_prediction(run, tmp_path):
    csv_path = tmp_path / "delivery.csv"
    project_path = tmp_path / "project.json"
    # The last line is deliberately truncated.
    csv_path.write_text(
        "\n".join([line.split(",", 2)[2] for line in make_csv_lines(200)] + ["1"])
    )
    names = {
        "raw_dataset": "raw/x",
        "feature_experiment": "f",
        "classifier_experiment": "c",
    }
    columns = {
        "inputs": ["leaf.length", "leaf width"],
        "label": "the kind",
        "key": "id",
    }
    project_path.write_text(json.dumps(names | columns))

    def run_in_project(*args):
        return run("--project", project_path, *args)

    assert json.loads(run_in_project("check-raw", csv_path)) == {
        "good": 200,
        "bad": 1,
        "ignored": 0,
    }
    run_in_project("ingest-raw", csv_path)
    feature_run_id = run_in_project("train-features")
    assert run_in_project("build-features", feature_run_id).endswith("data/interim/f/3")
    classifier_run_id = run_in_project(
        "train-classifier", "--feature-run", feature_run_id, "-C", 1
    )
    assert json.loads(run("show-run", classifier_run_id))["params"]["C"] == "1.0"
    assert run_in_project("batch-score", classifier_run_id).endswith(
        "data/processed/c/3"
    )
    assert "prediction" in run_in_project("preview", "processed")
    assert "the kind" in run_in_project("score-raw", classifier_run_id)
    assert run_in_project("score", 3, 4, "--classifier-run", classifier_run_id) == "a"


def test_uses_deployed_models_by_default(run, spark, tables, tmp_path):
    def run_with_history(*args):
        return run("--history", tables, *args)

    (tmp_path / "delivery.csv").write_text("7.2,2.3,3.0,1.1,x\n")
    build_output = run_with_history(
        "build-layers", "--source", tmp_path / "delivery.csv"
    )
    assert build_output.splitlines()[-1] == "built processed/flower_classification/3"
    assert run_with_history("build-layers", "raw") == "skipped raw/flowers"
    run_with_history("--output", tmp_path / "scored", "preview", "processed")
    (scored_row,) = spark.read.parquet(str(tmp_path / "scored")).collect()
    assert run_with_history("score", 7.2, 2.3, 3.0, 1.1) == scored_row.prediction


def test_commands_run_on_bundled_tables(run, data_folder):
    tables_dir = data_folder / "sf0.001"
    scoring_args = (DEPLOYED_CLASSIFIER_RUN, tables_dir / "specimens.parquet")
    assert "macro_f1" in run("--history", tables_dir, "evaluate", *scoring_args)
    assert "inserted" in run("--history", tables_dir, "rescore", *scoring_args)
    assert run("--history", tables_dir, "score-new", *scoring_args).endswith(
        "monthly_predictions"
    )
    assert "prediction" in run(
        "--history", tables_dir, "stream", "scoring", tables_dir, "--once"
    )
    run_id = run("retrain", tables_dir / "specimens.parquet", "--degree", 1)
    assert run_id in run("report", "best")
    for name in RUN_REPORTS:
        run("report", name)


def test_imports_and_publishes_tracking_folder(run, tmp_path):
    # Build a synthetic tracking folder.
    common_meta = "experiment_id: '7'\nlifecycle_stage: active\n"
    contents = {
        "7/meta.yaml": f"{common_meta}name: older\nartifact_location: s3://b/7\n",
        "7/r/meta.yaml": f"{common_meta}run_id: r\nstatus: 3\nstart_time: 1\nartifact_uri: s3://b/7/r\n",
        "7/r/params/degree": "3",
        "7/r/tags/user": "someone",
        "7/r/metrics/f1_score": "5 0.9 0\n6 0.",
        "7/r/staged/model/_SUCCESS": "",
    }
    for name, content in contents.items():
        (tmp_path / "older" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "older" / name).write_text(content)
    assert "run_metrics: 1 refused" in run("import-runs", tmp_path / "older")
    record = json.loads(run("show-run", "r"))
    assert (record["params"], record["metrics"]) == ({"degree": "3"}, {"f1_score": 0.9})
    assert (run("experiment", "older"), run("experiment", "newer")) == ("7", "8")
    run("--stand-in", tmp_path / "objects", "publish", tmp_path / "older")
    assert (tmp_path / "objects/b/7/r/model/_SUCCESS").exists()


def test_lists_and_runs_built_in_queries(run, tables):
    assert all(line.endswith(".") for line in run("query").splitlines())
    assert "test_quota" in run("--history", tables, "query", "class_counts")


def test_expected_errors_print_message_and_exit_with_status_one(run, workspace, save):
    assert "outside" in run(
        "build-layers", "--source", workspace.raw.folder / "a.csv", status=1
    )
    assert "does not exist" in run("ingest-raw", "nowhere", status=1)
    assert "no run" in run("show-run", "unknown", status=1)
    assert "4 finite numbers" in run(
        "score", 1, 2, "--classifier-run", save(), status=1
    )
