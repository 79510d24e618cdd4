"""Tests for run tracking and for retrieving runs and their saved models."""

from dataclasses import replace

import pytest

from modelyard.errors import (
    DeletedExperimentError,
    ModelyardError,
    ParameterConflictError,
    UnknownRunError,
)
from modelyard.tracking import reports
from modelyard.tracking.artifacts import find_artifact
from modelyard.tracking.experiments import get_or_create_experiment
from modelyard.tracking.metrics import summarise_series
from modelyard.tracking.registry import (
    iter_scoring_models,
    load_classifier,
    load_scoring_model,
)
from modelyard.tracking.runs import Status, get_run_info, get_param, get_run, start_run
from tests import brute_force
from tests.examples import INF, MODEL, NAN, make_random_model


@pytest.fixture
def store(workspace):
    return workspace.runs


def test_run_is_visible_while_active_and_fully_recorded_on_exit(store):
    with start_run(store, "trial_features", {"degree": 3}) as run:
        assert get_run_info(store, run.run_id)["status"] == Status.RUNNING
        run.log_params({"degree": "3", "C": 0.1})
        run.log_tags({"note": "first try"})
        run.log_series("loss", [9.0, 4.0, 5.0])
    record = get_run(store, run.run_id)
    assert record.info["status"] == Status.FINISHED
    assert record.info["start_time"] <= record.info["end_time"]
    assert (record.params, record.metrics) == (
        {"degree": "3", "C": "0.1"},
        {"loss": 5.0},
    )
    assert (record.tags["note"], record.tags["user"]) == (
        "first try",
        record.info["user_id"],
    )
    assert reports.audit_runs(store).collect() == []


@pytest.mark.parametrize(
    "error, status", [(OSError, "FAILED"), (KeyboardInterrupt, "KILLED")]
)
def test_run_records_terminal_status_on_exception(store, error, status):
    with pytest.raises(error), start_run(store, "trial") as run:
        raise error
    assert get_run_info(store, run.run_id)["status"] == Status[status]


def test_run_rejects_conflicting_params_and_tags(store):
    with start_run(store, "trial", {"C": 0.1}) as run:
        with pytest.raises(ParameterConflictError):
            run.log_params({"C": "0.10"})
        with pytest.raises(ParameterConflictError):
            run.log_tags({"user": "someone else"})
    assert get_param(store, run.run_id, "C") == "0.1"


@pytest.mark.parametrize("look_up", [get_run, load_classifier, load_scoring_model])
def test_unknown_run_id_raises(store, save, look_up):
    with pytest.raises(UnknownRunError):
        look_up(store, save().upper())


def test_saved_models_load_unchanged(store, save):
    model = make_random_model(4, 5, seed=0)
    run_id = save(model)
    with start_run(store, "trial") as orphan_run:
        orphan_run.save_classifier(MODEL.classifier, feature_run_id=None)
    assert dict(iter_scoring_models(store)) == {run_id: model, orphan_run.run_id: None}
    assert load_classifier(store, orphan_run.run_id) == MODEL.classifier
    with pytest.raises(UnknownRunError, match="feature model"):
        load_scoring_model(store, orphan_run.run_id)


def test_new_store_reads_history_from_archive(store, save, tmp_path):
    run_id = save()
    store.archive(str(tmp_path / "archive"))
    new_store = replace(
        store, folder=str(tmp_path / "fresh"), history=str(tmp_path / "archive")
    )
    assert get_run(new_store, run_id) == get_run(store, run_id)
    assert load_scoring_model(new_store, run_id) == MODEL


def test_saved_models_exist_at_reported_locations(store, save):
    save()
    (locations,) = reports.model_locations(store).collect()
    assert locations.is_deployable
    assert find_artifact(store, f"{locations.classifier_location}/model.json").exists()
    assert find_artifact(store, f"{locations.feature_location}/model.json").exists()


def test_artifacts_are_copied_recursively_and_resolved_by_run_id(store, tmp_path):
    (tmp_path / "staged/inner").mkdir(parents=True)
    (tmp_path / "staged/inner/_SUCCESS").touch()
    (tmp_path / "staged/notes.txt").write_text("é")
    with start_run(store, "trial") as run:
        run.log_artifacts(str(tmp_path / "staged"), "model")
    artifact_dir = find_artifact(store, f"runs:/{run.run_id}/model")
    assert (
        (artifact_dir / "notes.txt").read_text(),
        (artifact_dir / "inner/_SUCCESS").read_text(),
    ) == ("é", "")
    assert (tmp_path / "staged/notes.txt").exists()


def test_experiments_are_found_created_or_refused(store, tables):
    store, existing = replace(store, history=tables), brute_force.read(
        tables, "experiments"
    )
    ids_by_name = dict(zip(existing["name"], existing.experiment_id))
    active, deleted = existing.groupby("lifecycle_stage")["name"].min()
    max_id = max(map(int, ids_by_name.values()))
    names = (active, active.upper(), "new", "new", deleted)
    results = [get_or_create_experiment(store, name) for name in names]
    assert [
        (experiment.experiment_id, experiment.outcome) for experiment in results
    ] == [
        (ids_by_name[active], "found"),
        (str(max_id + 1), "created"),
        (str(max_id + 2), "created"),
        (str(max_id + 2), "found"),
        (ids_by_name[deleted], "refused"),
    ]
    assert store.table("experiments").count() == len(existing) + 2
    with pytest.raises(DeletedExperimentError), start_run(store, deleted):
        pass


def test_experiment_ids_increment_from_max_numeric_id(store):
    assert get_or_create_experiment(store, "first").experiment_id == "0"
    ids = ("9", "0010", "9" * 40, "0" * 50 + "1", "9" * 60 + "x")
    store.log(
        "experiments", ({"experiment_id": exp_id, "name": exp_id} for exp_id in ids)
    )
    assert get_or_create_experiment(store, "next").experiment_id == str(10**40)


def test_store_without_folder_is_read_only(store):
    read_only = replace(store, folder=None)
    with pytest.raises(ModelyardError, match="read-only"), start_run(
        read_only, "trial"
    ):
        pass


def test_series_is_deduplicated_and_summarised_in_step_order(frame):
    points = [
        (9, 2.0, 0),
        (5, 1.0, 1),
        (5, 1.0, 1),
        (4, -INF, 2),
        (3, 1.0, 3),
        (3, NAN, 3),
    ]
    ddl = "run_id string, key string, ts_ms bigint, value double, step bigint"
    summary = summarise_series(
        frame(ddl, [("r", "loss", *point) for point in points * 2])
    ).first()
    assert repr(summary[2:]) == repr((5, 4, 2.0, NAN, 2, 1.0, 2.0, 1))
