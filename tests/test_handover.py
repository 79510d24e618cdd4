"""Tests for publishing saved models and loading them by URI from another workspace."""

from dataclasses import asdict, replace

import pytest

from modelyard.cli import main
from modelyard.errors import UnknownRunError
from modelyard.plans.ingest import ingest_raw
from modelyard.plans.scoring_jobs import try_out_models
from modelyard.sources.file_tree import update_files
from modelyard.sources.files import Location
from modelyard.tracking.handover import publish_models
from modelyard.tracking.registry import iter_published_models, load_scoring_model
from modelyard.tracking.runs import MODEL_FILE
from tests.examples import FEATURE_MODEL, MODEL

# The runs, artifact locations and raw lines are synthetic test data.
LOCATIONS = {
    "cubic": "/mnt/runs/cubic//",
    "linear": "hdfs://host:8020/linear",
    "paired": "s3://bucket/paired",
    "single": "s3://bucket/single",
    "twin1": "s3://bucket/twins",
    "twin2": "s3://bucket/twins/",
}
CLASSIFIER = "s3://bucket/paired/classifier"
CUBIC = "/mnt/runs/cubic/feature_model"


@pytest.fixture
def home(workspace, tmp_path):
    store = workspace.runs
    classifier = asdict(MODEL.classifier)
    degrees = {"cubic": 3, "linear": 1}
    feature_run_ids = dict.fromkeys(("paired", "twin1", "twin2", "lost"), "cubic") | {
        "single": None
    }
    store.log(
        "runs", [{"run_id": run, "artifact_uri": uri} for run, uri in LOCATIONS.items()]
    )
    for run_id, degree in degrees.items():
        store.log(
            "feature_models",
            [dict(asdict(FEATURE_MODEL), run_id=run_id, degree=degree)],
        )
    for run_id, feature_run_id in feature_run_ids.items():
        store.log(
            "classifier_models",
            [dict(classifier, run_id=run_id, feature_run_id=feature_run_id)],
        )
    return replace(workspace, stand_in=str(tmp_path / "locations"))


@pytest.fixture
def abroad(home, tmp_path):
    return replace(home, folder=str(tmp_path / "abroad"))


def test_publish_is_idempotent_and_reports_rejected_models(home, tmp_path):
    def get_model_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("locations/**/*.json")
        }

    assert dict(
        publish_models(home.runs).refused.select("run_id", "reason").collect()
    ) == {
        "lost": "unknown_run",
        "twin1": "shared_address",
        "twin2": "shared_address",
    }
    initial_mtimes = get_model_mtimes()
    assert (
        main(
            ["--workspace", home.folder, "--stand-in", home.stand_in, "publish-models"]
        )
        == 0
    )
    assert len(initial_mtimes) == 4 and get_model_mtimes() == initial_mtimes


def test_publishes_to_artifact_uri_without_root_override(workspace, tmp_path):
    workspace.runs.log("runs", [{"run_id": "r", "artifact_uri": f"{tmp_path}/real/"}])
    workspace.runs.log("feature_models", [dict(asdict(FEATURE_MODEL), run_id="r")])
    assert publish_models(workspace.runs).pairs().collect() == []
    assert (tmp_path / "real/feature_model/model.json").exists()


def test_scoring_requires_only_model_uris(home, abroad, lines):
    ingest_raw(
        abroad,
        lines(2 * ["1,1,1,1,short"] + ["5,1,1,1,short ", "1,1,1,1", "9,1,x,1,long"]),
    )
    assert sorted(
        try_out_models(abroad, publish_models(home.runs).pairs()).collect()
    ) == [
        ("paired", "long", CLASSIFIER, CUBIC, 0, 0),
        ("paired", "short", CLASSIFIER, CUBIC, 4, 2),
    ]
    assert abroad.read_set_aside("try_out_models").count() == 1


def test_model_files_are_accessed_only_on_executors(home, abroad, lines, monkeypatch):
    def forbid_model_file_access(method):
        def wrapper(location, *args):
            assert not location.path.endswith(MODEL_FILE)
            return method(location, *args)

        return wrapper

    for name in ("exists", "read_text", "write_bytes"):
        monkeypatch.setattr(
            Location, name, forbid_model_file_access(getattr(Location, name))
        )
    ingest_raw(abroad, lines(["1,1,1,1,short"]))
    assert try_out_models(abroad, publish_models(home.runs).pairs()).count() == 2


def test_overwritten_file_remains_readable(spark, frame, tmp_path):
    file = Location(spark, f"file:{tmp_path}/a b%20/{MODEL_FILE}")
    content = "néw" * 400
    file.write_bytes(b"old")
    files_df = frame("path string, content string", [(file.path, content)])
    assert [update_files(files_df), update_files(files_df)] == [1, 0]
    assert file.read_text() == content


def test_model_pairs_resolve_run_uris_and_raise_on_missing_files(
    workspace, save, frame, tmp_path
):
    def load_models(*pairs):
        ddl = "run_id string, classifier_location string, feature_location string"
        return dict(iter_published_models(workspace.runs, frame(ddl, pairs)))

    assert load_models(("a", f"runs:/{save()}/classifier", None)) == {"a": MODEL}
    with pytest.raises(UnknownRunError, match="no saved model"):
        load_models(("b", f"{tmp_path}/nothing", None))


def test_loads_compatible_model_pairs_and_rejects_invalid_pairs(home, abroad):
    publish_models(home.runs)
    assert (
        load_scoring_model(abroad.runs, "s3://bucket/single/classifier", CUBIC) == MODEL
    )
    with pytest.raises(UnknownRunError, match="no saved model"):
        load_scoring_model(abroad.runs, "s3://bucket/twins/classifier", CUBIC)
    with pytest.raises(UnknownRunError, match="not one of the classifier_models"):
        load_scoring_model(abroad.runs, CUBIC, CLASSIFIER)
    with pytest.raises(ValueError, match="gives 4 features"):
        load_scoring_model(
            abroad.runs, CLASSIFIER, "hdfs://host:8020/linear/feature_model"
        )


def test_prediction_counts_are_empty_without_models(workspace, lines):
    ingest_raw(workspace, lines(["1,1,1,1,short"]))
    assert (
        try_out_models(workspace, publish_models(workspace.runs).pairs()).collect()
        == []
    )
