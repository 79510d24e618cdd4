"""Tests for tracing stored features back to the model that built them."""

import json
from dataclasses import replace

import pytest

from modelyard.cli import main
from modelyard.models import FeatureModel
from modelyard.operators import lineage
from modelyard.plans.feature_jobs import build_features, train_features
from modelyard.plans.ingest import ingest_raw
from tests.examples import INF, make_csv_lines

# The input lines in this module are synthetic, and some are intentionally malformed.

INPUTS = ("a", "b")
BASE_MODEL = FeatureModel.unscaled(INPUTS, 1)
MODELS = {
    "plain": BASE_MODEL,
    "Twin": BASE_MODEL,
    "flat": replace(BASE_MODEL, stds=(1.0, 0.0)),
    "square": replace(BASE_MODEL, degree=2),
    "foreign": replace(BASE_MODEL, inputs=("x", "y")),
}


def line(a: object, b: object, values: list, **sparse_fields: object) -> str:
    vector = {"type": 0 if sparse_fields else 1, "values": values, **sparse_fields}
    return json.dumps({"features": vector, "b": b, "a": a, "class": {"odd": 1}})


@pytest.fixture
def trace(frame):
    def run_trace(files: dict[str, list[str]], models=MODELS) -> dict:
        rows = [
            (name, text) for name, json_lines in files.items() for text in json_lines
        ]
        lines_df = frame("file_name string, line string", rows)
        result_df = lineage.trace_feature_files(lines_df, INPUTS, models.items())
        return {row[:2]: row[2:] for row in result_df.collect()}

    return run_trace


@pytest.mark.parametrize("per_scan", [2, lineage.MODELS_PER_SCAN])
def test_source_is_model_with_most_matching_lines(trace, monkeypatch, per_scan):
    monkeypatch.setattr(lineage, "MODELS_PER_SCAN", per_scan)
    json_lines = 2 * [line(1, 2, [1.00009, 2])] + [
        line(3, 0, [3], size=2, indices=[0]),
        line(1, 0, [1.5, 0]),
        line(1, 1, [], size=2**31 - 1, indices=[]),
        line(1, 1, []),
    ]
    assert trace({"f": json_lines}) == {
        ("f", "Twin"): (6, 4, 3, 0.5, True),
        ("f", "plain"): (6, 4, 3, 0.5, False),
        ("f", "flat"): (6, 4, 1, 2.0, False),
        ("f", "square"): (6, 0, 0, None, False),
        ("f", "foreign"): (6, 0, 0, None, False),
    }


def test_files_without_valid_lines_have_no_source(trace):
    malformed = [line(1, 2, [1, 2])[:-1], line(None, 2, [1, 2]), line("NaN", 2, [1, 2])]
    malformed += [
        line(1, 2, [1, "Infinity"]),
        line(1, 2, [1, None]),
        '{"a": 1, "b": 2}',
    ]
    expected = {
        (name, run_id): (0, 0, 0, None, False) for name in "fF" for run_id in MODELS
    }
    assert trace({"f": malformed, "F": [""]}) == expected


def test_overflowing_terms_do_not_match(trace):
    models = {"cubic": replace(BASE_MODEL, degree=3)}
    assert trace({"f": [line(1e200, 0, 9 * [0])]}, models) == {
        ("f", "cubic"): (1, 1, 0, INF, False)
    }


def test_empty_lines_or_models_return_no_rows(trace):
    assert trace({}) == trace({"f": [line(1, 2, [1, 2])]}, {}) == {}


def test_cli_finds_source_run_of_feature_layer(spark, workspace, lines, save, tmp_path):
    save()
    ingest_raw(workspace, lines(make_csv_lines(50)))
    run_id = train_features(workspace)
    layer_path = build_features(workspace, run_id).folder.path
    output_path = str(tmp_path / "traced")
    assert (
        main(
            [
                "--workspace",
                workspace.folder,
                "--output",
                output_path,
                "trace-features",
                layer_path,
            ]
        )
        == 0
    )
    sources_df = (
        spark.read.parquet(output_path)
        .filter("is_source")
        .groupBy("run_id")
        .sum("n_matching")
    )
    assert sources_df.collect() == [(run_id, 50)]
