"""Tests for report queries on small synthetic tables, with hand-computed expected results."""

from dataclasses import asdict, replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from modelyard.flowers import (
    CHALLENGER_RUN,
    DEPLOYED_CLASSIFIER_RUN,
    DEPLOYED_FEATURE_RUN,
)
from modelyard.queries import datasets, evaluation, features, splits, tracking
from modelyard.runtime import arrow_table, parse_schema
from modelyard.sources.catalog import SCHEMAS
from tests.examples import FEATURE_MODEL, INF, MODEL, NAN, make_specimens

JANUARY = datetime(2024, 1, 31, 23, 59)
EXPERIMENTS = [
    ("f", "x_features", "s3://b/f", "active"),
    ("c", "x_classification", "s3://b/c", "active"),
    ("d", "dropped", "s3://b/d", "deleted"),
]


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on tables given as lists of tuples or dicts."""

    def run_query(query, **tables) -> list[tuple]:
        folder = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            columns = parse_schema(SCHEMAS[name]).names
            records = (
                row if isinstance(row, dict) else dict(zip(columns, row))
                for row in rows
            )
            pq.write_table(
                arrow_table(records, SCHEMAS[name]), folder / f"{name}.parquet"
            )
        return sorted(map(tuple, query(spark, str(folder)).collect()), key=repr)

    return run_query


def run(
    run_id, experiment="c", status=3, start=10, end=20, stage="active", user=None
) -> tuple:
    return (run_id, experiment, status, start, end, f"s3://b/{run_id}//", stage, user)


def make_final_metric(run_id: str, key: str, value: float) -> tuple:
    return (run_id, key, 5, value, 1)


def make_specimen(
    specimen_id: int,
    sepal_length: float | None,
    sepal_width=5.0,
    label=None,
    measured_at=JANUARY,
) -> tuple:
    return (
        specimen_id,
        0,
        measured_at,
        datetime(2024, 3, 1),
        sepal_length,
        sepal_width,
        5.0,
        5.0,
        label,
    )


@pytest.fixture
def models() -> dict[str, list]:
    """Return model tables that predict "long" for sepal length > 5 (deployed) or > 7 (challenger)."""
    challenger = replace(MODEL.classifier, intercepts=(0.0, -1.0))
    classifiers = {
        DEPLOYED_CLASSIFIER_RUN: MODEL.classifier,
        CHALLENGER_RUN: challenger,
    }
    return {
        "feature_models": [{"run_id": DEPLOYED_FEATURE_RUN, **asdict(FEATURE_MODEL)}],
        "classifier_models": [
            {
                "run_id": run_id,
                "feature_run_id": DEPLOYED_FEATURE_RUN,
                **asdict(classifier),
            }
            for run_id, classifier in classifiers.items()
        ],
    }


def test_hyperparameter_summary_groups_by_numeric_value_of_c(answer):
    c_by_run = {
        "a": "0.10",
        "b": " 1e-1 ",
        "c": "0.1",
        "word": "small",
        "failed": "1",
        "gone": "1",
    }
    params = [(run_id, "C", text) for run_id, text in c_by_run.items()] + [
        ("lower", "c", "0.1")
    ]
    params += [(run_id, "penalty", "l1") for run_id in "abcc"] + [
        ("word", "penalty", "L1")
    ]
    params += [(run_id, "max_iter", "1e2") for run_id in "abc"]
    metrics = [
        make_final_metric("a", "f1_score", 0.5),
        make_final_metric("b", "f1_score", 1),
        ("b", "f1_score", 9, 0, 0),
    ]
    metrics += [
        make_final_metric("c", "f1_score", 0.9),
        make_final_metric("c", "f1_score", NAN),
    ]
    metrics += [
        make_final_metric("a", "n_iter_", 100),
        make_final_metric("b", "n_iter_", 99),
        make_final_metric("c", "n_iter_", INF),
    ]
    runs = [*map(run, ("a", "b", "c", "word", "lower")), run("failed", status=4)]
    tables = {"runs": [*runs, run("gone", stage="deleted")], "run_params": params}
    assert answer(tracking.hyperparameter_summary, **tables, run_metrics=metrics) == [
        (0.1, "l1", 3, 2, 0.75, 1.0, 1),
        (None, "L1", 1, 0, None, None, 0),
    ]


def test_experiment_summary_counts_only_active_runs(answer):
    runs = [
        run("a", user="ann"),
        run("b", end=40, user="Ann"),
        run("early", end=5, user="ann"),
    ]
    runs += [
        run("endless", end=None),
        run("gone", start=99, stage="deleted", user="bo"),
    ]
    runs += [
        run(f"s{status}", status=status, start=11, end=90) for status in (1, 2, 4, 5)
    ]
    tables = {"experiments": EXPERIMENTS, "runs": [*runs, run("stray", "unknown")]}
    assert answer(tracking.experiment_summary, **tables) == [
        ("c", "x_classification", 1, 8, 2, 4, 2, 2, 11, 20.0, 30),
        ("d", "dropped", 0, 0, 0, 0, 0, 0, None, None, None),
        ("f", "x_features", 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_best_runs_break_ties_by_latest_start_then_smallest_id(answer):
    tied_runs = [run("b"), run("a"), run("late", start=11), run("z")]
    excluded_runs = [
        run("spoilt"),
        run("open", status=1),
        run("gone", stage="deleted"),
        run("old", "d"),
    ]
    metrics = [make_final_metric(row[0], "f1_score", 0.5) for row in tied_runs]
    metrics += [make_final_metric(row[0], "f1_score", 0.9) for row in excluded_runs]
    metrics += [("spoilt", "f1_score", 6, NAN, 1), ("z", "f1_score", 9, 1.0, 0)]
    tables = {
        "experiments": EXPERIMENTS,
        "runs": tied_runs + excluded_runs,
        "run_metrics": metrics * 2,
    }
    assert answer(tracking.best_runs_per_experiment, **tables) == [
        ("c", rank, "x_classification", run_id, 0.5, f"s3://b/{run_id}//")
        for rank, run_id in enumerate(("late", "a", "b"), 1)
    ]


def test_run_record_audit_detects_all_problem_types(answer):
    runs = [
        run("sound", "f"),
        run("bare", "f", stage="deleted"),
        run("open", status=1, end=None),
    ]
    runs += [
        run("stray", "unknown", end=5),
        run("killed", status=5, end=None),
        run("empty"),
    ]
    params = [("sound", "degree", ""), ("empty", "c", "1"), ("empty", "f1_score", "1")]
    tables = {"run_params": params, "run_tags": [("ghost", "note", "")] * 2}
    problems = answer(
        tracking.run_record_audit, experiments=EXPERIMENTS, runs=runs, **tables
    )
    assert problems == [
        ("bare", "missing_param:degree"),
        *(("empty", f"missing_metric:{key}") for key in ("f1_score", "n_iter_")),
        *(
            ("empty", f"missing_param:{key}")
            for key in ("C", "max_iter", "penalty", "return_type")
        ),
        ("ghost", "no_record"),
        ("killed", "no_end_time"),
        ("stray", "ends_before_start"),
        ("stray", "unknown_experiment"),
    ]


def test_deployable_model_requires_two_valid_runs_and_matching_degree(answer):
    run_pairs = {
        "good": "f",
        "failed": "f",
        "unknown": "f",
        "misnamed": "g",
        "orphaned": "h",
    }
    locations = answer(
        tracking.resolve_model_locations,
        classifier_models=[
            (*pair, ["a", "b"], [0, 0], [[0] * 4] * 2) for pair in run_pairs.items()
        ],
        feature_models=[(run_id, 1, [0] * 4, [1] * 4) for run_id in "fgh"],
        runs=[
            *map(run, ("good", "misnamed", "orphaned", "f", "g")),
            run("failed", status=4),
        ]
        + [run("h", stage="deleted")],
        run_params=[("f", "degree", "1"), ("g", "degree", "1.0"), ("h", "degree", "1")]
        * 2,
    )
    deployable = (
        "good",
        "f",
        1,
        4,
        2,
        "s3://b/good/classifier",
        "s3://b/f/feature_model",
        "1",
        True,
    )
    assert [row for row in locations if row[-1] is not False] == [deployable] and len(
        locations
    ) == 5
    assert locations[-1][:6] == ("unknown", "f", 1, 4, 2, None)


def test_tag_merge_does_not_overwrite_existing_values(answer):
    files = {"0/r/tags/same": "1", "0/r/tags/other": "1.0", "0/r/tags/a/b": "low"}
    files |= {
        "1/r/tags/a/b": " high",
        "0/r/params/p": "no tag",
        "0/r/staged/tags/t": "no tag",
    }
    existing_tags = [("r", "same", "1"), ("r", "other", "1"), ("r", "only", "")] * 2
    assert answer(
        tracking.run_tags_merge, store_files=files.items(), run_tags=existing_tags
    ) == [
        ("r", "a/b", " high", "inserted"),
        ("r", "only", "", "kept"),
        ("r", "other", "1", "conflict"),
        ("r", "same", "1", "kept"),
    ]


def test_drift_is_standardized_with_deployed_scaler(answer, models):
    rows = [
        make_specimen(1, 9.0),
        make_specimen(2, 11.0),
        make_specimen(3, 13.0),
        make_specimen(4, 99.0, NAN),
    ]
    rows.append(make_specimen(5, -3.0, measured_at=None))
    drift = answer(features.input_drift_by_month, specimens=rows, **models)
    assert len(drift) == 8 and [
        row for row in drift if row[1] == "sepal_length_cm"
    ] == [
        ("2024-01", "sepal_length_cm", 3, 3.0, 1.0, 1),
        ("unknown", "sepal_length_cm", 1, -4.0, 0.0, 1),
    ]


def test_selected_terms_reports_exponents_and_weights(answer, models):
    weights = [[0.0] * 5 + [-0.5] + [0.0] * 28, [1.0] + [0.0] * 33]
    models["classifier_models"][0]["weights"] = weights
    rows = [
        make_specimen(1, 9.0, 3.0),
        make_specimen(2, 3.0, 9.0),
        make_specimen(3, None),
    ]
    assert answer(evaluation.selected_terms, specimens=rows, **models) == [
        ("long", 0, [1, 0, 0, 0], 1.0, 1.5),
        ("short", 5, [2, 1, 0, 0], -0.5, 1.5),
    ]


def test_challenger_gains_and_losses_count_only_differing_predictions(answer, models):
    labels = ("short", "short", "long", "Long", None)
    rows = [
        make_specimen(specimen_id, 7.0, label=label)
        for specimen_id, label in enumerate(labels)
    ]
    rows += [
        make_specimen(5, 5.0, label="long"),
        make_specimen(6, 8.0),
        make_specimen(7, INF, label="long"),
    ]
    assert answer(evaluation.champion_challenger, specimens=rows, **models) == [
        ("long", "long", 1, 0, 0, 0),
        ("long", "short", 5, 4, 2, 1),
        ("short", "short", 1, 1, 0, 0),
    ]


def test_head_rows_returns_smallest_ids_without_cleaning(answer):
    rows = [make_specimen(specimen_id, None) for specimen_id in range(40, 9, -1)]
    expected = [
        (specimen_id, None, 5.0, 5.0, 5.0, None) for specimen_id in range(10, 30)
    ]
    assert answer(datasets.head_rows, specimens=rows) == expected


def test_earlier_split_matches_split_of_historical_snapshot(answer):
    rows = make_specimens(200)
    snapshot_rows = [row for row in rows if row[3] < datetime(2024, 7, 1)]
    expected = {
        row[0]: row[2]
        for row in answer(splits.approx_stable_split, specimens=snapshot_rows[::-1])
    }
    result = answer(splits.approx_stable_split, specimens=rows)
    assert {row[0]: row[3] for row in result if row[3]} == expected and len(
        set(expected.values())
    ) == 2
