"""Tests for confusion counts, F1 scores and model comparison."""

import pytest

from modelyard.operators.evaluation import (
    confusion_counts,
    estimate_label_scores,
    label_scores,
    macro_f1,
    rank_models,
    top_misclassifications,
)
from tests import brute_force
from tests.examples import (
    MEASUREMENTS_SCHEMA,
    MODEL,
    EDGE_CASE_SPECIMENS,
    SPECIMENS_SCHEMA,
    make_random_model,
    make_specimens,
)

PREDICTIONS_SCHEMA = "class string, prediction string"


def test_macro_f1_weights_classes_equally(frame):
    pairs = [("a", "a")] * 13 + [("b", "b")] * 13 + [("c", "c")] * 10 + [("c", "b")] * 2
    assert macro_f1(frame(PREDICTIONS_SCHEMA, pairs), "class") == pytest.approx(
        (1 + 26 / 28 + 20 / 22) / 3
    )


def test_labels_without_support_or_predictions_score_zero(frame):
    scored_df = frame(PREDICTIONS_SCHEMA, [("a", "a"), ("a", "ghost"), ("A", "a")])
    assert sorted(label_scores(confusion_counts(scored_df, "class")).collect()) == [
        ("A", 1, 0, 0, 0.0, 0.0, 0.0),
        ("a", 2, 2, 1, 0.5, 0.5, 0.5),
        ("ghost", 0, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_macro_f1_is_none_for_empty_input(frame):
    assert macro_f1(frame(PREDICTIONS_SCHEMA, []), "class") is None


def test_ranks_many_models_by_macro_f1(frame):
    df = frame(SPECIMENS_SCHEMA, make_specimens(300) + EDGE_CASE_SPECIMENS)
    models = {
        f"run{n:02}": make_random_model(1 + n % 4, 2 + n % 3, seed=n) for n in range(30)
    }
    models["twin"] = models["run07"]
    labelled = brute_force.labelled(df.toPandas())
    inputs = labelled[brute_force.INPUTS]
    y_true = labelled["class"]
    expected_scores = {
        run_id: brute_force.macro_f1(y_true, brute_force.predictions(model, inputs))
        for run_id, model in models.items()
    }
    ranked = (
        rank_models(df, models.items(), "class")
        .sort("place")
        .toPandas()
        .set_index("run_id")
    )
    assert ranked.macro_f1.to_dict() == pytest.approx(expected_scores)
    assert list(ranked.place) == list(range(1, 32))
    assert (ranked.macro_f1.diff().dropna() < 1e-9).all()
    assert ranked.place["twin"] == ranked.place["run07"] + 1


def test_ranking_handles_empty_input_and_no_models(frame):
    empty_df = frame(SPECIMENS_SCHEMA, [])
    assert rank_models(empty_df, [("one", MODEL)], "class").collect() == [
        ("one", 3, 0, 0, None, 1)
    ]
    assert rank_models(empty_df, [], "class").collect() == []


def test_estimates_are_exact_when_every_class_is_fully_sampled(frame):
    df = frame(SPECIMENS_SCHEMA, make_specimens(200))
    model = make_random_model(2, 4, seed=3)
    specimens = df.toPandas()
    y_pred = brute_force.predictions(model, specimens[brute_force.INPUTS])
    exact_f1 = brute_force.f1_by_label(specimens["class"], y_pred)
    estimates_df = estimate_label_scores(
        df, model, "class", ["specimen_id"], per_class=200
    )
    assert sorted(estimates_df.collect()) == [
        (label, size, size, pytest.approx(exact_f1[label]))
        for label, size in specimens.groupby("class").size().items()
    ]


def test_top_misclassifications_are_ranked_by_gap_then_key(frame):
    cases = [(1, 7.0, "short"), (2, 9.0, "short"), (3, 9.0, "short"), (4, 2.0, "short")]
    cases += [(5, 1.0, "long"), (6, 1.0, "unknown to the model"), (7, 1.0, None)]
    df = frame(
        f"id int, {MEASUREMENTS_SCHEMA}, class string",
        [(i, x, x, x, x, label) for i, x, label in cases],
    )
    misclassified_df = top_misclassifications(df, MODEL, "class", "id", per_class=2)
    assert sorted(misclassified_df.select("class", "place", "id", "gap").collect()) == [
        ("long", 1, 5, 2.0),
        ("short", 1, 2, 2.0),
        ("short", 2, 3, 2.0),
    ]
