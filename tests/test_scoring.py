"""Tests that every prediction API returns the same labels as the reference implementation."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from modelyard.errors import InvalidRowsError
from modelyard.functions.vectors import elements
from modelyard.models import Classifier, ScoringModel
from modelyard.operators.features import apply_feature_model
from modelyard.operators.requests import score_requests, failed_requests, route_requests
from modelyard.operators.scoring import (
    make_predict_function,
    predict,
    predict_by_model_column,
    predict_with_probabilities,
)
from modelyard.plans.scoring_jobs import score_rows
from tests import brute_force
from tests.examples import (
    FEATURE_MODEL,
    INF,
    MEASUREMENTS_SCHEMA,
    MODEL,
    NAN,
    OTHER_MODEL,
    make_random_model,
)

VALUES = np.random.default_rng(3).normal(5, 3, size=(200, 4)).tolist()
INVALID_VALUES = [
    [None, 1.0, 1.0, 1.0],
    [1.0, NAN, 1.0, 1.0],
    [1.0, 1.0, INF, 1.0],
    [1.0] * 3 + [-INF],
]
SHORT = [1.0, 2.0, 3.0, 4.0]
LONG = [9.0, 2.0, 3.0, 4.0]


@pytest.fixture(scope="module")
def rows(frame):
    return frame(
        f"id int, {MEASUREMENTS_SCHEMA}",
        [(i, *row) for i, row in enumerate(VALUES + INVALID_VALUES)],
    )


def labels(scored_df):
    return [
        row.prediction for row in scored_df.orderBy("id").select("prediction").collect()
    ]


def expected_labels(model):
    return brute_force.predictions(model, VALUES) + [None] * len(INVALID_VALUES)


@pytest.mark.parametrize("degree, n_classes", [(1, 2), (2, 1), (3, 3), (4, 6)])
def test_predictions_match_brute_force(rows, degree, n_classes):
    model = make_random_model(degree, n_classes, seed=degree)
    assert labels(predict(rows, model)) == expected_labels(model)


def test_ties_resolve_to_first_listed_class(rows):
    tied_classifier = Classifier(
        ("low", "it's `z`", "a"), (-1.0, 2.0, 2.0), ((0.0,) * 34,) * 3
    )
    model = ScoringModel(FEATURE_MODEL, tied_classifier)
    valid_df = rows.where("id < 2")
    assert labels(predict(valid_df, model)) == ["it's `z`"] * 2
    assert (
        labels(predict_by_model_column(valid_df, {0: model, 1: model}, "id"))
        == ["it's `z`"] * 2
    )


def test_probabilities_are_numerically_stable_for_large_margins(frame):
    model = make_random_model(3, 4, seed=1)
    values = [*VALUES[:20], [1e30, -1e30, 0.0, 5.0]]
    df = frame(
        f"id int, {MEASUREMENTS_SCHEMA}", [(i, *row) for i, row in enumerate(values)]
    )
    scored_pdf = predict_with_probabilities(df, model).orderBy("id").toPandas()
    margins = brute_force.margins(model, values)
    expected = np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))
    np.testing.assert_allclose(np.stack(scored_pdf.probabilities), expected, atol=1e-12)
    np.testing.assert_allclose(scored_pdf.confidence, expected.max(axis=1))


def test_model_column_selects_model_per_row(rows):
    models = {0: make_random_model(2, 3, seed=5), 1: make_random_model(4, 5, seed=6)}
    keyed_df = rows.withColumn("choice", F.expr("nullif(id % 4, 3)"))
    labels_by_model = {
        model_key: expected_labels(model) for model_key, model in models.items()
    }
    expected = [
        labels_by_model[i % 4][i] if i % 4 in models else None for i in range(204)
    ]
    assert labels(predict_by_model_column(keyed_df, models, "choice")) == expected


@pytest.mark.parametrize("degree", [2, 6])
@pytest.mark.parametrize("given_as", ["name", "column", "scalars"])
def test_predict_function_accepts_array_or_scalars(rows, degree, given_as):
    model = make_random_model(degree, 3, seed=7)
    feature_cols = [f"f{index}" for index in range(model.features.n_features)]
    features_df = apply_feature_model(rows, model.features).select(
        "*", *elements("features", feature_cols)
    )
    arguments = {
        "name": ["features"],
        "column": [F.col("features")],
        "scalars": feature_cols,
    }[given_as]
    prediction = make_predict_function(model.classifier)(*arguments)
    assert labels(features_df.withColumn("prediction", prediction)) == expected_labels(
        model
    )


def test_predict_function_rejects_wrong_feature_count(frame):
    predict_fn = make_predict_function(MODEL.classifier)
    with pytest.raises(ValueError, match="34 features, not 2"):
        predict_fn("a", "b")
    with pytest.raises(SparkRuntimeException, match="34 features, not 14"):
        frame("x array<double>", [([1.0] * 14,)]).select(predict_fn("x")).collect()


def test_predict_function_accepts_custom_python_model(frame):
    class ArgmaxModel:
        n_features = 2

        def predict(self, features):
            return features.argmax(axis=1)

    vectors = [[1.0, 2.0], None, [3.0, NAN], [None, 1.0], [5.0, 4.0]]
    df = frame("id int, x array<double>", enumerate(vectors))
    scored_df = df.withColumn("prediction", make_predict_function(ArgmaxModel())("x"))
    assert labels(scored_df) == ["1", None, None, None, "0"]


def test_score_rows_preserves_input_order(spark):
    scored_rows = score_rows(spark, MODEL, [LONG, (1, 2, 3, 4), LONG]).collect()
    assert scored_rows == [(0, *LONG, "long"), (1, *SHORT, "short"), (2, *LONG, "long")]


@pytest.mark.parametrize(
    "given",
    [[], SHORT, [SHORT, 1.0], [SHORT[:3]], [[1, 2, 3, NAN]], [[1, 2, 3, "4"]], [None]],
)
def test_score_rows_rejects_malformed_input(spark, given):
    with pytest.raises(InvalidRowsError):
        score_rows(spark, MODEL, given)


@pytest.fixture(scope="module")
def requests(frame):
    payloads = [
        (None, [SHORT, LONG]),
        ("other", [LONG] * 20_000),
        ("OTHER", [SHORT]),
        (None, None),
        (None, []),
        ("other", [SHORT, None, [1.0]]),
        (None, [[*SHORT, NAN]]),
        (None, [SHORT, SHORT, [1.0, None, 3.0, 4.0], [-INF] * 4]),
    ]
    ddl = "request_id int, model_run_id string, input_data array<array<double>>"
    return frame(ddl, [(index, *payload) for index, payload in enumerate(payloads)])


def test_only_fully_valid_requests_are_scored(requests):
    predictions = score_requests(requests.drop("model_run_id"), MODEL).collect()
    large_request_rows = [(1, position, "long") for position in range(20_000)]
    assert sorted(predictions) == [
        (0, 0, "short"),
        (0, 1, "long"),
        *large_request_rows,
        (2, 0, "short"),
    ]


def test_invalid_requests_report_first_bad_row(requests):
    invalid_df = failed_requests(requests, 4).select(
        "request_id", "reason", "position", "n_bad_rows"
    )
    assert sorted(invalid_df.collect()) == [
        (3, "no_rows", None, 0),
        (4, "no_rows", None, 0),
        (5, "null_row", 1, 2),
        (6, "wrong_width", 0, 1),
        (7, "bad_value", 2, 2),
    ]


def test_requests_are_routed_by_model_run_id(requests):
    routed_df = route_requests(
        requests, [("main", MODEL), ("other", OTHER_MODEL)], "main", 4
    )
    responses = (
        routed_df.orderBy("request_id")
        .select("model_run_id", "status", "predictions")
        .collect()
    )
    assert responses[:3] == [
        ("main", "ok", ["short", "long"]),
        ("other", "ok", ["tall"] * 20_000),
        ("OTHER", "unknown_model", None),
    ]
    assert [response[1:] for response in responses[3:]] == [("bad_input", None)] * 5
