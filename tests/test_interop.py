"""Tests for model interoperability with Spark ML and single-node estimators."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from modelyard import interop
from modelyard.operators.features import apply_feature_model
from modelyard.plans.feature_jobs import export_spark_ml, import_spark_ml
from modelyard.tracking.registry import load_feature_model
from tests.examples import SPECIMENS_SCHEMA, make_random_model, make_specimens

MODEL = make_random_model(3, 2, seed=0)


@pytest.mark.parametrize("centred", [True, False])
def test_imported_model_matches_spark_ml_pipeline_output(spark, frame, centred):
    pipeline = interop.feature_model_to_spark_ml(spark, MODEL.features)
    scaler = pipeline.stages[1]
    scaler.set(scaler.withMean, centred)
    imported = interop.feature_model_from_spark_ml(pipeline)
    df = apply_feature_model(
        pipeline.transform(frame(SPECIMENS_SCHEMA, make_specimens(20))), imported, "own"
    )
    for row in df.collect():
        np.testing.assert_allclose(row.own, row.poly_features.toArray())


def test_spark_ml_export_import_round_trip(workspace, save):
    run_id = import_spark_ml(workspace, export_spark_ml(workspace, save(MODEL)))
    imported = load_feature_model(workspace.runs, run_id)
    original = MODEL.features
    assert (imported.inputs, imported.degree) == (original.inputs, original.degree)
    assert imported.means + imported.stds == pytest.approx(
        original.means + original.stds
    )


def test_import_rejects_unsupported_pipelines(spark):
    assembler, scaler, expansion = interop.feature_model_to_spark_ml(
        spark, MODEL.features
    ).stages
    with pytest.raises(ValueError, match="expected an assembler"):
        interop.feature_model_from_spark_ml(PipelineModel([assembler, expansion]))
    unscaled_expansion = expansion.setInputCol(interop.PACKED)
    with pytest.raises(ValueError, match="the one before"):
        interop.feature_model_from_spark_ml(
            PipelineModel([assembler, scaler, unscaled_expansion])
        )


@pytest.mark.parametrize(
    "classes, weights, intercepts, expected",
    [
        (["no", "yes"], [[1.0]], [-1.0], ["no", "no", "yes"]),
        ([1, 2, 3], [[-1.0], [0.0], [1.0]], [0.0, 1.5, 0.0], ["1", "2", "3"]),
    ],
)
def test_converts_linear_estimator_to_classifier(
    classes, weights, intercepts, expected
):
    estimator = SimpleNamespace(classes_=classes, coef_=weights, intercept_=intercepts)
    classifier = interop.classifier_from_estimator(estimator)
    assert list(classifier.predict(np.array([[-2.0], [1.0], [2.0]]))) == expected
