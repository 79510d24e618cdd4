"""Convert fitted models to and from Spark ML, and import single-node estimators."""

from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    PolynomialExpansion,
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.sql import SparkSession

from modelyard.models import Classifier, FeatureModel

PACKED = "features"
SCALED = "scaled_features"
EXPANDED = "poly_features"


class LinearEstimator(Protocol):
    """The fitted attributes of a scikit-learn-style linear classifier."""

    classes_: np.ndarray
    coef_: np.ndarray
    intercept_: np.ndarray


def feature_model_to_spark_ml(
    spark: SparkSession, model: FeatureModel
) -> PipelineModel:
    """Convert a feature model to an equivalent Spark ML pipeline that runs without this library.

    The pipeline adds the vector columns features, scaled_features and poly_features.
    """
    # Spark ML can only create a scaler by fitting, so use three rows with the target mean and std.
    synthetic_data = {
        name: [mean - std, mean, mean + std]
        for name, mean, std in zip(model.inputs, model.means, model.stds)
    }
    stages = [
        VectorAssembler(inputCols=list(model.inputs), outputCol=PACKED),
        StandardScaler(withMean=True, inputCol=PACKED, outputCol=SCALED),
        PolynomialExpansion(degree=model.degree, inputCol=SCALED, outputCol=EXPANDED),
    ]
    return Pipeline(stages=stages).fit(spark.createDataFrame(pa.table(synthetic_data)))


def feature_model_from_spark_ml(model: PipelineModel) -> FeatureModel:
    """Import a fitted Spark ML pipeline that assembles, standardizes and expands, in that order."""
    if list(map(type, model.stages)) != [
        VectorAssembler,
        StandardScalerModel,
        PolynomialExpansion,
    ]:
        raise ValueError(
            "expected an assembler, a fitted scaler and a polynomial expansion"
        )
    if any(
        stage.getOutputCol() != next_stage.getInputCol()
        for stage, next_stage in pairwise(model.stages)
    ):
        raise ValueError("each stage must read the output of the one before it")
    assembler, scaler, expansion = model.stages
    inputs = tuple(assembler.getInputCols())
    means = scaler.mean.toArray() if scaler.getWithMean() else np.zeros(len(inputs))
    stds = scaler.std.toArray() if scaler.getWithStd() else np.ones(len(inputs))
    return FeatureModel(
        inputs, expansion.getDegree(), tuple(means.tolist()), tuple(stds.tolist())
    )


def classifier_from_estimator(estimator: LinearEstimator) -> Classifier:
    """Import a fitted linear classifier so that scoring runs in the JVM."""
    weights = np.asarray(estimator.coef_, dtype=float).tolist()
    intercepts = np.asarray(estimator.intercept_, dtype=float).tolist()
    if len(estimator.classes_) == 2 and len(weights) == 1:
        # A binary model stores only the second class's margin over the first.
        weights = [[0.0] * len(weights[0]), *weights]
        intercepts = [0.0, *intercepts]
    return Classifier.from_lists(map(str, estimator.classes_), intercepts, weights)
