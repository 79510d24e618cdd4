"""Queries that score specimens with saved classifiers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import CHALLENGER_RUN, DEPLOYED_CLASSIFIER_RUN
from modelyard.functions.periods import timestamp_literal
from modelyard.models import Classifier
from modelyard.operators.features import apply_feature_model
from modelyard.operators.scoring import (
    make_predict_function,
    predict_with_probabilities,
)
from modelyard.operators.traffic import monthly_load
from modelyard.plans.scoring_jobs import score_new_rows, upsert_predictions
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import (
    deployed_model,
    create_scratch_workspace,
    specimens,
    tracked_runs,
    usable_specimens,
)
from modelyard.runtime import ship_package
from modelyard.sources.catalog import read_table
from modelyard.tracking.registry import load_scoring_model

LAST_QUARTER = "2024-10-01"
RESCORED_FROM = "2024-07-01"


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deployed model's prediction and class probabilities for each usable specimen."""
    model = deployed_model(spark, tables_dir)
    scored_df = predict_with_probabilities(usable_specimens(spark, tables_dir), model)
    return scored_df.select("specimen_id", "prediction", "confidence", "probabilities")


CLASS_PROBABILITIES_SQL = f"""
    SELECT specimen_id, prediction, 1 / list_sum(odds) AS confidence,
           list_transform(odds, lambda o: o / list_sum(odds)) AS probabilities
    FROM (SELECT *, list_transform(margins, lambda m: exp(m - list_max(margins))) AS odds
          FROM {sql.scored(sql.USABLE)})"""


def model_function_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the degree-4 challenger as a column function, predicting null for unusable rows."""
    model = load_scoring_model(tracked_runs(spark, tables_dir), CHALLENGER_RUN)
    predict = make_predict_function(model.classifier)
    features_df = apply_feature_model(specimens(spark, tables_dir), model.features)
    return features_df.select(
        "specimen_id", "class", predict("features").alias("prediction")
    )


MODEL_FUNCTION_SCORE_SQL = f"""
    SELECT specimen_id, s.class, prediction
    FROM specimens s
    LEFT JOIN {sql.scored(sql.USABLE, f"c.run_id = '{CHALLENGER_RUN}'")} USING (specimen_id)"""


class AbstainingModel:
    """Custom Python model that abstains if the top two margins differ by less than ``min_lead``."""

    def __init__(self, classifier: Classifier, min_lead: float) -> None:
        self.classifier = classifier
        self.min_lead = min_lead
        self.n_features = classifier.n_features

    def predict(self, features: np.ndarray) -> np.ndarray:
        second_margin, top_margin = np.sort(self.classifier.margins(features))[:, -2:].T
        is_confident = top_margin - second_margin >= self.min_lead
        return np.where(is_confident, self.classifier.predict(features), "unsure")


def python_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrap the deployed classifier in ``AbstainingModel`` and apply it as a column function."""
    ship_package(spark)
    model = deployed_model(spark, tables_dir)
    predict = make_predict_function(AbstainingModel(model.classifier, min_lead=1.0))
    features_df = apply_feature_model(
        usable_specimens(spark, tables_dir), model.features
    )
    return features_df.select(
        "specimen_id", "class", predict("features").alias("prediction")
    )


PYTHON_MODEL_SCORE_SQL = f"""
    SELECT specimen_id, class,
           CASE WHEN list_max(margins) - list_sort(margins)[-2] >= 1 THEN prediction
                ELSE 'unsure' END AS prediction
    FROM {sql.scored(sql.USABLE)}"""


def approx_request_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly online scoring volume with approximate caller counts and delivery latency."""
    return monthly_load(read_table(spark, tables_dir, "score_requests"))


def incremental_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score incrementally into monthly partitions: an October run, a year-end run and a rerun."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    for snapshot_df in (
        df.filter(F.col("loaded_at") < timestamp_literal(LAST_QUARTER)),
        df,
        df,
    ):
        table = score_new_rows(workspace, snapshot_df, DEPLOYED_CLASSIFIER_RUN)
    return table.read().select("specimen_id", "month", "prediction", "scored_in")


INCREMENTAL_SCORING_SQL = f"""
    SELECT specimen_id, {sql.month("measured_at")} AS month, prediction,
           CASE WHEN loaded_at < '{LAST_QUARTER}' THEN 1 ELSE 2 END AS scored_in
    FROM {sql.scored(sql.USABLE)}"""


def rescore_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert challenger predictions for the second half-year into the October prediction table."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    initial_df = df.filter(F.col("loaded_at") < timestamp_literal(LAST_QUARTER))
    rescore_df = df.filter(F.col("measured_at") >= timestamp_literal(RESCORED_FROM))
    upsert_predictions(workspace, initial_df, DEPLOYED_CLASSIFIER_RUN)
    return upsert_predictions(workspace, rescore_df, CHALLENGER_RUN)


_ROLLOUT = f"""(
    SELECT *, loaded_at < '{LAST_QUARTER}' AS is_old,
           coalesce(measured_at >= '{RESCORED_FROM}', false) AS is_new,
           if(is_new, '{CHALLENGER_RUN}', '{DEPLOYED_CLASSIFIER_RUN}') AS model_run_id
    FROM {sql.USABLE} WHERE is_old OR is_new)"""

RESCORE_UPSERT_SQL = f"""
    SELECT specimen_id, prediction, model_run_id,
           CASE WHEN NOT is_new THEN 'kept' WHEN is_old THEN 'updated' ELSE 'inserted' END AS action
    FROM {sql.scored(_ROLLOUT, "c.run_id = r.model_run_id")}"""
