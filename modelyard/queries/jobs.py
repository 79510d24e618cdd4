"""Queries that run the batch jobs end to end and return their output."""

from dataclasses import asdict, replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN
from modelyard.plans.feature_jobs import build_features, train_features
from modelyard.plans.ingest import ingest_features, ingest_raw
from modelyard.plans.layers import build_layers
from modelyard.plans.scoring_jobs import batch_score, score_raw, try_out_models
from modelyard.plans.training_jobs import retrain_and_score, train_from_features
from modelyard.plans.workspace import Workspace
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import create_scratch_workspace, specimens
from modelyard.runtime import local_table
from modelyard.sources.catalog import read_table
from modelyard.tracking.handover import publish_models
from modelyard.tracking.registry import load_feature_model
from modelyard.tracking.runs import get_run_info, get_param

_USABLE_RAW = sql.usable(sql.RAW_ROWS)


def _with_raw_layer(spark: SparkSession, tables_dir: str) -> Workspace:
    workspace = create_scratch_workspace(spark, tables_dir)
    ingest_raw(workspace, read_table(spark, tables_dir, "specimen_lines"))
    return workspace


def _with_interim_layer(spark: SparkSession, tables_dir: str) -> Workspace:
    workspace = create_scratch_workspace(spark, tables_dir)
    ingest_features(workspace, read_table(spark, tables_dir, "feature_lines"))
    return workspace


def train_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature model on the raw CSV dataset; show the model and run as loaded by run id."""
    workspace = _with_raw_layer(spark, tables_dir)
    run_id = train_features(workspace)
    model = load_feature_model(workspace.runs, run_id)
    run_metadata = {
        "n_rows": model.n_rows,
        "n_features": model.n_features,
        "degree_param": get_param(workspace.runs, run_id, "degree"),
        "run_status": get_run_info(workspace.runs, run_id)["status"],
    }
    return local_table(
        spark,
        (
            {
                "input_name": name,
                "position": position,
                "mean": mean,
                "std": std,
                **run_metadata,
            }
            for position, (name, mean, std) in enumerate(
                zip(model.inputs, model.means, model.stds)
            )
        ),
        "input_name string, position int, n_rows bigint, mean double, std double, n_features int, "
        "degree_param string, run_status int",
    )


TRAIN_FEATURES_JOB_SQL = f"""
    SELECT input_name, position, count(*) AS n_rows, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std, 34 AS n_features, '3' AS degree_param,
           3 AS run_status
    FROM {sql.unpivot_measurements(_USABLE_RAW)} GROUP BY input_name, position"""


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the interim JSON dataset from the raw one with the deployed feature model."""
    interim_dataset = build_features(
        _with_raw_layer(spark, tables_dir), DEPLOYED_FEATURE_RUN
    )
    return interim_dataset.read().withColumn(
        "features", vector_to_array(F.col("features"))
    )


BUILD_FEATURES_JOB_SQL = (
    f"SELECT class, {sql.INPUTS}, features FROM {sql.featurized(_USABLE_RAW)}"
)


def train_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate, log and save a classifier on interim data; return per-class metrics."""
    run = train_from_features(_with_interim_layer(spark, tables_dir))
    run_metrics = {"macro_f1": run.macro_f1, "n_iter": run.fit.n_iter}
    return local_table(
        spark,
        (
            {"class": score.label, **asdict(score), **run_metrics}
            for score in run.label_scores
        ),
        "class string, n_train bigint, n_test bigint, n_predicted bigint, n_correct bigint, "
        "f1 double, macro_f1 double, n_iter int",
    )


def batch_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the interim dataset with the deployed classifier and write the processed dataset."""
    return batch_score(
        _with_interim_layer(spark, tables_dir), DEPLOYED_CLASSIFIER_RUN
    ).read()


_SCORABLE_LINES = f"""(
    SELECT * FROM {sql.FEATURE_ROWS} JOIN classifier_models ON run_id = '{DEPLOYED_CLASSIFIER_RUN}'
    WHERE len(features) = len(weights[1]) AND {sql.all_finite("features")})"""

BATCH_SCORE_JOB_SQL = (
    f"SELECT {sql.INPUTS}, prediction FROM {sql.classified(_SCORABLE_LINES)}"
)


def score_from_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the raw dataset directly with both deployed models, keeping the true class."""
    return score_raw(_with_raw_layer(spark, tables_dir), DEPLOYED_CLASSIFIER_RUN)


SCORE_FROM_RAW_JOB_SQL = (
    f"SELECT {sql.INPUTS}, class, prediction FROM {sql.scored(_USABLE_RAW)}"
)


def handover_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the saved models, then score raw rows in a workspace that has only their URIs."""
    source = create_scratch_workspace(spark, tables_dir)
    model_pairs = publish_models(source.runs).pairs()
    target = replace(
        _with_raw_layer(spark, tables_dir), history=None, stand_in=source.stand_in
    )
    return try_out_models(target, model_pairs).withColumnRenamed("prediction", "class")


HANDOVER_MODELS_JOB_SQL = f"""
    WITH published AS (
        SELECT run_id, kind, rtrim(artifact_uri, '/') || '/' || kind AS address
        FROM (SELECT run_id, 'classifier' AS kind FROM classifier_models
              UNION ALL SELECT run_id, 'feature_model' FROM feature_models)
        JOIN runs USING (run_id)
        QUALIFY count(*) OVER (PARTITION BY address) = 1),
    known AS (
        SELECT m.run_id, unnest(classes) AS prediction, c.address AS classifier_location,
               f.address AS feature_location
        FROM classifier_models m
        JOIN published c ON c.run_id = m.run_id AND c.kind = 'classifier'
        JOIN published f ON f.run_id = m.feature_run_id AND f.kind = 'feature_model')
    SELECT run_id, prediction AS class, classifier_location, feature_location,
           count(line_id) AS n_predicted, count(*) FILTER (WHERE s.class = prediction) AS n_correct
    FROM known LEFT JOIN {sql.scored(_USABLE_RAW, "true")} s USING (run_id, prediction)
    GROUP BY run_id, prediction, classifier_location, feature_location"""


def build_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all three layers from scratch, then rerun the build, which is a no-op."""
    workspace = create_scratch_workspace(spark, tables_dir)
    lines_df = read_table(spark, tables_dir, "specimen_lines")
    for _ in range(2):
        results = build_layers(
            workspace, lines_df, DEPLOYED_FEATURE_RUN, DEPLOYED_CLASSIFIER_RUN
        )
    return results[-1].dataset.read()


BUILD_LAYERS_JOB_SQL = f"SELECT {sql.INPUTS}, prediction FROM {sql.scored(_USABLE_RAW)}"


def retrain_and_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full pipeline with Parquet layers: fit and build features, train, evaluate, score."""
    workspace = create_scratch_workspace(spark, tables_dir, layer_format="parquet")
    result = retrain_and_score(workspace, specimens(spark, tables_dir))
    return result.predictions.read().select(
        "specimen_id",
        "class",
        "split",
        "prediction",
        F.lit(result.macro_f1).alias("macro_f1"),
    )
