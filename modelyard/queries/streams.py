"""Queries that run the streaming jobs over all available input and return their output."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN
from modelyard.plans.workspace import Workspace
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import create_scratch_workspace
from modelyard.sources.catalog import stream_table
from modelyard.streaming.features import continuous_features, running_scaler
from modelyard.streaming.monitoring import (
    daily_predictions,
    latest_metrics,
    monthly_quality,
)
from modelyard.streaming.scoring import online_scoring, request_rejects, routed_scoring


def _create_workspace_and_stream(
    spark: SparkSession, tables_dir: str, table: str
) -> tuple[Workspace, DataFrame]:
    return create_scratch_workspace(spark, tables_dir), stream_table(
        spark, tables_dir, table
    )


def realtime_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every input row of each valid request with the deployed model, including duplicates."""
    workspace, requests_df = _create_workspace_and_stream(
        spark, tables_dir, "score_requests"
    )
    return online_scoring(workspace, requests_df, DEPLOYED_CLASSIFIER_RUN).catch_up()


REALTIME_SCORE_JOB_SQL = f"""
    SELECT request_id, position, prediction FROM {sql.scored(sql.request_rows("score_requests"))}"""


def stream_build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the interim feature dataset from a stream of CSV lines."""
    workspace, lines_df = _create_workspace_and_stream(
        spark, tables_dir, "specimen_lines"
    )
    job = continuous_features(
        workspace, lines_df, DEPLOYED_FEATURE_RUN, keep=["line_id"]
    )
    return job.catch_up().withColumn("features", vector_to_array(F.col("features")))


STREAM_BUILD_FEATURES_SQL = f"""
    SELECT line_id, class, {sql.INPUTS}, features FROM {sql.featurized(sql.usable(sql.RAW_ROWS))}"""


def stream_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rejection reason for each invalid request, deduplicated by request ID."""
    rejects_df = request_rejects(
        *_create_workspace_and_stream(spark, tables_dir, "score_requests")
    ).catch_up()
    return rejects_df.select(
        "request_id", "caller_id", "reason", "position", "n_bad_rows"
    )


STREAM_REQUEST_REJECTS_SQL = f"""
    SELECT request_id, caller_id, coalesce(faults[first_bad], 'no_rows') AS reason,
           first_bad - 1 AS position, coalesce(list_count(faults), 0)::INT AS n_bad_rows
    FROM (SELECT *, list_transform(input_data, lambda r: CASE
                        WHEN r IS NULL THEN 'null_row'
                        WHEN len(r) <> 4 THEN 'wrong_width'
                        WHEN NOT ({sql.all_finite("r")}) THEN 'bad_value' END) AS faults,
                 list_position(list_transform(faults, lambda f: f IS NOT NULL), true) AS first_bad
          FROM {sql.DISTINCT_REQUESTS} WHERE NOT {sql.IS_VALID_REQUEST})"""


def stream_routed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each request to the saved classifier it specifies; return one response per request."""
    workspace, requests_df = _create_workspace_and_stream(
        spark, tables_dir, "score_requests"
    )
    return routed_scoring(workspace, requests_df, DEPLOYED_CLASSIFIER_RUN).catch_up()


STREAM_ROUTED_SCORE_SQL = f"""
    WITH requests AS (
        SELECT request_id, input_data,
               coalesce(model_run_id, '{DEPLOYED_CLASSIFIER_RUN}') AS model_run_id
        FROM {sql.DISTINCT_REQUESTS}),
    answers AS (
        SELECT request_id, list(prediction ORDER BY position) AS predictions
        FROM {sql.scored(sql.request_rows("requests"), "c.run_id = r.model_run_id")}
        GROUP BY request_id)
    SELECT request_id, model_run_id,
           CASE WHEN model_run_id NOT IN (SELECT run_id FROM classifier_models) THEN 'unknown_model'
                WHEN {sql.IS_VALID_REQUEST} THEN 'ok' ELSE 'bad_input' END AS status,
           predictions
    FROM requests LEFT JOIN answers USING (request_id)"""


def stream_daily_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count online predictions by day and predicted label."""
    workspace, requests_df = _create_workspace_and_stream(
        spark, tables_dir, "score_requests"
    )
    return daily_predictions(workspace, requests_df, DEPLOYED_CLASSIFIER_RUN).catch_up()


STREAM_DAILY_PREDICTIONS_SQL = f"""
    SELECT coalesce(sent_at, received_at)::DATE AS day, prediction, count(*) AS n_rows,
           count(DISTINCT request_id) AS n_requests
    FROM {sql.scored(sql.request_rows(sql.DISTINCT_REQUESTS))} GROUP BY ALL"""


def stream_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute running scaler statistics over the specimen stream."""
    return (
        running_scaler(*_create_workspace_and_stream(spark, tables_dir, "specimens"))
        .catch_up()
        .drop("position")
    )


STREAM_SCALER_STATS_SQL = f"""
    SELECT input_name, count(*) AS n_rows, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std, min(value) AS min_value, max(value) AS max_value
    FROM {sql.unpivot_measurements(sql.USABLE)} GROUP BY input_name"""


def stream_monthly_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the deployed model's monthly macro F1, updating it for late-arriving specimens."""
    workspace, specimens_df = _create_workspace_and_stream(
        spark, tables_dir, "specimens"
    )
    metrics_df = monthly_quality(
        workspace, specimens_df, DEPLOYED_CLASSIFIER_RUN
    ).catch_up()
    return metrics_df.select("month", "n_rows", "n_correct", "macro_f1")


STREAM_MONTHLY_F1_SQL = f"""
    SELECT grp AS month, sum(n_true)::BIGINT AS n_rows, sum(n_correct)::BIGINT AS n_correct,
           avg(f1) AS macro_f1
    FROM {sql.label_scores(sql.scored(sql.LABELLED), sql.month("measured_at"))} GROUP BY grp"""


def stream_latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each run's latest metric values as new values are logged."""
    return latest_metrics(
        *_create_workspace_and_stream(spark, tables_dir, "run_metrics")
    ).catch_up()


STREAM_LATEST_METRICS_SQL = f"SELECT * FROM {sql.LATEST_POINTS}"
