"""Tracking directory import and export jobs, and reports on tracked runs."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import create_scratch_workspace, tracked_runs
from modelyard.sources.catalog import read_table
from modelyard.tracking import reports
from modelyard.tracking.artifacts import publish_artifacts
from modelyard.tracking.exports import describe_files, export_everything
from modelyard.tracking.imports import (
    import_metrics,
    import_params,
    import_run_records,
    import_tags,
)
from modelyard.tracking.metrics import summarise_series


def _files_below(section: str) -> str:
    pattern = f"(?s)([^/]*/([^/]*))/{section}/(.+)"
    return f"""(
        SELECT *, unnest(regexp_extract(path, '{pattern}', ['run_folder', 'run_id', 'key']))
        FROM store_files WHERE regexp_full_match(path, '{pattern}'))"""


def _record_field(name: str) -> str:
    line = f"list_filter(string_split(content, chr(10)), lambda l: starts_with(l, '{name}: '))[1]"
    return (
        rf"regexp_replace(nullif({line}[{len(name) + 3}:], 'null'), '^''(.*)''$', '\1')"
    )


def _integer(expr: str, data_type: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^[+-]?\d+$') AS {data_type})"


def _merged_entries(section: str) -> str:
    return f"""
        SELECT run_id, key, coalesce(value, filed) AS value,
               CASE WHEN t.value IS NULL THEN 'inserted' WHEN t.value <> filed THEN 'conflict'
                    ELSE 'kept' END AS outcome
        FROM (SELECT DISTINCT * FROM run_{section}) t
        FULL JOIN (SELECT run_id, key, arg_max(content, path) AS filed
                   FROM {_files_below(section)} GROUP BY ALL) USING (run_id, key)"""


_RECORD_FILES = r"""(
    SELECT * FROM store_files WHERE regexp_full_match(path, '[^/]*/[^/]*/meta\.yaml'))"""
_SOUND_RUNS = "(SELECT * FROM runs WHERE status = 3 AND lifecycle_stage = 'active')"


def run_records_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert run records from the tracking directory and return all runs with the action taken."""
    files_df = read_table(spark, tables_dir, "store_files")
    return import_run_records(
        create_scratch_workspace(spark, tables_dir).runs, files_df
    ).table


RUN_RECORDS_UPSERT_SQL = f"""
    WITH records AS (
        SELECT path, {_record_field("run_id")} AS run_id,
               {_record_field("experiment_id")} AS experiment_id,
               {_integer(_record_field("status"), "INT")} AS status,
               {_integer(_record_field("start_time"), "BIGINT")} AS start_time,
               {_integer(_record_field("end_time"), "BIGINT")} AS end_time,
               {_record_field("artifact_uri")} AS artifact_uri,
               {_record_field("lifecycle_stage")} AS lifecycle_stage,
               {_record_field("user_id")} AS user_id,
               {_integer(_record_field("source_type"), "INT")} AS source_type
        FROM {_RECORD_FILES}),
    incoming AS (
        SELECT DISTINCT ON (run_id) * EXCLUDE (path) FROM records
        WHERE COLUMNS(* EXCLUDE (end_time, user_id, source_type)) IS NOT NULL
        ORDER BY path DESC),
    changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM runs)
    SELECT *, if(run_id IN (SELECT run_id FROM runs), 'updated', 'inserted') AS action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM runs ANTI JOIN changed USING (run_id)"""


def run_params_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge parameters from the tracking directory without overwriting existing values."""
    files_df = read_table(spark, tables_dir, "store_files")
    return import_params(
        create_scratch_workspace(spark, tables_dir).runs, files_df
    ).table


RUN_PARAMS_MERGE_SQL = _merged_entries("params")


def run_tags_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge tags from the tracking directory without overwriting existing values."""
    files_df = read_table(spark, tables_dir, "store_files")
    return import_tags(create_scratch_workspace(spark, tables_dir).runs, files_df).table


RUN_TAGS_MERGE_SQL = _merged_entries("tags")


def run_metrics_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append metrics from the tracking directory and return the table with new rows flagged."""
    files_df = read_table(spark, tables_dir, "store_files")
    return import_metrics(
        create_scratch_workspace(spark, tables_dir).runs, files_df
    ).table


RUN_METRICS_APPEND_SQL = rf"""
    WITH lines AS (
        SELECT run_id, key, regexp_extract_all(unnest(string_split(content, chr(10))), '\S+') AS f
        FROM {_files_below("metrics")}),
    points AS (
        SELECT run_id, key, {_integer("f[1]", "BIGINT")} AS ts_ms,
               TRY_CAST(f[2] AS DOUBLE) AS value,
               {_integer("f[3]", "BIGINT")} AS step
        FROM lines
        WHERE len(f) = 3 AND regexp_full_match(f[2], '{sql.DECIMAL}|nan|inf|-inf')
          AND ts_ms IS NOT NULL AND step IS NOT NULL)
    SELECT DISTINCT *, false AS is_new FROM run_metrics
    UNION ALL
    SELECT *, true FROM (SELECT * FROM points EXCEPT SELECT * FROM run_metrics)"""


def publish_run_artifacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy each run's staged model files to its artifact location and list the files written."""
    files_df = read_table(spark, tables_dir, "store_files")
    return publish_artifacts(
        create_scratch_workspace(spark, tables_dir).runs, files_df
    ).published


PUBLISH_RUN_ARTIFACTS_JOB_SQL = f"""
    WITH destinations AS (
        SELECT path AS record_path, unnest(regexp_extract(
                   {_record_field("artifact_uri")}, '^s3://([^/]+)/(.*)$', ['bucket', 'prefix']))
        FROM {_RECORD_FILES})
    SELECT path, run_id, bucket, rtrim(prefix, '/') || '/' || key AS object_key,
           strlen(content) AS n_bytes
    FROM {_files_below("staged")} JOIN destinations ON record_path = run_folder || '/meta.yaml'
    WHERE bucket <> ''"""


def export_tracking_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all experiments and runs to a tracking directory and read the files back."""
    workspace = create_scratch_workspace(spark, tables_dir)
    return describe_files(
        export_everything(workspace.runs, workspace.root / "export").files
    )


def run_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per run with its experiment, parameters, tags and latest metrics."""
    return reports.run_overview(tracked_runs(spark, tables_dir))


RUN_LOOKUP_SQL = f"""
    SELECT run_id, e.name AS experiment_name, status, end_time - start_time AS duration_ms,
           {sql.logged_value("run_params", "degree")} AS degree,
           {sql.logged_value("run_params", "C")} AS param_c,
           {sql.logged_value("run_params", "penalty")} AS penalty,
           {sql.logged_value("run_params", "max_iter")} AS max_iter,
           {sql.logged_value("run_params", "return_type")} AS return_type,
           {sql.logged_value("run_tags", "user")} AS user_tag,
           {sql.logged_value("run_tags", "source.name")} AS source_name,
           {sql.logged_value(sql.LATEST_POINTS, "f1_score")} AS f1_score,
           {sql.logged_value(sql.LATEST_POINTS, "n_iter_")} AS n_iter
    FROM runs r LEFT JOIN experiments e USING (experiment_id)"""


def metric_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each metric series in one row to show training progress and divergence."""
    return summarise_series(read_table(spark, tables_dir, "run_metrics"))


METRIC_HISTORY_SUMMARY_SQL = """
    SELECT run_id, key, count(*) AS n_points, count(DISTINCT step) AS n_steps,
           first(value ORDER BY step, ts_ms, value) AS first_value,
           last(value ORDER BY step, ts_ms, value) AS last_value,
           count(*) FILTER (WHERE NOT isfinite(value)) AS n_not_finite,
           min(value) FILTER (WHERE isfinite(value)) AS min_value,
           max(value) FILTER (WHERE isfinite(value)) AS max_value,
           first(step ORDER BY value, step) FILTER (WHERE isfinite(value)) AS min_step
    FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY run_id, key"""


def best_runs_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three finished runs by F1 per active experiment, as scoring candidates."""
    top_runs_df = reports.best_runs(tracked_runs(spark, tables_dir), "f1_score", top=3)
    return top_runs_df.withColumnRenamed("score", "f1_score")


BEST_RUNS_PER_EXPERIMENT_SQL = f"""
    SELECT experiment_id,
           row_number() OVER (PARTITION BY experiment_id
                              ORDER BY value DESC, start_time DESC, run_id)::INT AS place,
           e.name AS experiment_name, run_id, value AS f1_score, artifact_uri
    FROM {_SOUND_RUNS} JOIN experiments e USING (experiment_id)
    JOIN {sql.LATEST_POINTS} USING (run_id)
    WHERE e.lifecycle_stage = 'active' AND key = 'f1_score' AND isfinite(value)
    QUALIFY place <= 3"""


def hyperparameter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise logged scores and convergence for each combination of C and penalty."""
    return reports.compare_settings(tracked_runs(spark, tables_dir))


HYPERPARAMETER_SUMMARY_SQL = f"""
    WITH tried AS (
        SELECT {sql.logged_value("run_params", "C")} AS c,
               {sql.logged_value("run_params", "penalty")} AS penalty,
               {sql.logged_value("run_params", "max_iter")} AS max_iter,
               {sql.logged_value(sql.LATEST_POINTS, "f1_score")} AS f1,
               {sql.logged_value(sql.LATEST_POINTS, "n_iter_")} AS n_iter
        FROM {_SOUND_RUNS} r)
    SELECT if(isfinite(strength), strength, NULL) AS param_c, penalty, count(*) AS n_runs,
           count(*) FILTER (WHERE isfinite(f1)) AS n_scored,
           avg(f1) FILTER (WHERE isfinite(f1)) AS mean_f1,
           max(f1) FILTER (WHERE isfinite(f1)) AS best_f1,
           count(*) FILTER (WHERE isfinite(n_iter) AND isfinite(cap) AND n_iter >= cap)
               AS n_at_limit
    FROM (SELECT *, {sql.parse_number("c")} AS strength, {sql.parse_number("max_iter")} AS cap
          FROM tried WHERE c IS NOT NULL)
    GROUP BY ALL"""


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return run counts, user counts and run durations for each experiment."""
    return reports.summarise_experiments(tracked_runs(spark, tables_dir))


EXPERIMENT_SUMMARY_SQL = """
    SELECT e.experiment_id, name,
           (SELECT count(*) FROM runs d
            WHERE d.experiment_id = e.experiment_id AND d.lifecycle_stage = 'deleted') AS n_deleted,
           count(run_id) AS n_runs, count(*) FILTER (WHERE status IN (1, 2)) AS n_open,
           count(*) FILTER (WHERE status = 3) AS n_finished,
           count(*) FILTER (WHERE status IN (4, 5)) AS n_failed,
           count(DISTINCT user_id) AS n_users, max(start_time) AS last_start_time,
           avg(duration) AS mean_duration_ms, max(duration) AS max_duration_ms
    FROM experiments e
    LEFT JOIN (SELECT *, if(status = 3 AND end_time >= start_time, end_time - start_time, NULL)
                         AS duration
               FROM runs WHERE lifecycle_stage <> 'deleted') USING (experiment_id)
    GROUP BY e.experiment_id, name"""


def run_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report incomplete or inconsistent run records, one row per problem."""
    return reports.audit_runs(tracked_runs(spark, tables_dir))


RUN_RECORD_AUDIT_SQL = """
    WITH entries AS (
        SELECT run_id, 'param:' || key AS entry FROM run_params
        UNION SELECT run_id, 'metric:' || key FROM run_metrics
        UNION SELECT run_id, 'tag:' || key FROM run_tags),
    required AS (
        SELECT run_id, unnest(CASE
                   WHEN ends_with(name, '_features') THEN ['param:degree']
                   WHEN ends_with(name, '_classification') THEN [
                       'param:C', 'param:penalty', 'param:max_iter', 'param:return_type',
                       'metric:f1_score', 'metric:n_iter_'] END) AS entry
        FROM runs JOIN experiments USING (experiment_id) WHERE status = 3)
    SELECT run_id, 'no_record' AS problem FROM entries ANTI JOIN runs USING (run_id)
    UNION SELECT run_id, 'unknown_experiment' FROM runs ANTI JOIN experiments USING (experiment_id)
    UNION SELECT run_id, 'no_end_time' FROM runs WHERE status IN (3, 4, 5) AND end_time IS NULL
    UNION SELECT run_id, 'ends_before_start' FROM runs WHERE end_time < start_time
    UNION SELECT run_id, 'missing_' || entry
          FROM required ANTI JOIN entries USING (run_id, entry)"""


def resolve_model_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the locations of each classifier and its feature model, flagging deployable pairs."""
    return reports.model_locations(tracked_runs(spark, tables_dir))


RESOLVE_MODEL_LOCATIONS_SQL = f"""
    SELECT * EXCLUDE (are_sound),
           coalesce(are_sound AND logged_degree = degree::TEXT, false) AS is_deployable
    FROM (SELECT c.run_id, feature_run_id, degree, len(weights[1])::INT AS n_features,
                 len(classes)::INT AS n_classes,
                 rtrim(a.artifact_uri, '/') || '/classifier' AS classifier_location,
                 rtrim(b.artifact_uri, '/') || '/feature_model' AS feature_location,
                 {sql.logged_value("run_params", "degree", "f.run_id")} AS logged_degree,
                 a.status = 3 AND b.status = 3 AND a.lifecycle_stage = 'active'
                     AND b.lifecycle_stage = 'active' AS are_sound
          FROM classifier_models c JOIN feature_models f ON f.run_id = feature_run_id
          LEFT JOIN runs a ON a.run_id = c.run_id
          LEFT JOIN runs b ON b.run_id = f.run_id)"""
