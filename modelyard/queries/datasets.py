"""Queries that load, validate and publish datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import FLOWERS, MEASUREMENTS
from modelyard.functions.polynomial import count_terms
from modelyard.functions.vectors import elements
from modelyard.operators.lineage import trace_feature_files
from modelyard.operators.requests import explode_request_rows
from modelyard.plans.ingest import (
    check_feature_files,
    ingest_features,
    ingest_raw,
    load_features,
    quarantine_raw,
)
from modelyard.project import DEFAULT_DEGREE
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import create_scratch_workspace, specimens, tracked_runs
from modelyard.runtime import filter_without_pushdown, repartition_if_needed
from modelyard.sources.catalog import read_table
from modelyard.sources.json_lines import parse_json_lines
from modelyard.tracking.registry import iter_feature_models


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the source CSV lines and load them by dataset name, including malformed rows."""
    lines_df = read_table(spark, tables_dir, "specimen_lines")
    return ingest_raw(create_scratch_workspace(spark, tables_dir), lines_df).read()


CSV_SCAN_SQL = f"SELECT {sql.INPUTS}, class FROM {sql.RAW_ROWS}"


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enforce the raw schema on the source lines and return the quarantined rows with reasons."""
    lines_df = read_table(spark, tables_dir, "specimen_lines")
    result = quarantine_raw(create_scratch_workspace(spark, tables_dir), lines_df)
    return result.quarantine.read().drop("line")


CSV_QUARANTINE_SQL = f"""
    WITH judged AS (
        SELECT *, list_transform(fields, lambda f, i: CASE
                      WHEN f IS NULL THEN 'empty'
                      WHEN i = 5 THEN NULL
                      WHEN {sql.parse_number("f")} IS NULL THEN 'not_a_number'
                      WHEN NOT isfinite({sql.parse_number("f")}) THEN 'not_finite' END) AS faults,
               list_position(list_transform(faults, lambda f: f IS NOT NULL), true) AS first_bad
        FROM {sql.CSV_FIELDS})
    SELECT line_id, file_name,
           CASE WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN len(fields) > 5 THEN 'too_many_fields'
                ELSE faults[first_bad] END AS reason,
           CASE WHEN len(fields) = 5 THEN {[*MEASUREMENTS, "class"]}[first_bad] END AS column_name
    FROM judged WHERE reason IS NOT NULL"""


def json_vector_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the legacy feature lines and load them by dataset name, with all vectors dense."""
    workspace = create_scratch_workspace(spark, tables_dir)
    ingest_features(workspace, read_table(spark, tables_dir, "feature_lines"))
    return load_features(workspace).drop("line", "is_object", "features_size")


JSON_VECTOR_SCAN_SQL = f"""
    SELECT class, {sql.INPUTS}, features FROM {sql.FEATURE_ROWS} WHERE NOT is_blank"""


def feature_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each feature file's trainable lines, and its invalid lines by reason."""
    return check_feature_files(read_table(spark, tables_dir, "feature_lines"), FLOWERS)


FEATURE_FILE_CHECK_SQL = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (WHERE kind = 1) AS n_blank,
           count(*) FILTER (WHERE kind = 2) AS n_broken,
           count(*) FILTER (WHERE kind = 3) AS n_no_vector,
           count(*) FILTER (WHERE kind = 4) AS n_wrong_width,
           count(*) FILTER (WHERE kind = 5) AS n_not_finite,
           count(*) FILTER (WHERE kind = 6) AS n_unlabelled,
           count(*) FILTER (WHERE kind = 7) AS n_trainable
    FROM (SELECT file_name, CASE WHEN is_blank THEN 1
                                 WHEN NOT is_object THEN 2
                                 WHEN features IS NULL THEN 3
                                 WHEN len(features) <> 34 THEN 4
                                 WHEN NOT ({sql.all_finite("features")}) THEN 5
                                 WHEN class IS NULL THEN 6
                                 ELSE 7 END AS kind
          FROM {sql.FEATURE_ROWS})
    GROUP BY file_name"""


def feature_dataset_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feature file, how well each saved feature model explains it and which built it."""
    lines_df = repartition_if_needed(read_table(spark, tables_dir, "feature_lines"))
    models = iter_feature_models(tracked_runs(spark, tables_dir))
    return trace_feature_files(lines_df, MEASUREMENTS, models)


_CHECKED_LINES = f"""(
    SELECT file_name, x, features AS stored FROM {sql.usable(sql.FEATURE_ROWS)}
    WHERE {sql.all_finite("features")})"""

FEATURE_DATASET_LINEAGE_SQL = f"""
    WITH compared AS (
        SELECT file_name, run_id, x, CASE WHEN len(stored) = len(features) THEN list_max(
                   list_transform(stored, lambda v, i: abs(v - features[i]))) END AS difference
        FROM {sql.featurized_by_each_model(_CHECKED_LINES)})
    SELECT *, n_matching > 0 AND row_number() OVER (
                  PARTITION BY file_name ORDER BY n_matching DESC, run_id) = 1 AS is_source
    FROM (SELECT file_name, run_id, count(x) AS n_checked, count(difference) AS n_same_width,
                 count(*) FILTER (WHERE difference <= 1e-4) AS n_matching,
                 max(difference) AS max_difference
          FROM (SELECT DISTINCT file_name, run_id FROM feature_lines, feature_models)
          LEFT JOIN compared USING (file_name, run_id)
          GROUP BY file_name, run_id)"""


def spread_feature_columns(
    spark: SparkSession, tables_dir: str, degree: int = DEFAULT_DEGREE
) -> DataFrame:
    """Flatten the stored vectors whose size matches ``degree`` into one column per element."""
    feature_cols = [
        f"f{index}" for index in range(count_terms(len(MEASUREMENTS), degree))
    ]
    lines_df = repartition_if_needed(read_table(spark, tables_dir, "feature_lines"))
    parsed_df = parse_json_lines(
        lines_df, FLOWERS.feature_schema[-1:], len(feature_cols)
    )
    valid_df = filter_without_pushdown(parsed_df, F.col("features").isNotNull())
    return valid_df.select("line_id", *elements("features", feature_cols))


SPREAD_FEATURE_COLUMNS_SQL = f"""
    SELECT line_id, {", ".join(f"features[{i + 1}] AS f{i}" for i in range(34))}
    FROM {sql.FEATURE_ROWS} WHERE len(features) = 34"""


def json_dataset_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the specimens as a JSON dataset with its schema, and read them back unchanged."""
    df = specimens(spark, tables_dir).select(
        "specimen_id", "site_id", *MEASUREMENTS, "class"
    )
    dataset = create_scratch_workspace(spark, tables_dir).dataset(
        "interim", "flower_specimens", 1
    )
    dataset.write(repartition_if_needed(df))
    return dataset.read()


JSON_DATASET_ROUNDTRIP_SQL = (
    f"SELECT specimen_id, site_id, {sql.INPUTS}, class FROM specimens"
)


def head_rows(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """Return the first uncleaned specimens in load order, using a per-partition top-N."""
    df = specimens(spark, tables_dir).select("specimen_id", *MEASUREMENTS, "class")
    return df.orderBy("specimen_id").limit(count)


HEAD_ROWS_SQL = f"""
    SELECT specimen_id, {sql.INPUTS}, class FROM specimens ORDER BY specimen_id LIMIT 20"""


def caller_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode valid scoring requests into typed input rows like those of the raw dataset."""
    requests_df = read_table(spark, tables_dir, "score_requests")
    return explode_request_rows(
        requests_df.select("request_id", "input_data"), MEASUREMENTS
    )


CALLER_ROWS_SQL = f"""
    SELECT request_id, position,
           {", ".join(f"x[{i}] AS {name}" for i, name in enumerate(MEASUREMENTS, 1))}
    FROM {sql.request_rows("score_requests")}"""
