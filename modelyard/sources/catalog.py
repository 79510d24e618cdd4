"""Catalog of input tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import parallelism

# Cap the micro-batch size so that a failure while processing a backlog replays only the last batch.
_BATCH_BYTES_PER_CORE = 512 * 2**20

# Timestamps are UTC values stored as timestamp_ntz, so results ignore the session time zone.
SCHEMAS = {
    "specimens": (
        "specimen_id bigint, site_id bigint, measured_at timestamp_ntz, loaded_at timestamp_ntz, "
        "sepal_length_cm double, sepal_width_cm double, petal_length_cm double, "
        "petal_width_cm double, class string"
    ),
    "specimen_lines": "line_id bigint, file_name string, line string",
    "feature_lines": "line_id bigint, file_name string, line string",
    "score_requests": (
        "request_id bigint, caller_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "model_run_id string, input_data array<array<double>>"
    ),
    "feature_models": (
        "run_id string, degree int, means array<double>, stds array<double>, "
        "inputs array<string>, n_rows bigint"
    ),
    "classifier_models": (
        "run_id string, feature_run_id string, classes array<string>, intercepts array<double>, "
        "weights array<array<double>>"
    ),
    "experiments": (
        "experiment_id string, name string, artifact_location string, lifecycle_stage string"
    ),
    "runs": (
        "run_id string, experiment_id string, status int, start_time bigint, end_time bigint, "
        "artifact_uri string, lifecycle_stage string, user_id string, source_type int"
    ),
    "run_params": "run_id string, key string, value string",
    "run_tags": "run_id string, key string, value string",
    "run_metrics": "run_id string, key string, ts_ms bigint, value double, step bigint",
    "store_files": "path string, content string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema in the Parquet files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive."""
    batch_bytes = _BATCH_BYTES_PER_CORE * parallelism(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream requires a directory or glob; a single-name glob matches a file or a directory.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")
