"""Export the tracking tables as a tracking folder that can be imported to restore them."""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import DatasetExistsError
from modelyard.sources.catalog import SCHEMAS
from modelyard.sources.file_tree import write_files
from modelyard.sources.files import Location
from modelyard.sources.tracking_folder import (
    EXPERIMENT_FIELDS,
    RECORD_FILE,
    RUN_FIELDS,
    serialize_record,
)
from modelyard.tracking.store import RunStore

_MS_PER_TIME_BUCKET = 3_600_000
# Matches a path segment that is empty, "." or "..".
_UNSAFE_SEGMENT = r"(^|/)\.{0,2}(/|\z)"
_KINDS = {"params": "param", "tags": "tag", "metrics": "metric"}


@dataclass(frozen=True)
class ExportResult:
    """The ``path`` and ``content`` of the exported files, and the quarantined files."""

    files: DataFrame
    set_aside: DataFrame


def export_everything(store: RunStore, target: Location) -> ExportResult:
    """Write every experiment, run, parameter, tag and metric as a row of a new Parquet table.

    Deleted records and runs of unknown experiments are included, and duplicate rows are dropped.
    A file is excluded and quarantined for one of these reasons:
    ``unknown_run``, ``slash_in_id``, or ``unsafe_path`` if a segment is empty, ``.`` or ``..``.
    """
    _require_absent(target)
    path = F.concat_ws("/", "experiment_id", "run_id", "name")
    reason = (
        F.when(F.col("experiment_id").isNull(), "unknown_run")
        .when(F.concat_ws("", "experiment_id", "run_id").contains("/"), "slash_in_id")
        .when(path.rlike(_UNSAFE_SEGMENT), "unsafe_path")
    )
    validated = _all_files(store).withColumn("reason", reason)
    validated.filter("reason IS NULL").select(
        path.alias("path"), "content"
    ).write.parquet(target.path)
    return ExportResult(
        store.spark.read.schema(SCHEMAS["store_files"]).parquet(target.path),
        store.quarantine(
            "export", validated.filter("reason IS NOT NULL").drop("content")
        ),
    )


def write_tracking_folder(
    store: RunStore, files: DataFrame, folder: Location
) -> DataFrame:
    """Write exported files, including empty ones, to a new folder from the executors.

    Keys ``m`` and ``m/a`` can't both be files in a file system, so the ``path`` of ``m`` is
    quarantined and returned instead.
    """
    _require_absent(folder)
    write_results = write_files(files.withColumn("target", F.col("path")), folder)
    return store.quarantine(
        "export_clashes", write_results.filter("n_bytes IS NULL").select("path")
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Add each file's ``kind`` and ``n_entries`` (field or point count; 1 for params and tags)."""
    segments = F.split("path", "/", 4)
    kind_by_section = F.create_map(
        *(F.lit(name) for pair in _KINDS.items() for name in pair)
    )
    kind = (
        F.when(F.size(segments) == 2, "experiment")
        .when(F.size(segments) == 3, "run")
        .otherwise(kind_by_section[segments[2]])
    )
    n_lines = F.octet_length("content") - F.octet_length(
        F.replace("content", F.lit("\n"))
    )
    n_entries = (
        F.when(F.col("kind").isin("param", "tag"), 1).otherwise(n_lines).cast("long")
    )
    return files.withColumn("kind", kind).select(
        "path", "kind", n_entries.alias("n_entries"), "content"
    )


def _all_files(store: RunStore) -> DataFrame:
    """Return each file's nullable ``experiment_id`` and ``run_id``, relative name and content."""
    runs = store.table("runs")
    record_name = F.lit(RECORD_FILE).alias("name")
    experiments = store.table("experiments").distinct()
    metrics = _metric_files(store.table("run_metrics"))
    entries = (
        _text_files(store, "params").union(_text_files(store, "tags")).union(metrics)
    )
    file_dfs = (
        runs.select(
            "experiment_id", "run_id", record_name, serialize_record(RUN_FIELDS)
        ),
        experiments.select(
            "experiment_id", record_name, serialize_record(EXPERIMENT_FIELDS)
        ),
        entries.join(runs.select("run_id", "experiment_id"), "run_id", "left"),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), file_dfs)


def _text_files(store: RunStore, section: str) -> DataFrame:
    name = F.concat(F.lit(f"{section}/"), "key").alias("name")
    entries = store.table(f"run_{section}").groupBy("run_id", name)
    return entries.agg(F.max("value").alias("content"))


def _metric_files(points: DataFrame) -> DataFrame:
    """Serialize each series as one line per distinct point, by time, step and value (NaN last).

    A long series is sorted and serialized in hourly buckets across many tasks. The task that builds
    its file only concatenates the buckets.
    """
    value = F.col("value")
    formatted_value = (
        F.when(F.isnan(value), "nan")
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise(value.cast("string"))
    )
    lines = points.distinct().select(
        "*",
        F.concat(F.lit("metrics/"), "key").alias("name"),
        F.expr(f"ts_ms div {_MS_PER_TIME_BUCKET}").alias("piece"),
        F.concat(F.concat_ws(" ", "ts_ms", formatted_value, "step"), F.lit("\n")).alias(
            "content"
        ),
    )
    buckets = _concat_in_order(
        lines, ["run_id", "name", "piece"], order=["ts_ms", "step", "value"]
    )
    return _concat_in_order(buckets, ["run_id", "name"], order=["piece"])


def _concat_in_order(
    df: DataFrame, group_cols: list[str], order: list[str]
) -> DataFrame:
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order, "content")))
    return df.groupBy(*group_cols).agg(
        F.array_join(sorted_rows["content"], "").alias("content")
    )


def _require_absent(target: Location) -> None:
    if target.exists():
        raise DatasetExistsError(f"{target} already exists")
