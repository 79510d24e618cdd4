"""Merge a tracking folder's files into the tracking tables.

Each import commits one new table version, so an interrupted import leaves the previous version
readable. Imports are idempotent, and rejected input is quarantined.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.runtime import filter_without_pushdown
from modelyard.sources.tracking_folder import (
    EXPERIMENT_FIELDS,
    RUN_FIELDS,
    parse_experiment_records,
    filter_section_files,
    parse_metric_lines,
    parse_run_records,
)
from modelyard.tracking.metrics import POINT_COLUMNS
from modelyard.tracking.store import RunStore


@dataclass(frozen=True)
class ImportResult:
    """The merged table, with a column for each row's import outcome, and the quarantined input."""

    table: DataFrame
    quarantined: DataFrame


def import_everything(store: RunStore, files: DataFrame) -> dict[str, ImportResult]:
    """Import an entire tracking folder and return the results keyed by table name."""
    return {
        "experiments": import_experiments(store, files),
        "runs": import_run_records(store, files),
        "run_params": import_params(store, files),
        "run_tags": import_tags(store, files),
        "run_metrics": import_metrics(store, files),
    }


def import_experiments(store: RunStore, files: DataFrame) -> ImportResult:
    """Insert experiments whose id and name are both new, keeping ids and names unique.

    Existing experiments are never updated. Incomplete or conflicting records are quarantined.
    """
    keys = ["experiment_id", "name"]
    existing = store.table("experiments").distinct()
    incoming = parse_experiment_records(files).join(existing, keys, "left_anti")
    key_counts = (F.count("*").over(Window.partitionBy(key)) for key in keys)
    validated = (
        existing.unionByName(incoming.filter("is_whole"), allowMissingColumns=True)
        .withColumn(
            "is_refused", F.col("path").isNotNull() & (F.greatest(*key_counts) > 1)
        )
        .unionByName(
            incoming.filter("NOT is_whole").withColumn("is_refused", F.lit(True))
        )
    )
    merged = validated.filter("NOT is_refused").select(*EXPERIMENT_FIELDS)
    rejected = validated.filter("is_refused").select("path", "content")
    return _replace(store, "experiments", merged, rejected)


def import_run_records(store: RunStore, files: DataFrame) -> ImportResult:
    """Upsert complete run records by run_id; ``action`` is inserted, updated or unchanged.

    An update overwrites all columns. Records are deduplicated by run_id, keeping the greatest path.
    """
    records = parse_run_records(files)
    fields = F.struct(*(name for name in RUN_FIELDS if name != "run_id"))
    valid_records = filter_without_pushdown(records, F.col("is_whole"))
    incoming = valid_records.groupBy("run_id").agg(
        F.max_by(fields, "path").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = (
        store.table("runs")
        .select("run_id", fields.alias("old"))
        .join(incoming, "run_id", "full")
        .select("run_id", F.coalesce(new, old).alias("record"), action.alias("action"))
        .select("run_id", "record.*", "action")
    )
    rejected = filter_without_pushdown(records, ~F.col("is_whole")).select(
        "path", "content"
    )
    return _replace(store, "runs", merged, rejected)


def import_params(store: RunStore, files: DataFrame) -> ImportResult:
    """Insert parameters without updating existing ones; ``outcome`` is inserted, kept or conflict.

    Files are deduplicated by run and key, keeping the greatest path. Conflicting values are
    quarantined.
    """
    return _import_entries(store, files, "params")


def import_tags(store: RunStore, files: DataFrame) -> ImportResult:
    """Insert tags using the same rules as ``import_params``."""
    return _import_entries(store, files, "tags")


def import_metrics(store: RunStore, files: DataFrame) -> ImportResult:
    """Append metric points missing from the table; ``is_new`` flags those added by this import.

    The first import also writes the deduplicated history. Later imports write only new points.
    """
    lines = parse_metric_lines(files)
    table = store.imported("run_metrics")
    version = table.latest().version + 1
    existing = store.table("run_metrics").select(
        *POINT_COLUMNS, F.lit(0).alias("added_in")
    )
    incoming = filter_without_pushdown(lines, F.col("is_good")).select(
        *POINT_COLUMNS, F.lit(version)
    )
    # Group by all point columns to avoid skew: even one very long series is spread over all tasks.
    points = (
        existing.union(incoming)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("added_in").alias("added_in"))
    )
    is_new = F.col("added_in") == version
    rejected = filter_without_pushdown(lines, ~F.col("is_good")).select("path", "line")
    quarantined = store.quarantine("run_metrics", rejected)
    table.append(points if version == 1 else points.filter(is_new))
    return ImportResult(
        table.read().select(*POINT_COLUMNS, is_new.alias("is_new")), quarantined
    )


def _import_entries(store: RunStore, files: DataFrame, section: str) -> ImportResult:
    table_name = f"run_{section}"
    incoming = filter_section_files(files, section).select(
        "run_id", "key", "path", "content"
    )
    old_value = F.col("stored")
    new_value = F.col("filed")
    is_conflict = old_value != new_value
    outcome = (
        F.when(old_value.isNull(), "inserted")
        .when(is_conflict, "conflict")
        .otherwise("kept")
    )
    merged = (
        store.table(table_name)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("run_id", "key")
        .agg(F.max("value").alias("stored"), F.max_by("content", "path").alias("filed"))
        .select(
            "run_id",
            "key",
            F.coalesce(old_value, new_value).alias("value"),
            outcome.alias("outcome"),
            F.when(is_conflict, new_value).alias("refused_value"),
        )
    )
    store.imported(table_name).replace(merged)
    committed = store.imported(table_name).read()
    conflicts = committed.filter(F.col("outcome") == "conflict").drop("outcome")
    return ImportResult(
        committed.drop("refused_value"), store.quarantine(table_name, conflicts)
    )


def _replace(
    store: RunStore, table_name: str, merged: DataFrame, rejected: DataFrame
) -> ImportResult:
    quarantined = store.quarantine(table_name, rejected)
    store.imported(table_name).replace(merged)
    return ImportResult(store.imported(table_name).read(), quarantined)
