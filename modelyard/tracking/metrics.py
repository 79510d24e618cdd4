"""Metric series aggregations. Window functions are avoided as one series may dominate the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite_or_null, is_finite

POINT_COLUMNS = ("run_id", "key", "ts_ms", "value", "step")


def point_order() -> Column:
    """Return the sort key for points: step, timestamp, then value, with NaN above all numbers."""
    return F.struct("step", "ts_ms", "value")


def latest_points(metrics: DataFrame) -> DataFrame:
    """Return the step, ts_ms and value of the latest point for each run and key."""
    latest = metrics.groupBy("run_id", "key").agg(F.max(point_order()).alias("point"))
    return latest.select("run_id", "key", "point.*")


def summarise_series(metrics: DataFrame) -> DataFrame:
    """Compute the size, first and last value, finite range and non-finite count of each series."""
    min_point = F.min(F.when(is_finite("value"), F.struct("value", "step")))
    return (
        metrics.select(*POINT_COLUMNS)
        .distinct()
        .groupBy("run_id", "key")
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("step").alias("n_steps"),
            F.min(point_order())["value"].alias("first_value"),
            F.max(point_order())["value"].alias("last_value"),
            F.count_if(~is_finite("value")).alias("n_not_finite"),
            min_point["value"].alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
            min_point["step"].alias("min_step"),
        )
    )
