"""Queries that split labelled specimens into training and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import MEASUREMENTS
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import timestamp_literal
from modelyard.operators.splits import Holdout, hash_split, with_test_quotas
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import labelled_specimens, specimens


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each class's total and usable row counts and its exact quota of a 25% test set."""
    counts_df = (
        specimens(spark, tables_dir)
        .groupBy("class")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(all_finite(MEASUREMENTS)).alias("n_usable"),
        )
    )
    return with_test_quotas(counts_df, "class", "n_usable")


CLASS_COUNTS_SQL = f"""
    WITH counts AS (
        SELECT class, count(*) AS n_rows,
               count(*) FILTER (WHERE {sql.all_finite(f"[{sql.INPUTS}]")}) AS n_usable,
               CASE WHEN class IS NOT NULL THEN n_usable END AS size
        FROM specimens GROUP BY class),
    totals AS (SELECT *, nullif(sum(size) OVER (), 0) AS n, (n + 3) // 4 AS t FROM counts)
    SELECT class, n_rows, n_usable, size / n AS share,
           (t * size // n + (row_number() OVER (ORDER BY t * size % n DESC NULLS LAST, class)
                             <= t - sum(t * size // n) OVER ())::INT)::BIGINT AS test_quota
    FROM totals"""


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible 75/25 stratified split that preserves class proportions exactly."""
    split_df = Holdout().split(
        labelled_specimens(spark, tables_dir), "class", "specimen_id"
    )
    return split_df.select("specimen_id", "class", "split")


def approx_stable_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current and mid-year assignments of an approximate 75/25 hash split.

    Existing rows keep their assignment as the table grows.
    """
    split = hash_split(["specimen_id"])
    earlier_split = F.when(F.col("loaded_at") < timestamp_literal("2024-07-01"), split)
    return labelled_specimens(spark, tables_dir).select(
        "specimen_id",
        "class",
        split.alias("split"),
        earlier_split.alias("earlier_split"),
    )
