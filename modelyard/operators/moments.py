"""Single-pass count, mean, sample standard deviation, min and max of numeric columns."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelyard.functions.numbers import double_sql, ratio_sql
from modelyard.functions.text import column, quoted

# SQL aggregate templates for a value {x}. The standard deviation divides by n - 1. It is set to
# exactly 0 for a single row or constant values, because merging partial aggregates would leave a
# tiny rounding error that standardization would then divide by.
MOMENTS = {
    "n_rows": "count({x})",
    "mean": "if(min({x}) = max({x}), min({x}), avg({x}))",
    "std": "if(min({x}) = max({x}), 0D, stddev_samp({x}))",
    "min_value": "min({x})",
    "max_value": "max({x})",
}

_POSITION = itemgetter("position")


def profile_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    statistics: Mapping[str, str] = MOMENTS,
) -> DataFrame:
    """Return one row per group and input column, with position, input_name and the statistics.

    All columns are aggregated together and only the result is unpivoted, so each task shuffles one
    row per group regardless of skew. Also supports streaming DataFrames.
    """
    keys = [column(name) for name in group_cols]
    profiles = (
        f"struct({', '.join(_aggregate_exprs(statistics, name))})"
        for name in input_cols
    )
    input_name = F.get(F.lit(list(input_cols)), "position").alias("input_name")
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"array({', '.join(profiles)}) AS profiles"))
        .select(*keys, F.expr("posexplode(profiles) AS (position, profile)"))
        .select(*keys, "position", input_name, "profile.*")
    )


def profile_elements(
    df: DataFrame, array_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute element-wise moments of equal-length arrays, with one row per group and position.

    Aggregating whole vectors is over twice as fast as exploding them or aggregating each position.
    """
    keys = [column(name) for name in group_cols]
    vectors = array_to_vector(column(array_col))
    summary = Summarizer.metrics("count", "mean", "std", "min", "max").summary(vectors)
    arrays = [
        vector_to_array(F.col(name)).alias(name)
        for name in ("mean", "std", "min", "max")
    ]
    return (
        # Group by a constant so that empty input returns no rows instead of failing.
        df.groupBy(*keys, F.lit(True))
        .agg(summary.alias("summary"))
        .select(*keys, "summary.*")
        .select(
            *keys, "count", F.posexplode(F.arrays_zip(*arrays)).alias("position", "of")
        )
        .selectExpr(
            *map(quoted, group_cols),
            "position",
            "count AS n_rows",
            "of.mean",
            "if(of.min = of.max, 0D, of.std) AS std",
            "of.min AS min_value",
            "of.max AS max_value",
        )
    )


def merge_profiles(profiles: Iterable[Row]) -> list[Row]:
    """Merge collected per-group profiles into one per position, with n_rows, mean and std."""
    merged = []
    for position, rows in groupby(sorted(profiles, key=_POSITION), _POSITION):
        counts, means, stds = np.array(
            [(row.n_rows, row.mean, row.std) for row in rows]
        ).T
        # Center on the first mean so that constant values keep a standard deviation of exactly 0.
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        sum_squares = (counts - 1) @ stds**2 + counts @ (means - mean) ** 2
        std = math.sqrt(sum_squares / max(counts.sum() - 1, 1))
        merged.append(
            Row(position=position, n_rows=int(counts.sum()), mean=float(mean), std=std)
        )
    return merged


def compute_cumulative_profiles(profiles_df: DataFrame, period_col: str) -> DataFrame:
    """Compute cumulative profiles from per-period profiles, without rescanning the source rows.

    ``n_new`` is the row count of the period itself. Sums are centered on the first period's mean to
    avoid catastrophic cancellation when the values share a large offset.
    """
    window = f"OVER (PARTITION BY input_name ORDER BY {quoted(period_col)})"
    variance = ratio_sql("greatest(squares - total * total / n_rows, 0)", "n_rows - 1")
    return (
        profiles_df.withColumnRenamed("n_rows", "n_new")
        .selectExpr("*", f"first(mean) {window} AS origin")
        .selectExpr(
            "*",
            f"sum(n_new) {window} AS n_rows",
            f"sum(n_new * (mean - origin)) {window} AS total",
            f"sum((n_new - 1) * pow(std, 2) + n_new * pow(mean - origin, 2)) {window} AS squares",
        )
        .selectExpr(
            quoted(period_col),
            "input_name",
            "n_new",
            "n_rows",
            "origin + total / n_rows AS mean",
            f"sqrt({variance}) AS std",
        )
    )


def sketch_quantiles(
    df: DataFrame,
    input_cols: Sequence[str],
    percents: Sequence[int],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of each column's finite values using mergeable sketches.

    Returns one row per group, input_name and percent, with n_values and a value from the data.
    """
    finite_sql = "if(abs({x}) < double('inf'), {x}, NULL)"
    quantiles = ", ".join(double_sql(percent / 100) for percent in percents)
    statistics = {
        "n_values": f"count({finite_sql})",
        "value": f"percentile_approx({finite_sql}, array({quantiles}), {int(1 / rank_error)})",
    }
    keys = [*map(column, group_cols), "input_name"]
    pairs = F.arrays_zip(F.lit(list(percents)).alias("percent"), "value")
    return (
        profile_columns(df, input_cols, group_cols, statistics)
        .select(*keys, "n_values", F.inline(pairs))
        .select(*keys, "percent", "n_values", "value")
    )


def _aggregate_exprs(statistics: Mapping[str, str], col_name: str) -> list[str]:
    value = f"double({quoted(col_name)})"
    return [
        f"{template.format(x=value)} AS {alias}"
        for alias, template in statistics.items()
    ]
