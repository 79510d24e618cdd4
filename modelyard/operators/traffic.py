"""Request volume and latency metrics for online scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.periods import milliseconds_between, format_month

# 2**14 registers count distinct values to about 0.8%; percentiles are off by at most 0.05% in rank.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000


def monthly_load(requests: DataFrame) -> DataFrame:
    """Return exact request and row counts, and approximate callers and delays, by month received.

    Requests are deduplicated by ID. Payloads are first reduced to their length, so they are not
    shuffled, and heavily duplicated requests are deduplicated map-side.
    """
    deduplicated_df = requests.select(
        "request_id",
        "caller_id",
        "received_at",
        F.coalesce(F.array_size("input_data"), F.lit(0)).alias("n_rows"),
        milliseconds_between("sent_at", "received_at").alias("delay"),
    ).dropDuplicates(["request_id"])
    delay_percentiles = F.percentile_approx("delay", [0.5, 0.99], _PERCENTILE_ACCURACY)
    return deduplicated_df.groupBy(format_month("received_at").alias("month")).agg(
        F.count("*").alias("n_requests"),
        F.sum("n_rows").alias("n_input_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("caller_id", _SKETCH_BITS)).alias(
            "n_callers"
        ),
        delay_percentiles[0].alias("delay_p50_ms"),
        delay_percentiles[1].alias("delay_p99_ms"),
    )


def latency_by_size(timings: DataFrame) -> DataFrame:
    """Return latency percentiles by request size bucket: 1, 2 to 10, 11 to 100 rows, and so on."""
    max_rows = F.pow(F.lit(10), F.ceil(F.log10("n_rows"))).cast("bigint")
    latency_percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        timings.groupBy(max_rows.alias("max_rows"))
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("n_rows").alias("n_input_rows"),
            latency_percentiles[0].alias("latency_p50_ms"),
            latency_percentiles[1].alias("latency_p99_ms"),
            F.max("latency_ms").alias("latency_max_ms"),
        )
        .selectExpr("max_rows div 10 + 1 AS min_rows", "*")
    )
