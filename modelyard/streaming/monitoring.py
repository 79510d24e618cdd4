"""Streaming jobs that maintain monitoring tables for scoring and training.

Late data must update the period it belongs to, so there are no watermarks. The aggregation state
holds counts per period and label, so it doesn't grow with the number of rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.periods import format_month
from modelyard.operators.evaluation import confusion_counts, overall_scores
from modelyard.operators.requests import score_requests, is_valid_request
from modelyard.operators.scoring import predict
from modelyard.plans.workspace import Workspace
from modelyard.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    create_table_stream_job,
    is_committed,
)
from modelyard.tracking.metrics import latest_points
from modelyard.tracking.registry import load_scoring_model

BATCHES_PER_COMPACTION = 16

_PARTITIONS_FOR_COUNTS = 4


def daily_predictions(
    workspace: Workspace, requests: DataFrame, run_id: str
) -> StreamJob:
    """Count input rows, and the requests containing them, per day and predicted label.

    Each valid request is counted once, on its ``sent_at`` date, falling back to ``received_at``.
    """
    model = load_scoring_model(workspace.runs, run_id)
    table = workspace.table("daily_predictions")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(table, batch_id):
            # A replayed batch must still be consumed for its IDs to reach the deduplication state.
            batch_df.count()
            return
        grouped = score_requests(batch_df, model).groupBy(
            "request_id", "day", "prediction"
        )
        counts_df = grouped.agg(
            F.count("*").alias("n_rows"), F.lit(1).alias("n_requests")
        )
        if table.exists():
            counts_df = counts_df.drop("request_id").unionByName(table.read())
        sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", "n_requests"))
        table.replace(
            counts_df.groupBy("day", "prediction").agg(*sum_exprs), batch_id=batch_id
        )

    day = F.coalesce("sent_at", "received_at").cast("date").alias("day")
    valid_df = requests.filter(is_valid_request(len(model.features.inputs)))
    deduped_df = deduplicate_stream(
        valid_df.select("request_id", day, "input_data"), "request_id"
    )
    return create_table_stream_job(deduped_df, table, "append", update_counts)


def monthly_quality(workspace: Workspace, rows: DataFrame, run_id: str) -> StreamJob:
    """Track a saved classifier's accuracy and macro F1 per month of ``measured_at``."""
    project = workspace.project
    table = workspace.table("monthly_quality")
    scored_df = predict(
        project.labelled(rows), load_scoring_model(workspace.runs, run_id)
    )
    with_month_df = scored_df.withColumn("month", format_month("measured_at"))

    def write_scores(confusion_df: DataFrame, _: int) -> None:
        table.replace(overall_scores(confusion_df, ["month"]))

    job = create_table_stream_job(
        confusion_counts(with_month_df, project.label, ["month"]),
        table,
        "complete",
        write_scores,
    )
    return replace(job, state_partitions=_PARTITIONS_FOR_COUNTS)


def latest_metrics(workspace: Workspace, metrics_df: DataFrame) -> StreamJob:
    """Upsert the latest metric point for each run and key into a table.

    A batch touches few runs, so its latest points are appended and merged on read. The table is
    periodically compacted to one row per run and key. Taking the maximum is idempotent, so batches
    are safe to replay.
    """
    table = workspace.table("latest_metrics")

    def upsert(batch_df: DataFrame, _: int) -> None:
        if len(table.latest().folders) < BATCHES_PER_COMPACTION:
            table.append(latest_points(batch_df))
        else:
            table.replace(
                latest_points(latest_points(batch_df).unionByName(table.read()))
            )

    def read_latest() -> DataFrame:
        commit = table.latest()
        df = table.read(commit.version)
        return df if len(commit.folders) == 1 else latest_points(df)

    return replace(
        create_table_stream_job(metrics_df, table, "append", upsert), read=read_latest
    )
