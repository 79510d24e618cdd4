"""Online scoring: streaming jobs that score requests and write predictions to tables."""

import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.requests import (
    score_requests,
    failed_requests,
    is_valid_request,
    route_requests,
)
from modelyard.plans.workspace import Workspace
from modelyard.streaming.jobs import (
    StreamJob,
    append_once,
    deduplicate_stream,
    create_dataset_stream_job,
    create_table_stream_job,
)
from modelyard.tracking.registry import iter_scoring_models, load_scoring_model


def online_scoring(workspace: Workspace, requests: DataFrame, run_id: str) -> StreamJob:
    """Score requests with one model, emitting request_id, position and prediction per input row.

    The job is stateless and needs no shuffle, so redelivered requests are scored again.
    Invalid requests are written to the ``failed_requests`` output.
    """
    model = load_scoring_model(workspace.runs, run_id)
    predictions = score_requests(requests.select("request_id", "input_data"), model)
    invalid_requests = failed_requests(requests, len(model.features.inputs))
    return create_dataset_stream_job(
        {
            workspace.stream_output("answers"): predictions,
            workspace.stream_output("failed_requests"): invalid_requests,
        }
    )


def request_rejects(workspace: Workspace, requests: DataFrame) -> StreamJob:
    """Write invalid requests with their input and validation error, deduplicated by request_id."""
    # Duplicates are identical, so validating first is equivalent and keeps valid ids out of state.
    invalid_requests = failed_requests(requests, len(workspace.project.inputs))
    output = workspace.stream_output("rejects")
    return create_dataset_stream_job(
        {output: deduplicate_stream(invalid_requests, "request_id")}
    )


def routed_scoring(
    workspace: Workspace,
    requests: DataFrame,
    default_run_id: str,
    run_ids: Collection[str] | None = None,
) -> StreamJob:
    """Score each request with the saved classifier it specifies, deduplicating by request_id.

    Serves ``run_ids``, or by default every classifier that exists when the job is built.
    """
    served_run_ids = None if run_ids is None else {default_run_id, *run_ids}
    models = iter_scoring_models(workspace.runs, served_run_ids)
    routed = route_requests(
        requests, models, default_run_id, len(workspace.project.inputs)
    )
    responses = routed.select("request_id", "model_run_id", "status", "predictions")
    output = workspace.stream_output("routed_answers")
    return create_dataset_stream_job(
        {output: deduplicate_stream(responses, "request_id")}
    )


def score_with_latency(
    workspace: Workspace, requests: DataFrame, run_id: str, arrived_at: Column
) -> StreamJob:
    """Score requests and record the latency from arrival until their predictions are readable.

    ``arrived_at`` is the source timestamp, such as ``_metadata.file_modification_time``.
    The output has request_id, batch_id, n_rows and latency_ms for every scored request, including
    redeliveries.
    """
    model = load_scoring_model(workspace.runs, run_id)
    predictions_table = workspace.table("timed_answers")
    timings_table = workspace.table("request_timings")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(
            predictions_table, score_requests(batch.drop("arrived_us"), model), batch_id
        )
        committed_us = time.time_ns() // 1000
        latencies = batch.filter(is_valid_request(len(model.features.inputs))).select(
            "request_id",
            F.lit(batch_id).alias("batch_id"),
            F.size("input_data").alias("n_rows"),
            ((committed_us - F.col("arrived_us")) / 1000).alias("latency_ms"),
        )
        append_once(timings_table, latencies, batch_id)

    arrived_us = F.unix_micros(arrived_at).alias("arrived_us")
    timestamped_requests = requests.select("request_id", "input_data", arrived_us)
    return create_table_stream_job(
        timestamped_requests, timings_table, "append", process_batch
    )
