"""Streaming jobs that build features and incrementally update scaler statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelyard.operators.moments import profile_columns
from modelyard.plans.feature_jobs import build_feature_rows
from modelyard.plans.workspace import Workspace
from modelyard.sources.csv_lines import split_usable_lines
from modelyard.streaming.jobs import (
    StreamJob,
    create_dataset_stream_job,
    create_table_stream_job,
)
from modelyard.tracking.registry import load_feature_model


def continuous_features(
    workspace: Workspace, lines_df: DataFrame, run_id: str, keep: Sequence[str] = ()
) -> StreamJob:
    """Append features built from streaming CSV lines to the interim dataset for the model's degree.

    ``keep`` lists the input columns to pass through. Invalid lines go to ``unusable_lines``.
    """
    project = workspace.project
    model = load_feature_model(workspace.runs, run_id)
    valid_df, invalid_df = split_usable_lines(
        lines_df, project.raw_schema, project.inputs
    )
    return create_dataset_stream_job(
        {
            workspace.interim(model.degree): build_feature_rows(
                valid_df, model, [*keep, project.label]
            ),
            workspace.stream_output("unusable_lines"): invalid_df,
        },
        built_by=run_id,
    )


def running_scaler(workspace: Workspace, rows: DataFrame) -> StreamJob:
    """Maintain each input's running count, mean, standard deviation and range over valid rows.

    The state is one row of mergeable sums, so old rows are never read again.
    """
    project = workspace.project
    table = workspace.table("scaler_statistics")
    stats_df = profile_columns(project.usable(rows), project.inputs)
    return create_table_stream_job(
        stats_df, table, "complete", lambda batch_df, _: table.replace(batch_df)
    )
