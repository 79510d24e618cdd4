"""Fitting the feature model under a tracked run, and building the interim layer with it."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import MismatchedRunsError, ModelyardError
from modelyard.functions.text import column
from modelyard.interop import feature_model_from_spark_ml, feature_model_to_spark_ml
from modelyard.models import FeatureModel
from modelyard.operators.features import apply_feature_model, fit_feature_model
from modelyard.plans.ingest import load_usable_raw_rows
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE
from modelyard.sources.datasets import Dataset, StagedDataset
from modelyard.tracking.artifacts import RUN_SCHEME, find_artifact
from modelyard.tracking.registry import load_feature_model
from modelyard.tracking.runs import get_param, start_run


def train_features(
    workspace: Workspace,
    experiment: str | None = None,
    degree: int = DEFAULT_DEGREE,
    strict: bool = False,
    rows: DataFrame | None = None,
) -> str:
    """Fit a feature model, save it under a new run and give the run's id.

    It is fitted on the raw dataset's usable rows, or on ``rows``, which must all be usable.
    """
    experiment = experiment or workspace.project.feature_experiment
    with start_run(workspace.runs, experiment, {"degree": degree}) as run:
        if rows is None:
            rows = load_usable_raw_rows(workspace, "train_features", strict)
        run.save_feature_model(
            fit_feature_model(rows, workspace.project.inputs, degree)
        )
    return run.run_id


def export_spark_ml(workspace: Workspace, run_id: str) -> str:
    """Save a run's feature model among its artifacts in Spark ML's format; give the address."""
    uri = f"{RUN_SCHEME}{run_id}/feature_model/spark_ml"
    pipeline = feature_model_to_spark_ml(
        workspace.spark, load_feature_model(workspace.runs, run_id)
    )
    pipeline.save(find_artifact(workspace.runs, uri).path)
    return uri


def load_spark_ml(workspace: Workspace, uri: str) -> PipelineModel:
    """Load a fitted Spark ML pipeline from a path or from ``runs:/RUN_ID/PATH``."""
    return PipelineModel.load(find_artifact(workspace.runs, uri).path)


def import_spark_ml(workspace: Workspace, uri: str) -> str:
    """Save a feature model that was fitted with Spark ML under a new run; give the run's id."""
    model = feature_model_from_spark_ml(load_spark_ml(workspace, uri))
    params = {"degree": model.degree, "imported_from": uri}
    with start_run(workspace.runs, workspace.project.feature_experiment, params) as run:
        run.save_feature_model(model)
    return run.run_id


def logged_degree(workspace: Workspace, feature_run_id: str) -> int:
    """Return the degree logged by a feature run, which is used to name its output folders."""
    raw_degree = get_param(workspace.runs, feature_run_id, "degree")
    if not raw_degree.strip().isdecimal():
        raise ModelyardError(
            f"run {feature_run_id} logged {raw_degree!r} as its degree"
        )
    return int(raw_degree)


def require_same_features(workspace: Workspace, *run_ids: str | None) -> None:
    """Fail unless the runs saved equal feature models. None stands for a run that isn't known."""
    known_ids = sorted(set(run_ids) - {None})
    if (
        len(known_ids) > 1
        and len({load_feature_model(workspace.runs, run_id) for run_id in known_ids})
        > 1
    ):
        raise MismatchedRunsError(
            f"runs {' and '.join(known_ids)} build different features"
        )


def build_features(
    workspace: Workspace,
    run_id: str,
    strict: bool = False,
    *,
    degree: int | None = None,
) -> Dataset:
    """Apply a saved feature model to the raw dataset; write the interim dataset of its degree.

    ``degree`` is the one that the run logged, if the caller has looked it up already.
    """
    degree = degree or logged_degree(workspace, run_id)
    model = load_feature_model(workspace.runs, run_id)
    if model.degree != degree:
        raise ModelyardError(
            f"run {run_id} logged degree {degree} but saved degree {model.degree}"
        )
    target = workspace.interim(degree)
    target.require_absent()
    job_name = "build_features"
    label_col = workspace.project.label
    # Strict mode must fail before writing anything, and staging would add a column to Parquet files.
    if strict or target.format != "json":
        valid_df = load_usable_raw_rows(workspace, job_name, strict)
        target.write(build_feature_rows(valid_df, model, [label_col]), built_by=run_id)
        return target
    staged = StagedDataset(target, workspace.aside_folder("drafts"))

    def write_features(parsed_df: DataFrame) -> DataFrame:
        return staged.write(build_feature_rows(parsed_df, model, [label_col, "line"]))

    load_usable_raw_rows(workspace, job_name, sieve=write_features)
    staged.publish(built_by=run_id)
    return target


def build_feature_rows(
    rows: DataFrame, model: FeatureModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return rows in the interim schema: passthrough columns, inputs and a ``features`` vector."""
    vector = array_to_vector(F.col("features")).alias("features")
    return apply_feature_model(rows, model).select(
        *map(column, (*passthrough_cols, *model.inputs)), vector
    )
