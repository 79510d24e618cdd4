"""Shared query inputs: source tables, deployed models and scratch workspaces."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN, FLOWERS
from modelyard.models import FeatureModel, ScoringModel
from modelyard.plans.workspace import Workspace
from modelyard.runtime import scratch_folder
from modelyard.sources.catalog import read_table
from modelyard.tracking.registry import load_feature_model, load_scoring_model
from modelyard.tracking.store import RunStore


def create_scratch_workspace(
    spark: SparkSession, tables_dir: str, layer_format: str = "json"
) -> Workspace:
    """Create an empty workspace in the shared directory, with run history from ``tables_dir``.

    All artifact locations are redirected to a subdirectory, so queries never write outside it.
    """
    root = scratch_folder(spark, "workspace").path
    return Workspace(
        spark, root, FLOWERS, tables_dir, layer_format, stand_in=f"{root}/objects"
    )


def tracked_runs(spark: SparkSession, tables_dir: str) -> RunStore:
    """Return a read-only store of the runs and models in ``tables_dir``."""
    return RunStore(spark, history=tables_dir, default_inputs=FLOWERS.inputs)


def specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specimens")


def usable_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return specimens with four finite measurements."""
    return FLOWERS.usable(specimens(spark, tables_dir))


def labelled_specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return specimens with four finite measurements and a class label."""
    return FLOWERS.labelled(specimens(spark, tables_dir))


def deployed_model(spark: SparkSession, tables_dir: str) -> ScoringModel:
    return load_scoring_model(tracked_runs(spark, tables_dir), DEPLOYED_CLASSIFIER_RUN)


def deployed_features(spark: SparkSession, tables_dir: str) -> FeatureModel:
    return load_feature_model(tracked_runs(spark, tables_dir), DEPLOYED_FEATURE_RUN)
