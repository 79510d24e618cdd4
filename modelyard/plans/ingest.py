"""Jobs that ingest source lines into a workspace and load its layers."""

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite
from modelyard.functions.polynomial import count_terms
from modelyard.functions.text import column
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE, Project
from modelyard.runtime import cached, repartition_if_needed
from modelyard.sources.csv_lines import RowFilter, check_csv_lines, split_usable_lines
from modelyard.sources.datasets import Dataset
from modelyard.sources.json_lines import (
    FEATURE_PROBLEMS,
    feature_problem,
    parse_json_lines,
    read_json_lines,
)


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantine datasets, with counts of good, bad and ignored input lines."""

    good: Dataset
    quarantine: Dataset
    n_lines: dict[str, int]


def ingest_raw(workspace: Workspace, lines: DataFrame) -> Dataset:
    """Write CSV lines unchanged to the raw dataset, along with its schema.

    Output files follow Spark partitions, not source files, so one huge file is not a bottleneck.
    """
    workspace.raw.write_lines(
        repartition_if_needed(lines.select("line")), workspace.project.raw_schema
    )
    return workspace.raw


def load_usable_raw_rows(
    workspace: Workspace,
    job_name: str,
    strict: bool = False,
    sieve: RowFilter | None = None,
) -> DataFrame:
    """Load raw rows whose inputs are all finite. Quarantine other lines, or raise if ``strict``."""
    schema = workspace.raw.load_schema()
    input_cols = workspace.project.inputs
    valid_df, invalid_df = split_usable_lines(
        workspace.raw.read_lines(), schema, input_cols, sieve
    )
    workspace.set_aside(invalid_df, job_name, strict)
    return valid_df.drop("line")


def filter_usable_rows(workspace: Workspace, df: DataFrame, job_name: str) -> DataFrame:
    """Return the rows of a typed DataFrame whose inputs are all finite, and quarantine the rest."""
    workspace.set_aside(df.filter(~all_finite(workspace.project.inputs)), job_name)
    return workspace.project.usable(df)


def ingest_features(
    workspace: Workspace, lines: DataFrame, degree: int = DEFAULT_DEGREE
) -> Dataset:
    """Write JSON lines of precomputed features to the interim dataset for ``degree``."""
    if workspace.layer_format != "json":
        raise ValueError("JSON lines can only become a layer of a JSON workspace")
    dataset = workspace.interim(degree)
    dataset.write_lines(
        repartition_if_needed(lines.select("line")), workspace.project.feature_schema
    )
    return dataset


def load_features(
    workspace: Workspace, degree: int = DEFAULT_DEGREE, n_features: int | None = None
) -> DataFrame:
    """Load interim rows with vectors as arrays, plus ``line``, ``is_object`` and ``features_size``.

    Jobs that need a fixed vector size pass ``n_features`` to avoid densifying other vectors.
    """
    dataset = workspace.interim(degree)
    if dataset.format == "json":
        return read_json_lines(dataset, n_features)
    feature_array = F.when(
        F.col("features").isNotNull(), vector_to_array(F.col("features"))
    )
    metadata_exprs = (
        "string(NULL) AS line",
        "true AS is_object",
        "array_size(features) AS features_size",
    )
    return (
        dataset.read()
        .withColumn("features", feature_array)
        .selectExpr("*", *metadata_exprs)
    )


def quarantine_raw(workspace: Workspace, lines: DataFrame) -> ValidationResult:
    """Enforce the raw schema: write typed valid rows; quarantine bad lines as is, with a reason."""
    schema = workspace.project.raw_schema
    name = workspace.project.raw_dataset
    valid_dataset = Dataset(workspace.root, f"checked/{name}", "parquet")
    quarantine = Dataset(workspace.root, f"quarantine/{name}", "parquet")
    valid_dataset.require_absent()
    is_invalid = F.col("verdict") == "bad"
    checked_df = check_csv_lines(repartition_if_needed(lines), schema)
    with cached(
        checked_df.withColumn("line", F.when(is_invalid, F.col("line")))
    ) as cached_df:
        quarantine.write(
            cached_df.filter(is_invalid).select(*lines.columns, "reason", "column_name")
        )
        valid_dataset.write(
            cached_df.filter(F.col("verdict") == "good").select(
                *map(column, schema.names)
            )
        )
        counts = dict(cached_df.groupBy("verdict").count().collect())
    return ValidationResult(
        valid_dataset, quarantine, dict.fromkeys(("good", "bad", "ignored"), 0) | counts
    )


def check_feature_files(
    lines: DataFrame, project: Project, degree: int = DEFAULT_DEGREE
) -> DataFrame:
    """Count each file's lines by the first validation error that prevents training, if any."""
    n_features = count_terms(len(project.inputs), degree)
    return (
        parse_json_lines(
            repartition_if_needed(lines), project.feature_schema, n_features
        )
        .select(
            "file_name", feature_problem(n_features, project.label).alias("problem")
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("problem") == name).alias(f"n_{name}")
                for name in FEATURE_PROBLEMS
            ),
            F.count_if(F.col("problem").isNull()).alias("n_trainable"),
        )
    )
