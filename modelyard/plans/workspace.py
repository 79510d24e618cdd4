"""Storage layout for the inputs and outputs of a project's jobs."""

import time
import uuid
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from modelyard.errors import InvalidRowsError
from modelyard.project import DEFAULT_DEGREE, Project
from modelyard.sources.datasets import Dataset
from modelyard.sources.files import Location
from modelyard.sources.table import Table
from modelyard.tracking.store import RunStore


@dataclass(frozen=True)
class Workspace:
    """A root directory, shared by all executors, that holds all output of a project's jobs.

    ``data/`` and ``schema/`` hold the raw, interim and processed datasets, ``tables/`` the tables
    that jobs maintain, ``tracking/`` the runs, and ``set_aside/`` the quarantined rows.
    ``history`` is a read-only directory of historical tracking tables. ``layer_format`` applies to
    the interim and processed layers: JSON is portable, Parquet is smaller and much faster.
    Artifacts are written to each run's artifact location, unless ``stand_in`` overrides these with
    a single directory.
    """

    spark: SparkSession
    folder: str
    project: Project
    history: str | None = None
    layer_format: Literal["json", "parquet"] = "json"
    stand_in: str | None = None

    @property
    def root(self) -> Location:
        return Location(self.spark, self.folder)

    @property
    def runs(self) -> RunStore:
        return RunStore(
            self.spark,
            folder=(self.root / "tracking").path,
            history=self.history,
            stand_in=self.stand_in,
            default_inputs=self.project.inputs,
        )

    @property
    def raw(self) -> Dataset:
        return Dataset(self.root, self.project.raw_dataset, "csv")

    def interim(self, degree: int = DEFAULT_DEGREE) -> Dataset:
        """Return the feature dataset for the given polynomial degree."""
        return self.dataset("interim", self.project.feature_experiment, degree)

    def processed(self, degree: int = DEFAULT_DEGREE) -> Dataset:
        """Return the prediction dataset for the given polynomial degree."""
        return self.dataset("processed", self.project.classifier_experiment, degree)

    def dataset(self, layer: str, experiment: str, degree: int) -> Dataset:
        """Return a layer's dataset, compressed because features are much larger than the inputs."""
        name = f"{layer}/{experiment}/{degree}"
        return Dataset(self.root, name, self.layer_format, compressed=True)

    def stream_output(self, name: str) -> Dataset:
        """Return the Parquet dataset that a streaming query appends to."""
        return Dataset(self.root, f"streams/{name}", "parquet")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.root / "tables" / name, partition_by)

    def aside_folder(self, job_name: str) -> Location:
        """Return a new quarantine path under ``set_aside/<job_name>``, sortable by attempt time."""
        timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return (
            self.root / "set_aside" / job_name / f"{timestamp}-{uuid.uuid4().hex[:8]}"
        )

    def set_aside(
        self, invalid_df: DataFrame, job_name: str, strict: bool = False
    ) -> None:
        """Quarantine invalid rows as Parquet. In strict mode, raise instead if there are any."""
        if not strict:
            invalid_df.write.parquet(self.aside_folder(job_name).path)
        elif (sample_row := invalid_df.first()) is not None:
            raise InvalidRowsError(
                f"{job_name} can't use all rows, for example {sample_row}"
            )

    def read_set_aside(self, job_name: str) -> DataFrame:
        """Read the quarantined rows from all attempts of a job."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.parquet((self.root / "set_aside" / job_name).path)
