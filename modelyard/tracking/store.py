"""The tracking tables: experiments, runs, run_params, run_metrics, run_tags and saved models."""

import io
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import ModelyardError
from modelyard.runtime import arrow_table, local_table, parse_schema, ship_package
from modelyard.sources.catalog import SCHEMAS, read_table
from modelyard.sources.file_tree import sanitize_relative_path
from modelyard.sources.files import Location
from modelyard.sources.table import Table

OBJECT_STORE_SCHEME = "s3://"
HADOOP_OBJECT_STORE_SCHEME = "s3a://"
ACTIVE, DELETED = "active", "deleted"
TABLES = (
    "experiments",
    "runs",
    "run_params",
    "run_tags",
    "run_metrics",
    "feature_models",
    "classifier_models",
)


@dataclass(frozen=True)
class RunStore:
    """File-based run tracking store that needs no server.

    ``history`` is a read-only directory of archived tables. Under ``folder``, jobs append to a
    journal of small Parquet files, which needs no Spark job and supports concurrent writers. Bulk
    imports write a full table there, which then overrides the one in ``history``.
    ``stand_in`` is an optional root directory to which all artifact URIs are redirected.
    ``default_inputs`` are the input columns for legacy feature models that don't record their own.
    """

    spark: SparkSession
    folder: str | None = None
    history: str | None = None
    stand_in: str | None = None
    default_inputs: tuple[str, ...] = ()

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a tracking table. Only ``runs`` is deduplicated."""
        base_df = self._base(name)
        if self.folder is None or not self._journal(name).exists():
            return base_df
        journal_df = self.spark.read.schema(SCHEMAS[name]).parquet(
            self._journal(name).path
        )
        return (
            _latest_run_records(base_df, journal_df)
            if name == "runs"
            else base_df.union(journal_df)
        )

    def log(
        self, name: str, records: Iterable[Mapping], claim: str | None = None
    ) -> None:
        """Append a small batch to the journal. Reusing a ``claim`` key raises FileExistsError."""
        buffer = io.BytesIO()
        pq.write_table(arrow_table(records, SCHEMAS[name]), buffer)
        (self._journal(name) / f"{claim or uuid.uuid4().hex}.parquet").publish(
            buffer.getvalue()
        )

    def imported(self, name: str) -> Table:
        """Return the target table for bulk imports."""
        return Table(self.path(f"tables/{name}"))

    def archive(self, output_dir: str) -> None:
        """Snapshot the current tables to a new directory, for use as a new store's ``history``.

        Every append creates a file, so lookups slow down once a journal holds thousands of runs.
        """
        for name in TABLES:
            self.table(name).write.parquet(f"{output_dir}/{name}.parquet")

    def quarantine(self, topic: str, rejected_df: DataFrame) -> DataFrame:
        """Write rejected rows to a new directory under ``quarantine/topic`` and read them back."""
        path = self.path(f"quarantine/{topic}/{uuid.uuid4().hex}").path
        rejected_df.write.parquet(path)
        return self.spark.read.schema(rejected_df.schema).parquet(path)

    def path(self, name: str) -> Location:
        if self.folder is None:
            raise ModelyardError("this run store is read-only")
        return Location(self.spark, self.folder) / name

    @property
    def object_store(self) -> Location:
        """The root location under which ``s3://`` buckets are resolved."""
        return Location(self.spark, self.stand_in or HADOOP_OBJECT_STORE_SCHEME)

    def locate(self, uri: str) -> Location:
        """Resolve an artifact URI. If ``stand_in`` is set, the path cannot escape that root."""
        return Location(self.spark, _resolve_artifact_path(uri, self.stand_in))

    def locate_each(self, uri: Column, filename: str) -> Column:
        """Column version of ``locate``: return the path of ``filename`` under each artifact URI."""
        ship_package(self.spark)
        artifact_root = self.stand_in

        @F.udf("string", useArrow=False)
        def locate(uri):
            return (
                uri
                and f"{_resolve_artifact_path(uri, artifact_root).removesuffix('/')}/{filename}"
            )

        return locate(uri)

    def _journal(self, name: str) -> Location:
        return self.path(f"journal/{name}")

    def _base(self, name: str) -> DataFrame:
        if self.folder and self.imported(name).exists():
            return self.imported(name).read().select(*parse_schema(SCHEMAS[name]).names)
        if (
            self.history
            and (Location(self.spark, self.history) / f"{name}.parquet").exists()
        ):
            return read_table(self.spark, self.history, name)
        return local_table(self.spark, [], SCHEMAS[name])


def _resolve_artifact_path(uri: str, artifact_root: str | None) -> str:
    path = uri.removeprefix(OBJECT_STORE_SCHEME)
    is_s3_uri = path != uri
    if not artifact_root:
        return HADOOP_OBJECT_STORE_SCHEME + path if is_s3_uri else uri
    if not is_s3_uri:
        # Map other schemes to ``_<scheme>/``. Bucket names can't start with "_", so none collide.
        path = re.sub(r"^(?:([A-Za-z][\w+.-]*):/{0,2})?", r"_\1/", uri, count=1)
    return f"{artifact_root.removesuffix('/')}/{sanitize_relative_path(path).replace(':', '%3A')}"


def _latest_run_records(base_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Deduplicate by ``run_id``, since a run is logged both when it starts and when it ends.

    Records with an end time take precedence, and ties go to the base table.
    """
    value_columns = [name for name in base_df.columns if name != "run_id"]
    combined_df = base_df.selectExpr("*", "true AS imported").union(
        journal_df.selectExpr("*", "false")
    )
    precedence = F.struct(F.col("end_time").isNotNull(), "imported")
    latest_df = combined_df.groupBy("run_id").agg(
        F.max_by(F.struct(*value_columns), precedence).alias("record")
    )
    return latest_df.select("run_id", "record.*")
