"""Named datasets stored with an explicit schema to avoid schema inference."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from modelyard.errors import (
    DatasetExistsError,
    MismatchedRunsError,
    MissingDatasetError,
)
from modelyard.runtime import configured
from modelyard.sources.csv_lines import parse_csv_lines
from modelyard.sources.files import Location

SCHEMA_FILE = "spark_sql_schema.json"
COMPLETION_MARKER = "_SUCCESS"
_ORIGIN_FILE = "origin.json"
_STREAM_LOG = "_spark_metadata"
_GZIP_LEVEL = "zlib.compress.level"
_IS_KEPT = "_is_kept"
# A task falls back to sorting once it has this many files open, and a staged write needs two.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

COMPRESSION = {
    # Gzip is not splittable, so keep files small. Higher levels gain little on numeric text.
    "json": {"compression": "gzip", _GZIP_LEVEL: "FOUR", "maxRecordsPerFile": 100_000},
    # The default, Snappy, doesn't shrink doubles. Large pages give Zstandard a longer match window.
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 9,
        "parquet.page.size": 8 * 2**20,
    },
}


@dataclass(frozen=True)
class Dataset:
    """Files in ``ROOT/data/NAME``, described by ``ROOT/schema/NAME/spark_sql_schema.json``.

    A name is a relative path such as ``interim/flower_features/3``. Its parts are plain folders,
    not partition columns. ``format`` is ``json``, ``csv`` or ``parquet``. If it is ``compressed``,
    rows are written with their format's ``COMPRESSION``. Files are read either way.
    """

    root: Location
    name: str
    format: str = "json"
    compressed: bool = False

    def __post_init__(self) -> None:
        if any(part in ("", ".", "..") for part in self.name.split("/")):
            raise ValueError(
                f"a dataset name is a plain relative path, not {self.name!r}"
            )

    @property
    def folder(self) -> Location:
        return self.root / "data" / self.name

    @property
    def schema_file(self) -> Location:
        return self.root / "schema" / self.name / SCHEMA_FILE

    @property
    def stream_settings(self) -> dict[str, str]:
        """Writer options that the streaming file sink only reads from the session config."""
        level = self._options(self.format).get(_GZIP_LEVEL)
        return {_GZIP_LEVEL: level} if level else {}

    def is_complete(self) -> bool:
        """Return whether the dataset is safe to read. A sink's log excludes uncommitted files."""
        return (self.folder / COMPLETION_MARKER).exists() or (
            self.folder / _STREAM_LOG
        ).exists()

    def load_schema(self) -> StructType:
        if not self.schema_file.exists():
            raise MissingDatasetError(
                f"dataset {self.name} has no schema at {self.schema_file}"
            )
        return StructType.fromJson(json.loads(self.schema_file.read_text()))

    def save_schema(self, schema: StructType) -> None:
        """Write the dataset's schema file, overwriting any existing one."""
        self.schema_file.write_bytes(schema.json().encode())

    def built_by(self) -> str | None:
        """Return the ID of the run whose model produced the data, or None if not recorded."""
        origin_file = self.schema_file.parent / _ORIGIN_FILE
        return (
            json.loads(origin_file.read_text())["run_id"]
            if origin_file.exists()
            else None
        )

    def read(self) -> DataFrame:
        """Read the dataset with its stored schema."""
        schema = self.load_schema()
        if self.format == "csv":
            return parse_csv_lines(self.read_lines(), schema).drop("line")
        self._require_complete()
        return (
            self.root.spark.read.schema(schema)
            .format(self.format)
            .load(self.folder.path)
        )

    def read_lines(self) -> DataFrame:
        """Read raw text into a ``line`` column, for jobs that preserve malformed lines."""
        self._require_complete()
        # Split on LF or CRLF only; a lone CR is not a line terminator.
        lines_df = self.root.spark.read.text(self.folder.path, lineSep="\n")
        strip_cr_sql = (
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        )
        return lines_df.selectExpr(f"{strip_cr_sql} AS line")

    def write(
        self,
        rows: DataFrame,
        built_by: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a new dataset and its schema. Fail without overwriting if it already exists."""
        self._write(rows, self.format, rows.schema, built_by, partition_by)

    def write_lines(self, lines_df: DataFrame, schema: StructType) -> None:
        """Write the ``line`` column verbatim as a new dataset with the given ``schema``."""
        self._write(lines_df.select("line"), "text", schema, built_by=None)

    def write_stream(
        self, rows: DataFrame, built_by: str | None = None
    ) -> DataStreamWriter:
        """Save the schema and return a stream writer that appends with exactly-once semantics."""
        if self.folder.exists() and not (self.folder / _STREAM_LOG).exists():
            raise DatasetExistsError(f"dataset {self.name} was not written by a stream")
        if self.folder.exists() and self.built_by() not in (None, built_by):
            raise MismatchedRunsError(
                f"dataset {self.name} was built by run {self.built_by()}"
            )
        self._describe(rows.schema, built_by)
        writer = rows.writeStream.format(self.format).options(
            **self._options(self.format)
        )
        return writer.option("path", self.folder.path)

    def take_over(
        self, source: Location, schema: StructType, built_by: str | None = None
    ) -> None:
        """Move the ``source`` directory into place as a new dataset, which is empty if missing."""
        self.require_absent()
        self._describe(schema, built_by)
        if source.exists():
            source.move_to(self.folder)
        (self.folder / COMPLETION_MARKER).write_bytes(b"")

    def require_absent(self) -> None:
        """Raise if the dataset already exists. Jobs call this up front to fail fast."""
        if self.folder.exists():
            raise DatasetExistsError(
                f"dataset {self.name} already exists at {self.folder}"
            )

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise MissingDatasetError(
                f"dataset {self.name} has no {COMPLETION_MARKER} marker"
            )

    def _describe(self, schema: StructType, built_by: str | None) -> None:
        self.save_schema(schema)
        if built_by != self.built_by():
            origin_json = json.dumps({"run_id": built_by})
            (self.schema_file.parent / _ORIGIN_FILE).write_bytes(origin_json.encode())

    def _options(self, file_format: str) -> dict[str, str | int]:
        return COMPRESSION.get(file_format, {}) if self.compressed else {}

    def _write(
        self,
        rows: DataFrame,
        file_format: str,
        schema: StructType,
        built_by: str | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.require_absent()
        # Write the schema first and the marker last, so a dataset marked complete is readable.
        self._describe(schema, built_by)
        writer = rows.write.format(file_format).options(**self._options(file_format))
        writer.partitionBy(*partition_by).mode("errorifexists").save(self.folder.path)
        if not self.is_complete():
            (self.folder / COMPLETION_MARKER).write_bytes(b"")


@dataclass(frozen=True)
class StagedDataset:
    """Staging area for writing a new JSON dataset and its rejected lines in a single pass.

    ``folder`` must be new and on the target's file system. It is removed when the application ends.
    """

    target: Dataset
    folder: Location

    @property
    def _both(self) -> Dataset:
        return replace(self.target, root=self.folder)

    def write(self, rows: DataFrame) -> DataFrame:
        """Stage all rows and return only the rejected lines. Valid rows have a null ``line``."""
        line = F.col("line")
        # JSON omits null fields, so valid rows are written without a line field. Casting to binary
        # lets rejected lines round-trip unchanged even if they aren't valid UTF-8.
        flagged_df = rows.withColumns(
            {"line": line.cast("binary"), _IS_KEPT: line.isNull()}
        )
        self.folder.create_temporary()
        with configured(rows.sparkSession, _OPEN_FILES):
            self._both.write(flagged_df, partition_by=[_IS_KEPT])
        return self._both.read().filter(~F.col(_IS_KEPT)).select(line.cast("string"))

    def publish(self, built_by: str | None = None) -> None:
        """Publish the valid rows as the target dataset by renaming their partition directory."""
        schema = self._both.read().drop("line", _IS_KEPT).schema
        self.target.take_over(self._both.folder / f"{_IS_KEPT}=true", schema, built_by)
