"""A Parquet table with atomic commits, for jobs that append or upsert."""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.errors import MissingDatasetError
from modelyard.functions.text import column
from modelyard.runtime import configured
from modelyard.sources.files import Location

MERGED_AT_ONCE = 16

_WRITE_ID = "write_id"
# Concurrent writers keep one file open per partition, so a task can skip the sort before writing.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class Commit:
    """One version of a table: its active data folders and the writer's progress metadata."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table that writes to new folders and records the active ones in ``_commits``.

    An interrupted job leaves the previous version readable, and progress metadata is committed
    atomically with the data. Files are never overwritten or deleted. Only one job may write at a
    time.
    """

    folder: Location
    partition_by: str | None = None

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 if the table was never written."""
        # Versions are contiguous, so exponential search avoids listing a commit log that keeps
        # growing in a long-running stream.
        version, step = 0, 1
        while step:
            if self._record(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return self._load(version) if version else Commit()

    def exists(self) -> bool:
        return self._record(1).exists()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. Later writes don't affect it."""
        commit = self._load(version) if version else self.latest()
        if not commit.version:
            raise MissingDatasetError(f"there is no table at {self.folder}")
        return self._read_folders(commit.folders, StructType.fromJson(commit.schema))

    def append(self, df: DataFrame, **progress) -> None:
        """Append rows to the table."""
        self._commit(df, progress, keep=lambda folder, partitions: True)

    def append_merging(self, df: DataFrame, **progress) -> None:
        """Append rows to an unpartitioned table, periodically compacting small writes.

        Compaction is tiered: every 16th write merges the previous 15 folders, and every 256th also
        merges the 15 compacted folders before those. A million writes leave at most 75 active
        folders, and no row is written more than five times.
        """
        latest_commit, n_to_compact = self.latest(), 0
        counter = latest_commit.version + 1
        while counter % MERGED_AT_ONCE == 0:
            counter = counter // MERGED_AT_ONCE
            n_to_compact = n_to_compact + MERGED_AT_ONCE - 1
        if folders_to_compact := latest_commit.folders[::-1][:n_to_compact]:
            df = self._read_folders(folders_to_compact, df.schema).union(df)
        self._commit(
            df,
            progress,
            keep=lambda folder, partitions: folder not in folders_to_compact,
        )

    def replace(self, df: DataFrame, **progress) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._commit(df, progress, keep=lambda folder, partitions: False)

    def replace_partitions(self, df: DataFrame, **progress) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(
            df,
            progress,
            keep=lambda folder, partitions: _partition_of(folder) not in partitions,
        )

    def _read_folders(self, names: list[str], schema: StructType) -> DataFrame:
        if not names:
            return self.folder.spark.createDataFrame([], schema).limit(0)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*((self.folder / name).path for name in names))
        return df.select(*map(column, schema.names))

    def _commit(
        self, df: DataFrame, progress: dict, keep: Callable[[str, set], bool]
    ) -> None:
        previous = self.latest()
        new_folders = self._write_folders(df)
        written_partitions = set(map(_partition_of, new_folders))
        retained_folders = [
            name for name in previous.folders if keep(name, written_partitions)
        ]
        commit = Commit(
            previous.version + 1,
            df.schema.jsonValue(),
            retained_folders + new_folders,
            previous.progress | progress,
        )
        self._record(commit.version).publish(json.dumps(asdict(commit)).encode())

    def _write_folders(self, df: DataFrame) -> list[str]:
        write_id = f"w{uuid.uuid4().hex}"
        leaf_folder = f"{_WRITE_ID}={write_id}"
        if self.partition_by is None:
            df.write.parquet((self.folder / leaf_folder).path)
            return [leaf_folder]
        # Rebalance to write few files per partition while still splitting skewed partitions.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        writer = rebalanced_df.withColumn(_WRITE_ID, F.lit(write_id)).write.mode(
            "append"
        )
        with configured(df.sparkSession, _OPEN_FILES):
            writer.partitionBy(self.partition_by, _WRITE_ID).parquet(self.folder.path)
        return self.folder.glob(f"{self.partition_by}=*/{leaf_folder}")

    def _record(self, version: int) -> Location:
        return self.folder / "_commits" / f"{version:010d}.json"

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._record(version).read_text()))


def _partition_of(folder: str) -> str:
    return folder.rpartition("/")[0]
