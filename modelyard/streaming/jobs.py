"""Helpers for running streaming jobs with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.runtime import configured, parallelism
from modelyard.sources.datasets import Dataset
from modelyard.sources.files import Location
from modelyard.sources.table import Table

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """A set of configured stream writers and a function that reads their current output.

    Each writer checkpoints inside its output folder, so recreating the job resumes it. State is
    partitioned across the whole cluster by default; set ``state_partitions`` when it is small.
    ``settings`` overrides the session config for this job's queries only.
    """

    spark: SparkSession
    writers: tuple[DataStreamWriter, ...]
    read: Callable[[], DataFrame]
    state_partitions: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @contextmanager
    def running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        """Start the queries and stop them on exit. By default, batches run as soon as possible."""
        queries = []
        trigger = trigger or {"processingTime": "0 seconds"}
        n_partitions = self.state_partitions or parallelism(self.spark)
        try:
            with _stream_settings(self.spark, n_partitions), configured(
                self.spark, self.settings
            ):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the job's output."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return self.read()

    def serve(self) -> DataFrame:
        """Process rows as they arrive until one of the job's queries is stopped or fails."""
        with self.running() as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass
        return self.read()


def create_dataset_stream_job(
    outputs: Mapping[Dataset, DataFrame], built_by: str | None = None
) -> StreamJob:
    """Create a job that appends each stream to its dataset exactly once.

    The first dataset is the job's primary output.
    """
    writers = (
        _with_checkpoint(dataset.write_stream(stream_df, built_by), dataset.folder)
        for dataset, stream_df in outputs.items()
    )
    primary = next(iter(outputs))
    settings = dict(
        item for dataset in outputs for item in dataset.stream_settings.items()
    )
    return StreamJob(
        primary.root.spark, tuple(writers), primary.read, settings=settings
    )


def create_table_stream_job(
    stream_df: DataFrame,
    table: Table,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Create a job that updates ``table`` by calling ``write_batch`` with each batch and its ID."""
    writer = _with_checkpoint(
        stream_df.writeStream.outputMode(mode).foreachBatch(write_batch), table.folder
    )
    return StreamJob(stream_df.sparkSession, (writer,), table.read)


def is_committed(table: Table, batch_id: int) -> bool:
    """Return whether a batch is already committed to the table, e.g. on replay after a restart."""
    return table.latest().progress.get("batch_id", -1) >= batch_id


def append_once(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    if not is_committed(table, batch_id):
        table.append_merging(batch_df, batch_id=batch_id)


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive.

    Lateness is unbounded, so there is no watermark; the state holds only keys, on disk. Streaming
    deduplication has no partial aggregation, so each Arrow batch is deduplicated first. This limits
    skew: a hot key reaches its task only once per ten thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key_col].unique(), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def _with_checkpoint(writer: DataStreamWriter, output: Location) -> DataStreamWriter:
    return writer.option("checkpointLocation", (output / "_checkpoint").path)


@contextmanager
def _stream_settings(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily configure the session for streaming. Queries copy the config when they start."""
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    # AQE doesn't coalesce stateful shuffles, and every partition commits its own state store.
    settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    with configured(spark, settings):
        yield
