"""Repeated aggregations for iterative jobs, computed with NumPy on the executors.

Rows are serialized into Arrow blocks once. Each pass over the cached blocks then copies whole
buffers to the Python workers instead of converting every row again.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import cached, parallelism, ship_package

# Limits on the sets of partial sums merged per task and the bytes collected to the driver.
MAX_FAN_IN = 64
MAX_COLLECTED_BYTES = 32 * 2**20

# Every task returns a full set of sums, so prefer fewer, larger tasks, as long as a failed task
# stays cheap to recompute.
_TASKS_PER_CORE = 4
_MAX_SPLITS_PER_TASK = 8

_SUMS_SCHEMA = "key int, type string, sums binary"

KeyedSums = Iterable[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class CachedBlocks:
    """A cached DataFrame with one serialized Arrow record batch per row."""

    table: DataFrame
    n_partitions: int

    def map(self, func: Callable[[pa.RecordBatch], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_batches(batches):
                yield from func(block).to_batches()

        return self.table.mapInArrow(map_partition, schema)

    def sum(
        self, func: Callable[[pa.RecordBatch], KeyedSums], n_bytes: int
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each block and sum the resulting arrays by key."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> KeyedSums:
            return (
                pair for block in _deserialize_batches(batches) for pair in func(block)
            )

        return sum_by_key(self.table, map_blocks, n_bytes, self.n_partitions)


def sum_by_key(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], KeyedSums],
    n_bytes: int,
    n_partitions: int | None = None,
) -> dict[int, np.ndarray]:
    """Apply ``func`` to each partition's batches and sum the resulting 1-D arrays by key.

    ``n_bytes`` is the size of the result. Each task computes partial sums, which are tree-reduced
    until few enough remain to collect to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_sums(_sum_by_key_locally(func(batches)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_sums(_sum_by_key_locally(_decode_sums(batches)))

    partials = df.mapInArrow(sum_partition, _SUMS_SCHEMA)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > max(1, min(MAX_FAN_IN, MAX_COLLECTED_BYTES // n_bytes)):
        n_tasks = math.ceil(
            n_partials * max(1 / MAX_FAN_IN, n_bytes / MAX_COLLECTED_BYTES)
        )
        n_partials = math.ceil(n_partials / MAX_FAN_IN)
        bucketed = partials.withColumn("slot", F.spark_partition_id() % n_partials)
        partials = bucketed.repartition(n_tasks, "key", "slot").mapInArrow(
            merge, _SUMS_SCHEMA
        )
    return _sum_by_key_locally(_decode_sums(partials.toArrow().to_batches()))


@contextmanager
def packed(df: DataFrame) -> Iterator[CachedBlocks]:
    """Cache ``df`` as Arrow blocks within the context. Lost blocks are recomputed from lineage."""
    ship_package(df.sparkSession)
    n_tasks = parallelism(df.sparkSession)
    n_splits = max(1, df.rdd.getNumPartitions())
    n_partitions = min(
        n_splits, max(_TASKS_PER_CORE * n_tasks, n_splits // _MAX_SPLITS_PER_TASK)
    )
    blocks_df = df.coalesce(n_partitions).mapInArrow(_serialize_batches, "block binary")
    if n_splits * 2 <= n_tasks:
        blocks_df = blocks_df.repartition(n_tasks)
        n_partitions = n_tasks
    with cached(blocks_df):
        yield CachedBlocks(blocks_df, n_partitions)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["block"]:
            yield pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _sum_by_key_locally(pairs: KeyedSums) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for key, sums in pairs:
        totals[key] += sums
    return totals


def _encode_sums(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for key, sums in totals.items():
        keys = pa.array([key], pa.int32())
        yield pa.record_batch(
            {"key": keys, "type": [sums.dtype.str], "sums": [sums.tobytes()]}
        )


def _decode_sums(batches: Iterable[pa.RecordBatch]) -> KeyedSums:
    for batch in batches:
        for key, dtype, sums in zip(batch["key"], batch["type"], batch["sums"]):
            yield key.as_py(), np.frombuffer(sums.as_buffer(), dtype.as_py())
