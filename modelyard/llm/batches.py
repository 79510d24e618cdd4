"""Helpers for processing Arrow batches of text with NumPy in chunks of a few megabytes.

Ragged data is stored as a flat array plus ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.runtime import parse_schema, ship_package

CHUNK_BYTES = 4 * 2**20
# Slightly under two chunks, because a batch includes the row that exceeds its size limit.
BATCH_BYTES = 15 * CHUNK_BYTES // 8
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

Columns = Iterable[pa.Array | np.ndarray | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless a limit is already set.

    Each task holds several off-heap copies of its batch, and memory pools retain that memory for
    later stages. Operators that process data in chunks do not benefit from larger batches.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain peak memory that the JVM needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    col_name: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and build a DataFrame from the returned columns."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, col_name, max_bytes)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    col_name: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in ``col_name``, not counting their first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch[col_name]).to_numpy())
        for start, end in pairwise([*run_starts(end_offsets // max_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's elements into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in 64-bit precision, independently of the other rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(flat, np.int64))
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        flat, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sliding_number_view(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset, plus ``padding`` + 1 zeros past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
