"""Store a corpus as a single Huffman-coded stream of token ids with block-level random access.

A dataset directory contains ``shards/``, Parquet files whose names and rows are in ``doc_id``
order, and ``manifest.json``, with the code lengths and per-shard token counts. Each row is one
document: its encoded ``bits``, block ``checkpoints``, ``n_tokens``, ``shard`` and token ``offset``
within that shard. Parquet is only an uncompressed container that lets Spark commit the shards on
any file system. The manifest is written last and serves as the completion marker.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import DatasetExistsError, InvalidRowsError, MissingDatasetError
from modelyard.llm import documents
from modelyard.llm.batches import (
    Columns,
    binary_array,
    flat_bytes,
    list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
)
from modelyard.llm.huffman import EncodedRows, HuffmanCode, code_lengths
from modelyard.llm.tokenizing import ID_TYPE
from modelyard.runtime import materialize
from modelyard.sources.files import Location

MAX_TOKEN_ID = 2**20 - 1
MAX_SHARDS = 500_000

_MANIFEST = "manifest.json"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
)
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset bigint"
_CHUNK_BYTES = 2**19


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_bits: int = 18,
    block_size: int = 256,
    tokens_per_shard: int = 2**24,
) -> None:
    """Write ``tokenize`` output to a new directory, Huffman-coded using global token counts.

    Null document ids sort first. Rows with duplicate ids are all written, ordered by content hash.
    Null ``ids`` are treated as empty, and empty input produces a dataset with no documents.
    """
    root = Location(tokens.sparkSession, path)
    if root.exists():
        raise DatasetExistsError(path)
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    materialized = materialize(
        tokens.select(documents.doc_id(), ids), compression="zstd"
    )
    counts = _count_ids(materialized)
    code = HuffmanCode(code_lengths(counts, max_bits), block_size)
    n_shards = min(max(math.ceil(counts.sum() / tokens_per_shard), 1), MAX_SHARDS)
    # Encode before sorting to cut the shuffle size to a third.
    encoded = _encode(materialized, code).withColumn("tie", F.xxhash64("bits"))
    partitioned = encoded.repartitionByRange(n_shards, "doc_id", "tie")
    ordered = partitioned.sortWithinPartitions("doc_id", "tie")
    sharded = map_partitions(ordered.drop("tie"), _assign_shard_offsets, _SHARD_SCHEMA)
    sharded.write.parquet((root / "shards").path, compression="none")
    sizes = dict(_read_shards(root).groupBy("shard").agg(F.sum("n_tokens")).collect())
    manifest = {
        "block_size": block_size,
        "code_lengths": code.lengths.tolist(),
        "shard_tokens": [
            sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)
        ],
    }
    (root / _MANIFEST).publish(json.dumps(manifest).encode())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""
    root = Location(spark, path)
    if not (root / _MANIFEST).exists():
        raise MissingDatasetError(f"{path} holds no complete token files")
    manifest = json.loads((root / _MANIFEST).read_text())
    code = HuffmanCode(
        np.array(manifest["code_lengths"], np.uint8), manifest["block_size"]
    )
    shard_starts = lengths_to_offsets(np.array(manifest["shard_tokens"], np.int64))

    def decode(chunk: pa.RecordBatch) -> Columns:
        n_tokens = chunk["n_tokens"].to_numpy()
        encoded = EncodedRows(
            *flat_bytes(chunk["bits"]), chunk["checkpoints"].flatten().to_numpy()
        )
        ids = binary_array(code.decode(encoded, n_tokens), lengths_to_offsets(n_tokens))
        starts = shard_starts[chunk["shard"].to_numpy()] + chunk["offset"].to_numpy()
        return chunk["doc_id"], starts, n_tokens, ids

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_chunks(_read_shards(root), decode, schema, "bits", _CHUNK_BYTES)


def _read_shards(root: Location) -> DataFrame:
    return root.spark.read.schema(_SHARD_SCHEMA).parquet((root / "shards").path)


def _count_ids(tokens: DataFrame) -> np.ndarray:
    def count(chunk: pa.RecordBatch) -> Columns:
        ids = flat_bytes(chunk["ids"])[0].view(ID_TYPE)
        if ids.max(initial=0) > MAX_TOKEN_ID:
            raise InvalidRowsError(f"token ids must not exceed {MAX_TOKEN_ID:,}")
        counts = np.bincount(ids)
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_chunks(tokens, count, "id bigint, n bigint", "ids")
    ids, totals = (
        c.to_numpy() for c in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode(tokens: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode(chunk: pa.RecordBatch) -> Columns:
        data, byte_offsets = flat_bytes(chunk["ids"])
        offsets = byte_offsets // ID_TYPE.itemsize
        encoded = code.encode(data.view(ID_TYPE), offsets)
        n_tokens = np.diff(offsets)
        checkpoints = list_array(
            encoded.checkpoints, lengths_to_offsets(code.n_blocks(n_tokens))
        )
        return (
            chunk["doc_id"],
            n_tokens,
            checkpoints,
            binary_array(encoded.data, encoded.offsets),
        )

    return map_chunks(tokens, encode, _ENCODED_SCHEMA, "ids", _CHUNK_BYTES)


def _assign_shard_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield *batch.columns, np.full(len(batch), shard), offsets[:-1]
        next_offset = offsets[-1]
