"""Exact substring deduplication with a distributed, sparse suffix array.

Identical byte windows have the same anchor, so only suffixes starting at an anchor are sorted,
bucketed by seed. Singleton buckets need no sorting, so their excerpts are never shuffled. Every
other anchor is shuffled with the excerpt covered by its windows. Each bucket is sorted twice, by
the bytes after the anchor and by the bytes before it, and two windows are equal if their common
prefixes are long enough in both directions.

This yields the unique windows; all other windows are duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.anchors import find_anchors
from modelyard.llm.batches import (
    Columns,
    iter_chunks,
    flat_bytes,
    map_chunks,
    map_partitions,
    run_starts,
)
from modelyard.llm.expressions import total
from modelyard.llm.suffix_sort import sort_suffixes
from modelyard.runtime import broadcast_if_small, materialize

# About 14 MB of excerpts.
MAX_BUCKET_SIZE = 50_000

_EXCERPT_BATCH_SIZE = 100_000
_ROW_KEY_FIELD = f"row {documents.ROW_KEY_TYPE}"


def remove_repeats(
    docs: DataFrame, length: int = 200, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans as end-exclusive byte offsets, and the
    ``kept`` bytes, which may be cut mid-character. All occurrences are removed, so no tie-breaking
    is needed and duplicate rows end up empty. Substrings never cross document boundaries, and
    nothing is removed from null or empty texts or those shorter than ``length``. Returns one row
    per input row, including rows with a null id. Other columns are ignored.

    Buckets with more than ``max_bucket`` anchors are salted and sorted as sub-buckets, whose
    distinct windows are then compared by 128-bit digest.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    texts = documents.select_keyed_texts(docs)
    singletons, large_buckets = _classify_buckets_by_size(texts, length, max_bucket)
    excerpts = _extract_excerpts(_with_windows(texts, singletons), length)
    verified_unique = _find_unique_windows(excerpts, large_buckets, length)
    by_row = singletons.union(verified_unique).groupBy("row")
    unique_windows = by_row.agg(
        F.sort_array(F.flatten(F.collect_list("windows"))).alias("windows")
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary"
    return map_chunks(
        _with_windows(texts, unique_windows),
        partial(_remove_repeated_spans, length),
        schema,
    )


def _with_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    joined = texts.join(windows, "row", "left")
    return joined.withColumn("windows", F.coalesce("windows", F.array()))


def _classify_buckets_by_size(
    texts: DataFrame, length: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's window ranges in singleton buckets, and the seeds of oversized buckets."""

    def list_anchors(chunk: pa.RecordBatch) -> Columns:
        data, offsets = flat_bytes(chunk["text"])
        anchors = find_anchors(data, offsets, length)
        doc_id, tag = chunk["row"].take(anchors.text).flatten()
        text_starts = offsets[anchors.text]
        return (
            anchors.seed,
            doc_id,
            tag,
            anchors.first - text_starts,
            anchors.last - text_starts,
        )

    schema = "seed bigint, doc_id bigint, tag bigint, first int, last int"
    anchor_rows = map_chunks(texts, list_anchors, schema)
    any_value_aggs = (F.any_value(name).alias(name) for name in anchor_rows.columns[1:])
    buckets = anchor_rows.groupBy("seed").agg(
        F.count("*").alias("size"), *any_value_aggs
    )
    size = F.col("size")
    # Compute both results in one pass over the anchors; each output row belongs to exactly one.
    singleton_or_large = buckets.filter((size == 1) | (size > max_bucket)).groupBy(
        F.when(size == 1, F.struct("doc_id", "tag")).alias("row"),
        F.when(size > 1, F.col("seed")).alias("seed"),
    )
    windows = F.collect_list(F.struct("first", "last")).alias("windows")
    classified = materialize(
        singleton_or_large.agg(
            windows, F.ceil(F.max(size) / max_bucket).alias("n_parts")
        )
    )
    singletons = classified.filter("row IS NOT NULL").select("row", "windows")
    return singletons, broadcast_if_small(
        classified.filter("seed IS NOT NULL").select("seed", "n_parts")
    )


def _extract_excerpts(texts: DataFrame, length: int) -> DataFrame:
    """Extract the excerpts of non-singleton anchors, deduplicated per batch before the shuffle."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = flat_bytes(chunk["text"])
        anchors = find_anchors(data, offsets, length)
        content = data.tobytes()
        singletons = chunk["windows"]
        text_starts = np.repeat(offsets[:-1], singletons.value_lengths())
        is_singleton = np.isin(
            anchors.first, text_starts + singletons.flatten().field("first").to_numpy()
        )
        starts = anchors.first.tolist()
        ends = (anchors.last + length).tolist()
        for indices in batched(
            np.flatnonzero(~is_singleton).tolist(), _EXCERPT_BATCH_SIZE
        ):
            excerpts = pa.array(
                [content[starts[i] : ends[i]] for i in indices]
            ).dictionary_encode()
            _, first_indices, counts = np.unique(
                excerpts.indices, return_index=True, return_counts=True
            )
            text_indices, position, first, _, seed = (
                field[np.take(indices, first_indices)] for field in anchors
            )
            location = (
                chunk["row"].take(text_indices),
                first - offsets[text_indices],
                position - first,
            )
            yield seed, *location, counts, excerpts.dictionary

    n_singleton_windows = total(
        F.col("windows"), lambda run: run["last"] - run["first"] + 1
    )
    return map_partitions(
        texts.filter(n_singleton_windows <= F.octet_length("text") - length),
        lambda batches: (
            columns
            for chunk in iter_chunks(batches)
            for columns in extract_from_chunk(chunk)
        ),
        f"seed bigint, {_ROW_KEY_FIELD}, first int, anchor int, copies int, excerpt binary",
    )


def _find_unique_windows(
    excerpts: DataFrame, large_buckets: DataFrame, length: int
) -> DataFrame:
    salt = F.pmod(F.xxhash64("row", "first"), F.col("n_parts"))
    salted = excerpts.join(large_buckets, "seed", "left").select(
        F.xxhash64("seed", salt).alias("bucket"),
        F.col("n_parts").isNotNull().alias("is_part"),
        *excerpts.columns[1:],
    )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buckets in _iter_bucket_aligned_chunks(batches):
            yield from _compare_windows(buckets, length)

    by_bucket = salted.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"{_ROW_KEY_FIELD}, first int, last int, digest binary, copies int"
    candidates = materialize(map_partitions(by_bucket, sort_buckets, schema))
    location = F.struct("row", F.array(F.struct("first", "last")).alias("windows"))
    unsalted_unique = candidates.filter("digest IS NULL").select(
        location.alias("place")
    )
    by_digest = candidates.filter("digest IS NOT NULL").groupBy("digest")
    merged = by_digest.agg(
        F.any_value(location).alias("place"), F.sum("copies").alias("copies")
    )
    return unsalted_unique.union(merged.filter("copies = 1").select("place")).select(
        "place.*"
    )


def _iter_bucket_aligned_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk rows already sorted by bucket so that no bucket is split across chunks."""
    pending = []
    for chunk in iter_chunks(batches, "excerpt"):
        rows = pa.concat_batches([*pending, chunk])
        last_start = run_starts(rows["bucket"].to_numpy())[-1]
        if last_start:
            yield rows.slice(0, last_start)
        pending = [rows.slice(last_start)]
    yield from pending


def _compare_windows(buckets: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield unique window ranges of unsalted buckets, then the distinct windows of salted ones."""
    data, offsets = flat_bytes(buckets["excerpt"])
    excerpt_starts = buckets["first"].to_numpy()
    is_salted = np.asarray(buckets["is_part"])[:, None]
    anchors = buckets["anchor"].to_numpy()
    weights = buckets["copies"].to_numpy()
    counts = _count_copies(data, offsets, anchors, weights, length)
    indices, bounds = np.nonzero(
        np.diff((counts == 1) & ~is_salted, prepend=False, append=False)
    )
    indices = indices[::2]
    ranges = (
        excerpt_starts[indices] + bounds[::2],
        excerpt_starts[indices] + bounds[1::2] - 1,
    )
    yield buckets["row"].take(indices), *ranges, pa.nulls(len(indices)), np.ones_like(
        indices
    )
    for window_offset, needs_digest in enumerate(((counts > 0) & is_salted).T):
        if len(indices := np.flatnonzero(needs_digest)):
            starts = offsets[indices] + window_offset
            digests = [
                xxhash.xxh3_128_digest(data[start : start + length]) for start in starts
            ]
            positions = excerpt_starts[indices] + window_offset
            yield buckets["row"].take(indices), positions, positions, digests, counts[
                indices, window_offset
            ]


def _count_copies(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return capped occurrence counts indexed by excerpt and window.

    An entry is 1 for a unique window, 2 for the first occurrence of a duplicate, and 0 otherwise.
    """
    starts, ends = offsets[:-1], offsets[1:]
    forward = sort_suffixes(data, starts + anchors, ends)
    backward = sort_suffixes(
        data[::-1], len(data) - starts - anchors, len(data) - starts
    )
    n_windows = ends - starts - length + 1
    counts = np.zeros((len(starts), n_windows.max()), np.int8)
    for prefix_len in range(anchors.max() + 1):
        in_range = np.flatnonzero(
            (prefix_len <= anchors) & (anchors - prefix_len < n_windows)
        )
        window_keys = backward.classes(prefix_len) * (
            len(starts) + 1
        ) + forward.classes(length - prefix_len)
        _, first_indices, group_ids = np.unique(
            window_keys[in_range], return_index=True, return_inverse=True
        )
        indices = in_range[first_indices]
        counts[indices, anchors[indices] - prefix_len] = np.minimum(
            np.bincount(group_ids, weights[in_range]), 2
        )
    return counts


def _remove_repeated_spans(length: int, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    removed_spans = []
    deduplicated = []
    row_bounds = np.cumsum(chunk["windows"].value_lengths())[:-1]
    unique_ranges = chunk["windows"].flatten()
    firsts, lasts = (
        np.split(unique_ranges.field(name).to_numpy(), row_bounds)
        for name in ("first", "last")
    )
    for text, first, last in zip(texts, firsts, lasts):
        # Any gap between two ranges of unique windows is a range of duplicate windows.
        starts = np.append(0, last + 1)
        stops = np.append(first, len(text) - length + 1)
        span_bounds = [0]
        for start, stop in zip(
            starts[starts < stops].tolist(), stops[starts < stops].tolist()
        ):
            if len(span_bounds) > 1 and start <= span_bounds[-1]:
                span_bounds[-1] = stop - 1 + length
            else:
                span_bounds += start, stop - 1 + length
        removed_spans.append(list(batched(span_bounds[1:], 2)))
        deduplicated.append(
            b"".join(
                text[start:end] for start, end in batched([*span_bounds, len(text)], 2)
            )
        )
    return (
        chunk["row"].field("doc_id"),
        list(map(len, texts)),
        removed_spans,
        deduplicated,
    )
