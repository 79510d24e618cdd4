"""Build word shingle sets and use prefix filtering to prune those that have no near duplicate.

Each shingle is represented by a 64-bit hash, and each set by the 128-bit digest of its hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    binary_array,
    list_array,
    map_chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)
from modelyard.llm.words import Words

_PREFIX_MARGIN_PERCENT = 20
_SHINGLES_PER_BUCKET = 2**19
# Sentinel: replaces a shingle known to be shared, or a set id when several distinct sets apply.
_SHARED = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"shingles need a word, and percent must be 1 to 100: {self}"
            )


def to_shingle_sets(
    texts: DataFrame, config: SimilarityConfig, smallest: int | None = None
) -> DataFrame:
    """Replace ``text`` with its set's ``digest`` (null if empty), ``size`` and sorted ``shingles``.

    ``smallest`` limits ``shingles`` to a bottom-k sketch, which mostly overlaps for similar sets.
    """

    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = _compute_shingles(chunk["text"], config.shingle_words)
        sizes = np.diff(offsets)
        lengths = sizes.clip(max=smallest)
        sketches = list_array(
            shingles[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        return (
            *chunk.drop_columns("text").columns,
            _hash_shingle_sets(shingles, offsets),
            sizes,
            sketches,
        )

    base_ddl = texts.drop("text").schema.toNullable().toDDL()
    return map_chunks(
        texts,
        shingle_chunk,
        f"{base_ddl}, digest binary, size long, shingles array<long>",
    )


def filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``sets`` that share enough shingles with other texts to be match candidates.

    A set can have only a bounded number of shingles that its near duplicate lacks. If each keeps a
    prefix of that many smallest hashes plus a margin, they overlap by at least the smaller margin.
    Shingles are pre-aggregated before the shuffle, so a frequent one is sent only once per chunk.
    """
    percent = config.percent
    n_shingles = sets.agg(F.sum("size")).first()[0] or 1
    n_prefix_shingles = n_shingles * (100 - percent + _PREFIX_MARGIN_PERCENT) / 100
    n_buckets = math.ceil(n_prefix_shingles / _SHINGLES_PER_BUCKET)
    postings = map_chunks(
        texts.select("text"),
        lambda chunk: _build_prefix_postings(chunk["text"], config, n_buckets),
        "bucket bigint, shingles array<bigint>, holders array<bigint>",
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _count_shared(bucket, n_buckets),
        "bucket bigint, holders array<bigint>, counts array<bigint>",
    )
    overlaps = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_counts, "holder binary, n_shared bigint"
    )
    margin = F.ceil(
        F.ceil(F.col("size") * percent / 100) * _PREFIX_MARGIN_PERCENT / 100
    )
    join_condition = (F.substring("digest", 1, 8) == F.col("holder")) & (
        F.col("n_shared") >= margin
    )
    return sets.join(overlaps, join_condition, "left_semi")


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, padding non-empty texts to ``width`` words."""
    words = Words.of(pc.ascii_lower(texts))
    is_short = (words.counts > 0) & (words.counts < width)
    n_padding = np.where(is_short, width - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_padding), 0)
    windows = padded.copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows[:-shift] += padded[shift:]
    n_windows = np.maximum(words.counts + n_padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts + n_padding)[:-1], n_windows)
    shingles = mix64(windows[starts]).view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    bounds = pairwise(offsets.tolist())
    return [xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None for a, b in bounds]


def _build_prefix_postings(
    texts: pa.Array, config: SimilarityConfig, n_buckets: int
) -> Columns:
    """Return prefix shingles and their set ids (the first 64 bits of the digest), by bucket."""
    shingles, offsets = _compute_shingles(texts, config.shingle_words)
    row_by_digest = {
        digest: i
        for i, digest in enumerate(_hash_shingle_sets(shingles, offsets))
        if digest
    }
    distinct_rows = np.fromiter(row_by_digest.values(), np.int64)
    sizes = np.diff(offsets)[distinct_rows]
    max_unmatched = sizes * (100 - config.percent) // 100
    margin = -(-sizes * _PREFIX_MARGIN_PERCENT // 100)
    lengths = np.minimum(max_unmatched + margin, sizes)
    set_ids = np.repeat(
        np.frombuffer(b"".join(row_by_digest), ">i8")[::2].astype(np.int64), lengths
    )
    prefixes = shingles[concat_ranges(offsets[distinct_rows], lengths)]
    is_shared = _is_shared(prefixes, set_ids)
    shared_shingles = np.unique(prefixes[is_shared])
    hashes = np.concatenate([np.where(is_shared, _SHARED, prefixes), shared_shingles])
    set_ids = np.concatenate([set_ids, np.full(len(shared_shingles), _SHARED)])
    return _group_by_bucket(
        np.where(hashes == _SHARED, set_ids, hashes), n_buckets, hashes, set_ids
    )


def _group_by_bucket(keys: np.ndarray, n_buckets: int, *columns: np.ndarray) -> list:
    """Bucket by key and return one row per bucket, collecting each column's values into a list."""
    buckets = keys % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bounds = np.append(run_starts(buckets[order]), len(order))
    return [
        buckets[order[bounds[:-1]]],
        *(list_array(column[order], bounds) for column in columns),
    ]


def _flatten_bucket_columns(bucket: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(column).to_numpy() for column in bucket.columns[1:]]


def _is_shared(shingles: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the shingles that occur in more than one set."""
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    sorted_ids = set_ids[order]
    ids_differ = np.minimum.reduceat(sorted_ids, starts) != np.maximum.reduceat(
        sorted_ids, starts
    )
    result = np.empty(len(order), bool)
    result[order] = np.repeat(ids_differ, np.diff(starts, append=len(order)))
    return result


def _count_shared(bucket: pa.Table, n_buckets: int) -> pa.Table:
    shingles, set_ids = _flatten_bucket_columns(bucket)
    is_shared = (_is_shared(shingles, set_ids) | (shingles == _SHARED)) & (
        set_ids != _SHARED
    )
    set_ids, counts = np.unique(set_ids[is_shared], return_counts=True)
    by_set_id = _group_by_bucket(set_ids, n_buckets, set_ids, counts)
    return pa.table(by_set_id, ["bucket", "holders", "counts"])


def _sum_shared_counts(bucket: pa.Table) -> pa.Table:
    set_ids, counts = _flatten_bucket_columns(bucket)
    unique_ids, inverse = np.unique(set_ids, return_inverse=True)
    binary_ids = binary_array(
        unique_ids.astype(">i8"), np.arange(len(unique_ids) + 1)
    ).cast(pa.binary())
    return pa.table(
        {
            "holder": binary_ids,
            "n_shared": np.bincount(inverse, counts).astype(np.int64),
        }
    )
