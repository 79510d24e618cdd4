"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Texts are split into blocks of words, and a passage is two adjacent blocks. Words are lower-cased,
stripped of punctuation and hashed to a fixed number of terms, so the model has a fixed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    Columns,
    binary_array,
    iter_chunks,
    flat_bytes,
    map_chunks,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)
from modelyard.llm.words import Words, is_alphanumeric
from modelyard.operators.blocks import KeyedSums, sum_by_key
from modelyard.runtime import parallelism

BLOCK_WORDS = 16
N_TERMS = 2**15
# Zero-weight padding term that replaces missing and duplicate words.
NO_TERM = N_TERMS

_OVERSAMPLING = 8
# Components with an eigenvalue above this cap (in units of blocks) are scaled down to it. Otherwise
# the few components for stop words would dominate every cosine similarity.
_MAX_STRENGTH = 2.0
# Each task emits a full sketch, so coalesce the input splits and merge sketch slices in parallel.
_SPLITS_PER_TASK = 8
_SKETCH_SLICES = 16
# Number of matrix rows summed at a time, small enough to stay in the CPU cache.
_ROW_BATCH_SIZE = 512
# Batch size in bytes of packed blocks. Their projections take 17 times as much memory.
_FIT_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Passages:
    """The passages of a chunk of texts.

    ``words`` holds all word hashes, and ``offsets`` marks the text boundaries. ``blocks`` has one
    row of distinct terms per block. Passage i is at position ``place[i]`` in text ``text[i]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    blocks: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = Words.of(pc.utf8_lower(texts), is_alphanumeric)
        hashes = words.hashes()
        n_blocks = np.maximum(-(-words.counts // BLOCK_WORDS), 2)
        terms = np.full(n_blocks.sum() * BLOCK_WORDS, NO_TERM, np.int32)
        terms[
            concat_ranges(lengths_to_offsets(n_blocks)[:-1] * BLOCK_WORDS, words.counts)
        ] = (hashes & N_TERMS - 1)
        blocks = _deduplicate_terms(terms.reshape(-1, BLOCK_WORDS))
        n_passages = n_blocks - 1
        return cls(
            hashes,
            words.offsets,
            blocks,
            parent_row_indices(n_passages),
            concat_ranges(0, n_passages),
        )

    def __len__(self) -> int:
        return len(self.text)

    def words_of(self, text_index: int) -> np.ndarray:
        return self.words[self.offsets[text_index] : self.offsets[text_index + 1]]

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given position in ``words``."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def locate(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text, its block within that text, and the last passage containing it."""
        text_indices = self.text_at(word_indices)
        block_indices = (word_indices - self.offsets[text_indices]) // BLOCK_WORDS
        starts, ends = np.searchsorted(self.text, [text_indices, text_indices + 1])
        return text_indices, block_indices, np.minimum(starts + block_indices, ends - 1)

    def first_blocks(self, passage_indices: np.ndarray) -> np.ndarray:
        # Each text has one more block than it has passages.
        return passage_indices + self.text[passage_indices]

    def terms(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return one row of distinct terms for each given passage."""
        first_blocks = self.first_blocks(passage_indices)
        return _deduplicate_terms(
            np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights, and the term vectors that are summed to embed a passage."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages, start: int, end: int) -> np.ndarray:
        """Return unit-length embeddings for a range of passages, or zeros for empty passages."""
        first_blocks = passages.first_blocks(np.arange(start, end))
        block_vectors = _sum_selected_rows(
            self.term_vectors, passages.blocks[first_blocks[0] : first_blocks[-1] + 2]
        )
        return _l2_normalize(
            (block_vectors[:-1] + block_vectors[1:]).take(
                first_blocks - first_blocks[0], axis=0
            )
        )

    def embed_each(self, passages: Passages, passage_indices: np.ndarray) -> np.ndarray:
        """Like ``embed``, but for arbitrary passage indices, which may contain duplicates."""
        first_blocks, inverse = np.unique(
            passages.first_blocks(passage_indices), return_inverse=True
        )
        block_vectors = (
            _sum_selected_rows(
                self.term_vectors, passages.blocks[first_blocks + offset]
            )
            for offset in (0, 1)
        )
        return _l2_normalize(sum(block_vectors))[inverse]


@dataclass(frozen=True)
class BroadcastLatentSpace:
    """A latent space for executors: the ``basis`` broadcast by the fit, plus a small ``rotation``."""

    idf: np.ndarray
    basis: Broadcast
    rotation: np.ndarray

    def load(self) -> LatentSpace:
        return LatentSpace(self.idf, self.basis.value @ self.rotation)


def to_term_blocks(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with packed term ``blocks``, unless already converted.

    Materializing the result costs two bytes per word and avoids re-tokenising on each fitting pass.
    """
    if "text" not in texts.columns:
        return texts
    passthrough_schema = texts.drop("text").schema

    def pack_blocks(chunk: pa.RecordBatch) -> Columns:
        passages = Passages.of(chunk["text"])
        offsets = lengths_to_offsets(np.bincount(passages.text) + 1) * BLOCK_WORDS
        blocks = binary_array(passages.blocks.astype(np.uint16).ravel(), offsets)
        return blocks, *chunk.select(passthrough_schema.names).columns

    return map_chunks(
        texts,
        pack_blocks,
        ", ".join(filter(None, ["blocks binary", passthrough_schema.toDDL()])),
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over blocks, from raw texts or ``to_term_blocks`` output."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> KeyedSums:
        for chunk in iter_chunks(batches, "blocks"):
            blocks, _ = _unpack_blocks(chunk)
            counts = np.bincount(blocks.ravel(), minlength=N_TERMS + 1)
            counts[NO_TERM] = len(blocks)
            yield 0, counts

    sums = sum_by_key(to_term_blocks(texts).select("blocks"), count_terms, 8 * N_TERMS)
    counts = sums.get(0, np.zeros(N_TERMS + 1))
    return np.append(np.log((counts[NO_TERM] + 2) / (counts[:NO_TERM] + 1)), 0).astype(
        np.float32
    )


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, rank: int, seed: int = 0
) -> BroadcastLatentSpace:
    """Fit a truncated SVD to the blocks of a materialized DataFrame of ``text`` and ``weight``.

    The matrix A has one row per block: its unit-length TF-IDF vector times the square root of its
    weight. A is never built explicitly. The first pass applies A^T A to random vectors to find a
    basis Q for its range, and the second accumulates the small Gram matrix (AQ)^T AQ (Halko,
    Martinsson and Tropp, 2011). Only these sums are shuffled. Also accepts the output of
    ``to_term_blocks``.
    """
    spark = texts.sparkSession
    blocks = to_term_blocks(texts).select("blocks", "weight")
    n_tasks = max(parallelism(spark), blocks.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    blocks = blocks.coalesce(n_tasks)
    width = rank + _OVERSAMPLING
    sums = sum_by_key(
        blocks, partial(_compute_sketch, idf, width, seed), 4 * width * len(idf)
    )
    sketch = np.zeros((len(idf), width), np.float32)
    for slice_index, sketch_slice in enumerate(
        np.array_split(sketch.ravel(), _SKETCH_SLICES)
    ):
        sketch_slice[:] = sums.pop(slice_index, 0)
    basis = spark.sparkContext.broadcast(weighted_basis := _weighted_basis(sketch, idf))
    gram = sum_by_key(
        blocks, partial(_compute_projected_gram, idf, basis), 8 * width**2
    ).get(0, np.zeros(0))
    eigenvalues, eigenvectors = _leading_eigenpairs(
        gram.reshape(2 * weighted_basis.shape[1:])
    )
    rotation = eigenvectors / np.sqrt(np.maximum(eigenvalues, _MAX_STRENGTH))
    return BroadcastLatentSpace(idf, basis, rotation[:, :rank].astype(np.float32))


def _unpack_blocks(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of terms per block, and the number of blocks in each text."""
    data, offsets = flat_bytes(chunk["blocks"])
    blocks = data.view(np.uint16).reshape(-1, BLOCK_WORDS)
    return blocks, np.diff(offsets) // (BLOCK_WORDS * blocks.itemsize)


def _iter_blocks_with_scales(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's blocks and their squared scale factors (weight / squared TF-IDF norm)."""
    for chunk in iter_chunks(batches, "blocks", _FIT_BATCH_SIZE):
        blocks, n_blocks = _unpack_blocks(chunk)
        weights = np.repeat(chunk["weight"].to_numpy(), n_blocks)
        squared_norms = np.square(idf).take(blocks).sum(axis=1)
        yield blocks, (weights / np.maximum(squared_norms, 1e-20)).astype(np.float32)[
            :, None
        ]


def _compute_sketch(
    idf: np.ndarray, width: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> KeyedSums:
    # Every task generates the same random vectors from the seed, which avoids a broadcast.
    random_vectors = np.random.default_rng(seed).standard_normal(
        (len(idf), width), np.float32
    )
    random_vectors *= idf[:, None]
    sketch = np.zeros_like(random_vectors)
    for blocks, scales in _iter_blocks_with_scales(idf, batches):
        projected = _sum_selected_rows(random_vectors, blocks)
        projected *= scales
        _scatter_add_to_terms(sketch, blocks, projected)
    sketch *= idf[:, None]
    yield from enumerate(np.array_split(sketch.ravel(), _SKETCH_SLICES))


def _compute_projected_gram(
    idf: np.ndarray, basis: Broadcast, batches: Iterator[pa.RecordBatch]
) -> KeyedSums:
    for blocks, scales in _iter_blocks_with_scales(idf, batches):
        projected = _sum_selected_rows(basis.value, blocks)
        projected *= np.sqrt(scales)
        yield 0, (projected.T @ projected).astype(float).ravel()


def _weighted_basis(sketch: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the sketch's columns, scaled by ``idf``.

    Only one slice at a time is held in float64, to limit memory use.
    """
    slices = np.array_split(sketch, 16)
    eigenvalues, eigenvectors = _leading_eigenpairs(
        sum(sketch_slice.T @ sketch_slice.astype(float) for sketch_slice in slices)
    )
    basis = np.empty((len(sketch), len(eigenvalues)), np.float32)
    for sketch_slice, basis_slice in zip(slices, np.array_split(basis, len(slices))):
        basis_slice[:] = sketch_slice @ (eigenvectors / np.sqrt(eigenvalues))
    basis *= idf[:, None]
    return basis


def _leading_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above numerical tolerance, largest first, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[::-1]
    return eigenvalues[indices], eigenvectors[:, indices]


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(indices.shape[1], matrix.dtype)
    step = max(_ROW_BATCH_SIZE // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        rows = matrix.take(indices[start : start + step].T, axis=0)
        np.matmul(
            ones, rows.reshape(len(ones), -1), out=sums[start : start + step].ravel()
        )
    return sums


def _scatter_add_to_terms(
    sums: np.ndarray, blocks: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each block's vector to its terms' rows in ``sums``, batching terms of equal frequency."""
    block_indices = np.argsort(blocks.ravel(), kind="stable") // BLOCK_WORDS
    counts = np.bincount(blocks.ravel())[:NO_TERM]
    starts = lengths_to_offsets(counts)
    for count in np.unique(counts[counts > 0]):
        terms = np.flatnonzero(counts == count)
        sums[terms] += _sum_selected_rows(
            vectors, block_indices[starts[terms, None] + np.arange(count)]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-20))[:, None]
    return vectors


def _deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    terms.sort(axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return terms
