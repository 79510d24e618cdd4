"""Length-limited canonical Huffman coding, vectorised over rows of token ids.

Codes are written most significant bit first, and each row is byte-aligned. Each block of
``block_size`` ids has a checkpoint (its bit offset in the row), so blocks decode independently.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    sliding_number_view,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)

# A code plus an offset of up to seven bits must fit in a single 32-bit read.
MAX_CODE_BITS = 24


class EncodedRows(NamedTuple):
    """Encoded bytes, per-row byte offsets, and each block's bit offset within its row."""

    data: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). Ids with a zero count get no code. When
    counts tie, the smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not (1 <= max_bits <= MAX_CODE_BITS and len(used_ids) <= 2**max_bits):
        raise ValueError(
            f"can't code {len(used_ids):,} ids in {max_bits} of {MAX_CODE_BITS} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_items])
        lengths[ids_by_count[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, ordered by length and then id, so ``lengths`` fully defines it."""

    lengths: np.ndarray
    block_size: int

    def n_blocks(self, n_ids: np.ndarray) -> np.ndarray:
        return -(-n_ids // self.block_size)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        n_ids = np.diff(offsets)
        n_bits = self.lengths.take(ids)
        padding = -row_sums(n_bits, offsets) % 8
        n_bits[offsets[1:][n_ids > 0] - 1] += padding[n_ids > 0].astype(np.uint8)
        bit_offsets = lengths_to_offsets(n_bits)
        # A code starts in one 32-bit word and may extend into the next.
        word_indices = bit_offsets[:-1] >> 5
        word_starts = run_starts(word_indices)
        word_pairs = np.add.reduceat(
            self._codes.take(ids) >> (bit_offsets[:-1] & 31).view("u8"), word_starts
        )
        words = np.zeros(bit_offsets[-1] // 32 + 2, np.uint32)
        words[word_indices[word_starts]] = word_pairs >> 32
        words[word_indices[word_starts] + 1] |= word_pairs.astype(np.uint32)
        rows, block_starts = self._blocks(n_ids)
        checkpoints = (
            bit_offsets[offsets[rows] + block_starts] - bit_offsets[offsets[rows]]
        )
        return EncodedRows(
            words.astype(">u4").view(np.uint8), bit_offsets[offsets] // 8, checkpoints
        )

    def decode(self, encoded: EncodedRows, n_ids: np.ndarray) -> np.ndarray:
        """Decode all rows to a flat array, vectorised over blocks with one table lookup per id."""
        rows, block_starts = self._blocks(n_ids)
        padding_bytes = self.block_size * MAX_CODE_BITS // 8
        lookahead = sliding_number_view(encoded.data, ">u4", padding_bytes).astype(
            np.int64
        )
        bit_offsets = 8 * encoded.offsets[rows] + encoded.checkpoints
        ids = np.empty((self.block_size, len(rows)), "<u4")
        for step in range(self.block_size):
            bits = lookahead.take(bit_offsets >> 3) >> (
                32 - self._width - (bit_offsets & 7)
            )
            entries = self._table.take(bits & (len(self._table) - 1))
            ids[step] = entries >> 5
            bit_offsets += entries & 31
        return ids.T[np.arange(self.block_size) < (n_ids[rows] - block_starts)[:, None]]

    def _blocks(self, n_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's row index and the position of its first id within that row."""
        n_blocks = self.n_blocks(n_ids)
        return (
            parent_row_indices(n_blocks),
            concat_ranges(0, n_blocks) * self.block_size,
        )

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical code order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        ids, n_entries = self._layout
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(n_entries)[:-1].view(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next ``_width`` bits to ``id << 5 | code_length``."""
        ids, n_entries = self._layout
        table = np.zeros(1 << self._width, np.uint32)
        table[: n_entries.sum()] = np.repeat(ids << 5 | self.lengths[ids], n_entries)
        return table
