"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.llm.batches import (
    GOLDEN_RATIO_64,
    binary_array,
    flat_bytes,
    mix64,
    sliding_number_view,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 32


def is_not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab to carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII bytes except Latin-1 and general punctuation."""
    mask = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] <= 0x81]
    mask.put(
        np.concatenate([latin, latin + 1, general, general + 1, general + 2]),
        False,
        "clip",
    )
    return mask


@dataclass(frozen=True)
class Words:
    """Word boundaries for a chunk of texts.

    ``edges`` holds each word's start and end in ``data``; ``offsets`` delimits each text's words.
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_blank,
    ) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        edges = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        return cls(data, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        words_and_gaps = binary_array(self.data, np.append(self.edges, len(self.data)))
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        windows = sliding_number_view(self.data, "<u8")
        first_block = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            n_remaining = lengths[pending] - offset
            block = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[n_remaining > 8]
        for i in pending:
            word_bytes = self.data[starts[i] : starts[i] + lengths[i]]
            hashes[i] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes
