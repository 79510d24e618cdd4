"""Word n-gram index for finding all verbatim overlaps with a set of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from modelyard.llm.batches import (
    GOLDEN_RATIO_64,
    parent_row_indices,
    concat_ranges,
    run_starts,
)
from modelyard.llm.latent_space import Passages

_PREFILTER_BITS = 22
_MATCH_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class RunIndex:
    """Sorted hashes and start positions of each text's distinct n-grams of ``size`` words.

    ``screen`` is a prefilter on the leading hash bits that lets most lookups skip binary search.
    """

    size: int
    hashes: np.ndarray
    starts: np.ndarray
    screen: np.ndarray

    @classmethod
    def of(
        cls, texts: Passages, is_selected: np.ndarray, ngram_size: int
    ) -> "RunIndex":
        hashes = _hash_ngrams(texts.words, ngram_size)
        starts = np.arange(len(hashes))
        text_indices = parent_row_indices(np.diff(texts.offsets))[: len(hashes)]
        starts = starts[
            is_selected[text_indices]
            & (starts + ngram_size <= texts.offsets[text_indices + 1])
        ]
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        starts = starts[
            np.union1d(run_starts(hashes[starts]), run_starts(text_indices[starts]))
        ]
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[_leading_bits(hashes[starts])] = True
        return cls(ngram_size, hashes[starts], starts, prefilter)

    def matches(self, texts: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching n-grams as word offsets in ``texts`` and the indexed texts."""
        hashes = _hash_ngrams(texts.words, self.size)
        query_starts = np.flatnonzero(self.screen[_leading_bits(hashes)])
        query_starts = query_starts[
            query_starts + self.size <= texts.offsets[texts.text_at(query_starts) + 1]
        ]
        lo, hi = (
            np.searchsorted(self.hashes, hashes[query_starts], side)
            for side in ("left", "right")
        )
        query_starts, lo, counts = (
            values[hi > lo] for values in (query_starts, lo, hi - lo)
        )
        bounds = [
            *run_starts(np.cumsum(counts) // _MATCH_BATCH_SIZE),
            len(query_starts),
        ]
        for batch in (slice(*pair) for pair in pairwise(bounds)):
            yield np.repeat(query_starts[batch], counts[batch]), self.starts[
                concat_ranges(lo[batch], counts[batch])
            ]


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` words."""
    hashes = np.zeros(max(len(words) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _PREFILTER_BITS).view(np.int64)
