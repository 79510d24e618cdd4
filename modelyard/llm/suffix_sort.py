"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for selected suffixes of a byte array.

Multikey quicksort orders the suffixes by their first few bytes. This resolves most suffixes but
would be slow on the long common prefixes of repeated text. Groups that remain tied are sorted
with a blind trie, which inspects only the positions where they branch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    sliding_number_view,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 21

# A sort key packs up to seven bytes and their count, so a prefix sorts before any longer string.
_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n_bytes) for n_bytes in range(8)], np.uint64
)


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and their longest common prefix array (``shares``)."""

    order: np.ndarray
    shares: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return an equivalence class id for each suffix, based on its first ``depth`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shares < depth)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> SuffixArray:
    """Sort the strings ``data[start:end]``. The sort is stable."""
    windows = sliding_number_view(data, ">u8")
    lengths = ends - starts
    order, tied_groups = _multikey_quicksort(windows, starts, lengths, shallow_depth)
    text, start_list, end_list, order = (
        data.tobytes(),
        starts.tolist(),
        ends.tolist(),
        order.tolist(),
    )
    for offset, size in tied_groups:
        group = slice(offset, offset + size)
        order[group] = _blind_trie_order(
            {i: text[start_list[i] : end_list[i]] for i in order[group]}
        )
    order = np.array(order, np.int64)
    return SuffixArray(
        order, _compute_lcp_array(windows, starts[order], lengths[order])
    )


def _multikey_quicksort(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_depth: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sort up to ``max_depth`` and return the order and the (offset, size) of each tied group.

    Each iteration partitions all unsorted groups into keys less than, equal to and greater than
    their pivots. Only the equal partition advances to the next key.
    """
    order, tied_groups = np.arange(len(starts)), []
    n_groups = int(len(starts) > 1)
    offsets, sizes, depths = (np.full(n_groups, value) for value in (0, len(starts), 0))
    rng = np.random.default_rng(0)
    while len(offsets):
        positions = concat_ranges(offsets, sizes)
        group = parent_row_indices(sizes)
        suffixes = order[positions]
        n_bytes = np.minimum(lengths[suffixes] - depths[group], _KEY_BYTES)
        keys = windows[starts[suffixes] + depths[group]] & _HIGH_BYTE_MASKS[
            n_bytes
        ] | n_bytes.astype("u8")
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        partition_ids = 3 * group + (keys >= pivots[group]) + (keys > pivots[group])
        order[positions] = suffixes[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(offsets)).reshape(-1, 3)
        offsets = offsets[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + [0, _KEY_BYTES, 0]
        is_unsorted = sizes > 1
        is_unsorted[:, 1] &= pivots & 0xFF == _KEY_BYTES
        is_deep = is_unsorted & (depths >= max_depth)
        tied_groups += zip(offsets[is_deep].tolist(), sizes[is_deep].tolist())
        offsets, sizes, depths = (
            arr[is_unsorted & ~is_deep] for arr in (offsets, sizes, depths)
        )
    return order, tied_groups


class _Branch(NamedTuple):
    """Internal trie node with children keyed by the byte at ``depth``.

    Each leaf is a list of the indices of identical suffixes.
    """

    depth: int
    children: dict[bytes, "_Branch | list[int]"]

    def key(self, suffix: bytes) -> bytes:
        return suffix[self.depth : self.depth + 1]


def _blind_trie_order(suffixes: dict[int, bytes]) -> list[int]:
    first, *rest = suffixes
    root = _Branch(-1, {b"": [first]})
    for index in rest:
        suffix, node = suffixes[index], root
        while isinstance(node, _Branch):
            node = node.children.get(node.key(suffix)) or next(
                iter(node.children.values())
            )
        # Blind search reaches a leaf that has the longest common prefix with the new suffix.
        if suffixes[node[0]] == suffix:
            node.append(index)
        else:
            _insert_branch(root, suffixes[node[0]], suffix, index)
    order, stack = [], [root]
    while stack:
        if isinstance(node := stack.pop(), _Branch):
            stack += (node.children[key] for key in sorted(node.children, reverse=True))
        else:
            order += node
    return order


def _insert_branch(node: _Branch, best_match: bytes, suffix: bytes, index: int) -> None:
    n_bytes = min(len(best_match), len(suffix))
    diff_bits = int.from_bytes(best_match[:n_bytes]) ^ int.from_bytes(suffix[:n_bytes])
    depth = n_bytes - (diff_bits.bit_length() + 7) // 8
    while node.depth < depth:
        child = node.children[node.key(suffix)]
        if not isinstance(child, _Branch) or child.depth > depth:
            child = _Branch(depth, {best_match[depth : depth + 1]: child})
            node.children[node.key(suffix)] = child
        node = child
    node.children[node.key(suffix)] = [index]


def _compute_lcp_array(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The length of the common prefix of each string and the one before it; 0 for the first."""
    lcp = np.zeros(len(starts), np.int64)
    max_lcp = np.minimum(lengths, np.roll(lengths, 1))
    pairs, depth = np.arange(1, len(starts)), 0
    while len(pairs):
        diff_bits = windows[starts[pairs] + depth] ^ windows[starts[pairs - 1] + depth]
        is_done = (diff_bits != 0) | (max_lcp[pairs] <= depth + 8)
        n_equal = (diff_bits[is_done, None] >> np.arange(0, 64, 8, np.uint64) == 0).sum(
            axis=1
        )
        lcp[pairs[is_done]] = depth + n_equal
        pairs, depth = pairs[~is_done], depth + 8
    return np.minimum(lcp, max_lcp)
