"""Segmentation lattice of all possible tokenizations of texts under a SentencePiece vocabulary.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices,
and only one lattice is built per distinct word in a chunk.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from modelyard.llm.batches import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)

_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Bytes and log weight per token id, plus the ids of normal and byte-fallback pieces."""

    spellings: pa.Array
    scores: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_model(cls, model_proto: bytes) -> "Vocabulary":
        """Load the vocabulary from a serialized SentencePiece model.

        The model must use byte fallback and apply no normalization other than a leading space.
        Unigram scores are log probabilities. BPE scores are only ranks, so BPE pieces are weighted
        by Zipf's law instead.
        """
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(model.get_piece_size()))
        byte_ids = np.flatnonzero(model.is_byte(ids))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        )
        piece_bytes = [b""] * len(ids)
        for piece_id in normal_ids.tolist():
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
            )
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        preserves_text = (
            model.normalize("ﬁ  A\n") == f"{_SPACE_MARKER}ﬁ{2 * _SPACE_MARKER}A\n"
        )
        if (
            len(byte_ids) != 256
            or not preserves_text
            or any(re.search(b"[^ ] ", s) for s in piece_bytes)
        ):
            raise ValueError(
                "expected byte fallback, no normalization and pieces within words"
            )
        scores = np.array(model.get_score(ids))
        if (scores == np.rint(scores)).all():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(zipf / zipf.sum())
        scores[byte_ids] = scores[normal_ids].min()
        return cls(
            pa.array(piece_bytes, pa.large_binary()), scores, normal_ids, byte_ids
        )

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added by encoding."""
        data, byte_offsets = flat_bytes(self.spellings.take(ids))
        decoded = binary_array(data, byte_offsets[offsets])
        trimmed = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find the pieces of up to ``max_lengths`` bytes that match at each start position.

        Returns tuples of (piece length, indices into ``starts``, piece ids). A position gets a
        byte-fallback token if no piece exactly matches the character starting there.
        """
        transitions, piece_by_state = self._trie
        char_lengths = (
            1
            + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")[data[starts]]
        )
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        needs_fallback = np.ones(len(starts), bool)
        results = []
        length = 0
        while len(active):
            transition_indices = states * 256 + data.take(starts[active] + length)
            states = transitions.take(transition_indices, mode="clip").astype(np.int64)
            length += 1
            piece_ids = piece_by_state.take(states)
            hits = np.flatnonzero(piece_ids >= 0)
            matched = active[hits]
            results.append((length, matched, piece_ids[hits]))
            needs_fallback[matched[char_lengths[matched] == length]] = False
            extendable = np.flatnonzero((states > 0) & (max_lengths[active] > length))
            active = active[extendable]
            states = states[extendable]
        return [
            (
                1,
                np.flatnonzero(needs_fallback),
                self.byte_ids[data[starts[needs_fallback]]],
            ),
            *results,
        ]

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's flattened (state, byte) transition table and the piece id of each state.

        State 0 is both the root and the failure state. Leaves are numbered last and have no row in
        the table; out-of-range lookups are clipped to a trailing 0 sentinel.
        """
        pieces = self.spellings.take(self.ordinary).to_pylist()
        states = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece)):
                states.setdefault(piece[:end], len(states))
        n_rows = len(states)
        for piece in pieces:
            states.setdefault(piece, len(states))
        transitions = np.zeros(256 * n_rows + 1, np.min_scalar_type(len(states)))
        transitions[[256 * states[p[:-1]] + p[-1] for p in states if p]] = range(
            1, len(states)
        )
        piece_by_state = np.full(len(states), -1, np.int32)
        piece_by_state[[states[piece] for piece in pieces]] = self.ordinary
        return transitions, piece_by_state


class Lattice:
    """Segmentation lattices for a chunk of texts.

    Positions are byte offsets into the concatenated texts, with a space prepended to each non-empty
    text. Word w spans ``word_bounds[w:w + 2]`` and starts at node ``word_nodes[w]``. A node's
    outgoing edges span ``first_edges[node:node + 2]``. Each edge has a ``piece``, a ``length``, a
    ``source`` and a ``target``; targets below ``n_ends`` are end-of-word nodes. ``log_p`` is the
    log probability of taking an edge, given that the segmentation has reached its source.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Vocabulary, inverse_temperature: float
    ) -> None:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        data, self.offsets = flat_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[self.offsets] = True
        self.word_bounds = np.flatnonzero(is_word_start)
        words = binary_array(data, self.word_bounds).dictionary_encode()
        start_nodes, level_offsets = self._connect(words.dictionary, vocabulary)
        self.word_nodes = start_nodes[words.indices.to_numpy()]
        self.n_ends = len(start_nodes)
        self.log_p = self._condition(
            inverse_temperature * vocabulary.scores[self.piece], level_offsets
        )

    def _connect(
        self, words: pa.Array, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the edge arrays and return each word's start node and each level's node offset.

        A level groups the nodes with the same number of remaining bytes, ordered by descending
        word length.
        """
        data, offsets = flat_bytes(words)
        lengths = np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        widths = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_offsets = lengths_to_offsets(widths)
        remaining = parent_row_indices(widths)
        rank = concat_ranges(0, widths)
        non_terminal = slice(len(words), None)
        starts = offsets[1:][by_length][rank[non_terminal]] - remaining[non_terminal]
        matches = vocabulary.matches(data, starts, remaining[non_terminal])
        out_degrees = np.zeros(len(remaining), np.int64)
        for _, matched, _ in matches:
            out_degrees[non_terminal][matched] += 1
        self.first_edges, self.source = lengths_to_offsets(
            out_degrees
        ), parent_row_indices(out_degrees)
        self.piece = np.empty(len(self.source), np.int32)
        self.length = np.empty(len(self.source), np.int16)
        next_edge = self.first_edges[non_terminal].copy()
        # Store longer pieces first: they are the most likely, so sampling finds them sooner.
        for length, matched, piece_ids in reversed(matches):
            edges = next_edge[matched]
            self.piece[edges], self.length[edges], next_edge[matched] = (
                piece_ids,
                length,
                edges + 1,
            )
        self.target = (
            level_offsets[remaining[self.source] - self.length] + rank[self.source]
        )
        return level_offsets[lengths] + np.argsort(by_length), level_offsets

    def _condition(
        self, log_weights: np.ndarray, level_offsets: np.ndarray
    ) -> np.ndarray:
        """Normalize edge log weights into log probabilities using the backward algorithm."""
        log_beta = np.zeros(level_offsets[-1])
        for start, end in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            log_weights[edges] += log_beta[self.target[edges]]
            edge_offsets = self.first_edges[start:end] - edges.start
            log_beta[start:end] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets
            )
        return log_weights - log_beta[self.source]
