"""Sample segmentations without replacement using A* search on Gumbel-perturbed scores.

Adding Gumbel noise to each segmentation's log probability and taking the top k samples without
replacement (Kool, van Hoof and Welling, 2019). Noise is sampled top-down: each hypothesis (a path
prefix) is keyed by the maximum perturbed score of its completions, which makes the search heuristic
exact. One child, sampled according to the edge probabilities, inherits that key. The best
hypothesis can therefore be extended directly to the end of the text, while its sibling edges are
pushed onto the agenda with keys sampled below its own.

The search is vectorized over all texts in a chunk. Each random number is a hash of the text's seed
and of where it is used, so a text's samples don't depend on the other texts in the chunk.
"""

from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    GOLDEN_RATIO_64,
    mix64,
    parent_row_indices,
    concat_ranges,
    row_sums,
)
from modelyard.llm.lattice import Lattice

# Once a path's log probability has dropped by this many nats, its remaining sibling edges account
# for a fraction of the hypothesis's probability that is negligible in double precision.
_HORIZON = 40.0


class Sample(NamedTuple):
    """Pieces and scores of one segmentation per text. ``exists`` is false if none was left."""

    exists: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray
    log_probability: np.ndarray
    log_inclusion: np.ndarray


class _Hypotheses(NamedTuple):
    """Prefixes that follow the path of iteration ``parent`` to ``position``, then take ``edge``."""

    text: np.ndarray
    key: np.ndarray
    log_mass: np.ndarray
    parent: np.ndarray
    position: np.ndarray
    edge: np.ndarray

    def take(self, indices: np.ndarray) -> "_Hypotheses":
        return _Hypotheses(*(column[indices] for column in self))


class _Paths(NamedTuple):
    """The edges of one path per text, with their start positions."""

    edges: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray


def sample_without_replacement(
    lattice: Lattice, seeds: np.ndarray, n_samples: int
) -> list[Sample]:
    """Return distinct segmentations of each text, in the order they were sampled.

    ``log_inclusion`` is the log probability that a segmentation's key exceeds the highest unsampled
    key. Weighting samples by probability divided by inclusion probability gives unbiased estimates.
    """
    search, draws = _GumbelSearch(lattice, seeds), []
    for _ in range(n_samples):
        best = search.pop()
        draws.append((np.isin(np.arange(len(seeds)), best.text), search.complete(best)))
    next_best = search.pop()
    threshold = np.full(len(seeds), -np.inf)
    samples = []
    threshold[next_best.text] = next_best.key
    for exists, (edges, _, offsets) in draws:
        log_probability = row_sums(lattice.log_p.take(edges), offsets)
        margin = log_probability - threshold
        exact = np.log(-np.expm1(-np.exp(np.clip(margin, -_HORIZON, _HORIZON))))
        log_inclusion = np.where(margin < -_HORIZON, margin, exact)
        pieces = lattice.piece.take(edges)
        samples.append(Sample(exists, pieces, offsets, log_probability, log_inclusion))
    return samples


class _GumbelSearch:
    def __init__(self, lattice: Lattice, seeds: np.ndarray) -> None:
        self._lattice, self._seeds = lattice, seeds
        self._paths: list[_Paths] = []
        self._chances = np.exp(lattice.log_p)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chances[lattice.first_edges[lattice.n_ends + 1 :] - 1] = np.inf
        texts = np.arange(len(seeds))
        sentinel = np.full(len(seeds), -1)
        keys = _gumbel(mix64(seeds))
        log_mass = np.zeros(len(seeds))
        self._agenda = _Hypotheses(
            texts, keys, log_mass, sentinel, lattice.offsets[:-1], sentinel
        )

    def pop(self) -> _Hypotheses:
        """Remove and return the highest-key hypothesis of each text still on the agenda."""
        agenda = self._agenda
        max_keys = np.full(len(self._seeds), -np.inf)
        np.maximum.at(max_keys, agenda.text, agenda.key)
        tied = np.flatnonzero(agenda.key == max_keys[agenda.text])
        best = tied[np.unique(agenda.text[tied], return_index=True)[1]]
        self._agenda = agenda.take(np.delete(np.arange(len(agenda.key)), best))
        return agenda.take(best)

    def complete(self, best: _Hypotheses) -> _Paths:
        """Extend each hypothesis to the end of its text and push sibling edges onto the agenda."""
        lattice, resume_at = self._lattice, best.position
        edge_at = np.full(lattice.offsets[-1], -1, np.int32)
        for iteration, parent_paths in enumerate(self._paths):
            children = best.take(best.parent == iteration)
            first = parent_paths.offsets[children.text]
            prefix = concat_ranges(
                first,
                np.searchsorted(parent_paths.positions, children.position) - first,
            )
            edge_at[parent_paths.positions[prefix]] = parent_paths.edges[prefix]
        if self._paths:
            edge_at[best.position], resume_at = (
                best.edge,
                best.position + lattice.length[best.edge],
            )
            self._finish_words(edge_at, best.text, lattice.target[best.edge], resume_at)
        first, end = np.searchsorted(
            lattice.word_bounds, [resume_at, lattice.offsets[best.text + 1]]
        )
        words = concat_ranges(first, end - first)
        texts = np.repeat(best.text, end - first)
        self._finish_words(
            edge_at, texts, lattice.word_nodes[words], lattice.word_bounds[words]
        )
        positions = np.flatnonzero(edge_at >= 0)
        paths = _Paths(
            edge_at[positions], positions, np.searchsorted(positions, lattice.offsets)
        )
        siblings = self._siblings(best, paths, resume_at)
        self._agenda = _Hypotheses(*map(np.concatenate, zip(self._agenda, siblings)))
        self._paths.append(paths)
        return paths

    def _finish_words(
        self,
        edge_at: np.ndarray,
        texts: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        lattice = self._lattice
        bits = self._bits(texts, positions)
        while len(active := np.flatnonzero(nodes >= lattice.n_ends)):
            positions = positions.take(active)
            bits = bits.take(active) * GOLDEN_RATIO_64 + 1
            edges = lattice.first_edges.take(nodes.take(active))
            residual = _uniform(bits) - self._chances.take(edges)
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._chances.take(edges[pending])
                pending = pending.compress(residual[pending] >= 0)
            edge_at[positions] = edges
            nodes = lattice.target.take(edges)
            positions = positions + lattice.length.take(edges)

    def _siblings(
        self, best: _Hypotheses, paths: _Paths, resume_at: np.ndarray
    ) -> _Hypotheses:
        lattice = self._lattice
        cum_cost = np.concatenate([[0], -np.cumsum(lattice.log_p.take(paths.edges))])
        first = np.searchsorted(paths.positions, resume_at)
        cutoff = np.searchsorted(cum_cost, cum_cost[first] + _HORIZON)
        end = np.minimum(cutoff, paths.offsets[best.text + 1])
        steps = concat_ranges(first, end - first)
        hyp_idx = parent_row_indices(end - first)
        nodes = lattice.source[paths.edges[steps]]
        degrees = lattice.first_edges[nodes + 1] - lattice.first_edges[nodes]
        edges = concat_ranges(lattice.first_edges[nodes], degrees)
        step_idx = parent_row_indices(degrees)
        is_sibling = edges != paths.edges[steps[step_idx]]
        edges = edges[is_sibling]
        steps = steps[step_idx[is_sibling]]
        hyp_idx = hyp_idx[step_idx[is_sibling]]
        texts = best.text[hyp_idx]
        positions = paths.positions[steps]
        log_mass = (
            best.log_mass[hyp_idx]
            - (cum_cost[steps] - cum_cost[first[hyp_idx]])
            + lattice.log_p[edges]
        )
        noise = _gumbel(
            mix64(self._bits(texts, positions) + lattice.piece[edges].astype(np.uint64))
        )
        keys = -np.logaddexp(-best.key[hyp_idx], -(log_mass + noise))
        parents = np.full(len(edges), len(self._paths))
        return _Hypotheses(texts, keys, log_mass, parents, positions, edges)

    def _bits(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return pseudorandom bits for the given text positions in the current iteration."""
        streams = mix64(self._seeds + (1 + len(self._paths)))
        return mix64(
            streams[texts]
            + (positions - self._lattice.offsets[texts]).view("u8") * GOLDEN_RATIO_64
        )


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def _gumbel(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(bits)))
