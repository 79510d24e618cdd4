"""A NumPy GRU (Cho et al., 2014) for next-symbol prediction.

The output uses a class-factored softmax (Goodman, 2001): it predicts a symbol's class and its index
within that class, which costs two small softmaxes instead of one over the full vocabulary.
Sequences are processed in batches, and hidden states are matrices with one column per sequence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from modelyard.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)

# End-of-document symbol. Also the first input of the next document, which starts from a zero state.
END = 0

_SCORED_AT_ONCE = 8192
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class NetworkShape:
    """The hidden size and the split of the vocabulary into classes of consecutive symbol ids."""

    n_hidden: int = 16
    n_classes: int = 64
    class_size: int = 32

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size

    @property
    def layers(self) -> tuple[tuple[int, ...], ...]:
        """Shapes of the input, recurrent, class and member weights. The last two end in a bias."""
        return (
            (self.n_symbols, 3 * self.n_hidden),
            (3 * self.n_hidden, self.n_hidden),
            (self.n_classes, self.n_hidden + 1),
            (self.n_classes, self.class_size, self.n_hidden + 1),
        )


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU whose weights are stored in one flat array so that networks can be averaged."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, unigram_probs: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers)), np.float32))
        w_input, w_recurrent, w_class, w_member = network.layers()
        rng = np.random.default_rng(seed)
        w_input[:] = rng.normal(0, 0.3, w_input.shape)
        # Bias the update gates towards the previous state so that it persists for several steps.
        w_input[:, : shape.n_hidden] += 1
        w_recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(shape.n_hidden), w_recurrent.shape
        )
        by_class = np.maximum(unigram_probs, 1e-20).reshape(
            shape.n_classes, shape.class_size
        )
        w_class[:, -1], w_member[:, :, -1] = np.log(by_class.sum(axis=1)), np.log(
            by_class
        )
        return network

    def layers(self) -> list[np.ndarray]:
        shapes = self.shape.layers
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [
            self.weights[slice(*span)].reshape(shape)
            for span, shape in zip(bounds, shapes)
        ]

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document. Documents must end with ``END``.

        Documents are batched longest first, and hidden states carry over between windows.
        """
        w_input, w_recurrent, *_ = self.layers()
        starts = offsets[np.argsort(-np.diff(offsets), kind="stable")]
        batch_sizes = len(starts) - np.cumsum(np.bincount(np.diff(offsets)))[:-1]
        state = np.zeros((self.shape.n_hidden, len(starts)), self.weights.dtype)
        log_probabilities = np.empty(len(symbols), self.weights.dtype)
        windows = [
            *run_starts(np.cumsum(batch_sizes) // _SCORED_AT_ONCE),
            len(batch_sizes),
        ]
        for first, end in pairwise(windows):
            widths = batch_sizes[first:end]
            positions = starts[concat_ranges(0, widths)] + np.repeat(
                np.arange(first, end), widths
            )
            embedded = w_input.take(symbols[positions - 1], axis=0)
            states = []
            for left, right in pairwise(lengths_to_offsets(widths).tolist()):
                state = _forward_step(
                    w_recurrent, embedded[left:right].T, state[:, : right - left]
                ).after
                states.append(state)
            log_probabilities[positions] = self._predict(
                _flatten_with_bias(states), symbols[positions]
            )[0]
        return row_sums(log_probabilities, offsets)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total loss, gradient and final hidden state for one window.

        ``inputs`` and ``targets`` have one row per time step, and negative targets are ignored.
        Backpropagation is truncated: no gradient flows into the initial ``state``.
        """
        n_hidden, (w_input, w_recurrent, *_) = self.shape.n_hidden, self.layers()
        gradient = Network(self.shape, np.zeros_like(self.weights))
        dw_input, dw_recurrent, *_ = gradient.layers()
        state_masks = (inputs != END).astype(state.dtype)
        steps = []
        for symbols, mask in zip(inputs, state_masks):
            steps.append(
                _forward_step(
                    w_recurrent, w_input.take(symbols, axis=0).T, state * mask
                )
            )
            state = steps[-1].after
        states = _flatten_with_bias([step.after for step in steps])
        log_probabilities, grads = self._predict(states, targets.ravel(), gradient)
        d_states = grads.reshape(*targets.shape, n_hidden)
        d_embedded = np.empty((3 * n_hidden, *inputs.shape), state.dtype)
        d_state = 0
        d_hidden_proj = np.empty_like(d_embedded[:, 0])
        d_gates, (d_update, d_reset, d_candidate_proj) = d_hidden_proj[
            : 2 * n_hidden
        ], np.split(d_hidden_proj, 3)
        for t, (prev_state, gates, candidate_proj, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            update, reset = gates[:n_hidden], gates[n_hidden:]
            d_next_state = np.ascontiguousarray(d_states[t].T) + d_state
            d_candidate = d_next_state * (1 - update)
            d_candidate *= 1 - candidate * candidate
            np.multiply(d_next_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, candidate_proj, out=d_reset)
            np.multiply(d_candidate, reset, out=d_candidate_proj)
            d_gates *= gates * (1 - gates)
            d_embedded[: 2 * n_hidden, t], d_embedded[2 * n_hidden :, t] = (
                d_gates,
                d_candidate,
            )
            dw_recurrent += d_hidden_proj @ prev_state.T
            d_state = (
                d_next_state * update + w_recurrent.T @ d_hidden_proj
            ) * state_masks[t]
        symbols = inputs.ravel().astype(np.intp)
        for unit, grads in enumerate(d_embedded):
            dw_input[:, unit] = np.bincount(symbols, grads.ravel(), len(w_input))
        return -float(log_probabilities.sum()), gradient.weights, state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities, plus state gradients if given a ``gradient`` to fill.

        ``states`` has one row per target, ending in 1 for the bias. Negative targets yield zeros.
        """
        *_, w_class, w_member = self.layers()
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        target_class, target_member = np.divmod(
            targets.take(order), self.shape.class_size
        )
        features = states.take(order, axis=0)
        bounds = pairwise([*run_starts(target_class).tolist(), len(order)])
        class_spans = [
            (int(target_class[start]), slice(start, end)) for start, end in bounds
        ]
        class_logits = w_class @ features.T
        member_logits = np.empty((self.shape.class_size, len(order)), states.dtype)
        for class_id, span in class_spans:
            np.matmul(w_member[class_id], features[span].T, out=member_logits[:, span])
        result = np.zeros(len(targets), states.dtype)
        compute_grad = gradient is not None
        member_log_probs = _softmax(member_logits, target_member, compute_grad)
        result[order] = (
            _softmax(class_logits, target_class, compute_grad) + member_log_probs
        )
        if not compute_grad:
            return result, None
        *_, dw_class, dw_member = gradient.layers()
        dw_class[:], d_features = (
            class_logits @ features,
            class_logits.T @ w_class[:, :-1],
        )
        for class_id, span in class_spans:
            np.matmul(member_logits[:, span], features[span], out=dw_member[class_id])
            d_features[span] += member_logits[:, span].T @ w_member[class_id, :, :-1]
        d_states = np.zeros((len(targets), self.shape.n_hidden), states.dtype)
        d_states[order] = d_features
        return result, d_states


class Trainer:
    """Trains a copy of a network with Adam, one step per truncated backpropagation window."""

    def __init__(
        self, start: Network, lr: float, window: int = 16, max_batch_size: int = 512
    ) -> None:
        self.network = Network(start.shape, start.weights.copy())
        self._rate = lr
        self._window = window
        self._max_lanes = max_batch_size
        self._mean, self._square = np.zeros(
            (2, len(start.weights)), start.weights.dtype
        )
        self._n_steps = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over the symbols of concatenated documents."""
        batch_size = min(self._max_lanes, math.ceil(len(symbols) / (64 * self._window)))
        state = np.zeros(
            (self.network.shape.n_hidden, batch_size), self.network.weights.dtype
        )
        for inputs, targets in self._windows(symbols, batch_size):
            _, gradient, state = self.network.backpropagate(inputs, targets, state)
            self._descend(gradient / (self._window * batch_size))

    def _windows(
        self, symbols: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        def batchify(values: np.ndarray, pad_value: int) -> np.ndarray:
            padded = np.pad(
                values, (0, -len(values) % batch_size), constant_values=pad_value
            )
            return np.ascontiguousarray(padded.reshape(batch_size, -1).T)

        inputs = batchify(np.roll(symbols, 1), END)
        targets = batchify(symbols, -1)
        for start in range(0, len(targets), self._window):
            yield inputs[start : start + self._window], targets[
                start : start + self._window
            ]

    def _descend(self, gradient: np.ndarray) -> None:
        beta1, beta2 = _ADAM_DECAYS
        self._n_steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - beta2**self._n_steps)
            / (1 - beta1**self._n_steps)
        )
        self.network.weights[:] -= (
            step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def _forward_step(
    w_recurrent: np.ndarray, embedded: np.ndarray, state: np.ndarray
) -> _StepCache:
    n_hidden = len(state)
    hidden_proj = w_recurrent @ state
    gates = hidden_proj[: 2 * n_hidden]
    gates += embedded[: 2 * n_hidden]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate_proj = hidden_proj[2 * n_hidden :]
    candidate = gates[n_hidden:] * candidate_proj
    candidate += embedded[2 * n_hidden :]
    np.tanh(candidate, out=candidate)
    next_state = state - candidate
    next_state *= gates[:n_hidden]
    next_state += candidate
    return _StepCache(state, gates, candidate_proj, candidate, next_state)


def _flatten_with_bias(states: list[np.ndarray]) -> np.ndarray:
    """Stack states into one row per time step and sequence, appending a bias column of ones."""
    rows = np.ones(
        (sum(state.shape[1] for state in states), len(states[0]) + 1), states[0].dtype
    )
    np.concatenate([state.T for state in states], out=rows[:, :-1])
    return rows


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log probability of the target row in each column.

    Overwrites ``logits`` in place, leaving the loss gradient there if ``compute_grad`` is set.
    """
    flat_idx = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.put(flat_idx, logits.take(flat_idx) - 1)
    return target_logits - np.log(sum_exp)
