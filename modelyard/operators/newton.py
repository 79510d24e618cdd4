"""Numerical routines for one training step: per-batch sums and the coefficient update.

Training minimises ``c * summed log loss + sum of |weights|`` by a damped proximal Newton method
(Lee, Sun and Saunders, 2014). The sums are additive across batches, which lets Spark distribute a
step. Coefficients form a matrix with one row per class and the intercept in column 0.

The Hessian needs the product of every pair of features for every pair of classes. A product of
monomials is a monomial, so far fewer sums suffice: 210 instead of 1,225 for four inputs at degree
3. Each step updates one panel, a block of as many classes as fit a fixed memory budget. Panels are
updated in round-robin order.

A row's reach is the root mean square (RMS) of its features. A measurement in the wrong unit can
raise it to 100,000, giving the loss a kink too sharp for a quadratic approximation. The solver
therefore runs in stages with progressively less smoothing. The stages only affect the optimisation
path: the result is the iterate with the best true objective, which alone determines convergence.

If identical outliers, such as a sentinel value of 999999999, have different labels, their margins
must cancel. Terms too large to cancel in double precision are pinned to a weight of 0.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from modelyard.errors import TooLargeError
from modelyard.functions.polynomial import monomial_rows, monomials, terms

# A panel's Hessian takes at most 32 MB and its sums 16 MB, unless two classes alone need more.
PANEL_COEFFICIENTS = 2048
PANEL_MOMENTS = 2**20
MAX_FEATURES = 4096

# Rows are processed in chunks whose monomials fit in the CPU cache.
_CHUNK_VALUES = 2**18

_FIRST_DAMPING = 0.1
_MIN_DAMPING = 1e-9
_MAX_DAMPING = 1e9

_ORDINARY_REACH = 300.0
_LIMIT_GROWTH = 100
_MAX_ROUNDING_NATS = 8


@dataclass(frozen=True)
class Settings:
    """Solver hyperparameters. ``c`` is the inverse L1 strength: smaller values keep fewer terms.

    Training ends once a full Newton step predicts a relative decrease below ``tolerance``.
    """

    c: float = 0.1
    max_iter: int = 2000
    tolerance: float = 5e-4

    def __post_init__(self) -> None:
        if not (0 < self.c < math.inf and self.max_iter >= 0 and self.tolerance > 0):
            raise ValueError(
                f"c and tolerance must be positive and max_iter at least 0: {self}"
            )


class Trial(NamedTuple):
    """Candidate coefficients to evaluate, and the RMS limit that outlier rows are scaled down to.

    The Hessian is accumulated for the classes in ``panel`` (all by default). ``pinned`` masks the
    columns that are fixed at 0 and therefore excluded from a row's RMS.
    """

    coefficients: np.ndarray
    limit: float = math.inf
    panel: np.ndarray | None = None
    pinned: np.ndarray | bool = False


class NewtonSearch:
    """State of one training run. Call ``advance`` with ``loss_sums`` at ``trial`` until ``done``.

    ``coefficients`` is the best iterate so far, and ``history`` its true objective after each step.
    A search that reaches the iteration limit or stalls is ``done`` but not ``converged``.
    """

    def __init__(
        self,
        class_rows: np.ndarray,
        n_inputs: int,
        degree: int,
        settings: Settings,
        start: np.ndarray | None = None,
    ) -> None:
        self._expansion = (n_inputs, degree)
        self._panels = _build_class_panels(
            class_rows, panel_size(len(class_rows), n_inputs, degree)
        )
        if start is None:
            start = np.zeros((len(class_rows), math.comb(n_inputs + degree, degree)))
            start[:, 0] = np.log(class_rows) - np.log(class_rows).mean()
        self.class_rows = class_rows
        self.settings = settings
        self.coefficients = self._point = start
        self.history: list[float] = []
        self.done = self.converged = False
        self._pinned = np.zeros(start.shape[1], bool)
        self._earlier_stakes = 0
        self._damping = _FIRST_DAMPING
        self._overshot = False
        self._n_settled = 0
        self._turn = -1
        self._gap = math.inf
        self._sums = np.empty(0)
        self._stay(_ORDINARY_REACH)

    def advance(self, sums: np.ndarray) -> None:
        """Accept or reject the trial, adjust the damping and propose the next trial."""
        sums = self.settings.c * sums
        true_objective, objective = (
            sums[:2] + np.abs(self.trial.coefficients[:, 1:]).sum()
        )
        decrease = self._objective - objective
        if decrease > 0 and np.isfinite(sums).all():
            if decrease > self._promised / 2 and not self._overshot:
                self._damping /= 4
            self._record(float(true_objective), has_moved=decrease < math.inf)
            self._point, self._objective, self._sums = (
                self.trial.coefficients,
                objective,
                sums[3:],
            )
            # By duality, the stage's minimum minus the scaled rows' entropy is a lower bound on the
            # true minimum.
            self._gap = sums[0] - sums[1] + sums[2]
            self._turn, self._overshot = self._turn + 1, False
        elif self.history:
            self._damping, self._overshot = self._damping * 10, True
        else:
            raise FloatingPointError(
                "some features are not finite, or too large to train on"
            )
        if self._damping > _MAX_DAMPING:
            self._damping = _FIRST_DAMPING
            self._end_stage(is_solved=False)
        else:
            self._propose()
        self.done |= len(self.history) > self.settings.max_iter

    def _record(self, objective: float, has_moved: bool) -> None:
        best = self.history[-1] if self.history else math.inf
        if has_moved or not self.history:
            self.history.append(min(objective, best))
            if objective < best:
                self.coefficients = self.trial.coefficients

    def _propose(self) -> None:
        panel = self._panel(self._turn)
        gradient = self._sums[: self._point.size].reshape(self._point.shape)[panel]
        penalty = np.where(self._pinned, math.inf, np.arange(len(self._pinned)) > 0)
        minimise = partial(_minimise_quadratic, self._point[panel], gradient, penalty)
        candidate = self._point.copy()
        threshold = self._negligible() / len(self._panels)
        candidate[panel], self._promised = minimise(self._curvature(self._damping))
        if (
            self._promised > threshold
            or minimise(self._curvature(_MIN_DAMPING))[1] > threshold
        ):
            self.trial = self.trial._replace(
                coefficients=candidate, panel=self._panel(self._turn + 1)
            )
            self._n_settled = 0
        elif self._n_settled + 1 < len(self._panels):
            self._n_settled += 1
            self._stay(self.trial.limit)
        else:
            self._end_stage(is_solved=True)

    def _end_stage(self, is_solved: bool) -> None:
        # Compare the outliers' uncertainty-weighted feature magnitudes with the previous stage's.
        # Uncertainty decays between stages unless identical rows have different labels.
        current = self._sums[self._point.size :][: len(self._pinned)]
        previous = self._earlier_stakes
        persistent = current * (
            2 * np.minimum(current, previous) > np.maximum(current, previous)
        )
        max_error = max(self.settings.c * _MAX_ROUNDING_NATS, self._negligible())
        too_large = (np.finfo(float).eps * persistent > max_error) & ~self._pinned
        self._earlier_stakes, self._n_settled = current, 0
        if too_large.any():
            self._pinned = self._pinned | too_large
            self._point, self._damping = self._point * ~too_large, _FIRST_DAMPING
            self._stay(_ORDINARY_REACH)
        elif self._gap > self._negligible():
            self._stay(self.trial.limit * _LIMIT_GROWTH)
        else:
            self.done, self.converged = True, is_solved

    def _stay(self, limit: float) -> None:
        """Request a re-evaluation of the current iterate for the next panel or stage."""
        self.trial = Trial(
            self._point, limit, self._panel(self._turn + 1), self._pinned
        )
        self._objective = self._promised = math.inf

    def _negligible(self) -> float:
        return self.settings.tolerance * max(self._objective, 1e-6)

    def _panel(self, step: int) -> np.ndarray:
        return self._panels[step % len(self._panels)]

    def _curvature(self, damping: float) -> np.ndarray:
        """Return the damped Hessian of the loss for the current panel."""
        panel = self._panel(self._turn)
        products = _product_monomial_indices(*self._expansion)
        counts = _group_by_panel(
            self.class_rows[None, :, None], panel[None], np.add
        ).ravel()
        i, j = _class_pairs(len(counts))
        n_moments = products.max() + 1
        pair_sums = self._sums[self._point.size + len(products) :]
        moments, damping_moments = pair_sums.reshape(2, len(i), n_moments)
        # Rare classes have little curvature and would barely update if damped like common ones.
        weights = np.sqrt(np.maximum(counts, 1) / counts.sum())[:, None]
        pair_blocks = moments + damping * weights[i] * weights[j] * damping_moments
        blocks = np.zeros((len(counts), len(counts), n_moments))
        blocks[i, j] = blocks[j, i] = -pair_blocks
        # Probabilities sum to 1, so each diagonal block is minus the sum of its row's other blocks.
        blocks[np.diag_indices(len(counts))] = -blocks.sum(axis=1)
        entries = blocks[: len(panel), : len(panel)].take(products, axis=2)
        return entries.swapaxes(1, 2).reshape(len(panel) * len(products), -1)


def search_batch(
    values: np.ndarray, degree: int, class_indices: np.ndarray, settings: Settings
) -> NewtonSearch:
    """Run a full search on one batch, for a group small enough to train in a single task."""
    search = NewtonSearch(np.bincount(class_indices), values.shape[1], degree, settings)
    while not search.done:
        search.advance(loss_sums(values, degree, class_indices, [search.trial])[0])
    return search


def loss_sums(
    values: np.ndarray, degree: int, class_indices: np.ndarray, trials: Sequence[Trial]
) -> np.ndarray:
    """Compute the loss and derivative sums over a batch, with one row per trial.

    Each row holds, in order: the true log loss; the smoothed loss, with outlier rows scaled down;
    the entropy of those rows; the gradient of the smoothed loss; the outliers' absolute features
    weighted by prediction uncertainty; and the Hessian and damping moments per class pair.

    The features are the monomials up to ``degree`` of ``values``, which has one row per record.
    ``class_indices`` holds each record's encoded label.
    """
    size = 1 + _CHUNK_VALUES // _moment_count(values.shape[1], degree)
    chunks = (
        slice(start, start + size) for start in range(0, len(class_indices), size)
    )
    return sum(
        _chunk_sums(values[chunk], degree, class_indices[chunk], trials)
        for chunk in chunks
    )


def panel_size(n_classes: int, n_inputs: int, degree: int) -> int:
    """Return the number of classes updated in each step."""
    width = math.comb(n_inputs + degree, degree)
    if width - 1 > MAX_FEATURES:
        raise TooLargeError(
            f"training takes up to {MAX_FEATURES:,} features, not {width - 1:,}"
        )
    n_pairs = PANEL_MOMENTS // _moment_count(n_inputs, degree)
    return min(
        n_classes, max(2, min(PANEL_COEFFICIENTS // width, math.isqrt(2 * n_pairs)))
    )


def sums_length(n_classes: int, n_inputs: int, degree: int) -> int:
    """Return the length of one row of ``loss_sums``."""
    width = math.comb(n_inputs + degree, degree)
    n_pairs = math.comb(min(panel_size(n_classes, n_inputs, degree) + 1, n_classes), 2)
    return 3 + (n_classes + 1) * width + 2 * n_pairs * _moment_count(n_inputs, degree)


def _moment_count(n_inputs: int, degree: int) -> int:
    """Count the distinct pairwise feature products, treating the constant term as a feature."""
    return math.comb(n_inputs + 2 * degree, n_inputs)


def _build_class_panels(class_rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Build equal-size panels covering all classes. The largest classes fill half of each panel."""
    largest, remaining = np.split(np.argsort(-class_rows, kind="stable"), [size // 2])
    n_slots = size - len(largest)
    groups = np.resize(remaining, (math.ceil(len(remaining) / n_slots), n_slots))
    return [np.sort(np.append(largest, group)) for group in groups]


def _group_by_panel(
    values: np.ndarray, panels: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Select each trial's panel classes and reduce any remaining classes into one final entry."""
    if panels.shape[1] == values.shape[1]:
        return values
    indices = panels[:, :, None]
    remaining = values.copy()
    np.put_along_axis(remaining, indices, 0, axis=1)
    reduced = reducer.reduce(remaining, axis=1, keepdims=True)
    return np.hstack([np.take_along_axis(values, indices, axis=1), reduced])


def _chunk_sums(
    values: np.ndarray, degree: int, class_indices: np.ndarray, trials: Sequence[Trial]
) -> np.ndarray:
    # 3-D arrays are indexed by trial, class (or class pair) and record.
    coefficients, limits = (np.array(field) for field in list(zip(*trials))[:2])
    _, n_classes, width = coefficients.shape
    panels = np.array(
        [range(n_classes) if trial.panel is None else trial.panel for trial in trials]
    )
    one_hot = class_indices == np.arange(n_classes)[:, None]
    # Monomials are ordered by degree, so the features come first.
    powers = monomials(values.T, 2 * degree)
    term_rows = _product_monomial_indices(values.shape[1], degree)[0]
    features = powers[:width]
    unpinned = np.array([np.ones(width) - trial.pinned for trial in trials])[
        :, term_rows.argsort()
    ]
    rms = np.sqrt(unpinned @ np.square(features) / width)[:, None]
    scale = np.minimum(1, limits[:, None, None] / rms)
    is_outlier = (rms > _ORDINARY_REACH).any(axis=(0, 1))
    margins = _batched_matmul(coefficients[:, :, term_rows.argsort()], features)
    margins -= margins.max(axis=1, keepdims=True)
    loss, p = _loss_and_probabilities(margins * scale, one_hot)
    true_loss = (
        _loss_and_probabilities(margins, one_hot)[0] if (scale < 1).any() else loss
    )
    gradient = _batched_matmul((p - one_hot) * scale, features.T)[:, :, term_rows]
    outlier_p = p[..., is_outlier]
    outlier_scale = scale[..., is_outlier]
    entropy = -(
        outlier_p * np.log(outlier_p + np.finfo(float).tiny) * (outlier_scale < 1)
    ).sum(axis=(1, 2))
    magnitudes = (
        (outlier_p * (1 - outlier_p)).sum(axis=1) @ np.abs(features[:, is_outlier]).T
    )[:, term_rows]
    p = _group_by_panel(p, panels, np.add) * scale
    i, j = _class_pairs(p.shape[1])
    moments = _batched_matmul(p[:, i] * p[:, j], powers.T)
    # Damping limits the change in margins, since a class has almost no curvature on rows where it
    # is improbable. Outlier margins are very large, so they may change in proportion to their size.
    weights = outlier_scale / (1 + (margins[..., is_outlier] * outlier_scale / 8) ** 2)
    weights = _group_by_panel(weights, panels, np.maximum)
    outlier_damping = (
        weights[:, i] * weights[:, j] * np.sqrt(rms[..., is_outlier] * outlier_scale)
    )
    damping_moments = (
        _batched_matmul(np.where(is_outlier, 0, np.sqrt(rms)), powers.T)
        + outlier_damping @ powers[:, is_outlier].T
    )
    sums = (true_loss, loss, entropy, gradient, magnitudes, moments, damping_moments)
    return np.hstack([part.reshape(len(trials), -1) for part in sums])


def _loss_and_probabilities(
    margins: np.ndarray, one_hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    odds = np.exp(margins)
    total = odds.sum(axis=1, keepdims=True)
    true_margins = margins.reshape(len(margins), -1) @ one_hot.ravel()
    return np.log(total).sum(axis=(1, 2)) - true_margins, odds / total


def _batched_matmul(stack: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``stack @ matrix`` as a single matrix product, which is faster than one per trial."""
    return (stack.reshape(-1, len(matrix)) @ matrix).reshape(
        *stack.shape[:2], matrix.shape[1]
    )


@cache
def _product_monomial_indices(n_inputs: int, degree: int) -> np.ndarray:
    """Return the monomial index of each pairwise feature product. Feature 0 is the constant."""
    indices = monomial_rows(n_inputs, 2 * degree)
    features = ((), *terms(n_inputs, degree))
    return np.array(
        [[indices[tuple(sorted(a + b))] for b in features] for a in features]
    )


@cache
def _class_pairs(n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n_classes, 1)


def _minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, penalty: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the quadratic approximation of the loss plus a per-column L1 penalty.

    With the weights' signs fixed this is a linear system. Each iteration solves it and steps in
    that direction, clamping weights to exactly 0 where they would change sign. Returns the solution
    and the predicted decrease. Modifies ``hessian`` in place.
    """
    # Diagonal scaling and a small ridge keep the system solvable when features are very large,
    # constant or duplicated. Scaling by powers of two introduces no rounding error.
    scales = np.exp2(-np.rint(np.log2(np.maximum(hessian.diagonal(), 1e-10)) / 2))
    hessian *= np.outer(scales, scales)
    np.fill_diagonal(hessian, hessian.diagonal() + 1e-11 + 1e-10 * scales**2)
    penalty = np.tile(penalty, len(start)) * scales
    point = start.ravel() / scales
    gradient = gradient.ravel() * scales
    decrease = 0.0
    for _ in range(4 * point.size):
        active = np.flatnonzero(
            (point != 0) | (np.abs(gradient) > penalty * (1 + 1e-9))
        )
        while True:
            current = point[active]
            active_grad = gradient[active]
            system = hessian[np.ix_(active, active)]
            l1_grad = penalty[active] * np.sign(
                np.where(current != 0, current, -active_grad)
            )
            step = np.linalg.solve(system, -active_grad - l1_grad)
            shrinking = step * l1_grad < 0
            violates_sign = shrinking & (current == 0)
            if not violates_sign.any():
                break
            active = active[~violates_sign]
        breakpoints = np.divide(
            -current, step, out=np.full(len(active), np.inf), where=shrinking
        )
        step_sizes = np.append(breakpoints[breakpoints < 1], 1.0)[:, None]
        candidates = np.where(
            step_sizes >= breakpoints, 0.0, current + step_sizes * step
        )
        updates = candidates - current
        changes = np.vecdot(active_grad + updates @ system / 2, updates)
        changes += (np.abs(candidates) - np.abs(current)) @ penalty[active]
        best = changes.argmin()
        point[active], gradient = (
            candidates[best],
            gradient + updates[best] @ hessian[active],
        )
        decrease -= changes[best]
        if len(step_sizes) == 1 and -changes[best] <= 0.01 * decrease:
            break
    return (point * scales).reshape(start.shape), decrease
