"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd

from modelyard.flowers import MEASUREMENTS
from modelyard.models import ScoringModel
from modelyard.operators.newton import Settings, search_batch

INPUTS = list(MEASUREMENTS)


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(tables_dir) / f"{name}.parquet")


def usable(specimens: pd.DataFrame) -> pd.DataFrame:
    return specimens[np.isfinite(specimens[INPUTS]).all(axis=1)]


def labelled(specimens: pd.DataFrame) -> pd.DataFrame:
    return usable(specimens).dropna(subset="class")


def standardize_inputs(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    return ((df[INPUTS] - train_df[INPUTS].mean()) / train_df[INPUTS].std()).to_numpy()


def scale_values(values, means, stds) -> np.ndarray:
    columns = zip(np.asarray(values, dtype=float).T, means, stds)
    return np.column_stack(
        [(x - mean) / std if std else 0 * x for x, mean, std in columns]
    )


def expand(values: np.ndarray, degree: int) -> np.ndarray:
    """Return the polynomial expansion, with the last input's exponent varying slowest."""
    exponents = (
        powers[::-1] for powers in product(range(degree + 1), repeat=values.shape[1])
    )
    valid_exponents = [powers for powers in exponents if 1 <= sum(powers) <= degree]
    return np.column_stack(
        [np.prod(values**powers, axis=1) for powers in valid_exponents]
    )


def margins(model: ScoringModel, values) -> np.ndarray:
    z = scale_values(values, model.features.means, model.features.stds)
    weights = np.transpose(model.classifier.weights)
    return expand(z, model.features.degree) @ weights + model.classifier.intercepts


def predictions(model: ScoringModel, values) -> list[str]:
    return [
        model.classifier.classes[index]
        for index in margins(model, values).argmax(axis=1)
    ]


def f1_by_label(y_true, y_pred) -> dict[str, float]:
    label_counts = Counter(y_true) + Counter(y_pred)
    true_positives = Counter(
        label for label, pred in zip(y_true, y_pred) if label == pred
    )
    return {
        label: 2 * true_positives[label] / count
        for label, count in label_counts.items()
    }


def macro_f1(y_true, y_pred) -> float:
    return np.mean(list(f1_by_label(y_true, y_pred).values()))


def allocate_test_counts(labels, test_fraction: Fraction = Fraction(1, 4)) -> Counter:
    """Return the number of test rows per class, using the largest remainder method."""
    sizes = Counter(labels)
    n_test = math.ceil(test_fraction * sizes.total())
    quotas = {
        label: Fraction(n_test * size, sizes.total()) for label, size in sizes.items()
    }
    counts = Counter({label: math.floor(quota) for label, quota in quotas.items()})
    by_remainder = sorted(
        quotas, key=lambda label: (-(quotas[label] % 1), label.encode())
    )
    return counts + Counter(by_remainder[: n_test - counts.total()])


@dataclass
class Problem:
    """L1-regularized logistic regression on the polynomial expansion of ``z``.

    The objective is ``c * summed log loss + sum of |weights|``.
    """

    z: np.ndarray
    labels: np.ndarray
    degree: int = 3
    c: float = 0.1

    def __post_init__(self) -> None:
        self.classes, self.codes = np.unique(
            np.asarray(self.labels), return_inverse=True
        )
        self.features = self._expand(self.z)

    def objective(self, intercepts, weights) -> float:
        """Evaluate the objective. Coefficients must be in sorted class order."""
        weights = np.array(list(weights))
        log_p = self._log_probabilities(np.array(intercepts), weights)
        return (
            -self.c * log_p[np.arange(len(log_p)), self.codes].sum()
            + np.abs(weights).sum()
        )

    def solve(self) -> "Problem":
        """Find the optimum and verify it with the duality gap, independently of the solver.

        The entropy of any dual-feasible probabilities gives a lower bound on the objective.
        """
        settings = Settings(self.c, tolerance=1e-15)
        coefficients = search_batch(
            self.z, self.degree, self.codes, settings
        ).coefficients
        self.intercepts, self.weights = coefficients[:, 0], coefficients[:, 1:]
        one_hot = np.eye(len(self.classes))[self.codes]
        residuals = (
            np.exp(self._log_probabilities(self.intercepts, self.weights)) - one_hot
        )
        residuals /= max(1, self.c * np.abs(residuals.T @ self.features).max())
        feasible_probs = np.maximum(one_hot + residuals, 1e-300)
        self.minimum = -self.c * (feasible_probs * np.log(feasible_probs)).sum()
        assert self.c * np.abs(residuals.sum(axis=0)).max() < 1e-4
        assert (
            self.objective(self.intercepts, self.weights) <= self.minimum * 1.001 + 1e-9
        )
        return self

    def accuracy(self, z: np.ndarray, labels) -> float:
        """Return the accuracy of the optimal coefficients on held-out rows."""
        predicted_codes = (self._expand(z) @ self.weights.T + self.intercepts).argmax(
            axis=1
        )
        return np.mean(self.classes[predicted_codes] == np.asarray(labels))

    def _expand(self, z: np.ndarray) -> np.ndarray:
        return z if self.degree == 1 else expand(z, self.degree)

    def _log_probabilities(
        self, intercepts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        logits = self.features @ weights.T + intercepts
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
