"""Immutable fitted models, small enough to embed in a query plan and save as one table row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from modelyard.functions.polynomial import (
    Term,
    monomial_rows,
    monomials,
    count_terms,
    terms,
)


@dataclass(frozen=True)
class FeatureModel:
    """Standardization of input columns, followed by polynomial expansion.

    Each input becomes z = (x - mean) / std, or 0 where std is 0. The features are all monomials of
    the z-scores with total degree 1 to ``degree``. ``n_rows`` is the training row count, if known.
    """

    inputs: tuple[str, ...]
    degree: int
    means: tuple[float, ...]
    stds: tuple[float, ...]
    n_rows: int | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        count_terms(len(self.inputs), self.degree)
        if not len(self.inputs) == len(self.means) == len(self.stds):
            raise ValueError(
                "a feature model needs one mean and one deviation per input"
            )

    @classmethod
    def unscaled(cls, inputs: Sequence[str], degree: int) -> "FeatureModel":
        """Create a model that expands its inputs without standardizing them."""
        return cls(tuple(inputs), degree, (0.0,) * len(inputs), (1.0,) * len(inputs))

    @property
    def terms(self) -> tuple[Term, ...]:
        return terms(len(self.inputs), self.degree)

    @property
    def n_features(self) -> int:
        return len(self.terms)

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Standardize a batch of shape (n_rows, n_inputs). Intended for use on executors."""
        divisors = np.where(self.stds, self.stds, np.inf)
        return (np.asfortranarray(values) - self.means) / divisors

    def expand(self, values: np.ndarray) -> np.ndarray:
        """Compute features for a batch of shape (n_rows, n_inputs). Intended for use on executors."""
        row_by_term = monomial_rows(len(self.inputs), self.degree)
        return monomials(self.scale(values).T, self.degree)[
            [row_by_term[t] for t in self.terms]
        ].T


@dataclass(frozen=True)
class Classifier:
    """A multinomial logistic regression classifier.

    A class's margin is its intercept plus the dot product of its weights and the features. The
    class with the largest margin is predicted, with ties broken by class order.
    """

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]

    def __post_init__(self) -> None:
        if not len(self.classes) == len(self.intercepts) == len(self.weights):
            raise ValueError(
                "a classifier needs one intercept and one list of weights per class"
            )
        if len({len(weights) for weights in self.weights}) != 1:
            raise ValueError(
                "a classifier needs classes, and equally many weights for each"
            )

    @classmethod
    def from_lists(cls, classes, intercepts, weights) -> "Classifier":
        return cls(tuple(classes), tuple(intercepts), tuple(map(tuple, weights)))

    @property
    def n_features(self) -> int:
        return len(self.weights[0])

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute margins for an (n_rows, n_features) batch. Intended for use on executors."""
        return features @ np.array(self.weights).T + self.intercepts

    def winners(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted class index for each row."""
        return self.margins(features).argmax(axis=1)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.array(self.classes, dtype=object)[self.winners(features)]


@dataclass(frozen=True)
class ScoringModel:
    """A classifier with its feature model: all it takes to get from measurements to a label."""

    features: FeatureModel
    classifier: Classifier

    def __post_init__(self) -> None:
        if self.features.n_features != self.classifier.n_features:
            raise ValueError(
                f"the feature model gives {self.features.n_features} features, "
                f"but the classifier takes {self.classifier.n_features}"
            )


def common_inputs(models: Iterable[ScoringModel]) -> tuple[str, ...]:
    """Return the models' input columns, which must be the same for every model."""
    inputs = {model.features.inputs for model in models}
    if len(inputs) != 1:
        raise ValueError("expected one or more models that all take the same inputs")
    return inputs.pop()
