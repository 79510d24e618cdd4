"""Small synthetic models and specimen records for tests."""

import math
from datetime import datetime, timedelta

import numpy as np

from modelyard.flowers import MEASUREMENTS
from modelyard.models import Classifier, FeatureModel, ScoringModel
from modelyard.sources.catalog import SCHEMAS

NAN, INF = math.nan, math.inf
SPECIMENS_SCHEMA = SCHEMAS["specimens"]
MEASUREMENTS_SCHEMA = ", ".join(f"{name} double" for name in MEASUREMENTS)

FEATURE_MODEL = FeatureModel(
    MEASUREMENTS, 3, (5.0, 5.0, 5.0, 5.0), (2.0, 2.0, 2.0, 2.0)
)


def make_threshold_model(below: str, above: str) -> ScoringModel:
    """Build a model that predicts ``above`` if the first measurement exceeds 5, else ``below``."""
    weights = ((0.0,) * 34, (1.0,) + (0.0,) * 33)
    return ScoringModel(FEATURE_MODEL, Classifier((below, above), (0.0, 0.0), weights))


MODEL = make_threshold_model("short", "long")
OTHER_MODEL = make_threshold_model("small", "tall")


def make_random_model(degree: int, n_classes: int, seed: int) -> ScoringModel:
    """Build a model with random weights, about half of which are zero."""
    rng = np.random.default_rng(seed)
    features = FeatureModel(
        MEASUREMENTS, degree, FEATURE_MODEL.means, (2.0, 1.5, 0.0, 3.0)
    )
    shape = (n_classes, features.n_features)
    weights = rng.normal(size=shape) * rng.integers(2, size=shape)
    classes = "abcdefgh"[:n_classes]
    intercepts = rng.normal(size=n_classes) / 4
    classifier = Classifier.from_lists(classes, intercepts.tolist(), weights.tolist())
    return ScoringModel(features, classifier)


def make_specimens(count: int, seed: int = 0, first_id: int = 0) -> list[tuple]:
    """Generate specimens in three overlapping classes, with load times spread evenly over 2024."""
    rng = np.random.default_rng(seed)
    class_ids = rng.choice(3, count, p=(0.5, 0.35, 0.15))
    centroids = np.array(
        [[3.0, 5.0, 3.0, 4.0], [5.5, 4.0, 5.0, 5.0], [7.0, 6.0, 6.5, 6.5]]
    )
    values = centroids[class_ids] + rng.normal(size=(count, 4))
    times = (
        datetime(2024, 1, 1) + timedelta(days=365 * index / count)
        for index in range(count)
    )
    return [
        (
            first_id + index,
            index % 3,
            time,
            time,
            *values[index].tolist(),
            "abc"[class_ids[index]],
        )
        for index, time in enumerate(times)
    ]


_LOADED_AT = datetime(2024, 6, 1)

# Three specimens with invalid measurements, and a valid one with a null site, timestamp and class.
EDGE_CASE_SPECIMENS = [
    (-1, 0, _LOADED_AT, _LOADED_AT, None, 1.0, 1.0, 1.0, "a"),
    (-2, 0, _LOADED_AT, _LOADED_AT, 1.0, NAN, 1.0, 1.0, "a"),
    (-3, 0, _LOADED_AT, _LOADED_AT, 1.0, 1.0, -INF, 1.0, "b"),
    (-4, None, None, _LOADED_AT, 0.0, -1.0, 4.0, 5.0, None),
]


def make_csv_lines(count: int) -> list[str]:
    return [",".join(map(str, row[4:])) for row in make_specimens(count)]
