"""Distributed training of L1-penalised multinomial logistic classifiers.

On a large table, the number of passes determines training cost. Polynomial features are strongly
correlated, so a first-order solver needs hundreds; Newton's method needs about eight. Each pass
sums loss, gradient and Hessian per partition, and several classifiers (folds, degrees, penalties,
sites) share one pass. Only the raw inputs are cached: tasks expand the features on the fly.
"""

import warnings
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import ConvergenceWarning, InvalidRowsError, NoRowsError
from modelyard.functions.text import column
from modelyard.models import Classifier, FeatureModel
from modelyard.operators.blocks import CachedBlocks, KeyedSums, packed
from modelyard.operators.newton import (
    NewtonSearch,
    Settings,
    Trial,
    loss_sums,
    sums_length,
)
from modelyard.runtime import collect_at_most

MAX_CLASS_COUNTS = 1_000_000

# Limit on the combined size of the aggregates of classifiers that share a pass.
MAX_SUMS_BYTES = 32 * 2**20


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration for one classifier.

    ``features`` transforms the inputs into features; if omitted, the inputs are used directly.
    ``parts`` filters rows by their part column. ``start`` warm-starts from an existing classifier
    and keeps its classes: rows of other classes are ignored.
    """

    features: FeatureModel | None = None
    settings: Settings = Settings()
    parts: tuple[int, ...] | None = None
    start: Classifier | None = None

    def uses(self, part: int) -> bool:
        return self.parts is None or part in self.parts


@dataclass(frozen=True)
class Fit:
    """A trained classifier, its training row count per class and its objective after each step."""

    classifier: Classifier
    class_rows: tuple[int, ...]
    history: tuple[float, ...]
    converged: bool

    @classmethod
    def from_search(cls, classes: Sequence[str], search: NewtonSearch) -> "Fit":
        intercepts = search.coefficients[:, 0]
        weights = search.coefficients[:, 1:]
        classifier = Classifier.from_lists(
            classes, intercepts.tolist(), weights.tolist()
        )
        class_counts = tuple(search.class_rows.tolist())
        return cls(classifier, class_counts, tuple(search.history), search.converged)

    @property
    def objective(self) -> float:
        return self.history[-1]

    @property
    def n_iter(self) -> int:
        return len(self.history) - 1


@dataclass(frozen=True)
class _TrainingProblem:
    """A training spec with its resolved feature model, classes and class counts."""

    goal: TrainingSpec
    features: FeatureModel
    classes: tuple[str, ...]
    class_rows: np.ndarray

    @property
    def sums_bytes(self) -> int:
        return 8 * sums_length(
            len(self.classes), len(self.features.inputs), self.features.degree
        )


def train_classifier(
    df: DataFrame,
    input_cols: str | Sequence[str],
    label_col: str,
    spec: TrainingSpec = TrainingSpec(),
) -> Fit:
    """Train one classifier; see ``train_classifiers``."""
    return train_classifiers(df, input_cols, label_col, [spec])[0]


def train_classifiers(
    df: DataFrame,
    input_cols: str | Sequence[str],
    label_col: str,
    specs: Sequence[TrainingSpec],
    part: str | None = None,
) -> list[Fit]:
    """Train one classifier per spec, minimising ``c * summed log loss + sum of |weights|``.

    ``input_cols`` names numeric columns or one array column, with finite values only. ``part``
    names an integer column that specs filter on. Rows with a null label or part are ignored. Emits
    a ``ConvergenceWarning`` if the solver doesn't converge.
    """
    values = (
        column(input_cols)
        if isinstance(input_cols, str)
        else F.array(*map(column, input_cols))
    )
    examples = df.select(
        (column(part) if part else F.lit(0)).cast("int").alias("part"),
        column(label_col).cast("string").alias("label"),
        values.cast("array<double>").alias("values"),
    ).filter("part IS NOT NULL AND label IS NOT NULL")
    with packed(examples) as blocks:
        fits = {}
        for batch in _batches_by_size(dict(enumerate(_describe(blocks, specs)))):
            fits |= _train_batch(blocks, batch)
    for fit in fits.values():
        if not fit.converged:
            message = f"training stopped after {fit.n_iter} steps without converging"
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return list(fits.values())


def _count_rows(block: pa.RecordBatch) -> pa.Table:
    """Count a block's rows by part, label and width. Any non-finite value sets all widths to -1."""
    values = block["values"]
    widths = values.value_lengths().fill_null(-1).to_numpy()
    if not np.isfinite(values.flatten().to_numpy(zero_copy_only=False)).all():
        widths = np.full_like(widths, -1)
    keys = pa.table({"part": block["part"], "label": block["label"], "width": widths})
    return keys.group_by(keys.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )


def _describe(
    blocks: CachedBlocks, specs: Sequence[TrainingSpec]
) -> Iterator[_TrainingProblem]:
    block_counts = blocks.map(
        _count_rows, "part int, label string, width int, count_all bigint"
    )
    totals = block_counts.groupBy("part", "label", "width").agg(
        F.sum("count_all").alias("n_rows")
    )
    counts = collect_at_most(totals, MAX_CLASS_COUNTS, "classes to train for")
    widths = {row.width for row in counts}
    if len(widths) > 1 or min(widths, default=1) < 1:
        raise InvalidRowsError(
            "training rows must all hold the same number of finite values"
        )
    for spec in specs:
        counts_by_label = Counter()
        for row in counts:
            if spec.uses(row.part):
                counts_by_label[row.label] += row.n_rows
        classes = spec.start.classes if spec.start else tuple(sorted(counts_by_label))
        class_counts = np.array([counts_by_label[name] for name in classes])
        if not class_counts.any():
            raise NoRowsError("there is no labelled row to train a classifier on")
        feature_model = spec.features or FeatureModel.unscaled(
            [f"x{i}" for i in range(max(widths))], 1
        )
        if {len(feature_model.inputs)} != widths:
            raise InvalidRowsError(
                f"the feature model takes {len(feature_model.inputs)} inputs"
            )
        if spec.start and spec.start.n_features != feature_model.n_features:
            raise ValueError(
                f"the classifier to start from takes {spec.start.n_features} features"
            )
        yield _TrainingProblem(spec, feature_model, classes, class_counts)


def _batches_by_size(
    problems: dict[int, _TrainingProblem],
) -> Iterator[dict[int, _TrainingProblem]]:
    batch, batch_bytes = {}, 0
    for index, problem in problems.items():
        if batch and batch_bytes + problem.sums_bytes > MAX_SUMS_BYTES:
            yield batch
            batch, batch_bytes = {}, 0
        batch[index], batch_bytes = problem, batch_bytes + problem.sums_bytes
    if batch:
        yield batch


def _train_batch(
    blocks: CachedBlocks, problems: dict[int, _TrainingProblem]
) -> dict[int, Fit]:
    searches = {index: _init_search(problem) for index, problem in problems.items()}
    while trials := {
        index: search.trial for index, search in searches.items() if not search.done
    }:
        n_bytes = sum(problems[index].sums_bytes for index in trials)
        for index, sums in blocks.sum(
            partial(_block_sums, problems, trials), n_bytes
        ).items():
            searches[index].advance(sums)
    return {
        i: Fit.from_search(problems[i].classes, search)
        for i, search in searches.items()
    }


def _init_search(problem: _TrainingProblem) -> NewtonSearch:
    warm_start = problem.goal.start
    feature_model = problem.features
    settings = problem.goal.settings
    initial_coefs = (
        np.column_stack([warm_start.intercepts, warm_start.weights])
        if warm_start
        else None
    )
    return NewtonSearch(
        problem.class_rows,
        len(feature_model.inputs),
        feature_model.degree,
        settings,
        initial_coefs,
    )


def _block_sums(
    problems: dict[int, _TrainingProblem],
    trials: dict[int, Trial],
    block: pa.RecordBatch,
) -> KeyedSums:
    for part in block["part"].unique().to_pylist():
        rows = block.filter(pc.equal(block["part"], part))
        values = rows["values"].flatten().to_numpy().reshape(len(rows), -1)
        # Classifiers with the same feature model and classes share one polynomial expansion.
        trial_groups = defaultdict(list)
        for index in trials:
            if problems[index].goal.uses(part):
                trial_groups[problems[index].features, problems[index].classes].append(
                    index
                )
        for (feature_model, classes), indexes in trial_groups.items():
            label_codes = pc.index_in(rows["label"], pa.array(classes))
            matched_values = values.compress(
                label_codes.is_valid().to_numpy(zero_copy_only=False), axis=0
            )
            if len(matched_values):
                group_trials = [trials[index] for index in indexes]
                scaled = feature_model.scale(matched_values)
                class_indexes = label_codes.drop_null().to_numpy()
                yield from zip(
                    indexes,
                    loss_sums(
                        scaled, feature_model.degree, class_indexes, group_trials
                    ),
                )
