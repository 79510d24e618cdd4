"""Jobs that train classifiers under tracked runs."""

from dataclasses import dataclass
from statistics import fmean
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import UnknownRunError
from modelyard.functions.polynomial import count_terms
from modelyard.functions.text import column
from modelyard.models import Classifier, FeatureModel, ScoringModel
from modelyard.operators.evaluation import confusion_counts, label_scores, macro_f1
from modelyard.operators.features import feature_model_from_profile, fit_feature_model
from modelyard.operators.group_training import train_per_group
from modelyard.operators.moments import merge_profiles, profile_columns
from modelyard.operators.newton import Settings
from modelyard.operators.scoring import predict
from modelyard.operators.splits import Holdout, number_duplicates, get_train_test_rows
from modelyard.operators.training import (
    MAX_CLASS_COUNTS,
    Fit,
    TrainingSpec,
    train_classifier,
)
from modelyard.plans.feature_jobs import build_feature_rows, require_same_features
from modelyard.plans.ingest import load_features, filter_usable_rows
from modelyard.plans.scoring_jobs import load_model_function
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE, Project
from modelyard.runtime import (
    collect_at_most,
    local_table,
    materialize,
    repartition_if_needed,
)
from modelyard.sources.datasets import Dataset
from modelyard.sources.json_lines import feature_problem
from modelyard.sources.table import Table
from modelyard.tracking.registry import (
    get_feature_run_id,
    load_feature_model,
    load_scoring_model,
)
from modelyard.tracking.runs import Run, start_run


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run and its fit result."""

    run_id: str
    fit: Fit


@dataclass(frozen=True)
class LabelScore:
    """A label's row counts and test metrics; ``f1`` is None if it has no test rows or predictions."""

    label: str
    n_train: int
    n_test: int = 0
    n_predicted: int = 0
    n_correct: int = 0
    f1: float | None = None


@dataclass(frozen=True)
class EvaluatedRun(TrainingRun):
    """A training run with its test set metrics."""

    macro_f1: float
    label_scores: list[LabelScore]


@dataclass(frozen=True)
class RetrainingResult:
    """The runs and datasets produced by one full retraining cycle."""

    feature_run_id: str
    classifier_run_id: str
    macro_f1: float
    features: Dataset
    predictions: Dataset


def run_params(settings: Settings, **extra_params: object) -> dict[str, object]:
    """Return the parameters that every classifier run logs, merged with ``extra_params``."""
    solver_params = {"C": settings.c, "max_iter": settings.max_iter}
    return {"penalty": "l1", "return_type": "string", **solver_params, **extra_params}


def log_fit(run: Run, fit: Fit, **metrics: float) -> None:
    """Log the given metrics and the iteration count, and tag whether the solver converged."""
    run.log_metrics({**metrics, "n_iter_": fit.n_iter})
    run.log_tags({"converged": fit.converged})


def train_from_features(
    workspace: Workspace,
    degree: int = DEFAULT_DEGREE,
    settings: Settings = Settings(),
    holdout: Holdout = Holdout(),
    feature_run_id: str | None = None,
) -> EvaluatedRun:
    """Train, evaluate, track and save a classifier from the interim dataset.

    Lines that can't be used for training are quarantined. The classifier references the run that
    built the features, so it can also score raw rows. For externally built features, pass that run
    as ``feature_run_id``.
    """
    project, store = workspace.project, workspace.runs
    dataset_run_id = workspace.interim(degree).built_by()
    require_same_features(workspace, feature_run_id, dataset_run_id)
    with start_run(store, project.classifier_experiment, run_params(settings)) as run:
        vectors_df = _load_trainable_vectors(workspace, degree)
        train_df, test_df = get_train_test_rows(
            holdout.split(vectors_df, "label", "row_key")
        )
        fit = train_classifier(
            train_df, "features", "label", TrainingSpec(settings=settings)
        )
        run.save_classifier(fit.classifier, feature_run_id or dataset_run_id)
        # Evaluate the saved model so that the logged score matches what others will load.
        prediction = load_model_function(store, run.run_id)("features")
        scores = _held_out_scores(test_df.withColumn("prediction", prediction), fit)
        f1_score = fmean(score.f1 for score in scores if score.f1 is not None)
        log_fit(run, fit, f1_score=f1_score)
    return EvaluatedRun(run.run_id, fit, f1_score, scores)


def retrain_and_score(
    workspace: Workspace,
    df: DataFrame,
    degree: int = DEFAULT_DEGREE,
    settings: Settings = Settings(),
    holdout: Holdout = Holdout(),
    fit_on: Literal["all", "train"] = "all",
) -> RetrainingResult:
    """Fit and build features, train and evaluate a classifier, and score every usable row.

    The processed dataset contains the key, label, inputs, ``split`` (train, test or unlabelled) and
    ``prediction``. With ``fit_on="train"`` the feature model is fitted on the training set only.
    """
    project, store = workspace.project, workspace.runs
    interim = workspace.interim(degree)
    processed = workspace.processed(degree)
    interim.require_absent()
    processed.require_absent()
    passthrough_cols = [project.key, project.label]
    usable_df = filter_usable_rows(workspace, df, "retrain_and_score")
    usable_df = usable_df.select(*map(column, (*passthrough_cols, *project.inputs)))
    with start_run(
        store, project.feature_experiment, {"degree": degree}
    ) as feature_run:
        split_df, fitted_model = _split_and_fit_features(
            project, usable_df, degree, holdout, fit_on
        )
        feature_run.save_feature_model(fitted_model)
    feature_model = load_feature_model(store, feature_run.run_id)
    interim.write(
        build_feature_rows(
            repartition_if_needed(usable_df), feature_model, passthrough_cols
        ),
        built_by=feature_run.run_id,
    )
    with start_run(store, project.classifier_experiment, run_params(settings)) as run:
        # Recomputing the polynomial features in each task is far cheaper than reading them back.
        fit = _fit(
            project,
            get_train_test_rows(split_df)[0],
            TrainingSpec(feature_model, settings),
        )
        run.save_classifier(fit.classifier, feature_run.run_id)
        saved_model = load_scoring_model(store, run.run_id)
        processed.write(
            predict(split_df.fillna("unlabelled", "split"), saved_model),
            built_by=run.run_id,
        )
        f1_score = macro_f1(get_train_test_rows(processed.read())[1], project.label)
        log_fit(run, fit, f1_score=f1_score)
    return RetrainingResult(
        feature_run.run_id, run.run_id, f1_score, interim, processed
    )


def train_final(
    workspace: Workspace,
    df: DataFrame,
    degree: int = DEFAULT_DEGREE,
    settings: Settings = Settings(),
) -> TrainingRun:
    """Fit a feature model and classifier on all labelled rows (no holdout) and save as one run."""
    project = workspace.project
    params = run_params(settings, degree=degree)
    labelled_df = project.labelled(df)
    with start_run(workspace.runs, project.classifier_experiment, params) as run:
        feature_model = fit_feature_model(labelled_df, project.inputs, degree)
        fit = _fit(project, labelled_df, TrainingSpec(feature_model, settings))
        log_fit(run, fit, objective=fit.objective)
        run.save_scoring_model(ScoringModel(feature_model, fit.classifier))
    return TrainingRun(run.run_id, fit)


def continue_training(
    workspace: Workspace, df: DataFrame, run_id: str, settings: Settings = Settings()
) -> TrainingRun:
    """Train on from a saved classifier, with its feature model and classes, under a new run."""
    project, store = workspace.project, workspace.runs
    base_model = load_scoring_model(store, run_id)
    params = run_params(settings, started_from=run_id)
    with start_run(store, project.classifier_experiment, params) as run:
        spec = TrainingSpec(base_model.features, settings, start=base_model.classifier)
        fit = _fit(project, project.labelled(df), spec)
        run.log_series("objective", fit.history)
        log_fit(run, fit)
        run.save_classifier(fit.classifier, get_feature_run_id(store, run_id))
    return TrainingRun(run.run_id, fit)


def train_without_leakage(
    project: Project,
    df: DataFrame,
    degree: int = DEFAULT_DEGREE,
    settings: Settings = Settings(),
    holdout: Holdout = Holdout(),
) -> tuple[DataFrame, ScoringModel]:
    """Split first, then fit both models on the training set. Return the split rows and models."""
    split_df = holdout.split(project.labelled(df), project.label, project.key)
    train_df, _ = get_train_test_rows(split_df)
    feature_model = fit_feature_model(train_df, project.inputs, degree)
    return split_df, ScoringModel(
        feature_model,
        _fit(project, train_df, TrainingSpec(feature_model, settings)).classifier,
    )


def train_group_classifiers(
    workspace: Workspace,
    df: DataFrame,
    group_col: str,
    feature_run_id: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save one classifier per value of ``group_col``, using a saved feature model."""
    project = workspace.project
    feature_model = load_feature_model(workspace.runs, feature_run_id)
    classifiers_df = train_per_group(
        project.labelled(df), group_col, project.label, feature_model, settings
    )
    table = _group_table(workspace, group_col)
    table.replace(classifiers_df, feature_run_id=feature_run_id)
    return table.read()


def load_group_model(
    workspace: Workspace, group_col: str, value: object
) -> ScoringModel:
    """Load the saved model for one group; ``None`` selects the group with a null key."""
    table = _group_table(workspace, group_col)
    commit = table.latest()
    model_row = (
        table.read(commit.version)
        .filter(column(group_col).eqNullSafe(F.lit(value)))
        .first()
    )
    if model_row is None:
        raise UnknownRunError(f"there is no classifier for {group_col} {value}")
    return ScoringModel(
        load_feature_model(workspace.runs, commit.progress["feature_run_id"]),
        Classifier.from_lists(
            model_row.classes, model_row.intercepts, model_row.weights
        ),
    )


def _group_table(workspace: Workspace, group_col: str) -> Table:
    return workspace.table(f"classifiers_by_{group_col}")


def _fit(project: Project, df: DataFrame, spec: TrainingSpec) -> Fit:
    return train_classifier(df, project.inputs, project.label, spec)


def _split_and_fit_features(
    project: Project, df: DataFrame, degree: int, holdout: Holdout, fit_on: str
) -> tuple[DataFrame, FeatureModel]:
    """Split rows and fit a feature model; one aggregation gives class sizes and overall moments."""
    if fit_on not in ("all", "train"):
        raise ValueError(f"fit_on is 'all' or 'train', not {fit_on!r}")
    profiles_df = profile_columns(df, project.inputs, [project.label])
    profiles = collect_at_most(profiles_df, MAX_CLASS_COUNTS, "classes and inputs")
    class_sizes = (
        {"label": row[0], "n_rows": row.n_rows} for row in profiles if row.position == 0
    )
    class_sizes_df = local_table(
        df.sparkSession, class_sizes, f"label {profiles_df.dtypes[0][1]}, n_rows bigint"
    )
    split_df = holdout.split(df, project.label, project.key, class_sizes_df)
    if fit_on == "train":
        return split_df, fit_feature_model(
            get_train_test_rows(split_df)[0], project.inputs, degree
        )
    return split_df, feature_model_from_profile(
        merge_profiles(profiles), project.inputs, degree
    )


def _load_trainable_vectors(workspace: Workspace, degree: int) -> DataFrame:
    """Parse the interim dataset once into label, features and a key independent of file layout."""
    label_col = workspace.project.label
    n_features = count_terms(len(workspace.project.inputs), degree)
    is_trainable = F.col("problem").isNull()
    parsed_df = (
        load_features(workspace, degree, n_features)
        .withColumn("problem", feature_problem(n_features, label_col))
        .withColumn("line", F.when(~is_trainable, F.col("line")))
        .select(column(label_col).alias("label"), "features", "problem", "line")
    )
    materialized_df = materialize(parsed_df)
    workspace.set_aside(materialized_df.filter(~is_trainable), "train_from_features")
    numbered_df = number_duplicates(
        materialized_df.filter(is_trainable).select("label", "features")
    )
    return numbered_df.withColumn(
        "row_key", F.xxhash64("label", "features", "copy")
    ).drop("copy")


def _held_out_scores(predictions_df: DataFrame, fit: Fit) -> list[LabelScore]:
    train_counts = dict(zip(fit.classifier.classes, fit.class_rows))
    scores_df = label_scores(confusion_counts(predictions_df, "label"))
    scores_df = scores_df.select("label", "n_true", "n_predicted", "n_correct", "f1")
    test_metrics = {
        label: metrics
        for label, *metrics in collect_at_most(scores_df, MAX_CLASS_COUNTS, "labels")
    }
    return [
        LabelScore(label, train_counts.get(label, 0), *test_metrics.get(label, ()))
        for label in sorted(train_counts | test_metrics)
    ]
