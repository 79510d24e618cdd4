"""Hyperparameter tuning and validation. Classifiers being compared share every training pass."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.periods import timestamp_literal
from modelyard.functions.text import column
from modelyard.models import FeatureModel, ScoringModel
from modelyard.operators.evaluation import (
    confusion_counts,
    label_scores,
    overall_scores,
    score_models,
    with_macro_f1,
)
from modelyard.operators.features import fit_feature_model
from modelyard.operators.group_training import predict_per_group, train_per_group
from modelyard.operators.moments import compute_cumulative_profiles, profile_columns
from modelyard.operators.newton import Settings
from modelyard.operators.scoring import predict, predict_by_model_column
from modelyard.operators.splits import Holdout, get_train_test_rows, stratified_folds
from modelyard.operators.training import (
    TrainingSpec,
    train_classifier,
    train_classifiers,
)
from modelyard.plans.training_jobs import TrainingRun, log_fit, run_params
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE, Project
from modelyard.runtime import local_table, materialize
from modelyard.tracking.registry import load_feature_model
from modelyard.tracking.runs import start_runs

_BACKTEST_SCHEMA = (
    "cutoff date, label string, n_train bigint, n_test bigint, n_predicted bigint, "
    "n_correct bigint, macro_f1 double"
)


@dataclass(frozen=True)
class DegreeTrial:
    """Holdout metrics for the classifier trained with one polynomial degree."""

    run_id: str
    degree: int
    n_features: int
    n_train: int
    n_test: int
    accuracy: float
    macro_f1: float
    is_best: bool


def sweep_penalties(
    workspace: Workspace,
    df: DataFrame,
    feature_run_id: str,
    c_values: Sequence[float],
    settings: Settings = Settings(),
) -> dict[float, TrainingRun]:
    """Train and save a classifier per value of C on all labelled rows, each under its own run."""
    project, store = workspace.project, workspace.runs
    feature_model = load_feature_model(store, feature_run_id)
    specs = [TrainingSpec(feature_model, replace(settings, c=c)) for c in c_values]
    params = [run_params(spec.settings) for spec in specs]
    with start_runs(store, project.classifier_experiment, params) as runs:
        fits = train_classifiers(
            project.labelled(df), project.inputs, project.label, specs
        )
        for run, fit in zip(runs, fits):
            log_fit(run, fit, objective=fit.objective)
            run.save_classifier(fit.classifier, feature_run_id)
    return {
        c: TrainingRun(run.run_id, fit) for c, run, fit in zip(c_values, runs, fits)
    }


def search_degrees(
    workspace: Workspace,
    df: DataFrame,
    degrees: Sequence[int],
    settings: Settings = Settings(),
    holdout: Holdout = Holdout(),
) -> list[DegreeTrial]:
    """Train and evaluate one classifier per degree on the same split, and save the best one.

    The best model has the highest macro F1, with ties broken by the lowest degree.
    """
    project = workspace.project
    labelled_df = workspace.project.labelled(df)
    params = [run_params(settings, degree=degree) for degree in degrees]
    with start_runs(workspace.runs, project.classifier_experiment, params) as runs:
        scaler = fit_feature_model(labelled_df, project.inputs, max(degrees))
        specs = [
            TrainingSpec(replace(scaler, degree=degree), settings) for degree in degrees
        ]
        train_df, test_df = get_train_test_rows(
            holdout.split(labelled_df, project.label, project.key)
        )
        fits = train_classifiers(train_df, project.inputs, project.label, specs)
        models = [
            ScoringModel(spec.features, fit.classifier)
            for spec, fit in zip(specs, fits)
        ]
        scores = score_models(test_df, models, project.label)
        best_index = max(
            range(len(degrees)), key=lambda i: (scores[i].macro_f1, -degrees[i])
        )
        for run, fit, score in zip(runs, fits, scores):
            log_fit(run, fit, f1_score=score.macro_f1)
        runs[best_index].save_scoring_model(models[best_index])
    return [
        DegreeTrial(
            run_id=run.run_id,
            degree=degree,
            n_features=fit.classifier.n_features,
            n_train=sum(fit.class_rows),
            n_test=score.n_rows,
            accuracy=score.accuracy,
            macro_f1=score.macro_f1,
            is_best=run is runs[best_index],
        )
        for run, degree, fit, score in zip(runs, degrees, fits, scores)
    ]


def cross_validate(
    project: Project,
    df: DataFrame,
    feature_model: FeatureModel,
    n_folds: int = 4,
    seed: int = 0,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return labelled rows with their fold, out-of-fold prediction and the fold's macro_f1."""
    folds = range(n_folds)
    folds_df = stratified_folds(
        project.labelled(df), project.label, [project.key], n_folds, seed
    )
    specs = [
        TrainingSpec(feature_model, settings, tuple(set(folds) - {held_out}))
        for held_out in folds
    ]
    fits = train_classifiers(
        folds_df, project.inputs, project.label, specs, part="fold"
    )
    models = {
        fold: ScoringModel(feature_model, fit.classifier)
        for fold, fit in zip(folds, fits)
    }
    scored_df = predict_by_model_column(folds_df, models, "fold")
    scores = overall_scores(
        confusion_counts(scored_df, project.label, ["fold"]), ["fold"]
    )
    f1_by_fold = dict(scores.select("fold", "macro_f1").collect())
    return scored_df.withColumn(
        "macro_f1", F.get(F.lit([f1_by_fold.get(k) for k in folds]), "fold")
    )


def compare_group_classifiers(
    project: Project,
    df: DataFrame,
    group_col: str,
    feature_model: FeatureModel,
    settings: Settings = Settings(),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Compare per-group classifiers with a single shared classifier on held-out rows.

    Returns one row per group with test rows: n_test, own_accuracy, shared_accuracy and their
    difference as ``gain``. Both own_accuracy and gain are null for a group without training rows.
    """
    train_df, test_df = get_train_test_rows(
        holdout.split(project.labelled(df), project.label, project.key)
    )
    group_models = materialize(
        train_per_group(train_df, group_col, project.label, feature_model, settings)
    )
    shared_fit = train_classifier(
        train_df, project.inputs, project.label, TrainingSpec(feature_model, settings)
    )
    scored_df = predict(
        test_df, ScoringModel(feature_model, shared_fit.classifier), "shared_prediction"
    )
    prediction_cols = {
        "own_accuracy": "prediction",
        "shared_accuracy": "shared_prediction",
    }
    accuracies = (
        F.avg((F.col(prediction_col) == column(project.label)).cast("int")).alias(
            metric
        )
        for metric, prediction_col in prediction_cols.items()
    )
    return (
        predict_per_group(scored_df, group_models, group_col, feature_model)
        .groupBy(column(group_col))
        .agg(F.count("*").alias("n_test"), *accuracies)
        .withColumn("gain", F.col("own_accuracy") - F.col("shared_accuracy"))
    )


def backtest(
    project: Project,
    df: DataFrame,
    time_col: str,
    boundaries: Sequence[date],
    degree: int = DEFAULT_DEGREE,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run an expanding-window backtest: fit on all rows before each boundary, test up to the next.

    Returns one row per cutoff and label: n_train, n_test, n_predicted, n_correct and the cutoff's
    macro_f1. A cutoff without training or test rows is skipped.
    """
    spark, boundaries = df.sparkSession, sorted(set(boundaries))
    period = sum(
        (column(time_col) >= timestamp_literal(boundary)).cast("int")
        for boundary in boundaries
    )
    backtest_df = project.labelled(df).filter(
        column(time_col) < timestamp_literal(boundaries[-1])
    )
    backtest_df = backtest_df.withColumn("period", period)
    scalers = _fit_cumulative_feature_models(backtest_df, project, degree)
    # Each period is the test set for a classifier fitted on all earlier non-empty periods.
    specs = {
        test_period: TrainingSpec(
            scalers[prev_period], settings, tuple(range(test_period))
        )
        for prev_period, test_period in pairwise(sorted(scalers))
    }
    if not specs:
        return local_table(spark, [], _BACKTEST_SCHEMA)
    fits = train_classifiers(
        backtest_df, project.inputs, project.label, list(specs.values()), "period"
    )
    models, train_counts = {}, []
    for (test_period, spec), fit in zip(specs.items(), fits):
        models[test_period] = ScoringModel(spec.features, fit.classifier)
        train_counts += [
            {"period": test_period, "label": label, "n_train": n_rows}
            for label, n_rows in zip(fit.classifier.classes, fit.class_rows)
        ]
    scored_df = predict_by_model_column(
        backtest_df.filter(F.col("period").isin(*models)), models, "period"
    )
    scores = label_scores(
        confusion_counts(scored_df, project.label, ["period"]), ["period"]
    )
    train_counts_df = local_table(
        spark, train_counts, "period int, label string, n_train bigint"
    )
    cutoff = F.element_at(F.lit(boundaries), F.col("period")).alias("cutoff")
    count_cols = ["n_train", "n_test", "n_predicted", "n_correct"]
    return (
        with_macro_f1(
            train_counts_df.join(scores, ["period", "label"], "full"), ["period"]
        )
        .withColumnRenamed("n_true", "n_test")
        .select(cutoff, "label", *count_cols, "macro_f1")
        .fillna(0, count_cols)
    )


def _fit_cumulative_feature_models(
    df: DataFrame, project: Project, degree: int
) -> dict[int, FeatureModel]:
    """For each period with rows, the feature model of all rows up to its end, from one scan."""
    profiles = compute_cumulative_profiles(
        profile_columns(df, project.inputs, ["period"]), "period"
    )
    stats = {(row.period, row.input_name): row for row in profiles.collect()}
    models = {}
    for period in {period for period, _ in stats}:
        period_stats = [stats[period, name] for name in project.inputs]
        means = tuple(row.mean for row in period_stats)
        stds = tuple(row.std for row in period_stats)
        models[period] = FeatureModel(
            project.inputs, degree, means, stds, period_stats[0].n_rows
        )
    return models
