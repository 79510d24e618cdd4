"""Classifier training and hyperparameter tuning on the labelled specimens."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN, FLOWERS
from modelyard.models import Classifier
from modelyard.operators.features import apply_feature_model
from modelyard.operators.scoring import predict
from modelyard.operators.training import Fit
from modelyard.plans.model_selection import (
    backtest,
    compare_group_classifiers,
    cross_validate,
    search_degrees,
    sweep_penalties,
)
from modelyard.plans.training_jobs import (
    continue_training,
    train_final,
    train_group_classifiers,
    train_without_leakage,
)
from modelyard.queries.inputs import (
    deployed_features,
    create_scratch_workspace,
    specimens,
)
from modelyard.runtime import local_table
from modelyard.tracking.registry import load_classifier

_PER_CLASS = "class string, n_rows bigint, intercept double, weights array<double>"


def _per_class_records(classifier: Classifier, fit: Fit, **extra: object) -> list[dict]:
    per_class = zip(
        classifier.classes, fit.class_rows, classifier.intercepts, classifier.weights
    )
    return [
        {
            "class": label,
            "n_rows": n_rows,
            "intercept": intercept,
            "weights": weights,
            **extra,
        }
        for label, n_rows, intercept, weights in per_class
    ]


def classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the final classifier on all labelled data and return its reloaded weights."""
    workspace = create_scratch_workspace(spark, tables_dir)
    run = train_final(workspace, specimens(spark, tables_dir))
    model = load_classifier(workspace.runs, run.run_id)
    records = _per_class_records(
        model, run.fit, objective=run.fit.objective, n_iter=run.fit.n_iter
    )
    return local_table(spark, records, f"{_PER_CLASS}, objective double, n_iter int")


def regularization_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier at four regularization strengths to compare fit and sparsity."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    runs = sweep_penalties(workspace, df, DEPLOYED_FEATURE_RUN, (0.001, 0.01, 0.1, 1.0))
    records = [
        record
        | {"param_c": c, "n_nonzero": sum(weight != 0 for weight in record["weights"])}
        for c, run in runs.items()
        for record in _per_class_records(
            run.fit.classifier, run.fit, objective=run.fit.objective
        )
    ]
    schema = f"param_c double, {_PER_CLASS}, n_nonzero int, objective double"
    return local_table(spark, records, schema)


def degree_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate polynomial degrees 1 to 4 on one holdout split, then flag and save the best."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    return local_table(
        spark,
        map(asdict, search_degrees(workspace, df, (1, 2, 3, 4))),
        "degree int, n_features int, n_train bigint, n_test bigint, accuracy double, "
        "macro_f1 double, is_best boolean",
    )


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each labelled specimen's out-of-fold prediction from 4-fold cross-validation."""
    features = deployed_features(spark, tables_dir)
    predictions_df = cross_validate(
        FLOWERS, specimens(spark, tables_dir), features, n_folds=4
    )
    return predictions_df.select(
        "specimen_id", "class", "fold", "prediction", "macro_f1"
    )


def leak_free_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return scaled features and predictions from models fitted on the training split only."""
    df, model = train_without_leakage(FLOWERS, specimens(spark, tables_dir))
    scored_df = apply_feature_model(
        predict(df, model), model.features, scaled="scaled_features"
    )
    return scored_df.select(
        "specimen_id", "class", "split", "scaled_features", "prediction"
    )


def site_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save one classifier per collection site and return the per-class weights."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    models_df = train_group_classifiers(workspace, df, "site_id", DEPLOYED_FEATURE_RUN)
    per_class = F.inline(F.arrays_zip("classes", "class_rows", "intercepts", "weights"))
    class_columns = per_class.alias("class", "n_rows", "intercept", "weights")
    return models_df.select("site_id", class_columns, "objective")


def site_classifier_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each site's classifier with a global classifier on held-out specimens."""
    features = deployed_features(spark, tables_dir)
    return compare_group_classifiers(
        FLOWERS, specimens(spark, tables_dir), "site_id", features
    )


def warm_start_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the deployed classifier to convergence on current data; return objective history."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = specimens(spark, tables_dir)
    fit = continue_training(workspace, df, DEPLOYED_CLASSIFIER_RUN).fit
    training_metrics = {
        "start_objective": fit.history[0],
        "final_objective": fit.objective,
        "n_iter": fit.n_iter,
        "history": fit.history,
    }
    return local_table(
        spark,
        _per_class_records(fit.classifier, fit, **training_metrics),
        f"{_PER_CLASS}, start_objective double, final_objective double, n_iter int, "
        "history array<double>",
    )


def quarterly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest quarterly retraining in 2024, evaluating each model on the quarter that follows."""
    cutoffs = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))
    scores_df = backtest(FLOWERS, specimens(spark, tables_dir), "loaded_at", cutoffs)
    return scores_df.withColumnRenamed("label", "class")
