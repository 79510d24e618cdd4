"""Evaluation of predictions against true labels.

Metrics are derived from confusion counts. These are aggregated map-side first, so the data is
scanned once and skewed classes or groups don't increase the shuffle size.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from modelyard.functions.numbers import all_finite, ratio_sql
from modelyard.functions.text import column
from modelyard.models import ScoringModel, common_inputs
from modelyard.operators.scoring import (
    NamedModels,
    as_matrix,
    batch_models,
    predict,
    predict_with_margins,
    broadcast_models,
)
from modelyard.operators.splits import stratified_sample
from modelyard.runtime import filter_without_pushdown, local_table

_MODEL_CONFUSION_SCHEMA = "model string, truth string, prediction string, n_rows bigint"


def confusion_counts(
    df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    pred_col: str = "prediction",
) -> DataFrame:
    """Return ``n_rows`` for each observed combination of group, ``truth`` and ``prediction``."""
    pair = (
        column(label_col).cast("string").alias("truth"),
        column(pred_col).alias("prediction"),
    )
    return df.groupBy(*group_cols, *pair).agg(F.count("*").alias("n_rows"))


def confusion_by_model(
    df: DataFrame,
    models: Mapping[str, ScoringModel],
    label_col: str,
    unlabelled: bool = False,
) -> DataFrame:
    """Compute confusion counts for a batch of models in a single scan, keyed by ``model``.

    Uses rows with finite inputs, skipping null labels unless ``unlabelled`` is set. Features are
    computed once per distinct feature model, and each record batch emits only counts.
    """
    if not models:
        return local_table(df.sparkSession, [], _MODEL_CONFUSION_SCHEMA)
    inputs = common_inputs(models.values())
    models_bc = broadcast_models(df.sparkSession, models)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_feature_model = defaultdict(dict)
        for name, model in models_bc.value.items():
            by_feature_model[model.features][name] = model.classifier
        for batch in batches:
            labels = batch[0].dictionary_encode(null_encoding="encode")
            values = as_matrix(batch.columns[1:])
            for feature_model, classifiers in by_feature_model.items():
                features = feature_model.expand(values)
                for name, clf in classifiers.items():
                    yield _build_confusion_batch(
                        name, labels, clf.classes, clf.winners(features)
                    )

    return (
        df.filter(all_finite(inputs) & (column(label_col).isNotNull() | unlabelled))
        .select(column(label_col).cast("string"), *map(column, inputs))
        .mapInArrow(count_partition, _MODEL_CONFUSION_SCHEMA)
        .groupBy("model", "truth", "prediction")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def label_scores(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each true or predicted ``label`` in a group.

    Also returns n_true, n_predicted and n_correct. Ratios with a zero denominator are 0.
    """
    labels = "array_compact(array_distinct(array(truth, prediction)))"
    return (
        confusion.selectExpr("*", f"explode({labels}) AS label")
        .groupBy(*group_cols, "label")
        .agg(
            F.expr("sum(if(label = truth, n_rows, 0)) AS n_true"),
            F.expr("sum(if(label = prediction, n_rows, 0)) AS n_predicted"),
            F.expr("sum(if(truth = prediction, n_rows, 0)) AS n_correct"),
        )
        .selectExpr(
            "*",
            f"{ratio_sql('n_correct', 'n_predicted')} AS precision",
            f"{ratio_sql('n_correct', 'n_true')} AS recall",
            f"{ratio_sql('2 * n_correct', 'n_true + n_predicted')} AS f1",
        )
    )


def with_macro_f1(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``macro_f1``, the group's unweighted mean F1, to each per-label row."""
    return scores.withColumn(
        "macro_f1", F.avg("f1").over(Window.partitionBy(*group_cols))
    )


def overall_scores(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute n_rows, n_correct, n_labels, accuracy and macro_f1 for each group.

    Macro F1 is the unweighted mean over the group's true or predicted labels. Spark's multiclass
    evaluator weights labels by support, which hides performance on rare classes.
    """
    return (
        label_scores(confusion, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_true) AS n_rows"),
            F.expr("sum(n_correct) AS n_correct"),
            F.expr("count(*) AS n_labels"),
            F.expr("try_divide(sum(n_correct), sum(n_true)) AS accuracy"),
            F.expr("avg(f1) AS macro_f1"),
        )
    )


def macro_f1(scored: DataFrame, label_col: str) -> float | None:
    """Return the macro F1 of the ``prediction`` column, or None if there are no rows."""
    return overall_scores(confusion_counts(scored, label_col)).first().macro_f1


def score_models(
    df: DataFrame, models: Sequence[ScoringModel], label_col: str
) -> list[Row]:
    """Return each model's ``overall_scores`` on ``df``, in the same order as ``models``."""
    indexed = {str(index): model for index, model in enumerate(models)}
    scores = overall_scores(
        confusion_by_model(df, indexed, label_col), ["model"]
    ).collect()
    return sorted(scores, key=lambda score: int(score.model))


def count_predictions(df: DataFrame, models: NamedModels, label_col: str) -> DataFrame:
    """Return n_predicted and n_correct per run_id and possible ``prediction``, including zeros.

    Counts all rows with finite inputs, labelled or not. Scans ``df`` once per batch of models.
    """
    count_dfs = []
    for batch in batch_models(models):
        zero_counts = (
            {"model": name, "prediction": class_label, "n_rows": 0}
            for name, model in batch.items()
            for class_label in model.classifier.classes
        )
        count_dfs.append(
            local_table(df.sparkSession, zero_counts, _MODEL_CONFUSION_SCHEMA)
        )
        count_dfs.append(confusion_by_model(df, batch, label_col, unlabelled=True))
    correct = F.when(F.col("truth") == F.col("prediction"), F.col("n_rows")).otherwise(
        0
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy(F.col("model").alias("run_id"), "prediction")
        .agg(F.sum("n_rows").alias("n_predicted"), F.sum(correct).alias("n_correct"))
    )


def rank_models(df: DataFrame, models: NamedModels, label_col: str) -> DataFrame:
    """Rank models best first, returning run_id, degree, n_rows, n_correct, macro_f1 and ``place``.

    Scores are compared to nine decimals so that floating-point summation order can't affect the
    rank. Ties go to the smaller run id. A classifier without a feature model has no score and ranks
    last. Scans ``df`` once per batch of models.
    """
    run_dfs, count_dfs = [], []
    for batch in batch_models(models):
        degrees = (
            {"run_id": name, "degree": m and m.features.degree}
            for name, m in batch.items()
        )
        run_dfs.append(
            local_table(df.sparkSession, degrees, "run_id string, degree int")
        )
        count_dfs.append(
            confusion_by_model(
                df, {name: m for name, m in batch.items() if m}, label_col
            )
        )
    scores = overall_scores(reduce(DataFrame.union, count_dfs), ["model"])
    rank_window = Window.orderBy(F.round("macro_f1", 9).desc(), "run_id")
    return (
        reduce(DataFrame.union, run_dfs)
        .join(scores.withColumnRenamed("model", "run_id"), "run_id", "left")
        .select("run_id", "degree", "n_rows", "n_correct", "macro_f1")
        .fillna(0, ["n_rows", "n_correct"])
        .withColumn("place", F.row_number().over(rank_window))
    )


def estimate_label_scores(
    df: DataFrame,
    model: ScoringModel,
    label_col: str,
    key_cols: Sequence[str],
    per_class: int,
    seed: int = 0,
) -> DataFrame:
    """Estimate each true class's F1 from a stratified sample.

    Returns label, n_rows, n_sampled and f1. Each sampled row is weighted by its class's
    n_rows / n_sampled.
    """
    scored_sample = predict(
        stratified_sample(df, label_col, key_cols, per_class, seed), model
    )
    weight = f"class_size / least(class_size, {per_class})"
    counts = confusion_counts(scored_sample, label_col, ["class_size"])
    weighted = counts.withColumn("n_rows", F.expr(f"n_rows * ({weight})"))
    # Sample weights sum to the class size up to floating-point error, so rounding recovers it.
    size = "bigint(round(n_true))"
    return (
        label_scores(weighted)
        .filter("n_true > 0")
        .selectExpr(
            "label",
            f"{size} AS n_rows",
            f"least({size}, {per_class}) AS n_sampled",
            "f1",
        )
    )


def compare_models(
    df: DataFrame, old: ScoringModel, new: ScoringModel, label_col: str
) -> DataFrame:
    """Count rows per (old, new) prediction pair, and how many only one model predicts correctly."""
    old_is_correct = F.col("old_prediction") == column(label_col)
    new_is_correct = F.col("new_prediction") == column(label_col)
    return (
        predict(predict(df, old, "old_prediction"), new, "new_prediction")
        .groupBy("old_prediction", "new_prediction")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(column(label_col)).alias("n_labelled"),
            F.count_if(new_is_correct & ~old_is_correct).alias("n_gained"),
            F.count_if(old_is_correct & ~new_is_correct).alias("n_lost"),
        )
    )


def top_misclassifications(
    df: DataFrame,
    model: ScoringModel,
    label_col: str,
    key_col: str,
    per_class: int = 20,
) -> DataFrame:
    """Return the most confident misclassifications for each of the model's classes.

    Adds prediction, ``gap`` (predicted minus true class margin) and ``place`` (rank). Each task
    emits only its local top rows per class, so a whole class is never shuffled to one partition.
    """
    classes = list(model.classifier.classes)
    scored = predict_with_margins(df.filter(column(label_col).isin(classes)), model)
    true_position = F.array_position(F.lit(classes), column(label_col)).cast("int")
    rank_window = Window.partitionBy(column(label_col)).orderBy(
        F.desc("gap"), column(key_col)
    )
    return (
        filter_without_pushdown(scored, F.col("prediction") != column(label_col))
        .withColumn(
            "gap", F.array_max("margins") - F.element_at("margins", true_position)
        )
        .drop("margins")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= per_class)
    )


def _build_confusion_batch(
    model_name: str,
    labels: pa.DictionaryArray,
    classes: Sequence[str],
    pred_indices: np.ndarray,
) -> pa.RecordBatch:
    counts = np.bincount(labels.indices.to_numpy() * len(classes) + pred_indices)
    nonzero_cells = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "model": pa.repeat(model_name, len(nonzero_cells)),
            "truth": labels.dictionary.take(nonzero_cells // len(classes)),
            "prediction": pa.array(classes).take(nonzero_cells % len(classes)),
            "n_rows": counts[nonzero_cells],
        }
    )
