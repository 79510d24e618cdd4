"""Diagnostics for a saved model on current data: input drift, term effects and optimality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numbers import double_sql
from modelyard.functions.polynomial import exponents
from modelyard.functions.text import column
from modelyard.models import FeatureModel, ScoringModel
from modelyard.operators.features import apply_feature_model, standardize
from modelyard.operators.moments import MOMENTS, profile_columns
from modelyard.operators.scoring import predict_with_probabilities
from modelyard.runtime import local_table

INTERCEPT_POSITION = -1


def input_drift(
    df: DataFrame,
    model: FeatureModel,
    group_cols: Sequence[str],
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute mean_z, std_z and n_far (count of |z| > ``z_threshold``) per input and group.

    Data that matches the training distribution has mean 0 and standard deviation 1.
    """
    statistics = MOMENTS | {
        "n_far": f"count_if(abs({{x}}) > {double_sql(z_threshold)})"
    }
    scaled = standardize(df, model, model.inputs)
    return profile_columns(scaled, model.inputs, group_cols, statistics).select(
        *group_cols,
        "input_name",
        "n_rows",
        F.col("mean").alias("mean_z"),
        F.col("std").alias("std_z"),
        "n_far",
    )


def coefficient_table(spark: SparkSession, model: ScoringModel) -> DataFrame:
    """Return label, position, exponents and weight per coefficient. Intercepts have position -1."""
    clf = model.classifier
    n_inputs = len(model.features.inputs)
    records = [
        {
            "label": label,
            "position": position,
            "exponents": exponents(term, n_inputs),
            "weight": w,
        }
        for label, intercept, weights in zip(clf.classes, clf.intercepts, clf.weights)
        for position, (term, w) in enumerate(
            zip(((), *model.features.terms), (intercept, *weights)), INTERCEPT_POSITION
        )
    ]
    schema = "label string, position int, exponents array<int>, weight double"
    return local_table(spark, records, schema)


def term_effects(df: DataFrame, model: ScoringModel) -> DataFrame:
    """Return the non-zero weights with ``mean_effect``, the mean of |weight * feature|."""
    magnitudes = _aggregate_per_feature(model, "avg(abs(features[{}]))")
    magnitudes_df = (
        apply_feature_model(df, model.features)
        .agg(magnitudes.alias("magnitudes"))
        .select(F.posexplode("magnitudes").alias("position", "magnitude"))
    )
    return (
        coefficient_table(df.sparkSession, model)
        .filter(F.col("weight") != 0)
        .join(magnitudes_df, "position")
        .withColumn("mean_effect", F.abs("weight") * F.col("magnitude"))
        .drop("magnitude")
    )


def optimality_violations(
    df: DataFrame, model: ScoringModel, label_col: str, c: float
) -> DataFrame:
    """Compute each coefficient's KKT violation for ``c * summed log loss + sum of |weights|``.

    Only uses rows labelled with one of the model's classes. ``gradient`` is the gradient of the
    loss term, and ``violation`` is the part that the L1 penalty can't offset. All violations are 0
    at the optimum.
    """
    classes = list(model.classifier.classes)
    known_labels_df = df.filter(column(label_col).isin(classes))
    scored = apply_feature_model(
        predict_with_probabilities(known_labels_df, model), model.features
    )
    class_probs = F.arrays_zip(
        F.lit(classes).alias("label"), F.col("probabilities").alias("p")
    )
    residual = F.col("p") - (F.col("label") == F.col("truth")).cast("double")
    sums = F.array_prepend(
        _aggregate_per_feature(model, "sum(residual * features[{}])"), F.sum("residual")
    )
    gradients = (
        scored.select(
            column(label_col).alias("truth"), "features", F.inline(class_probs)
        )
        .withColumn("residual", residual)
        .groupBy("label")
        .agg(sums.alias("sums"))
        .select("label", F.posexplode("sums").alias("index", "sum"))
        .withColumn("position", F.col("index") + INTERCEPT_POSITION)
    )
    gradient = F.col("gradient")
    weight = F.col("weight")
    violation = (
        F.when(F.col("position") == INTERCEPT_POSITION, F.abs(gradient))
        .when(weight != 0, F.abs(gradient + F.signum(weight)))
        .otherwise(F.greatest(F.abs(gradient) - 1, F.lit(0.0)))
    )
    return (
        coefficient_table(df.sparkSession, model)
        .join(gradients, ["label", "position"], "left")
        .withColumn("gradient", c * F.coalesce("sum", F.lit(0.0)))
        .select("label", "position", "weight", "gradient", violation.alias("violation"))
    )


def _aggregate_per_feature(model: ScoringModel, sql_template: str) -> Column:
    aggregates = map(sql_template.format, range(model.features.n_features))
    return F.expr(f"array({', '.join(aggregates)})")
