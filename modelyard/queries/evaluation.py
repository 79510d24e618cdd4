"""Queries that evaluate the saved classifiers on the labelled specimens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.flowers import CHALLENGER_RUN, DEPLOYED_CLASSIFIER_RUN
from modelyard.operators.diagnostics import optimality_violations, term_effects
from modelyard.operators.evaluation import (
    compare_models,
    confusion_counts,
    estimate_label_scores,
    label_scores,
    overall_scores,
    rank_models,
    with_macro_f1,
    top_misclassifications,
)
from modelyard.operators.newton import Settings
from modelyard.operators.scoring import predict
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import (
    deployed_model,
    labelled_specimens,
    tracked_runs,
    usable_specimens,
)
from modelyard.tracking.registry import iter_scoring_models

_SCORED = sql.scored(sql.LABELLED)
_KNOWN_CLASSES = f"(SELECT * FROM {_SCORED} WHERE list_contains(classes, class))"
_COEFFICIENTS = f"""(
    SELECT class, k, unnest(range(-1, 34))::INT AS position,
           unnest(list_prepend(intercepts[k], weights[k])) AS weight
    FROM (SELECT *, unnest(classes) AS class, generate_subscripts(classes, 1) AS k
          FROM classifier_models WHERE run_id = '{DEPLOYED_CLASSIFIER_RUN}'))"""


def _deployed_confusion(
    spark: SparkSession, tables_dir: str, *group_cols: str
) -> DataFrame:
    scored_df = predict(
        labelled_specimens(spark, tables_dir), deployed_model(spark, tables_dir)
    )
    return confusion_counts(scored_df, "class", group_cols)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix, as counts and as shares of the true class."""
    class_size = F.sum("n_rows").over(Window.partitionBy("class"))
    confusion_df = _deployed_confusion(spark, tables_dir).withColumnRenamed(
        "truth", "class"
    )
    return confusion_df.withColumn("share_of_class", F.col("n_rows") / class_size)


CONFUSION_MATRIX_SQL = f"""
    SELECT class, prediction, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY class) AS share_of_class
    FROM {_SCORED} GROUP BY class, prediction"""


def macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall and F1 per label, and unweighted mean F1."""
    return with_macro_f1(label_scores(_deployed_confusion(spark, tables_dir)))


MACRO_F1_SQL = f"""
    SELECT label, n_true, n_predicted, n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
           coalesce(n_correct / nullif(n_true, 0), 0) AS recall, f1, avg(f1) OVER () AS macro_f1
    FROM {sql.label_scores(_SCORED)}"""


def macro_f1_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the deployed model's accuracy and macro F1 for each collection site."""
    confusion_df = _deployed_confusion(spark, tables_dir, "site_id")
    return overall_scores(confusion_df, ["site_id"]).drop("n_correct")


MACRO_F1_BY_SITE_SQL = f"""
    SELECT grp AS site_id, sum(n_true)::BIGINT AS n_rows, count(*) AS n_labels,
           sum(n_correct) / sum(n_true) AS accuracy, avg(f1) AS macro_f1
    FROM {sql.label_scores(_SCORED, "site_id")} GROUP BY grp"""


def approx_macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the deployed model's F1 per true class from a sample of 2,000 specimens of each."""
    df = labelled_specimens(spark, tables_dir)
    model = deployed_model(spark, tables_dir)
    estimates_df = estimate_label_scores(
        df, model, "class", ["specimen_id"], per_class=2000
    )
    return with_macro_f1(estimates_df).withColumnRenamed("label", "class")


def stored_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved classifiers ranked by macro F1, each with its own feature model."""
    models = iter_scoring_models(tracked_runs(spark, tables_dir))
    return rank_models(labelled_specimens(spark, tables_dir), models, "class")


STORED_MODEL_LEADERBOARD_SQL = f"""
    SELECT grp.run_id, grp.degree, sum(n_true)::BIGINT AS n_rows,
           sum(n_correct)::BIGINT AS n_correct, avg(f1) AS macro_f1,
           row_number() OVER (ORDER BY round(avg(f1), 9) DESC, grp.run_id)::INT AS place
    FROM {sql.label_scores(sql.scored(sql.LABELLED, "true"), "struct_pack(run_id, degree)")}
    GROUP BY grp"""


def champion_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare champion and challenger predictions, counting improvements and regressions."""
    run_ids = (DEPLOYED_CLASSIFIER_RUN, CHALLENGER_RUN)
    champion, challenger = map(
        dict(iter_scoring_models(tracked_runs(spark, tables_dir), run_ids)).get, run_ids
    )
    return compare_models(
        usable_specimens(spark, tables_dir), champion, challenger, "class"
    )


CHAMPION_CHALLENGER_SQL = f"""
    SELECT a.prediction AS old_prediction, b.prediction AS new_prediction, count(*) AS n_rows,
           count(a.class) AS n_labelled,
           count(*) FILTER (WHERE b.prediction = a.class AND a.prediction <> a.class) AS n_gained,
           count(*) FILTER (WHERE a.prediction = a.class AND b.prediction <> a.class) AS n_lost
    FROM {sql.scored(sql.USABLE)} a
    JOIN {sql.scored(sql.USABLE, f"c.run_id = '{CHALLENGER_RUN}'")} b USING (specimen_id)
    GROUP BY ALL"""


def confident_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deployed model's 20 most confident misclassifications per class, for review."""
    df = usable_specimens(spark, tables_dir)
    model = deployed_model(spark, tables_dir)
    misclassified_df = top_misclassifications(
        df, model, "class", "specimen_id", per_class=20
    )
    return misclassified_df.select("class", "place", "specimen_id", "prediction", "gap")


CONFIDENT_ERRORS_SQL = f"""
    SELECT class,
           row_number() OVER (PARTITION BY class ORDER BY gap DESC, specimen_id)::INT AS place,
           specimen_id, prediction, gap
    FROM (SELECT *, list_max(margins) - margins[list_position(classes, class)] AS gap
          FROM {_KNOWN_CLASSES} WHERE prediction <> class)
    QUALIFY place <= 20"""


def selected_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deployed model's L1-selected terms and their mean absolute effect on a margin."""
    effects_df = term_effects(
        usable_specimens(spark, tables_dir), deployed_model(spark, tables_dir)
    )
    return effects_df.selectExpr(
        "label AS class", "position", "exponents", "weight", "mean_effect"
    )


SELECTED_TERMS_SQL = f"""
    WITH terms AS (
        SELECT [e % 5, e // 5 % 5, e // 25 % 5, e // 125]::INT[] AS exponents,
               row_number() OVER (ORDER BY e) - 1 AS position
        FROM range(1, 625) digits(e) WHERE list_sum(exponents) <= 3),
    sizes AS (
        SELECT position, avg(abs(value)) AS size
        FROM (SELECT unnest(features) AS value, unnest(range(34)) AS position
              FROM {sql.scored(sql.USABLE)})
        GROUP BY position)
    SELECT class, w.position, exponents, weight, abs(weight) * size AS mean_effect
    FROM {_COEFFICIENTS} w JOIN terms USING (position) LEFT JOIN sizes USING (position)
    WHERE weight <> 0"""


def classifier_optimality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the deployed weights' optimality violations on current data, to inform retraining."""
    df = usable_specimens(spark, tables_dir)
    model = deployed_model(spark, tables_dir)
    violations_df = optimality_violations(df, model, "class", Settings().c)
    return violations_df.withColumnRenamed("label", "class")


CLASSIFIER_OPTIMALITY_CHECK_SQL = f"""
    WITH residuals AS (
        SELECT features, class AS truth, unnest(classes) AS class,
               unnest(odds) / list_sum(odds) AS p
        FROM (SELECT *, list_transform(margins, lambda m: exp(m - list_max(margins))) AS odds
              FROM {_KNOWN_CLASSES})),
    gradients AS (
        SELECT class, position, 0.1 * sum((p - (truth = class)::INT) * value) AS gradient
        FROM (SELECT class, truth, p, unnest(list_prepend(1, features)) AS value,
                     unnest(range(-1, 34)) AS position
              FROM residuals)
        GROUP BY class, position)
    SELECT class, w.position, weight, gradient,
           CASE WHEN position = -1 THEN abs(gradient)
                WHEN weight <> 0 THEN abs(gradient + sign(weight))
                ELSE greatest(abs(gradient) - 1, 0) END AS violation
    FROM {_COEFFICIENTS} w JOIN gradients USING (class, position)"""
