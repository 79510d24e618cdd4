"""Batch scoring of the interim layer, raw rows and caller-supplied rows, and incremental scoring."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import ModelyardError
from modelyard.functions.periods import timestamp_literal, format_month
from modelyard.functions.polynomial import count_terms
from modelyard.functions.text import column
from modelyard.models import ScoringModel
from modelyard.operators.evaluation import count_predictions
from modelyard.operators.requests import create_input_dataframe
from modelyard.operators.scoring import make_predict_function, predict
from modelyard.plans.feature_jobs import require_same_features
from modelyard.plans.ingest import load_features, load_usable_raw_rows
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE
from modelyard.runtime import cached, collect_at_most, try_broadcast
from modelyard.sources.datasets import Dataset
from modelyard.sources.json_lines import feature_problem
from modelyard.sources.table import Table
from modelyard.tracking.registry import (
    iter_published_models,
    get_feature_run_id,
    load_classifier,
    load_scoring_model,
)
from modelyard.tracking.runs import start_run
from modelyard.tracking.store import RunStore

IMPORTED_MODELS = "imported_models"

# Every month of the years 1 to 9999, plus one for an unknown month.
_MAX_MONTHS = 12 * 9999 + 1
_MAX_LOAD_DAYS = 100_000
# Spark sizes tasks by compressed bytes, but sorting predictions needs tens of times more memory.
_JOINED_ROWS_PER_TASK = 500_000


def load_model_function(store: RunStore, run_id: str) -> Callable[..., Column]:
    """Load a saved classifier as a column function from features to label, for custom queries."""
    return make_predict_function(load_classifier(store, run_id))


def import_model(workspace: Workspace, classifier_ref: str, feature_ref: str) -> str:
    """Save a classifier and a feature model, each given by run id or address, under one new run."""
    model = load_scoring_model(workspace.runs, classifier_ref, feature_ref)
    params = {
        "degree": model.features.degree,
        "classifier": classifier_ref,
        "features": feature_ref,
    }
    with start_run(workspace.runs, IMPORTED_MODELS, params) as run:
        run.save_scoring_model(model)
    return run.run_id


def batch_score(
    workspace: Workspace,
    run_id: str,
    degree: int = DEFAULT_DEGREE,
    *,
    trained_on: str | None = None,
) -> Dataset:
    """Score the interim dataset with a saved classifier and write the processed dataset.

    The output contains the inputs and ``prediction``. Malformed lines and invalid vectors are
    quarantined. Raises if the dataset was built by a different feature model than the classifier's.
    ``trained_on`` is the classifier's feature run ID, if the caller has already looked it up.
    """
    classifier = load_classifier(workspace.runs, run_id)
    input_cols = [column(name) for name in workspace.project.inputs]
    if classifier.n_features != count_terms(len(input_cols), degree):
        raise ModelyardError(
            f"classifier {run_id} doesn't take features of degree {degree}"
        )
    if dataset_run_id := workspace.interim(degree).built_by():
        trained_on = trained_on or get_feature_run_id(workspace.runs, run_id)
        require_same_features(workspace, dataset_run_id, trained_on)
    target = workspace.processed(degree)
    target.require_absent()
    is_valid = F.col("problem").isNull()
    scored_df = (
        load_features(workspace, degree, classifier.n_features)
        .withColumn("problem", feature_problem(classifier.n_features))
        .withColumn("features", F.when(is_valid, F.col("features")))
        .select(
            *input_cols,
            make_predict_function(classifier)("features").alias("prediction"),
            "problem",
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )
    # Cache for both writes: parsing dominates the cost and the result is a tenth of the input size.
    with cached(scored_df):
        workspace.set_aside(
            scored_df.filter(~is_valid).drop("prediction"), "batch_score"
        )
        target.write(scored_df.filter(is_valid).select(*input_cols, "prediction"))
    return target


def score_raw(
    workspace: Workspace,
    run_id: str,
    strict: bool = False,
    feature_run_id: str | None = None,
) -> DataFrame:
    """Return the usable raw rows with their label and a saved classifier's ``prediction``."""
    model = load_scoring_model(workspace.runs, run_id, feature_run_id)
    return predict(load_usable_raw_rows(workspace, "score_raw", strict), model)


def try_out_models(workspace: Workspace, locations_df: DataFrame) -> DataFrame:
    """Count the predictions on the usable raw rows for models identified only by artifact location.

    ``locations_df`` has ``run_id``, ``classifier_location`` and ``feature_location``. Returns one
    row per model and possible ``prediction``, with ``n_predicted`` and ``n_correct``.
    """
    location_cols = ("classifier_location", "feature_location")
    models = iter_published_models(workspace.runs, locations_df)
    df = load_usable_raw_rows(workspace, "try_out_models")
    counts_df = count_predictions(df, models, workspace.project.label).join(
        locations_df, "run_id"
    )
    return counts_df.select(
        "run_id", "prediction", *location_cols, "n_predicted", "n_correct"
    )


def score_rows(
    spark: SparkSession, model: ScoringModel, rows: Sequence[Sequence[float]]
) -> DataFrame:
    """Score caller-supplied rows, returning position, inputs and prediction in input order."""
    return predict(create_input_dataframe(spark, rows, model.features.inputs), model)


def score_new_rows(workspace: Workspace, rows: DataFrame, run_id: str) -> Table:
    """Append predictions for the rows loaded since the last call, partitioned by measurement month.

    ``rows`` must have ``loaded_at`` and ``measured_at``. Each load day's row count and key checksum
    are committed together with the predictions, which makes the job idempotent. Only days whose
    count or checksum has changed are anti-joined with existing predictions by key, so late-arriving
    rows are always scored. As these days grow, the join uses more partitions rather than larger
    ones.
    """
    project = workspace.project
    model = load_scoring_model(workspace.runs, run_id)
    table = workspace.table("monthly_predictions", partition_by="month")
    last_commit = table.latest()
    key_col = column(project.key)
    usable_df = project.usable(rows)
    load_day = F.coalesce(
        F.col("loaded_at").cast("date").cast("string"), F.lit("unknown")
    )
    stats_df = usable_df.groupBy(load_day).agg(
        F.array(F.count("*"), F.bit_xor(F.xxhash64(key_col)))
    )
    committed_stats = last_commit.progress.get("load_days", {})
    current_stats = collect_at_most(stats_df, _MAX_LOAD_DAYS, "load days")
    changed_stats = {
        day: stats for day, stats in current_stats if committed_stats.get(day) != stats
    }

    def build_load_day_filter(days: Collection[str]) -> Column:
        # The range predicate on loaded_at is what enables file skipping.
        has_lower_bound = days and "unknown" not in days
        return load_day.isin(*days) & (
            F.col("loaded_at") >= timestamp_literal(min(days))
            if has_lower_bound
            else True
        )

    pending_df = usable_df.filter(build_load_day_filter(changed_stats))
    if updated_days := changed_stats.keys() & committed_stats.keys():
        scored_keys_df = (
            table.read().filter(build_load_day_filter(updated_days)).select(key_col)
        )
        if (lookup_df := try_broadcast(scored_keys_df)) is None:
            n_rows = scored_keys_df.count() + sum(
                n_loaded for n_loaded, _ in changed_stats.values()
            )
            lookup_df = scored_keys_df.repartition(
                n_rows // _JOINED_ROWS_PER_TASK + 1, key_col
            ).hint("merge")
        pending_df = pending_df.join(lookup_df, project.key, "left_anti")
    predictions_df = predict(pending_df, model).select(
        key_col,
        "loaded_at",
        format_month("measured_at").alias("month"),
        "prediction",
        F.lit(last_commit.version + 1).alias("scored_in"),
    )
    table.append(predictions_df, load_days=committed_stats | changed_stats)
    return table


def upsert_predictions(workspace: Workspace, rows: DataFrame, run_id: str) -> DataFrame:
    """Score rows, upsert them by key into the prediction table, and return the whole table.

    ``action`` shows whether this call inserted, updated or kept a row. The table is partitioned by
    the month of ``measured_at``, which never changes for a key, so only months with new predictions
    are joined and rewritten. As these grow, the join uses more tasks rather than larger ones.
    """
    project = workspace.project
    model = load_scoring_model(workspace.runs, run_id)
    table = workspace.table("predictions", partition_by="month")
    next_version = F.lit(table.latest().version + 1)
    usable_df = project.usable(rows).withColumn("month", format_month("measured_at"))
    upsert_df = predict(usable_df, model).select(
        column(project.key),
        "month",
        "prediction",
        F.lit(run_id).alias("model_run_id"),
        next_version.alias("inserted_in"),
        next_version.alias("updated_in"),
    )
    if table.exists():
        month_counts = collect_at_most(
            usable_df.groupBy("month").count(), _MAX_MONTHS, "months"
        )
        existing_df = table.read().filter(
            F.col("month").isin([row.month for row in month_counts])
        )
        n_rows = existing_df.count() + sum(row["count"] for row in month_counts)
        repartition_args = (
            n_rows // _JOINED_ROWS_PER_TASK + 1,
            column(project.key),
            "month",
        )
        update_cols = ("prediction", "model_run_id", "updated_in")
        upsert_df = (
            existing_df.repartition(*repartition_args)
            .alias("old")
            .join(
                upsert_df.repartition(*repartition_args).alias("new"),
                [project.key, "month"],
                "full",
            )
            .select(
                column(project.key),
                "month",
                *(
                    F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                    for name in update_cols
                ),
                F.coalesce("old.inserted_in", "new.inserted_in").alias("inserted_in"),
            )
        )
    table.replace_partitions(upsert_df)
    action = (
        F.when(F.col("inserted_in") == next_version, "inserted")
        .when(F.col("updated_in") == next_version, "updated")
        .otherwise("kept")
    )
    current_df = table.read().withColumn("action", action)
    return current_df.select(
        column(project.key), "prediction", "model_run_id", "action"
    )
