"""Reports over all tracked runs.

Parameters, tags and metrics are filtered to the required keys at the scan and aggregated to one row
per run before any join, so neither retries nor a very long series can cause join fan-out or skew.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite_or_null, is_finite, parse_double
from modelyard.functions.text import strip_trailing_slashes
from modelyard.tracking.metrics import point_order
from modelyard.tracking.runs import Status
from modelyard.tracking.store import ACTIVE, DELETED, RunStore

# Entries that a finished run must have logged, as (experiment name suffix, kind, key).
REQUIRED_ENTRIES = (
    ("_features", "param", "degree"),
    ("_classification", "param", "C"),
    ("_classification", "param", "penalty"),
    ("_classification", "param", "max_iter"),
    ("_classification", "param", "return_type"),
    ("_classification", "metric", "f1_score"),
    ("_classification", "metric", "n_iter_"),
)


def logged_values(entries: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Pivot parameters or tags to one row per run. ``keys`` maps output columns to entry keys."""
    return _pivot_by_run(entries, keys, F.struct("value"))


def latest_values(metrics: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Pivot latest metrics to one row per run. ``keys`` maps output columns to metric keys."""
    return _pivot_by_run(metrics, keys, point_order())


def run_overview(store: RunStore) -> DataFrame:
    """List runs with their experiment, duration, training parameters, source and final metrics."""
    params = {
        "degree": "degree",
        "param_c": "C",
        "penalty": "penalty",
        "max_iter": "max_iter",
        "return_type": "return_type",
    }
    tags = {"user_tag": "user", "source_name": "source.name"}
    metrics = {"f1_score": "f1_score", "n_iter": "n_iter_"}
    return (
        store.table("runs")
        .join(_experiment_names(store), "experiment_id", "left")
        .join(logged_values(store.table("run_params"), params), "run_id", "left")
        .join(logged_values(store.table("run_tags"), tags), "run_id", "left")
        .join(latest_values(store.table("run_metrics"), metrics), "run_id", "left")
        .withColumn("duration_ms", _duration())
        .select(
            "run_id",
            "experiment_name",
            "status",
            "duration_ms",
            *params,
            *tags,
            *metrics,
        )
    )


def best_runs(store: RunStore, metric: str = "f1_score", top: int = 3) -> DataFrame:
    """Return the top finished runs of each active experiment by a metric's latest value (``score``).

    Runs with a non-finite score are excluded. Ties are broken by later start time, then smaller id.
    """
    experiments = _experiment_names(store, F.col("lifecycle_stage") == ACTIVE)
    scores = latest_values(store.table("run_metrics"), {"score": metric}).filter(
        is_finite("score")
    )
    sort_cols = (F.desc("score"), F.desc("start_time"), "run_id")
    rank_window = Window.partitionBy("experiment_id").orderBy(*sort_cols)
    return (
        store.table("runs")
        .filter(_is_finished_and_active())
        .join(scores, "run_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .join(experiments, "experiment_id")
        .select(
            "experiment_id",
            "place",
            "experiment_name",
            "run_id",
            "score",
            "artifact_uri",
        )
    )


def compare_settings(store: RunStore) -> DataFrame:
    """Aggregate scores and convergence of finished runs by the hyperparameters C and penalty.

    C is parsed as a number, so 0.10 equals 1e-1. Unparseable or non-finite values group under null.
    """
    keys = {"c": "C", "penalty": "penalty", "max_iter": "max_iter"}
    params = logged_values(store.table("run_params"), keys).filter(
        F.col("c").isNotNull()
    )
    metrics = latest_values(
        store.table("run_metrics"), {"f1": "f1_score", "n_iter": "n_iter_"}
    )
    f1 = finite_or_null("f1")
    reached_max_iter = finite_or_null("n_iter") >= finite_or_null(
        parse_double("max_iter")
    )
    return (
        store.table("runs")
        .filter(_is_finished_and_active())
        .join(params, "run_id")
        .join(metrics, "run_id", "left")
        .groupBy(finite_or_null(parse_double("c")).alias("param_c"), "penalty")
        .agg(
            F.count("*").alias("n_runs"),
            F.count(f1).alias("n_scored"),
            F.avg(f1).alias("mean_f1"),
            F.max(f1).alias("best_f1"),
            F.count_if(reached_max_iter).alias("n_at_limit"),
        )
    )


def summarise_experiments(store: RunStore) -> DataFrame:
    """Return each experiment's run counts by state, user count and finished-run durations."""
    not_deleted = F.col("lifecycle_stage") != DELETED
    duration = F.when(
        not_deleted & _has_status(Status.FINISHED) & (_duration() >= 0), _duration()
    )
    counts = {
        "n_deleted": F.count_if(~not_deleted),
        "n_runs": F.count_if(not_deleted),
        "n_open": F.count_if(
            not_deleted & _has_status(Status.RUNNING, Status.SCHEDULED)
        ),
        "n_finished": F.count_if(not_deleted & _has_status(Status.FINISHED)),
        "n_failed": F.count_if(not_deleted & _has_status(Status.FAILED, Status.KILLED)),
        "n_users": F.count_distinct(F.when(not_deleted, F.col("user_id"))),
    }
    time_stats = {
        "last_start_time": F.max(F.when(not_deleted, F.col("start_time"))),
        "mean_duration_ms": F.avg(duration),
        "max_duration_ms": F.max(duration),
    }
    agg_exprs = (expr.alias(name) for name, expr in (counts | time_stats).items())
    run_stats = store.table("runs").groupBy("experiment_id").agg(*agg_exprs)
    return (
        store.table("experiments")
        .select("experiment_id", "name")
        .join(run_stats, "experiment_id", "left")
        .fillna(0, list(counts))
    )


def audit_runs(store: RunStore) -> DataFrame:
    """Check runs for integrity and reproducibility; return one row per run_id and ``problem``."""
    has_record = F.col("status").isNotNull()
    has_ended = _has_status(Status.FINISHED, Status.FAILED, Status.KILLED)
    checks = {
        "no_record": ~has_record,
        "unknown_experiment": has_record & F.col("experiment_name").isNull(),
        "no_end_time": has_ended & F.col("end_time").isNull(),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
    }
    for bit, (suffix, kind, key) in enumerate(REQUIRED_ENTRIES):
        is_required = _has_status(Status.FINISHED) & F.col("experiment_name").endswith(
            suffix
        )
        is_missing = F.coalesce("logged", F.lit(0)).bitwiseAND(1 << bit) == 0
        checks[f"missing_{kind}:{key}"] = is_required & is_missing
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        store.table("runs")
        .join(_experiment_names(store), "experiment_id", "left")
        .join(_required_entries_logged(store), "run_id", "full")
        .select("run_id", F.explode(problems).alias("problem"))
        .dropna(subset="problem")
    )


def model_locations(store: RunStore) -> DataFrame:
    """Where each saved classifier and its feature model lie, and whether they may be deployed.

    They may if both runs finished and are active, and the logged degree is the saved model's.
    """
    classifiers = store.table("classifier_models")
    # A left outer join can't broadcast its small left side, so prefilter runs with a semi join.
    run_ids = classifiers.selectExpr("explode(array(run_id, feature_run_id)) AS run_id")
    runs, params = (
        store.table(t).join(run_ids, "run_id", "semi") for t in ("runs", "run_params")
    )

    def select_run_columns(join_key: str, prefix: str, artifact: str) -> DataFrame:
        location = F.concat(
            strip_trailing_slashes("artifact_uri"), F.lit(f"/{artifact}")
        )
        return runs.select(
            F.col("run_id").alias(join_key),
            location.alias(f"{prefix}_location"),
            _is_finished_and_active().alias(f"{prefix}_is_sound"),
        )

    degrees = store.table("feature_models").selectExpr(
        "run_id AS feature_run_id", "degree"
    )
    logged_degrees = logged_values(params, {"logged_degree": "degree"})
    degree_matches = F.col("logged_degree") == F.col("degree").cast("string")
    is_deployable = (
        F.col("classifier_is_sound") & F.col("feature_is_sound") & degree_matches
    )
    return (
        classifiers.join(degrees, "feature_run_id", "left")
        .join(
            logged_degrees.withColumnRenamed("run_id", "feature_run_id"),
            "feature_run_id",
            "left",
        )
        .join(
            select_run_columns("feature_run_id", "feature", "feature_model"),
            "feature_run_id",
            "left",
        )
        .join(
            select_run_columns("run_id", "classifier", "classifier"), "run_id", "left"
        )
        .select(
            "run_id",
            "feature_run_id",
            "degree",
            F.array_size(F.get("weights", 0)).alias("n_features"),
            F.array_size("classes").alias("n_classes"),
            "classifier_location",
            "feature_location",
            "logged_degree",
            F.coalesce(is_deployable, F.lit(False)).alias("is_deployable"),
        )
    )


def _pivot_by_run(
    entries: DataFrame, keys: Mapping[str, str], sort_key: Column
) -> DataFrame:
    agg_exprs = (
        F.max(F.when(F.col("key") == key, sort_key))["value"].alias(name)
        for name, key in keys.items()
    )
    return (
        entries.filter(F.col("key").isin(*keys.values()))
        .groupBy("run_id")
        .agg(*agg_exprs)
    )


def _required_entries_logged(store: RunStore) -> DataFrame:
    """Return each run id that has entries, with a ``logged`` bitmask of the required ones present."""

    def get_entry_bits(kind: str) -> DataFrame:
        matches = (
            F.when(F.col("key") == key, 1 << bit)
            for bit, (_, required_kind, key) in enumerate(REQUIRED_ENTRIES)
            if required_kind == kind
        )
        bit = F.coalesce(*matches, F.lit(0)).alias("bit")
        return store.table(f"run_{kind}s").select("run_id", bit)

    entries = reduce(DataFrame.union, map(get_entry_bits, ("param", "metric", "tag")))
    return entries.groupBy("run_id").agg(F.bit_or("bit").alias("logged"))


def _experiment_names(store: RunStore, condition: Column | str = "true") -> DataFrame:
    experiments = store.table("experiments").filter(condition)
    return experiments.select("experiment_id", F.col("name").alias("experiment_name"))


def _has_status(*statuses: Status) -> Column:
    return F.col("status").isin([status.value for status in statuses])


def _is_finished_and_active() -> Column:
    return _has_status(Status.FINISHED) & (F.col("lifecycle_stage") == ACTIVE)


def _duration() -> Column:
    return F.col("end_time") - F.col("start_time")
