"""Fitting and applying feature models, and profiling their inputs and outputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.flowers import MEASUREMENTS
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import timestamp_literal, format_month
from modelyard.functions.vectors import elements, has_only_finite
from modelyard.interop import EXPANDED
from modelyard.operators.diagnostics import input_drift
from modelyard.operators.features import (
    apply_feature_model,
    assemble,
    expand,
    fit_feature_model,
    has_missing_value,
    standardize,
)
from modelyard.operators.moments import (
    MOMENTS,
    compute_cumulative_profiles,
    profile_columns,
    profile_elements,
    sketch_quantiles,
)
from modelyard.plans.feature_jobs import export_spark_ml, load_spark_ml, train_features
from modelyard.project import DEFAULT_DEGREE
from modelyard.queries import sql_fragments as sql
from modelyard.queries.inputs import (
    deployed_features,
    create_scratch_workspace,
    specimens,
    usable_specimens,
)
from modelyard.runtime import repartition_if_needed
from modelyard.sources.catalog import read_table
from modelyard.tracking.registry import load_feature_model

LINE_ITEM_INPUTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
EMBEDDING_WIDTH = 64
MID_YEAR = "2024-07-01"


def assemble_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble measurements into a vector, replacing nulls with NaN and flagging those rows."""
    assembled_df = assemble(
        specimens(spark, tables_dir), MEASUREMENTS, on_invalid="keep"
    )
    is_invalid = has_missing_value(MEASUREMENTS).alias("is_invalid")
    return assembled_df.select("specimen_id", "features", is_invalid)


ASSEMBLE_VECTOR_SQL = f"""
    SELECT specimen_id,
           list_transform([{sql.INPUTS}], lambda x: coalesce(x, 'NaN'::DOUBLE)) AS features,
           len(list_filter(features, lambda x: isnan(x))) > 0 AS is_invalid
    FROM specimens"""


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each measurement's mean and stddev over usable rows, and count skipped rows."""
    flagged_df = specimens(spark, tables_dir).withColumn(
        "is_usable", all_finite(MEASUREMENTS)
    )
    masked_df = flagged_df.selectExpr(
        *(f"if(is_usable, {m}, NULL) AS {m}" for m in MEASUREMENTS)
    )
    statistics = MOMENTS | {"n_skipped": "count(*) - count({x})"}
    profile_df = profile_columns(masked_df, MEASUREMENTS, statistics=statistics)
    return profile_df.select(
        "input_name", "position", "n_rows", "n_skipped", "mean", "std"
    )


SCALER_FIT_SQL = f"""
    SELECT input_name, position, count(*) AS n_rows,
           (SELECT count(*) FROM specimens) - count(*) AS n_skipped,
           avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std
    FROM {sql.unpivot_measurements(sql.USABLE)} GROUP BY input_name, position"""


def scaler_fit_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute scaler statistics per collection site so that sites can be compared."""
    profile_df = profile_columns(
        usable_specimens(spark, tables_dir), MEASUREMENTS, ["site_id"]
    )
    return profile_df.select("site_id", "input_name", "n_rows", "mean", "std")


SCALER_FIT_BY_SITE_SQL = f"""
    SELECT site_id, input_name, count(*) AS n_rows, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std
    FROM {sql.unpivot_measurements(sql.USABLE)} GROUP BY site_id, input_name"""


def scaler_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cumulative scaler statistics for each load month in a single scan."""
    df = usable_specimens(spark, tables_dir).withColumn(
        "month", format_month("loaded_at")
    )
    return compute_cumulative_profiles(
        profile_columns(df, MEASUREMENTS, ["month"]), "month"
    )


SCALER_MONTHLY_REFRESH_SQL = f"""
    SELECT DISTINCT month, input_name, count(*) OVER (PARTITION BY input_name, month) AS n_new,
           count(*) OVER so_far AS n_rows, round(avg(value) OVER so_far, 11) AS mean,
           round(coalesce(stddev_samp(value) OVER so_far, 0), 11) AS std
    FROM (SELECT *, {sql.month("loaded_at")} AS month FROM {sql.unpivot_measurements(sql.USABLE)})
    WINDOW so_far AS (PARTITION BY input_name ORDER BY month)"""


def standardize_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize usable specimens' measurements with a scaler fitted on the same rows."""
    df = usable_specimens(spark, tables_dir)
    output_cols = [name.replace("_cm", "_z") for name in MEASUREMENTS]
    model = fit_feature_model(df, MEASUREMENTS, degree=1, allow_empty=True)
    return standardize(df, model, output_cols).select("specimen_id", *output_cols)


STANDARDIZE_MEASUREMENTS_SQL = f"""
    SELECT specimen_id, z[1] AS sepal_length_z, z[2] AS sepal_width_z, z[3] AS petal_length_z,
           z[4] AS petal_width_z
    FROM {sql.standardized(sql.USABLE)}"""


def polynomial_expand(
    spark: SparkSession, tables_dir: str, degree: int = DEFAULT_DEGREE
) -> DataFrame:
    """Expand each usable specimen's unscaled measurements into polynomial features."""
    expanded_df = expand(usable_specimens(spark, tables_dir), MEASUREMENTS, degree)
    return expanded_df.select("specimen_id", "features")


POLYNOMIAL_EXPAND_SQL = (
    f"SELECT specimen_id, {sql.monomials('x', 3)} AS features FROM {sql.USABLE}"
)


def features_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature model and apply it, showing the packed, scaled and expanded vectors."""
    df = usable_specimens(spark, tables_dir)
    model = fit_feature_model(df, MEASUREMENTS, allow_empty=True)
    assembled_df = assemble(df, MEASUREMENTS)
    result_df = apply_feature_model(
        assembled_df, model, "poly_features", scaled="scaled_features"
    )
    return result_df.select(
        "specimen_id", "class", "features", "scaled_features", "poly_features"
    )


FEATURES_FIT_TRANSFORM_SQL = f"""
    SELECT specimen_id, class, x AS features, z AS scaled_features,
           {sql.monomials("z", 3)} AS poly_features
    FROM {sql.standardized(sql.USABLE)}"""


def feature_model_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a degree-2 model on the first half-year, reload it by run ID and transform the rest."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = usable_specimens(spark, tables_dir)
    is_first_half = F.col("loaded_at") < timestamp_literal(MID_YEAR)
    run_id = train_features(workspace, degree=2, rows=df.filter(is_first_half))
    model = load_feature_model(workspace.runs, run_id)
    return apply_feature_model(df.filter(~is_first_half), model).select(
        "specimen_id", "features"
    )


FEATURE_MODEL_REUSE_SQL = f"""
    SELECT specimen_id, {sql.monomials("z", 2)} AS features
    FROM {sql.standardized(sql.USABLE, f"loaded_at < '{MID_YEAR}'")}
    WHERE loaded_at >= '{MID_YEAR}'"""


def spark_ml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a feature model, save it under its run in Spark ML's format and let Spark ML apply it."""
    workspace = create_scratch_workspace(spark, tables_dir)
    df = usable_specimens(spark, tables_dir)
    uri = export_spark_ml(workspace, train_features(workspace, rows=df))
    transformed_df = load_spark_ml(workspace, uri).transform(df)
    return transformed_df.select(
        "specimen_id", vector_to_array(F.col(EXPANDED)).alias("features")
    )


SPARK_ML_EXPORT_SQL = f"""
    SELECT specimen_id, {sql.monomials("z", 3)} AS features FROM {sql.standardized(sql.USABLE)}"""


def features_any_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same feature model on another table, with inputs of very different magnitudes."""
    line_items_df = read_table(spark, tables_dir, "lineitem").filter(
        all_finite(LINE_ITEM_INPUTS)
    )
    df = line_items_df.select("l_orderkey", "l_linenumber", *LINE_ITEM_INPUTS)
    return apply_feature_model(
        df, fit_feature_model(df, LINE_ITEM_INPUTS, allow_empty=True)
    )


_LINE_ITEMS = f"""(
    SELECT *, [{", ".join(LINE_ITEM_INPUTS)}] AS x FROM lineitem
    WHERE {" AND ".join(f"isfinite({name})" for name in LINE_ITEM_INPUTS)})"""

FEATURES_ANY_COLUMNS_SQL = f"""
    SELECT l_orderkey, l_linenumber, {", ".join(LINE_ITEM_INPUTS)},
           {sql.monomials("z", 3)} AS features
    FROM {sql.standardized(_LINE_ITEMS)}"""


def wide_vector_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize 64-dimensional embeddings and expand them to 2,144 terms of degree 1 and 2."""
    input_cols = [f"e{position}" for position in range(EMBEDDING_WIDTH)]
    df = (
        read_table(spark, tables_dir, "embeddings")
        .filter((F.size("embedding") == EMBEDDING_WIDTH) & has_only_finite("embedding"))
        .select("vec_id", *elements("embedding", input_cols))
    )
    model = fit_feature_model(df, input_cols, degree=2, allow_empty=True)
    return apply_feature_model(repartition_if_needed(df), model).select(
        "vec_id", "features"
    )


WIDE_VECTOR_FEATURES_SQL = f"""
    WITH cells AS (
        SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(64)) AS position
        FROM embeddings WHERE len(embedding) = 64 AND {sql.all_finite("embedding")}),
    scaled AS (
        SELECT vec_id, position,
               coalesce((x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0), 0) AS z
        FROM cells WINDOW w AS (PARTITION BY position))
    SELECT vec_id, flatten(list_transform(
               z, lambda a, j: list_prepend(a, list_transform(z[:j], lambda b: a * b)))) AS features
    FROM (SELECT vec_id, list(z ORDER BY position) AS z FROM scaled GROUP BY vec_id)"""


def input_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's measurements lie from those the deployed feature model was fitted on."""
    df = usable_specimens(spark, tables_dir).withColumn(
        "month", format_month("measured_at")
    )
    return input_drift(df, deployed_features(spark, tables_dir), ["month"])


INPUT_DRIFT_BY_MONTH_SQL = f"""
    SELECT {sql.month("measured_at")} AS month, input_name, count(*) AS n_rows,
           avg(value) AS mean_z, coalesce(stddev_samp(value), 0) AS std_z,
           count(*) FILTER (WHERE abs(value) > 3) AS n_far
    FROM {sql.unpivot_measurements(sql.featurized(sql.USABLE), "z")} GROUP BY ALL"""


def feature_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the deployed features by class to find discriminative terms and extreme values."""
    df = repartition_if_needed(usable_specimens(spark, tables_dir))
    features_df = apply_feature_model(df, deployed_features(spark, tables_dir))
    return profile_elements(features_df, "features", ["class"])


FEATURE_TERM_STATS_SQL = f"""
    SELECT class, position, count(*) AS n_rows, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT class, unnest(features) AS value, unnest(range(34))::INT AS position
          FROM {sql.featurized(sql.USABLE)})
    GROUP BY class, position"""


def approx_measurement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate percentiles per measurement and class, for exploration before fitting."""
    percentiles = (1, 25, 50, 75, 99)
    return sketch_quantiles(
        specimens(spark, tables_dir), MEASUREMENTS, percentiles, ["class"]
    )
