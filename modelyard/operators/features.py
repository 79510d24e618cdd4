"""Feature assembly, standardization and polynomial expansion of numeric columns.

Fitting is a single aggregation. Applying a model is a projection with its parameters inlined as
literals, so it needs no join, shuffle or Python worker and also works on streaming DataFrames.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelyard.errors import InvalidRowsError, NoRowsError
from modelyard.functions.numbers import double_sql
from modelyard.functions.polynomial import monomial_sql, count_terms, terms
from modelyard.functions.text import column, quoted
from modelyard.functions.vectors import has_only_finite
from modelyard.models import FeatureModel
from modelyard.operators.moments import profile_columns, profile_elements

# Above these sizes, inlined expressions exceed JVM compilation limits and loops are faster.
_MAX_INLINED_TERMS = 128
_MAX_WIDE_AGG_INPUTS = 12


def has_missing_value(inputs: Sequence[str]) -> Column:
    """Return a condition that is true if any input column is null or NaN."""
    return reduce(
        or_, (column(name).isNull() | F.isnan(column(name)) for name in inputs)
    )


def assemble(
    df: DataFrame,
    inputs: Sequence[str],
    output_col: str = "features",
    on_invalid: Literal["error", "skip", "keep"] = "error",
) -> DataFrame:
    """Assemble numeric columns into an array of doubles, in the given order.

    ``on_invalid`` controls rows with a null or NaN: "error" fails the query, "skip" drops them, and
    "keep" replaces nulls with NaN in the array.
    """
    values = F.array(
        *(F.coalesce(column(name).cast("double"), F.lit(math.nan)) for name in inputs)
    )
    if on_invalid == "keep":
        return df.withColumn(output_col, values)
    if on_invalid == "skip":
        return df.filter(~has_missing_value(inputs)).withColumn(output_col, values)
    if on_invalid == "error":
        error = F.raise_error(f"null or NaN in one of {', '.join(inputs)}")
        return df.withColumn(
            output_col, F.when(has_missing_value(inputs), error).otherwise(values)
        )
    raise ValueError(f"on_invalid is 'error', 'skip' or 'keep', not {on_invalid!r}")


def expand(
    df: DataFrame, inputs: Sequence[str], degree: int, output_col: str = "features"
) -> DataFrame:
    """Add an array column with all monomials of the inputs of total degree 1 to ``degree``."""
    operands = [f"coalesce(double({quoted(name)}), double('nan'))" for name in inputs]
    if count_terms(len(inputs), degree) <= _MAX_INLINED_TERMS:
        products = (monomial_sql(term, operands) for term in terms(len(inputs), degree))
        return df.withColumn(output_col, F.expr(f"array({', '.join(products)})"))
    values = df.withColumn("_values", F.expr(f"array({', '.join(operands)})"))
    expansion = PolynomialExpansion(
        degree=degree, inputCol="_packed", outputCol="_expanded"
    )
    expanded = expansion.transform(
        values.withColumn("_packed", array_to_vector(F.col("_values")))
    )
    # Spark ML skips terms with a zero factor, which is only correct if the others are finite.
    factors = F.from_json(
        F.lit(json.dumps(terms(len(inputs), degree))), "array<array<int>>"
    )
    fallback = F.transform(
        factors,
        lambda term: F.aggregate(
            term, F.lit(1.0), lambda acc, i: acc * F.col("_values")[i]
        ),
    )
    fast_path = F.when(has_only_finite("_values"), vector_to_array("_expanded"))
    result = expanded.withColumn(output_col, fast_path.otherwise(fallback))
    return result.drop("_values", "_packed", "_expanded")


def fit_feature_model(
    df: DataFrame, inputs: Sequence[str], degree: int = 3, allow_empty: bool = False
) -> FeatureModel:
    """Fit the mean and sample standard deviation of each input. All values must be finite.

    An empty DataFrame raises an error unless ``allow_empty`` is set, which returns an unscaled
    model instead. Only set it if the model will be applied to ``df`` alone.
    """
    count_terms(len(inputs), degree)
    temp_cols = [f"_input{position}" for position in range(len(inputs))]
    values = df.selectExpr(
        *(f"coalesce(double({quoted(name)}), double('nan'))" for name in inputs)
    ).toDF(*temp_cols)
    if len(inputs) <= _MAX_WIDE_AGG_INPUTS:
        profile = profile_columns(values, temp_cols)
    else:
        profile = profile_elements(
            values.select(F.array(*temp_cols).alias("packed")), "packed"
        )
    stats = sorted(profile.select("position", "n_rows", "mean", "std").collect())
    if allow_empty and not (stats and stats[0].n_rows):
        return FeatureModel.unscaled(inputs, degree)
    return feature_model_from_profile(stats, inputs, degree)


def feature_model_from_profile(
    stats: Sequence[Row], inputs: Sequence[str], degree: int
) -> FeatureModel:
    """The feature model of each input's n_rows, mean and std."""
    if not stats or not stats[0].n_rows:
        raise NoRowsError("there is no row to fit the feature model on")
    for name, row in zip(inputs, stats):
        if not (math.isfinite(row.mean) and math.isfinite(row.std)):
            raise InvalidRowsError(
                f"{name} has null, NaN, infinite or overflowing values"
            )
    means, stds = zip(*((row.mean, row.std) for row in stats))
    return FeatureModel(tuple(inputs), degree, means, stds, stats[0].n_rows)


def standardize(
    df: DataFrame, model: FeatureModel, outputs: Sequence[str]
) -> DataFrame:
    """Write each input's z-score to the matching output column. Non-finite values stay non-finite."""
    scaled = {}
    for output, name, mean, std in zip(
        outputs, model.inputs, model.means, model.stds, strict=True
    ):
        value = f"double({quoted(name)})"
        z = (
            f"({value} - {double_sql(mean)}) / {double_sql(std)}"
            if std
            else f"{value} - {value}"
        )
        scaled[output] = F.expr(f"coalesce({z}, double('nan'))")
    return df.withColumns(scaled)


def scaled_column_names(model: FeatureModel, prefix: str = "_z") -> list[str]:
    """Return temporary column names for a model's standardized inputs."""
    return [f"{prefix}{position}" for position in range(len(model.inputs))]


def apply_feature_model(
    df: DataFrame,
    model: FeatureModel,
    output_col: str = "features",
    scaled: str | None = None,
) -> DataFrame:
    """Add the feature array and, if ``scaled`` names a column, an array of standardized inputs."""
    scaled_cols = scaled_column_names(model)
    df = standardize(df, model, scaled_cols)
    if scaled:
        df = df.withColumn(scaled, F.array(*scaled_cols))
    return expand(df, scaled_cols, model.degree, output_col).drop(*scaled_cols)
