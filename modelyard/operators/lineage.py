"""Finding out which feature model built stored features, by computing them again.

Lines are parsed once and compared with many models in the same projection. Only counts per file
and model are shuffled, so one huge file costs no more than many small ones.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from modelyard.functions.numbers import all_finite
from modelyard.functions.text import column
from modelyard.functions.vectors import (
    has_only_finite,
    stored_vector_size,
    stored_vector_values,
)
from modelyard.models import FeatureModel
from modelyard.sources.json_lines import parse_json_lines

# Allows for rounding error in values stored with four decimal places.
TOLERANCE = 1e-4
MODELS_PER_SCAN = 1000

_CANDIDATES = (
    "array<struct<run_id: string, means: array<double>, stds: array<double>, "
    "terms: array<array<int>>>>"
)


def trace_feature_files(
    lines: DataFrame,
    inputs: Sequence[str],
    models: Iterable[tuple[str, FeatureModel]],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute match statistics per file and model from rows of ``file_name`` and a JSON ``line``.

    ``n_checked`` counts complete JSON objects with finite inputs and a finite ``features`` vector.
    Of these, ``n_same_width`` have the model's feature count, and ``n_matching`` also match its
    values within ``tolerance``. ``max_difference`` is null if no vector has that length. Models
    with different input columns never match. ``is_source`` flags the model that matches the most
    lines in a file, if any match. Ties go to the smaller run id.
    """
    batches = [dict(batch) for batch in batched(models, MODELS_PER_SCAN)] or [{}]
    compared = reduce(
        DataFrame.union, (_compare(lines, inputs, batch) for batch in batches)
    )
    counts = compared.groupBy("file_name", "run_id").agg(
        F.count_if("is_checked").alias("n_checked"),
        F.count("difference").alias("n_same_width"),
        F.count_if(F.col("difference") <= tolerance).alias("n_matching"),
        F.max("difference").alias("max_difference"),
    )
    rank_window = Window.partitionBy("file_name").orderBy(
        F.desc("n_matching"), "run_id"
    )
    is_source = (F.row_number().over(rank_window) == 1) & (F.col("n_matching") > 0)
    return counts.withColumn("is_source", is_source)


def _compare(
    lines: DataFrame, inputs: Sequence[str], models: Mapping[str, FeatureModel]
) -> DataFrame:
    """Compute the maximum absolute ``difference`` per line and model, or null if not comparable."""
    eligible = {
        name: model for name, model in models.items() if model.inputs == tuple(inputs)
    }
    records = [{"run_id": name} for name in models if name not in eligible] + [
        {"run_id": name, "means": model.means, "stds": model.stds, "terms": model.terms}
        for name, model in eligible.items()
    ]

    def compare_model(model: Column) -> Column:
        is_comparable = F.array_size("stored") == F.array_size(model["terms"])
        difference = F.when(
            is_comparable,
            _max_feature_difference(F.col("stored"), F.col("inputs"), model),
        )
        return F.struct(model["run_id"].alias("run_id"), difference.alias("difference"))

    comparisons = F.transform(
        F.from_json(F.lit(json.dumps(records)), _CANDIDATES), compare_model
    )
    vectors = _parse_vectors(
        lines, inputs, sorted({model.n_features for model in eligible.values()})
    )
    return vectors.select("file_name", "is_checked", F.inline(comparisons))


def _parse_vectors(
    lines: DataFrame, inputs: Sequence[str], sizes: list[int]
) -> DataFrame:
    """Parse each line's ``inputs``, plus its ``stored`` values if valid and of a size in ``sizes``.

    Vectors are validated before densifying, since a sparse vector can declare an arbitrary size.
    """
    schema = StructType([StructField(name, DoubleType()) for name in inputs])
    parsed = parse_json_lines(
        lines.select("file_name", "line"), schema.add("features", VectorUDT.sqlType())
    )
    size = stored_vector_size("features")
    values = F.col("features.values")
    is_finite = (F.array_size(values) == 0) | has_only_finite(values)
    is_valid = all_finite(inputs) & size.isNotNull() & is_finite
    return parsed.select(
        "file_name",
        is_valid.alias("is_checked"),
        F.array(*map(column, inputs)).alias("inputs"),
        F.when(is_valid & size.isin(sizes), stored_vector_values("features")).alias(
            "stored"
        ),
    )


def _max_feature_difference(stored: Column, inputs: Column, model: Column) -> Column:
    def standardize(value: Column, i: Column) -> Column:
        return F.coalesce(
            F.try_divide(value - model["means"][i], model["stds"][i]), F.lit(0.0)
        )

    def max_abs_diff(z: Column) -> Column:
        def abs_diff(value: Column, term: Column) -> Column:
            return F.abs(
                value - F.aggregate(term, F.lit(1.0), lambda acc, i: acc * z[i])
            )

        return F.array_max(F.zip_with(stored, model["terms"], abs_diff))

    # Wrap z in a one-element array so it is evaluated once. NaN can only come from term overflow.
    max_diff = F.transform(F.array(F.transform(inputs, standardize)), max_abs_diff)[0]
    return F.nanvl(max_diff, F.lit(math.inf))
