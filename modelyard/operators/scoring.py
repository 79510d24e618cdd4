"""Score DataFrames with fitted models.

A model is compiled to native Spark expressions: weights become literals, zero weights are dropped,
and scoring is fused with the scan. With more than two or three models in one projection, the
generated code exceeds the JVM's compilation limits and the benefit is lost. Per-row selection among
many models, and Python-only models, therefore use Arrow UDFs instead.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import TooLargeError
from modelyard.functions.numbers import all_finite, double_sql
from modelyard.functions.polynomial import Term, polynomial_sql, terms
from modelyard.functions.text import column, quoted
from modelyard.functions.vectors import has_only_finite
from modelyard.models import Classifier, ScoringModel, common_inputs
from modelyard.operators.features import scaled_column_names, standardize
from modelyard.runtime import MAX_BROADCAST_BYTES, ship_package

MAX_MODELS_PER_BATCH = 10_000
MAX_PYTHON_MODEL_BYTES = 128 * 2**20

# A classifier with more features than this loops over its weights instead of inlining them.
_MAX_INLINE_WEIGHTS = 128

# (run id, model) pairs. The model is None if the classifier has no feature model and can't score.
NamedModels = Iterable[tuple[str, ScoringModel | None]]


class PythonModel(Protocol):
    """A picklable object that predicts labels for a feature matrix with one row per record."""

    n_features: int

    def predict(self, features: np.ndarray) -> np.ndarray: ...


def predict(
    df: DataFrame, model: ScoringModel, output_col: str = "prediction"
) -> DataFrame:
    """Add each row's predicted label, which is null unless all its inputs are finite."""
    return predict_with_margins(df, model, output_col, "_margins").drop("_margins")


def predict_with_margins(
    df: DataFrame,
    model: ScoringModel,
    output_col: str = "prediction",
    margins: str = "margins",
) -> DataFrame:
    """Add the prediction and an array of margins in the classifier's class order."""
    scaled_cols = scaled_column_names(model.features)
    class_margins = _inline_margins(model.classifier, model.features.terms, scaled_cols)
    label = _predicted_label(
        model.classifier, class_margins, all_finite(model.features.inputs)
    )
    return (
        standardize(df, model.features, scaled_cols)
        .withColumns({output_col: label, margins: F.array(*class_margins)})
        .drop(*scaled_cols)
    )


def predict_with_probabilities(df: DataFrame, model: ScoringModel) -> DataFrame:
    """Add ``prediction``, per-class ``probabilities`` and their maximum as ``confidence``."""
    classes = range(len(model.classifier.classes))
    # Subtracting the largest margin prevents overflow in exp and gives the predicted class odds 1.
    odds = {
        f"_odds{k}": F.expr(f"exp(_margins[{k}] - array_max(_margins))")
        for k in classes
    }
    probabilities_sql = ", ".join(f"{name} * confidence" for name in odds)
    return (
        predict_with_margins(df, model, margins="_margins")
        .withColumns(odds)
        .withColumn("confidence", F.expr(f"1 / ({' + '.join(odds)})"))
        .withColumn("probabilities", F.expr(f"array({probabilities_sql})"))
        .drop("_margins", *odds)
    )


def predict_by_model_column(
    df: DataFrame, models: Mapping[Hashable, ScoringModel], model_col: str
) -> DataFrame:
    """Add ``prediction`` using the model identified by each row's ``model_col``.

    The prediction is null if the model is unknown or an input isn't finite.
    """
    input_cols = common_inputs(models.values())
    models_broadcast = broadcast_models(df.sparkSession, models)

    @F.arrow_udf("string")
    def predict_udf(model_keys: pa.Array, records: pa.Array) -> pa.Array:
        return predict_batch(
            models_broadcast.value, model_keys, as_matrix(records.flatten())
        )

    model_key = F.when(all_finite(input_cols), column(model_col))
    return df.withColumn(
        "prediction", predict_udf(model_key, F.struct(*map(column, input_cols)))
    )


def make_predict_function(model: Classifier | PythonModel) -> Callable[..., Column]:
    """Wrap a model in a column function that maps features to a string label.

    The function takes one array column or one scalar column per feature, and is fastest when they
    are passed by name. It returns null for null or non-finite features and fails on a feature count
    mismatch. A Python model is checked against the size limit and broadcast once.
    """
    n_features = model.n_features
    predict_udf = None if isinstance(model, Classifier) else _make_predict_udf(model)

    def predict_label(*features: Column | str) -> Column:
        if len(features) not in (1, n_features):
            raise ValueError(
                f"the model takes {n_features} features, not {len(features)}"
            )
        feature_array = (
            column(features[0])
            if len(features) == 1
            else F.array(*map(column, features))
        )
        values = feature_array.cast("array<double>")
        operands = _operands(features, n_features)
        size = F.array_size(values)
        size_error = F.raise_error(
            F.format_string(f"the model takes {n_features} features, not %d", size)
        )
        is_valid = F.when(size != n_features, size_error).otherwise(
            has_only_finite(values)
        )
        if predict_udf:
            return predict_udf(F.when(is_valid, values))
        if operands and n_features <= _MAX_INLINE_WEIGHTS:
            return _predicted_label(
                model, _inline_margins(model, terms(n_features, 1), operands), is_valid
            )
        return _predicted_label(model, _looped_margins(model, values), is_valid)

    return predict_label


def argmax_position(margins: Sequence[Column], is_valid: Column) -> Column:
    """Return the index of the first maximum margin, ignoring nulls, or null for an invalid row."""
    # Each margin appears twice and outside any branch, so Spark evaluates it once, in a separate
    # method small enough for the JIT. Adding null makes the result null for invalid rows.
    max_margin = F.greatest(*margins, F.lit(-math.inf)) + F.when(is_valid, 0.0)
    return F.array_position(F.array(*margins), max_margin).cast("int") - 1


def batch_models(models: NamedModels) -> Iterator[dict[str, ScoringModel | None]]:
    """Split models into batches small enough to broadcast, preserving their order."""
    batch, n_bytes = {}, 0
    for run_id, model in models:
        size = _weight_bytes(model) if model else 0
        if batch and (
            len(batch) >= MAX_MODELS_PER_BATCH or n_bytes + size > MAX_BROADCAST_BYTES
        ):
            yield batch
            batch, n_bytes = {}, 0
        batch[run_id], n_bytes = model, n_bytes + size
    yield batch


def broadcast_models(
    spark: SparkSession, models: Mapping[Hashable, ScoringModel]
) -> Broadcast:
    """Check the size limit, ship the package to the Python workers and broadcast the models."""
    if (n_bytes := sum(map(_weight_bytes, models.values()))) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"the models take {n_bytes:,} bytes; use fewer of them at a time"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(dict(models))


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert numeric Arrow columns to a matrix with one row per record and NaN for nulls."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in columns], dtype=float
    ).T


def predict_batch(
    models: Mapping[Hashable, ScoringModel], model_keys: pa.Array, values: np.ndarray
) -> pa.Array:
    """Within a task, score each row of ``values`` by its model key. Unknown keys yield null."""
    encoded = model_keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    labels = [None]
    label_indices = np.zeros(len(values), np.int32)
    for code, model_key in enumerate(encoded.dictionary.to_pylist()):
        if model := models.get(model_key):
            row_indices = np.flatnonzero(codes == code)
            class_indices = model.classifier.winners(
                model.features.expand(values[row_indices])
            )
            label_indices[row_indices] = len(labels) + class_indices
            labels += model.classifier.classes
    return pa.array(labels, pa.string()).take(label_indices)


def _operands(features: Sequence[Column | str], n_features: int) -> list[str] | None:
    """Return a SQL expression per feature, or None unless all columns are passed by name."""
    if not all(isinstance(feature, str) for feature in features):
        return None
    if len(features) == 1:
        return [f"get({quoted(features[0])}, {index})" for index in range(n_features)]
    return [quoted(feature) for feature in features]


def _inline_margins(
    classifier: Classifier, features: Sequence[Term], operands: Sequence[str]
) -> list[Column]:
    return [
        F.expr(
            polynomial_sql({(): intercept, **dict(zip(features, weights))}, operands)
        )
        for intercept, weights in zip(classifier.intercepts, classifier.weights)
    ]


def _looped_margins(classifier: Classifier, values: Column) -> list[Column]:
    def compute_margin(intercept: float, weights: Sequence[float]) -> Column:
        weight_array = F.expr(f"array({', '.join(map(double_sql, weights))})")
        products = F.zip_with(
            values, weight_array, lambda value, weight: value * weight
        )
        return F.aggregate(products, F.lit(float(intercept)), lambda acc, x: acc + x)

    return list(map(compute_margin, classifier.intercepts, classifier.weights))


def _predicted_label(
    classifier: Classifier, margins: list[Column], is_valid: Column
) -> Column:
    return F.get(F.lit(list(classifier.classes)), argmax_position(margins, is_valid))


def _weight_bytes(model: ScoringModel) -> int:
    return 8 * len(model.classifier.classes) * model.classifier.n_features


def _make_predict_udf(model: PythonModel) -> Callable[[Column], Column]:
    if len(pickled := cloudpickle.dumps(model)) > MAX_PYTHON_MODEL_BYTES:
        raise TooLargeError(
            f"the model takes {len(pickled):,} bytes, too many for every worker"
        )
    model_broadcast = SparkSession.active().sparkContext.broadcast(pickled)

    @F.arrow_udf("string")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(model_broadcast.value)
        for vectors in batches:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            predictions = np.full(len(vectors), None, dtype=object)
            if is_valid.any():
                matrix = (
                    vectors.flatten().to_numpy().reshape(-1, local_model.n_features)
                )
                predictions[is_valid] = np.asarray(local_model.predict(matrix)).astype(
                    str
                )
            yield pa.array(predictions, pa.string())

    return predict_udf
