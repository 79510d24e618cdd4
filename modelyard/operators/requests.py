"""Validate and score requests, each holding a list of input rows, in batch or streaming mode.

A request is valid if ``input_data`` has at least one row and every row holds exactly one finite
number per model input. A single invalid row fails the entire request.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, pairwise
from numbers import Real

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import InvalidRowsError
from modelyard.functions.vectors import elements, has_only_finite
from modelyard.models import ScoringModel, common_inputs
from modelyard.operators.scoring import (
    NamedModels,
    batch_models,
    predict_batch,
    predict,
    broadcast_models,
)

_ROWS_PER_SLICE = 16_384


def create_input_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[float]], input_cols: Sequence[str]
) -> DataFrame:
    """Validate in-memory rows and convert them to a typed DataFrame indexed by ``position``."""
    if len(rows) == 0:
        raise InvalidRowsError("there is no row to score")
    for position, row in enumerate(rows):
        if not isinstance(row, (list, tuple, np.ndarray)):
            raise InvalidRowsError("expected a list of rows, each a list of numbers")
        if len(row) != len(input_cols) or not all(map(_is_finite_number, row)):
            raise InvalidRowsError(
                f"row {position} isn't {len(input_cols)} finite numbers: {row!r}"
            )
    columns = dict(zip(input_cols, np.array(rows, dtype=float).T))
    positions = np.arange(len(rows), dtype=np.int32)
    return spark.createDataFrame(pa.table({"position": positions, **columns}))


def is_valid_request(n_inputs: int) -> Column:
    rows = F.col("input_data")
    all_valid = F.forall(
        rows, lambda row: has_only_finite(row) & (F.size(row) == n_inputs)
    )
    return rows.isNotNull() & (F.size(rows) > 0) & all_valid


def explode_request_rows(
    requests_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Explode each valid request's ``input_data`` into typed rows indexed by ``position``."""
    return (
        requests_df.filter(is_valid_request(len(input_cols)))
        .select("*", F.posexplode("input_data").alias("position", "_row"))
        .select("*", *elements("_row", input_cols))
        .drop("input_data", "_row")
    )


def score_requests(requests_df: DataFrame, model: ScoringModel) -> DataFrame:
    """Score valid requests, returning one row per input row with its position and prediction."""
    input_cols = model.features.inputs
    return predict(explode_request_rows(requests_df, input_cols), model).drop(
        *input_cols
    )


def failed_requests(requests_df: DataFrame, n_inputs: int) -> DataFrame:
    """Return invalid requests with n_bad_rows and the position and reason of the first invalid row.

    The reason is no_rows, null_row, wrong_width or bad_value.
    """

    def validate_row(row: Column, position: Column) -> Column:
        reason = (
            F.when(row.isNull(), "null_row")
            .when(F.size(row) != n_inputs, "wrong_width")
            .when(~has_only_finite(row), "bad_value")
        )
        return F.struct(reason.alias("reason"), position.alias("position"))

    errors = F.filter(
        F.transform("input_data", validate_row), lambda row: row["reason"].isNotNull()
    )
    first_error = F.get("_problems", 0)
    return (
        requests_df.filter(~is_valid_request(n_inputs))
        .withColumn("_problems", errors)
        .withColumns(
            {
                "reason": F.coalesce(first_error["reason"], F.lit("no_rows")),
                "position": first_error["position"],
                "n_bad_rows": F.coalesce(F.array_size("_problems"), F.lit(0)),
            }
        )
        .drop("_problems")
    )


def route_requests(
    requests_df: DataFrame, models: NamedModels, default_run_id: str, n_inputs: int
) -> DataFrame:
    """Score each request with the model given by its ``model_run_id``, or the default if null.

    Adds ``status`` (ok, unknown_model, no_feature_model or bad_input) and ``predictions``, one
    label per input row. Requests are scored whole in Arrow batches to avoid an explode and shuffle.
    The models must take ``n_inputs`` inputs and be sorted by ascending run id. Each batch of models
    serves its own id range, so no task holds more than one batch.
    """
    run_id, scored_dfs = F.col("model_run_id"), []
    pending_df = requests_df.withColumn(
        "model_run_id", F.coalesce(run_id, F.lit(default_run_id))
    )
    for batch, next_batch in pairwise(chain(batch_models(models), [None])):
        in_range = run_id < min(next_batch) if next_batch else F.lit(True)
        scored_dfs.append(
            _route_to_models(pending_df.filter(in_range), batch, n_inputs)
        )
        pending_df = pending_df.filter(~in_range)
    return reduce(DataFrame.union, scored_dfs)


def _route_to_models(
    requests_df: DataFrame, models: Mapping[str, ScoringModel | None], n_inputs: int
) -> DataFrame:
    scoring_models = {run_id: model for run_id, model in models.items() if model}
    if scoring_models and len(common_inputs(scoring_models.values())) != n_inputs:
        raise ValueError(f"expected models that take {n_inputs} inputs")
    models_broadcast = broadcast_models(requests_df.sparkSession, scoring_models)

    @F.arrow_udf("array<string>")
    def predict_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for run_ids, input_data in batches:
            yield _predict_label_lists(
                models_broadcast.value, n_inputs, run_ids, input_data
            )

    status = (
        F.when(~F.col("model_run_id").isin(list(models)), "unknown_model")
        .when(~F.col("model_run_id").isin(list(scoring_models)), "no_feature_model")
        .when(is_valid_request(n_inputs), "ok")
        .otherwise("bad_input")
    )
    valid_input = F.when(F.col("status") == "ok", F.col("input_data"))
    validated_df = requests_df.withColumn("status", status)
    return validated_df.withColumn(
        "predictions", predict_udf("model_run_id", valid_input)
    )


def _predict_label_lists(
    models: Mapping[str, ScoringModel],
    n_inputs: int,
    run_ids: pa.Array,
    input_data: pa.Array,
) -> pa.Array:
    lengths = input_data.value_lengths().fill_null(0).to_numpy()
    values = input_data.flatten().flatten().to_numpy().reshape(-1, n_inputs)
    model_keys = run_ids.take(np.repeat(np.arange(len(input_data)), lengths))
    # A request may hold any number of rows, so expand features one slice at a time to bound memory.
    slices = (
        slice(i, i + _ROWS_PER_SLICE)
        for i in range(0, len(values) + 1, _ROWS_PER_SLICE)
    )
    labels = pa.concat_arrays(
        [predict_batch(models, model_keys[rows], values[rows]) for rows in slices]
    )
    offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, labels, mask=input_data.is_null())


def _is_finite_number(value: object) -> bool:
    return (
        isinstance(value, Real) and not isinstance(value, bool) and math.isfinite(value)
    )
