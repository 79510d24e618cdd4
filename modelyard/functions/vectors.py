"""Helpers for ``array<double>`` columns, the vector representation used by all operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.text import column, quoted

# Type codes that Spark uses to serialize ML vectors.
_SPARSE, _DENSE = 0, 1


def has_only_finite(values: Column | str) -> Column:
    """Return true for a non-empty array without null, NaN or infinite elements."""
    values = column(values)
    # array_contains returns null instead of false if an element is null, and NaN sorts highest.
    all_finite = ~F.array_contains(values, -math.inf) & (F.array_max(values) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def elements(col_name: str, output_cols: Sequence[str]) -> list[Column]:
    """Extract the leading array elements into ``output_cols``. Out-of-bounds elements are null."""
    return [
        F.expr(f"get({quoted(col_name)}, {index}) AS {quoted(output_col)}")
        for index, output_col in enumerate(output_cols)
    ]


def stored_vector_size(col_name: str) -> Column:
    """Return the length of a ``struct<type, size, indices, values>`` vector, or null if malformed."""
    vector_type, size, indices, values = _stored_fields(col_name)
    return F.expr(f"""
        CASE WHEN {vector_type} = {_DENSE} THEN array_size({values})
             WHEN {vector_type} = {_SPARSE} AND array_size({indices}) = array_size({values})
                  AND forall({_zero_runs_sql(col_name)}, gap -> gap >= 0) THEN {size}
        END""")


def stored_vector_values(col_name: str) -> Column:
    """Convert a stored vector to a dense array.

    Validate its size first, because a sparse vector can declare an arbitrary length.
    """
    vector_type, _, _, values = _stored_fields(col_name)
    entry = f"if(i < array_size({values}), array({values}[i]), array())"
    segments = f"transform({_zero_runs_sql(col_name)}, (gap, i) -> concat(array_repeat(0D, int(gap)), {entry}))"
    return F.expr(f"if({vector_type} = {_DENSE}, {values}, flatten({segments}))")


def _stored_fields(col_name: str) -> list[str]:
    return [
        f"{quoted(col_name)}.{field}" for field in ("type", "size", "indices", "values")
    ]


def _zero_runs_sql(col_name: str) -> str:
    """Build SQL that counts a sparse vector's zeros before each entry and after the last."""
    _, size, indices, _ = _stored_fields(col_name)
    gap = f"bigint(at) - coalesce(get({indices}, i - 1), -1) - 1"
    return f"transform(array_append({indices}, {size}), (at, i) -> {gap})"
