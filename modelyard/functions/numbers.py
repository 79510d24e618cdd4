"""Finiteness checks and strict number parsing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.text import column, quoted

# Patterns for decimals (with optional sign and exponent) and integers.
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"


def is_finite(col_name: str) -> Column:
    """Return true unless the column is null, NaN or infinite."""
    return all_finite([col_name])


def all_finite(col_names: Sequence[str]) -> Column:
    """Return true if all the columns are finite.

    Spark orders NaN above infinity, so plain comparisons suffice and can be pushed down to Parquet.
    """
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
            for name in map(quoted, col_names)
        )
    )


def finite_or_null(value: Column | str) -> Column:
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_double(col_name: str) -> Column:
    """Parse a decimal, NaN, Infinity or -Infinity, ignoring surrounding whitespace; null if invalid."""
    return _cast_if_matching(
        col_name, rf"\s*(?:{DECIMAL_PATTERN}|NaN|-?Infinity)\s*", "double"
    )


def parse_integer(col_name: str, data_type: str = "bigint") -> Column:
    """Parse a base-10 integer, returning null if it is invalid or overflows ``data_type``."""
    return _cast_if_matching(col_name, INTEGER_PATTERN, data_type)


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def _cast_if_matching(col_name: str, pattern: str, data_type: str) -> Column:
    col_sql = quoted(col_name)
    return F.expr(
        rf"if({col_sql} RLIKE r'^{pattern}\z', try_cast({col_sql} AS {data_type}), NULL)"
    )
