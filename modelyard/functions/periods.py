"""Calendar periods and durations for UTC timestamps stored as ``timestamp_ntz``."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.text import column, quoted

UNKNOWN_MONTH = "unknown"


def timestamp_literal(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp as ``YYYY-MM``, or ``unknown`` if it is null."""
    year_month = f"substring_index(string(date({quoted(timestamp_col)})), '-', 2)"
    return F.expr(f"coalesce({year_month}, '{UNKNOWN_MONTH}')")


def milliseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, with microsecond precision."""
    seconds = (column(end) - column(start)).cast("decimal(20,6)")
    return (seconds * 1000).cast("double")
