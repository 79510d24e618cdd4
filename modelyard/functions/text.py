"""Helpers for column names and string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_blank(text: Column | str) -> Column:
    """Return true for empty or whitespace-only strings."""
    return ~column(text).rlike(r"\S")


def strip_trailing_slashes(path: Column | str) -> Column:
    return F.rtrim(column(path), F.lit("/"))
