"""Schema conventions and row keys shared by all operators on document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id:bigint,tag:bigint>"

_FRACTION_RESOLUTION = 2**40


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("tag")).alias("row")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(doc_id(), text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row`` and ``text``, for operators that join their results back to the input."""
    return docs.select(row_key(), text())


def temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    return "_" * (1 + max(map(len, docs.columns)))


def sample(docs: DataFrame, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the documents by id hash, independent of partitioning."""
    return docs.filter(
        F.pmod(F.xxhash64(doc_id()), F.lit(_FRACTION_RESOLUTION))
        < fraction * _FRACTION_RESOLUTION
    )
