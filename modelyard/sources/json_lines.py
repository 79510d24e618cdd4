"""Parse JSON Lines with an explicit schema, without failing on malformed lines or vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from modelyard.functions.text import column, is_blank, quoted
from modelyard.functions.vectors import (
    has_only_finite,
    stored_vector_size,
    stored_vector_values,
)
from modelyard.sources.datasets import Dataset

FEATURE_PROBLEMS = (
    "blank",
    "broken",
    "no_vector",
    "wrong_width",
    "not_finite",
    "unlabelled",
)

# A vector of this size takes 128 MB as a dense array.
MAX_VECTOR_SIZE = 2**24


def parse_json_lines(
    lines_df: DataFrame, schema: StructType, width: int | None = None
) -> DataFrame:
    """Parse ``line`` and add the schema's columns, ``is_object`` and each vector's ``NAME_size``.

    Vectors are converted to dense arrays. They are null if they are neither dense nor sparse, or if
    their size differs from ``width`` (or exceeds ``MAX_VECTOR_SIZE`` when no width is given). A
    line that isn't exactly one complete JSON object has ``is_object`` false and nulls in all the
    schema's columns.
    """
    vector_cols = [
        field.name for field in schema if isinstance(field.dataType, VectorUDT)
    ]
    storage_fields = [
        StructField(f.name, VectorUDT.sqlType()) if f.name in vector_cols else f
        for f in schema
    ]
    # The parser ignores anything after a line's first value. Wrapping the line in an array with a
    # trailing sentinel forces a full parse. The sentinel is the line's hash, so it can't be forged.
    parsed_array = F.from_json(
        F.concat(
            F.lit("["), "line", F.lit(',{"_seal":'), F.xxhash64("line"), F.lit("}]")
        ),
        ArrayType(StructType(storage_fields).add("_seal", LongType())),
        {"allowSingleQuotes": "false"},
    )
    has_sentinel = "array_size(_rows) = 2 AND get(_rows, 1)._seal = xxhash64(line)"
    # Parsing "NaN" as a number also accepts an unquoted NaN, so such lines get a strict parse too.
    needs_strict_parse = " OR ".join(
        f"contains(line, '{token}')" for token in ("NaN", "Infinity", "INF")
    )
    is_strict_json = f"NOT ({needs_strict_parse}) OR json_object_keys(line) IS NOT NULL"

    def to_dense_array(name: str) -> Column:
        size = column(f"{name}_size")
        is_valid_size = size <= MAX_VECTOR_SIZE if width is None else size == width
        return F.when(is_valid_size, stored_vector_values(name))

    return (
        lines_df.withColumn("_rows", parsed_array)
        .selectExpr(
            "*",
            f"if({has_sentinel} AND ({is_strict_json}), get(_rows, 0), NULL) AS _row",
        )
        .selectExpr(
            *map(quoted, lines_df.columns), "_row.*", "_row IS NOT NULL AS is_object"
        )
        .drop("_seal")
        .withColumns({f"{name}_size": stored_vector_size(name) for name in vector_cols})
        .withColumns({name: to_dense_array(name) for name in vector_cols})
    )


def read_json_lines(dataset: Dataset, width: int | None = None) -> DataFrame:
    """Read a dataset's non-blank lines and parse them with ``parse_json_lines``."""
    schema = dataset.load_schema()
    return parse_json_lines(
        dataset.read_lines().filter(~is_blank("line")), schema, width
    )


def feature_problem(
    width: int, label_col: str | None = None, features_col: str = "features"
) -> Column:
    """Validate a parsed line as classifier input.

    Returns the first of ``FEATURE_PROBLEMS`` that applies, or null if the line is valid. Omit
    ``label_col`` to validate for scoring, which doesn't require a label.
    """
    values = column(features_col)
    size = column(f"{features_col}_size")
    problem = (
        F.when(
            ~F.col("is_object"), F.when(is_blank("line"), "blank").otherwise("broken")
        )
        .when(size.isNull(), "no_vector")
        .when(size != width, "wrong_width")
        .when(~has_only_finite(values), "not_finite")
    )
    return (
        problem.when(column(label_col).isNull(), "unlabelled") if label_col else problem
    )
