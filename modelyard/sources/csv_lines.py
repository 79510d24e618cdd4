"""Permissive parsing and strict per-line validation of headerless CSV with a declared schema.

Lines are split with built-in functions because Spark's CSV source fails the job on a single line
with very many fields, accepts "5d" or "0x1p3" as numbers and doesn't report why a line is invalid.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from modelyard.functions.numbers import all_finite, parse_double
from modelyard.functions.text import column, is_blank, quoted
from modelyard.runtime import filter_without_pushdown

# Matches a field and its trailing comma. Quotes inside a quoted field are escaped by doubling.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Matches numbers that are guaranteed to parse to a finite value.
_PLAIN_NUMBER = r"-?\d{1,300}+(?:\.\d*+)?"

# Callback that writes parsed rows and returns the invalid lines. Only invalid rows have a ``line``.
RowFilter = Callable[[DataFrame], DataFrame]


def parse_csv_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column of a batch or stream into schema columns, keeping malformed rows.

    Blank lines are skipped and extra fields dropped. An empty, missing or unparsable field becomes
    null without affecting other columns, regardless of the schema's nullability.
    """
    parsed_df = _with_fields(df.filter(~is_blank("line")), schema)
    return parsed_df.drop("_fields", *_text_names(schema))


def split_usable_lines(
    df: DataFrame,
    schema: StructType,
    inputs: Sequence[str],
    row_filter: RowFilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split non-blank lines into parsed rows with all-finite inputs and unparsed invalid lines.

    Nearly all lines contain plain numbers, so a regex prefilter finds invalid lines far more
    cheaply than reparsing everything. This still needs a second scan, unless the job writes its
    rows through ``row_filter``, in which case only the lines it returns are checked.
    """
    raw_df = (
        row_filter(_parse_inputs_or_keep_line(df, schema, inputs)) if row_filter else df
    )
    patterns = (_PLAIN_NUMBER if name in inputs else '[^,"]*+' for name in schema.names)
    suspect_df = raw_df.filter(~F.col("line").rlike(rf"^{','.join(patterns)}\z"))
    valid_df = filter_without_pushdown(parse_csv_lines(df, schema), all_finite(inputs))
    invalid_df = filter_without_pushdown(
        parse_csv_lines(suspect_df, schema), ~all_finite(inputs)
    )
    return valid_df, invalid_df.select(*map(column, df.columns))


def check_csv_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line against the schema, enforcing its not-null constraints.

    Adds the schema's columns and ``verdict`` (good, bad or ignored). Bad lines have a ``reason``:
    too_few_fields, too_many_fields, or the error for the first invalid field (empty, not_a_number,
    not_finite or wrong_type). For field errors, ``column_name`` identifies the field.
    """
    field_errors = ", ".join(map(_field_error_sql, _text_names(schema), schema))
    reason = f"""
        CASE WHEN _is_blank THEN NULL
             WHEN size(_fields) < {len(schema)} THEN 'too_few_fields'
             WHEN size(_fields) > {len(schema)} THEN 'too_many_fields'
             ELSE coalesce({field_errors}) END"""
    error_index = F.expr(f"int(array_position(array({field_errors}), reason)) - 1")
    column_name = F.when(
        F.col("reason").isNotNull(), F.get(F.lit(schema.names), error_index)
    )
    verdict = F.expr("if(_is_blank, 'ignored', if(reason IS NULL, 'good', 'bad'))")
    return (
        _with_fields(df, schema)
        .withColumn("_is_blank", is_blank("line"))
        .withColumn("reason", F.expr(reason))
        .withColumns({"column_name": column_name, "verdict": verdict})
        .drop("_is_blank", "_fields", *_text_names(schema))
    )


def _parse_inputs_or_keep_line(
    df: DataFrame, schema: StructType, inputs: Sequence[str]
) -> DataFrame:
    """Parse non-blank lines, keeping the inputs for valid rows and ``line`` for invalid rows."""
    fields_df = _with_fields(df, schema).drop("_fields", *_text_names(schema))
    # Filtering after the parser also keeps its generated method small enough for the JIT.
    parsed_df = filter_without_pushdown(fields_df, ~is_blank("line"))
    is_valid = all_finite(inputs)
    input_columns = {name: F.when(is_valid, column(name)) for name in inputs}
    return parsed_df.withColumns(
        {**input_columns, "line": F.when(~is_valid, F.col("line"))}
    )


def _text_names(schema: StructType) -> list[str]:
    return [f"_text{i}" for i in range(len(schema))]


def _with_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``_fields`` array, plus a temporary text column and a typed column for each field."""
    quoted_split = f"regexp_extract_all(concat(line, ','), r'{_FIELD}', 1)"
    fields_sql = f"""if(contains(line, '"'), {quoted_split}, split(line, ',', {len(schema) + 1}))"""
    text_cols = _text_names(schema)
    return (
        df.withColumn("_fields", F.expr(fields_sql))
        .withColumns(
            {col: _unquote(f"get(_fields, {i})") for i, col in enumerate(text_cols)}
        )
        .withColumns(
            {
                field.name: _cast_field(col, field)
                for col, field in zip(text_cols, schema)
            }
        )
    )


def _unquote(field: str) -> Column:
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') AND {field} LIKE '"%"' THEN {unescaped}
             ELSE {field} END""")


def _cast_field(text: str, field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parse_double(text)
    return column(text).try_cast(field.dataType)


def _field_error_sql(text: str, field: StructField) -> str:
    value = quoted(field.name)
    empty_error = "NULL" if field.nullable else "'empty'"
    if field.dataType != DoubleType():
        return f"if({text} IS NULL, {empty_error}, if({value} IS NULL, 'wrong_type', NULL))"
    return f"""
        CASE WHEN {text} IS NULL THEN {empty_error}
             WHEN {value} IS NULL THEN 'not_a_number'
             WHEN abs({value}) >= double('inf') THEN 'not_finite' END"""
