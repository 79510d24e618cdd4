"""Parse and serialize tracking folder files, represented as rows of ``path`` and ``content``.

A run's files are stored under ``EXPERIMENT/RUN/``: its record in ``meta.yaml``, one file per key
under ``params/``, ``tags/`` and ``metrics/``, and model files pending upload under ``staged/``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_integer
from modelyard.functions.text import is_blank

RECORD_FILE = "meta.yaml"

# The experiment and run record fields stored in the tracking tables, and their types.
EXPERIMENT_FIELDS = {
    "experiment_id": "string",
    "name": "string",
    "artifact_location": "string",
    "lifecycle_stage": "string",
}
RUN_FIELDS = {
    "run_id": "string",
    "experiment_id": "string",
    "status": "int",
    "start_time": "bigint",
    "end_time": "bigint",
    "artifact_uri": "string",
    "lifecycle_stage": "string",
    "user_id": "string",
    "source_type": "int",
}
_OPTIONAL_FIELDS = ("end_time", "user_id", "source_type")

# A metric line: timestamp in milliseconds, value and step.
_POINT = (
    rf"^\s*{INTEGER_PATTERN}\s+(?:{DECIMAL_PATTERN}|nan|-?inf)\s+{INTEGER_PATTERN}\s*\z"
)

# Strings that need no quotes in a record, unless YAML would parse them as null or a boolean.
_PLAIN_SCALAR = r"^[\p{L}/](?:[\p{L}\d_./:@'+-]*[\p{L}\d_/])?\z"
_KEYWORD = r"(?i)^(?:null|true|false|yes|no|on|off|y|n)\z"
# Characters unsafe in a one-line single-quoted scalar, and the escaped double-quoted form for them.
_NEEDS_ESCAPES = r"['\x00-\x1f]"
_ESCAPED = r'(?s)^"[^\\]*\\.*"\z'


def filter_section_files(files_df: DataFrame, section: str) -> DataFrame:
    """Return the files matching ``EXPERIMENT/RUN/section/KEY``, adding run_folder, run_id and key.

    The key may contain slashes. A more deeply nested folder with the same name is not a section.
    """
    segments = F.split("path", "/", 4)
    key = F.get(segments, 3)
    return files_df.filter(
        F.col("path").contains(f"/{section}/")
        & (F.get(segments, 2) == section)
        & (key != "")
    ).withColumns(
        {"run_folder": _run_folder(), "run_id": F.get(segments, 1), "key": key}
    )


def parse_run_records(files_df: DataFrame) -> DataFrame:
    """Parse each run's record file, adding run_folder, its typed fields and ``is_whole``.

    Missing or unparsable fields are null. ``is_whole`` is true if no required field is null.
    """
    return _parse_records(files_df, RUN_FIELDS, depth=2).withColumn(
        "run_folder", _run_folder()
    )


def parse_experiment_records(files_df: DataFrame) -> DataFrame:
    """Parse each ``EXPERIMENT/meta.yaml`` file, adding its fields and ``is_whole``."""
    return _parse_records(files_df, EXPERIMENT_FIELDS, depth=1)


def parse_metric_lines(files_df: DataFrame) -> DataFrame:
    """Parse non-blank metric lines into path, line, the metric columns and an ``is_good`` flag."""
    fields = F.col("fields")
    metric_cols = {
        "ts_ms": fields[0].try_cast("bigint"),
        "value": fields[1].try_cast("double"),
        "step": fields[2].try_cast("bigint"),
    }
    tokens = F.regexp_extract_all("line", F.lit(r"\S+"), 0)
    return (
        filter_section_files(files_df, "metrics")
        .select(
            "path", "run_id", "key", F.explode(F.split("content", "\n")).alias("line")
        )
        .filter(~is_blank("line"))
        .withColumn("fields", F.when(F.col("line").rlike(_POINT), tokens))
        .withColumns(metric_cols)
        .withColumn("is_good", F.col("ts_ms").isNotNull() & F.col("step").isNotNull())
        .drop("fields")
    )


def serialize_record(fields: Mapping[str, str]) -> Column:
    """Serialize ``fields`` into a ``content`` column of ``field: value`` lines, sorted by field."""

    def format_line(name: str) -> Column:
        value = _quote(name) if fields[name] == "string" else F.col(name).cast("string")
        return F.concat(
            F.lit(f"{name}: "), F.coalesce(value, F.lit("null")), F.lit("\n")
        )

    return F.concat(*map(format_line, sorted(fields))).alias("content")


def _run_folder() -> Column:
    return F.substring_index("path", "/", 2)


def _parse_records(
    files_df: DataFrame, fields: Mapping[str, str], depth: int
) -> DataFrame:
    path = F.col("path")
    path_suffix = F.get(F.split(path, "/", depth + 1), depth)
    integer_fields = {
        name: dtype for name, dtype in fields.items() if dtype != "string"
    }
    not_null_checks = [
        f"{name} IS NOT NULL" for name in fields if name not in _OPTIONAL_FIELDS
    ]
    return (
        files_df.filter(path.endswith(RECORD_FILE) & (path_suffix == RECORD_FILE))
        .withColumns({name: _first_value(name) for name in fields})
        .withColumns({name: _unquote(name) for name in fields})
        .withColumns(
            {name: parse_integer(name, dtype) for name, dtype in integer_fields.items()}
        )
        .withColumn("is_whole", F.expr(" AND ".join(not_null_checks)))
    )


def _first_value(field: str) -> Column:
    return F.expr(
        rf"get(regexp_extract_all(content, r'(?md)^{field}: (.*?)\r?$', 1), 0)"
    )


def _quote(name: str) -> Column:
    text = F.col(name)
    as_json = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    is_plain = (
        text.rlike(_PLAIN_SCALAR) & ~text.rlike(_KEYWORD) & (name != "experiment_id")
    )
    return (
        F.when(is_plain, text)
        .when(
            text.rlike(_NEEDS_ESCAPES), F.replace(as_json, F.lit("'"), F.lit(r"\u0027"))
        )
        .otherwise(F.concat(F.lit("'"), text, F.lit("'")))
    )


def _unquote(name: str) -> Column:
    unquoted_sql = f"substring({name}, 2, length({name}) - 2)"
    unescaped = F.expr(f"get(from_json('[' || {name} || ']', 'array<string>'), 0)")
    return F.coalesce(
        F.when(F.col(name).rlike(_ESCAPED), unescaped),
        F.expr(rf"if({name} LIKE '\'%\'', {unquoted_sql}, nullif({name}, 'null'))"),
    )
