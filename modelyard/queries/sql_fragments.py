"""Shared DuckDB SQL fragments, written as straightforward reference implementations."""

from modelyard.flowers import (
    DEPLOYED_CLASSIFIER_RUN,
    DEPLOYED_FEATURE_RUN,
    MEASUREMENTS,
)

INPUTS = ", ".join(MEASUREMENTS)
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def all_finite(values: str) -> str:
    """Build a predicate that checks a list has no null, NaN or infinite elements."""
    return f"len(list_filter({values}, lambda x: isfinite(x))) = len({values})"


def usable(source: str) -> str:
    """Filter to rows with four finite measurements and add them as the list column ``x``."""
    return f"(SELECT * FROM (SELECT *, [{INPUTS}] AS x FROM {source}) WHERE {all_finite('x')})"


def parse_number(text: str) -> str:
    pattern = rf"\s*({DECIMAL}|NaN|-?Infinity)\s*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def month(timestamp: str) -> str:
    return f"coalesce(strftime({timestamp}, '%Y-%m'), 'unknown')"


def unpivot_measurements(source: str, values: str = "x") -> str:
    """Unpivot measurements into rows with ``input_name``, ``position`` and ``value``."""
    return f"""(
        SELECT *, unnest({list(MEASUREMENTS)}) AS input_name, unnest([0, 1, 2, 3]) AS position,
               unnest({values}) AS value
        FROM {source})"""


def monomials(values: str, degree: int | str) -> str:
    """Build the list of monomials of four values. The base-5 digits of ``e`` are the exponents."""
    powers = ["e % 5", "e // 5 % 5", "e // 25 % 5", "e // 125"]
    product = " * ".join(
        f"pow({values}[{i + 1}], {power})" for i, power in enumerate(powers)
    )
    encoded_terms = (
        f"list_filter(range(1, 625), lambda e: {' + '.join(powers)} <= {degree})"
    )
    return f"list_transform({encoded_terms}, lambda e: {product})"


def standardized(source: str, fit_condition: str = "true") -> str:
    """Add ``z``, the z-scores of ``x`` using statistics from rows matching ``fit_condition``."""
    window = f"FILTER (WHERE {fit_condition}) OVER ()"
    z_scores = (
        f"coalesce((x[{i}] - avg(x[{i}]) {window}) / nullif(stddev_samp(x[{i}]) {window}, 0), 0)"
        for i in range(1, 5)
    )
    return f"(SELECT *, [{', '.join(z_scores)}] AS z FROM {source})"


_SAVED_Z = (
    "list_transform(x, lambda v, i: coalesce((v - means[i]) / nullif(stds[i], 0), 0))"
)
_BY_DEGREE = " ".join(
    f"WHEN {degree} THEN {monomials('z', degree)}" for degree in range(1, 5)
)


def featurized(source: str) -> str:
    """Add ``z`` and ``features`` by the deployed feature model."""
    return f"""(
        SELECT *, {monomials("z", 3)} AS features
        FROM (SELECT r.*, {_SAVED_Z} AS z
              FROM {source} r JOIN feature_models f ON f.run_id = '{DEPLOYED_FEATURE_RUN}'))"""


def featurized_by_each_model(source: str) -> str:
    """One row per row and saved feature model, with its ``run_id`` and ``features``."""
    return f"""(
        SELECT *, CASE degree {_BY_DEGREE} END AS features
        FROM (SELECT r.*, f.run_id, f.degree, {_SAVED_Z} AS z FROM {source} r, feature_models f))"""


def classified(source: str) -> str:
    """Add ``margins`` and ``prediction`` to rows with features and a classifier's columns."""
    return f"""(
        SELECT *, classes[list_position(margins, list_max(margins))] AS prediction
        FROM (SELECT *, list_transform(weights, lambda w, k: intercepts[k] + list_sum(
                            list_transform(w, lambda weight, j: weight * features[j]))) AS margins
              FROM {source}))"""


def scored(
    source: str, join_condition: str = f"c.run_id = '{DEPLOYED_CLASSIFIER_RUN}'"
) -> str:
    """Score the list ``x`` with each saved classifier ``c`` that matches ``join_condition``."""
    return classified(f"""(
        SELECT *, CASE degree {_BY_DEGREE} END AS features
        FROM (SELECT r.*, c.*, f.degree, {_SAVED_Z} AS z
              FROM {source} r
              JOIN classifier_models c ON {join_condition}
              JOIN feature_models f ON f.run_id = c.feature_run_id))""")


def label_scores(source: str, group_expr: str = "0") -> str:
    """Compute counts and F1 per ``grp`` and label from the ``class`` and ``prediction`` columns."""
    return f"""(
        SELECT grp, label,
               count(*) FILTER (WHERE label = class) AS n_true,
               count(*) FILTER (WHERE label = prediction) AS n_predicted,
               count(*) FILTER (WHERE class = prediction) AS n_correct,
               2 * n_correct / (n_true + n_predicted) AS f1
        FROM (SELECT {group_expr} AS grp, class, prediction,
                     unnest(list_distinct([class, prediction])) AS label
              FROM {source})
        GROUP BY grp, label)"""


USABLE = usable("specimens")
LABELLED = f"(SELECT * FROM {USABLE} WHERE class IS NOT NULL)"

CSV_FIELDS = r"""(
    SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                             lambda f: nullif(trim(f, '"'), '')) AS fields
    FROM specimen_lines WHERE regexp_matches(line, '\S'))"""

RAW_ROWS = f"""(
    SELECT line_id,
           {", ".join(f"{parse_number(f'fields[{i}]')} AS {m}" for i, m in enumerate(MEASUREMENTS, 1))},
           fields[5] AS class
    FROM {CSV_FIELDS})"""

FEATURE_ROWS = rf"""(
    SELECT line_id, file_name, NOT regexp_matches(line, '\S') AS is_blank,
           doc IS NOT NULL AS is_object, doc ->> 'class' AS class,
           {", ".join(f"TRY_CAST(doc ->> '{m}' AS DOUBLE) AS {m}" for m in MEASUREMENTS)},
           CASE doc ->> '$.features.type'
               WHEN '1' THEN stored
               WHEN '0' THEN list_transform(
                   range((doc ->> '$.features.size')::INT),
                   lambda i: coalesce(stored[list_position(indices, i)], 0))
           END AS features
    FROM (SELECT *, CASE WHEN json_valid(line) AND trim(line) LIKE '{{%' THEN line::JSON END AS doc,
                 (doc ->> '$.features.values[*]')::DOUBLE[] AS stored,
                 (doc ->> '$.features.indices[*]')::BIGINT[] AS indices
          FROM feature_lines))"""

IS_VALID_REQUEST = f"""coalesce(len(input_data) > 0 AND len(input_data) = len(
    list_filter(input_data, lambda r: len(r) = 4 AND {all_finite("r")})), false)"""

DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM score_requests)"


def request_rows(requests: str) -> str:
    """Explode each valid request into one row per input ``x``, with its position."""
    return f"""(
        SELECT * EXCLUDE (input_data), unnest(input_data) AS x,
               unnest(range(len(input_data)))::INT AS position
        FROM {requests} WHERE {IS_VALID_REQUEST})"""


LATEST_POINTS = """(
    SELECT DISTINCT ON (run_id, key) run_id, key, step, ts_ms, value
    FROM run_metrics ORDER BY step DESC, ts_ms DESC, value DESC)"""


def logged_value(table: str, key: str, run_id: str = "r.run_id") -> str:
    """Look up a run's value for ``key`` in a parameter, tag or latest-metrics table."""
    return f"(SELECT max(value) FROM {table} t WHERE t.run_id = {run_id} AND t.key = '{key}')"
