"""Tests for parsing JSON Lines records that contain feature vectors."""

import pytest

from modelyard.flowers import FLOWERS
from modelyard.sources.json_lines import feature_problem, parse_json_lines
from tests.examples import INF, NAN


def make_vector_line(fields: str) -> str:
    return f'{{"class":"a","features":{{{fields}}}}}'


DENSE_LINE = make_vector_line('"type":1,"values":[1,2.5,-3]')

# Synthetic cases, some intentionally malformed: (input line, expected vector, expected problem).
CASES = [
    (DENSE_LINE, [1.0, 2.5, -3.0], None),
    (
        make_vector_line('"values":[7],"size":3,"indices":[1],"type":0'),
        [0.0, 7.0, 0.0],
        None,
    ),
    (
        make_vector_line('"type":0,"size":3,"indices":[0,2],"values":[1,2]'),
        [1.0, 0.0, 2.0],
        None,
    ),
    (
        make_vector_line('"type":0,"size":3,"indices":[],"values":[]'),
        [0.0, 0.0, 0.0],
        None,
    ),
    (' { "note" : [{"x": "}"}] , ' + DENSE_LINE[1:] + " ", [1.0, 2.5, -3.0], None),
    ('{"sepal_width_cm":"wide",' + DENSE_LINE[1:], [1.0, 2.5, -3.0], None),
    ('{"sepal_width_cm":{"cm":[3]},' + DENSE_LINE[1:], [1.0, 2.5, -3.0], None),
    (DENSE_LINE.replace('"a"', "null"), [1.0, 2.5, -3.0], "unlabelled"),
    (
        make_vector_line('"type":1,"values":["NaN",1,"-Infinity"]'),
        [NAN, 1.0, -INF],
        "not_finite",
    ),
    (make_vector_line('"type":1,"values":[1,"Infinity"]'), [1.0, INF], "wrong_width"),
    (
        make_vector_line('"type":0,"size":3,"indices":[3],"values":[1]'),
        None,
        "no_vector",
    ),
    (
        make_vector_line('"type":0,"size":3,"indices":[1,0],"values":[1,2]'),
        None,
        "no_vector",
    ),
    (
        make_vector_line('"type":0,"size":3,"indices":[1],"values":[]'),
        None,
        "no_vector",
    ),
    (make_vector_line('"type":0,"indices":[1],"values":[1]'), None, "no_vector"),
    (make_vector_line('"type":2,"values":[1,2,3]'), None, "no_vector"),
    (make_vector_line('"type":1,"values":[1,"two",3]'), None, "no_vector"),
    ('{"features":[1,2,3],"class":"a"}', None, "no_vector"),
    ("{}", None, "no_vector"),
    (DENSE_LINE[:-1], None, "broken"),
    (DENSE_LINE[:20], None, "broken"),
    (DENSE_LINE + DENSE_LINE, None, "broken"),
    (f"{DENSE_LINE},{DENSE_LINE}", None, "broken"),
    (DENSE_LINE + ',"x":1', None, "broken"),
    (DENSE_LINE + ',"end":true}garbage', None, "broken"),
    (DENSE_LINE + ',{"_seal":0}]}', None, "broken"),
    (DENSE_LINE + "]}", None, "broken"),
    (DENSE_LINE + '],"rows":[' + DENSE_LINE, None, "broken"),
    (DENSE_LINE[:-1] + ',"note":[1', None, "broken"),
    (make_vector_line('"type":1,"values":[NaN,1,2]'), None, "broken"),
    ('{"note":-Infinity,' + DENSE_LINE[1:], None, "broken"),
    (
        make_vector_line('"type":0,"size":2147483647,"indices":[],"values":[]'),
        None,
        "wrong_width",
    ),
    (f"[{DENSE_LINE}]", None, "broken"),
    (DENSE_LINE.replace('"', "'"), None, "broken"),
    ("null", None, "broken"),
    ("", None, "blank"),
    ("  ", None, "blank"),
]


@pytest.fixture(scope="module")
def parsed(lines):
    df = parse_json_lines(lines(case[0] for case in CASES), FLOWERS.feature_schema)
    return (
        df.withColumn("problem", feature_problem(3, "class"))
        .orderBy("line_id")
        .collect()
    )


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line_parses_to_expected_vector_and_problem(parsed, index):
    row, (_, expected_vector, expected_problem) = parsed[index], CASES[index]
    assert (repr(row.features), row.problem) == (
        repr(expected_vector),
        expected_problem,
    )


def test_malformed_lines_are_not_partially_parsed(parsed):
    assert {row["class"] for row in parsed if row.problem == "broken"} == {None}


def test_type_mismatch_nulls_only_affected_field(lines):
    line = r'{"sepal_length_cm":true,"sepal_width_cm":"NaN","petal_width_cm":2,"class":"é "}'
    row = parse_json_lines(lines([line]), FLOWERS.feature_schema).first()
    assert repr(row[2:7]) == repr(("é ", None, NAN, None, 2.0))


def test_wrong_size_vector_reports_size_without_densifying(lines):
    oversized_line = make_vector_line('"type":0,"size":4,"indices":[],"values":[]')
    parsed_df = parse_json_lines(
        lines([DENSE_LINE, oversized_line]), FLOWERS.feature_schema, width=3
    )
    assert dict(parsed_df.select("features_size", "features").collect()) == {
        3: [1, 2.5, -3],
        4: None,
    }
