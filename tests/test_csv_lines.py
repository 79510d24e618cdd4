"""Tests for CSV line parsing and validation."""

import csv
import io
import random

import pytest

from modelyard.flowers import FLOWERS, MEASUREMENTS
from modelyard.plans.ingest import ingest_raw, quarantine_raw
from modelyard.runtime import parse_schema
from modelyard.sources.csv_lines import parse_csv_lines, split_usable_lines
from tests.examples import INF, NAN

SEPAL_LENGTH, SEPAL_WIDTH, PETAL_LENGTH, PETAL_WIDTH = MEASUREMENTS
BLANK_LINES = ["", "   ", "\t"]

# Synthetic cases, some deliberately malformed: (line, expected row, validation error or None).
CASES = [
    ("5.1,3.5,1.4,0.2,rose", (5.1, 3.5, 1.4, 0.2, "rose"), None),
    (" 1e1 ,+.5,-2.,0, Rosé ", (10.0, 0.5, -2.0, 0.0, " Rosé "), None),
    ('"1",2,3,4,"a,b"', (1.0, 2.0, 3.0, 4.0, "a,b"), None),
    ('1,2,3,4,"the ""big"" one\\"', (1.0, 2.0, 3.0, 4.0, 'the "big" one\\'), None),
    ("1,2,3,4," + "x" * 100_000, (1.0, 2.0, 3.0, 4.0, "x" * 100_000), None),
    ("1,2,3", (1.0, 2.0, 3.0, None, None), ("too_few_fields", None)),
    ("1;2;3;4;a", (None,) * 5, ("too_few_fields", None)),
    ("1,2,3,4,a,", (1.0, 2.0, 3.0, 4.0, "a"), ("too_many_fields", None)),
    ("1,2,3,4,a" + ",x" * 30_000, (1.0, 2.0, 3.0, 4.0, "a"), ("too_many_fields", None)),
    (",,,,", (None,) * 5, ("empty", SEPAL_LENGTH)),
    ("1,2,3,4,", (1.0, 2.0, 3.0, 4.0, None), ("empty", "class")),
    ('1,"",3,x,a', (1.0, None, 3.0, None, "a"), ("empty", SEPAL_WIDTH)),
    ("1,2, ,4,a", (1.0, 2.0, None, 4.0, "a"), ("not_a_number", PETAL_LENGTH)),
    ('1,2,3,"4,5",a', (1.0, 2.0, 3.0, None, "a"), ("not_a_number", PETAL_WIDTH)),
    (
        "5d,0x1p3,2cm,inf,a",
        (None, None, None, None, "a"),
        ("not_a_number", SEPAL_LENGTH),
    ),
    ("#1,2,3,4,a", (None, 2.0, 3.0, 4.0, "a"), ("not_a_number", SEPAL_LENGTH)),
    (
        "1,NaN,Infinity,-Infinity,a",
        (1.0, NAN, INF, -INF, "a"),
        ("not_finite", SEPAL_WIDTH),
    ),
    ("9" * 400 + ",2,3,4,a", (INF, 2.0, 3.0, 4.0, "a"), ("not_finite", SEPAL_LENGTH)),
]
TEXTS, ROWS, FAULTS = zip(*CASES)


@pytest.fixture(scope="module")
def delivery(lines):
    return lines([*TEXTS, *BLANK_LINES])


def to_comparable_rows(rows):
    """Return sorted row reprs, so that nulls are sortable and NaNs compare equal."""
    return sorted(repr(tuple(row)) for row in rows)


def test_ingest_isolates_parse_errors_to_malformed_fields(workspace, delivery):
    assert to_comparable_rows(
        ingest_raw(workspace, delivery).read().collect()
    ) == to_comparable_rows(ROWS)


def test_line_parsing_matches_file_ingestion(delivery):
    parsed_df = parse_csv_lines(delivery, FLOWERS.raw_schema).drop("line_id", "line")
    assert to_comparable_rows(parsed_df.collect()) == to_comparable_rows(ROWS)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(lines, quoting):
    rng, buffer = random.Random(0), io.StringIO()
    fields = [
        "".join(rng.choices('",a é\\', k=rng.randrange(6))) or None for _ in range(900)
    ]
    rows = list(zip(fields[::3], fields[1::3], fields[2::3]))
    csv.writer(buffer, quoting=quoting).writerows(rows)
    schema = parse_schema("a string, b string, c string")
    parsed_df = parse_csv_lines(lines(buffer.getvalue().splitlines()), schema)
    assert parsed_df.orderBy("line_id").select(*schema.names).collect() == rows


def test_split_returns_usable_rows_and_unmodified_unusable_lines(delivery):
    usable_df, unusable_df = split_usable_lines(
        delivery, FLOWERS.raw_schema, MEASUREMENTS
    )
    finite_line_ids = {
        i
        for i, row in enumerate(ROWS)
        if None not in row[:4] and abs(sum(row[:4])) < INF
    }
    assert sorted(row.line_id for row in usable_df.collect()) == sorted(finite_line_ids)
    assert sorted(unusable_df.collect()) == [
        (i, line) for i, line in enumerate(TEXTS) if i not in finite_line_ids
    ]


def test_quarantines_invalid_lines_with_leftmost_error(workspace, delivery):
    result = quarantine_raw(workspace, delivery)
    invalid_rows = [
        (index, TEXTS[index], *error) for index, error in enumerate(FAULTS) if error
    ]
    valid_rows = [row for row, error in zip(ROWS, FAULTS) if not error]
    assert sorted(result.quarantine.read().collect()) == invalid_rows
    assert to_comparable_rows(result.good.read().collect()) == to_comparable_rows(
        valid_rows
    )
    assert result.n_lines == {
        "good": len(valid_rows),
        "bad": len(invalid_rows),
        "ignored": len(BLANK_LINES),
    }
