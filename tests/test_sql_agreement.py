"""Tests that each query with a reference SQL statement returns the same rows as DuckDB."""

import inspect

import pytest

from modelyard.queries.directory import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("query, statement", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables).toArrow(), run_sql(statement, tables))
