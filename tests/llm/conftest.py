"""Fixtures for the text operator tests."""

import pytest

from modelyard.runtime import configured
from tests.llm.examples import EDGE_CASE_DOCUMENTS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "size",
    "count",
    "spans",
    "kept",
    "trusted",
    "seed",
    "ids",
    "_salt",
)


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def docs(frame):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""

    def create_docs(rows, n_partitions: int = 2):
        df = frame("doc_id bigint, text string", rows, n_partitions)
        return df.selectExpr(
            "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
        )

    return create_docs


@pytest.fixture(scope="session")
def odd_docs(docs):
    return docs(EDGE_CASE_DOCUMENTS)
