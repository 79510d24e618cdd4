"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a statement in an in-process DuckDB with one view per table."""
    with duckdb.connect() as connection:
        for table in Path(tables_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys, approx_keys = [], []
    for column in table.columns:
        if pa.types.is_list(column.type):
            approx_keys.append(
                pa.array(
                    [_list_sort_key(row) for row in column.to_pylist()], pa.string()
                )
            )
        elif pa.types.is_floating(column.type):
            approx_keys.append(pc.cast(column, pa.float32(), safe=False))
        else:
            exact_keys.append(column)
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + approx_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _list_sort_key(values: list | None) -> str:
    return str(
        values and [f"{v + 0.0:.5g}" if isinstance(v, float) else v for v in values]
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} has other nulls"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        arrays = (
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        )
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"
