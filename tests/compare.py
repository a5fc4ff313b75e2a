"""Helpers for comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook.crosscheck import build_crosscheck_sql


def query_duckdb(folder: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def query_duckdb_rows(folder: str | Path, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the folder's tables and return the rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in query_duckdb(folder, statement).columns))
    )


@contextmanager
def running_together(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable],
    folder: str,
) -> Iterator[dict[str, Future]]:
    """Run the queries for a module's selected tests concurrently, and yield their futures.

    Queries are chosen by each test's `name` parameter. Running them one at a time would underuse the CPU.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), queries[name]
            )
            for name in query_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named cross-check query."""
    assert_same_rows(result, query_duckdb(folder, build_crosscheck_sql(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-12,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{actual_row} != {expected_row}"
                    for actual_row, expected_row in row_pairs
                    if actual_row[name] != expected_row[name]
                )
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once the DataFrame has been executed."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )
