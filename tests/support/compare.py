"""Helpers for comparing a DataFrame with the DuckDB result over the same tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from math import isclose

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pitchframe.sources.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in the data directory."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, including duplicates. Doubles use a tolerance."""
    conn = connect(data_dir)
    conn.register("actual", result_df.toArrow())
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual = conn.table("actual")
    expected = conn.table("expected")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )

    unexpected_rows, missing_rows = (
        sorted(
            conn.sql(f"FROM {left} EXCEPT ALL FROM {right}").fetchall(), key=_sort_key
        )
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert len(unexpected_rows) == len(
        missing_rows
    ), f"unexpected: {unexpected_rows[:2]}, missing: {missing_rows[:2]}"
    for found, wanted in zip(unexpected_rows, missing_rows):
        assert all(map(_values_equal, found, wanted)), f"found {found}, wanted {wanted}"


def compare_all(
    spark: SparkSession,
    queries: Mapping[str, Callable],
    get_sql: Callable[[str], str],
    data_dir: str,
) -> dict[str, Future]:
    """Run `assert_equals_sql` for each query. The queries are small, so they run concurrently."""

    def compare(name: str) -> None:
        assert_equals_sql(queries[name](spark, data_dir), get_sql(name), data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in queries}


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found: DataFrame, wanted: DataFrame) -> None:
    assert found.dtypes == wanted.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))


def is_sorted(rows: list, sort_columns: list[str]) -> bool:
    """Return whether rows are in ascending order by `sort_columns`, with nulls first."""
    keys = [
        [(row[column] is not None, row[column]) for column in sort_columns]
        for row in rows
    ]
    return keys == sorted(keys)
