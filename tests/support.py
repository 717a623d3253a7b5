"""Test helpers for running SQL in DuckDB, comparing tables and inspecting job output files."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.tables import TABLES, table_path
from farehouse.statements import load_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result."""
    return run_sql(load_statement(name), data_dir)


def parsed_trips(data_dir: str, columns: str, where: str = "true") -> list[tuple]:
    """Select columns from the parsed hand-off trips as input for a brute-force reference calculation."""
    return collect_rows(
        run_sql(
            f"SELECT {columns} FROM ({load_statement('parsed_trips')}) WHERE {where}",
            data_dir,
        )
    )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    schemas = [
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, *collect_rows(expected))


def assert_rows(table: DataFrame | pa.Table, *expected: tuple) -> None:
    """Assert that the table contains exactly the expected rows, in any order."""
    actual = collect_rows(table)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under ``folder`` to its modification time."""
    files = (
        file
        for pattern in ("*.parquet", "*.csv")
        for file in Path(folder).rglob(pattern)
    )
    return {str(file.relative_to(folder)): file.stat().st_mtime_ns for file in files}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_at(target: object, method: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the given (1-based) call to ``method`` and assert that the block fails."""
    original, calls = getattr(target, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(target, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
