"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlens.sources.tables import TABLE_SCHEMAS, table_path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list, np.ndarray)):
        return (1, [_sort_key(item) for item in value])
    return (2,) if value != value else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:400]} is not {str(expected_row)[:400]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))
