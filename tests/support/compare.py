"""Assertions that compare results regardless of row order."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, comparing floats within a tolerance and all other values exactly."""
    left, right = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:400]} != {str(expected_row)[:400]}"
    assert len(left) == len(right)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the rows, column names and data types match."""
    expected_dtypes = actual.sparkSession.createDataFrame(
        expected.schema.empty_table()
    ).dtypes
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, zip(*(column.to_pylist() for column in expected.columns)))


def _to_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(entry) for entry in value]
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
