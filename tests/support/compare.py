"""Compare a DataFrame with expected rows, ignoring row order and with a tolerance for floats."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    key_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in key_values
        ]
    ), len(key_values)


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return False


def assert_rows_equal(
    actual: DataFrame | list, expected: Iterable[Sequence], tolerance: float = 2e-7
) -> None:
    """Assert that rows match within ``tolerance`` after sorting by non-float, non-list values."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right, tolerance
        ), f"{left!r:.600}\nshould be\n{right!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def check_and_drop_ids(df: DataFrame, *group_columns: str) -> DataFrame:
    """Assert that IDs are non-null and unique per group, then drop the ``id`` column.

    ID values are implementation-defined, so they cannot be compared with expected rows.
    """
    ids = collect_rows(df.select("id", *group_columns))
    assert len(set(ids)) == len(ids) and all(row[0] is not None for row in ids)
    return df.drop("id")
