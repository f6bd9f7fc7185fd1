"""Helpers for comparing a DataFrame or Arrow table with expected rows, ignoring row order."""

import json
import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    columns = (column.to_pylist() for column in table.columns)
    return [tuple(map(_to_utc, row)) for row in zip(*columns)]


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, dict | float)])


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_rows(df, expected):
    """Assert that rows match in any order, parsing a column as JSON if a dict is expected in it."""
    expected = [tuple(map(_to_utc, row)) for row in expected]
    json_columns = {
        i for row in expected for i, value in enumerate(row) if isinstance(value, dict)
    }
    actual = [
        tuple(
            json.loads(value) if i in json_columns and value else value
            for i, value in enumerate(row)
        )
        for row in collect_rows(df)
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
