"""Comparing results as bags of rows, with a tolerance for doubles only."""

import math
from datetime import datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.inputs import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables of a folder as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Rows as dictionaries, with instants as naive UTC times."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """A result as a pandas table."""
    return result.toArrow().to_pandas()


def _sort_key(row: tuple):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Rows as tuples in a fixed order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(result)), key=_sort_key
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> int:
    """Check that two results have the same rows, repeats included; returns their number."""
    found = rows(actual)
    wanted = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else rows(expected)
    )
    for left, right in zip(found, wanted):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    return len(found)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> int:
    """Check a result's column names and rows against DuckDB; returns the number of rows."""
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    return assert_same_rows(result, expected)
