"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from somnolake.sources.snapshots import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the snapshot's tables registered as views.

    Tables are loaded through Arrow because DuckDB's Parquet reader relies on min/max statistics that exclude NaN.
    """
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            if name in sql:
                conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {f.name: _normalise_type(f.type) for f in actual.schema} == {
        f.name: _normalise_type(f.type) for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{columns}\n got      {actual_row}\n expected {expected_row}"


def _normalise_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalise_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalise_type(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(
        zip(*(_column_values(table[name]) for name in columns), strict=True),
        key=_sort_key,
    )


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).cast(pa.string()).to_pylist()
    return (
        list(map(_normalise_value, column.to_pylist()))
        if pa.types.is_nested(column.type)
        else column.to_pylist()
    )


def _normalise_value(value):
    if isinstance(value, list | dict):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 1e-7:.5f}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
