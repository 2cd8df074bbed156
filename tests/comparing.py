"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import contextlib
import datetime as dt
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of the session and system time zones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first so that rounding errors can't reorder rows."""

    def sort_key(row: tuple) -> list:
        values = sorted(enumerate(row), key=lambda item: isinstance(item[1], float))
        return [
            (index, value is not None, value if value is not None else 0)
            for index, value in values
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), sorted(set(actual) ^ set(expected), key=str)[
        :6
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _normalized_schema(actual) == _normalized_schema(expected), (
        _normalized_schema(actual),
        _normalized_schema(expected),
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    return timestamp.astimezone(dt.UTC).replace(tzinfo=None)


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalize_type(field.type))) for field in table.schema]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
