"""Assertion helpers that compare a DataFrame with a SQL query result or with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "shop_events",
    "app_events",
    "session_reviews",
    "export_lines",
    "event_messages",
    "count_messages",
    "history_cells",
    "report_cells",
    "listed_brands",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return open_tables(data_dir).execute(query).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same columns, types and rows as the output of `query`."""
    connection = open_tables(data_dir)
    expected = connection.sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows(result, expected.fetchall(), f" on {data_dir}")


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], context: str = ""
) -> None:
    """Assert that the rows match in any order, with a float tolerance for summation order."""
    got = sorted(map(tuple, result.collect()), key=_sort_key)
    wanted = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b) for a, b in zip(got, wanted, strict=False) if not _same_row(a, b)
    ]
    assert not mismatches[:3], f"got, wanted{context}: {mismatches[:3]}"
    unmatched = got[len(wanted) :] + wanted[len(got) :]
    assert not unmatched[
        :3
    ], f"{len(got)} rows instead of {len(wanted)}{context}: {unmatched[:3]}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _same_row(got: tuple, wanted: tuple) -> bool:
    return len(got) == len(wanted) and all(map(_same_value, got, wanted))


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-15) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
