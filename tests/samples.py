"""Builders for small test inputs. Times are offsets in seconds from midnight UTC on Monday, 2024-01-01."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.schema import (
    CELL_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = 1_704_067_200_000
DAY = 86_400
HEADER = ",".join(EVENT_COLUMNS)

_SCHEMAS = {
    "shop_events": to_arrow_schema(EVENT_SCHEMA),
    "app_events": to_arrow_schema(EVENT_SCHEMA),
    "session_reviews": to_arrow_schema(REVIEW_SCHEMA),
    "export_lines": pa.schema(
        {"file_id": "int64", "line_no": "int64", "line_text": "string"}
    ),
    "event_messages": to_arrow_schema(MESSAGE_SCHEMA[:5]),
    "count_messages": to_arrow_schema(MESSAGE_SCHEMA[:5]),
    "history_cells": to_arrow_schema(CELL_SCHEMA),
    "report_cells": to_arrow_schema(CELL_SCHEMA),
    "listed_brands": pa.schema({"list_position": "int64", "brand": "string"}),
}


def datetime_at(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def epoch_ms_at(offset_seconds: int) -> int:
    return START_MS + 1000 * offset_seconds


def time_text(offset_seconds: int) -> str:
    return f"{datetime_at(offset_seconds):%Y-%m-%d %H:%M:%S} UTC"


def event(
    offset_seconds: int = 0, event_type: str | None = "view", **fields: object
) -> tuple:
    """Build an event row. Columns other than the time and type default to null."""
    values = {
        "event_time": time_text(offset_seconds),
        "event_type": event_type,
        **fields,
    }
    return tuple(values.get(name) for name in EVENT_COLUMNS)


def payload(offset_seconds: int = 0, event_type: str = "view", **fields: object) -> str:
    string_fields = {name: str(value) for name, value in fields.items()}
    return json.dumps(
        {
            "event_time": time_text(offset_seconds),
            "event_type": event_type,
            **string_fields,
        }
    )


def message(
    offset: int, arrival_seconds: float, value: str | None, key: str | None = None
) -> tuple:
    return (0, offset, datetime_at(arrival_seconds), key, value)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, to_arrow_schema(schema)), schema)


def make_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, EVENT_SCHEMA)


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, [(*row, None) for row in rows], MESSAGE_SCHEMA)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, _SCHEMAS[table_name]), path)


def write_data_folder(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table in a data folder. Tables missing from `tables` are written empty."""
    for name in _SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv(path: Path, *lines: str) -> str:
    """Write the lines to a CSV file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def _arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
