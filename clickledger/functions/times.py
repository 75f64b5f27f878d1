"""Helpers for epoch milliseconds and UTC dates, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.schema import WINDOW_MS

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EVENT_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"
_TIME_KEY = r"\A\d{13} ms\z"


def event_time_ms(text: ColumnOrName = "event_time") -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss UTC` timestamp to epoch milliseconds, or null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_EVENT_TIME), F.unix_millis(text.try_cast("timestamp")))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round `value` toward negative infinity to a multiple of `step`."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def window_end(time_ms: ColumnOrName, window_ms: int = WINDOW_MS) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing `time_ms`."""
    return floor_to(time_ms, window_ms) + window_ms


def utc_date(time_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(time_ms) / DAY_MS).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def time_key(time_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as a count history row key, such as `1704067202000 ms`."""
    return F.concat(as_column(time_ms).cast("string"), F.lit(" ms"))


def time_key_ms(row_key: ColumnOrName = "row_key") -> Column:
    """Parse a history row key to epoch milliseconds, or null if it has a different format."""
    row_key = as_column(row_key)
    return F.when(row_key.rlike(_TIME_KEY), row_key.substr(1, 13).try_cast("long"))
