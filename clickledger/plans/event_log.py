"""Event log maintenance. Events have no ID and are identified by all nine column values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickledger.functions.events import sum_columns
from clickledger.functions.text import null_if_empty
from clickledger.functions.times import event_time_ms, utc_date
from clickledger.operators.fan_out import explode_range
from clickledger.schema import EVENT_COLUMNS, EVENT_SCHEMA, TEXT_COLUMNS
from clickledger.session import materialize
from clickledger.sources.tables import Table

_DATED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, StructField("event_date", DateType())])


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the event log table, partitioned by `event_date` (null for unparseable timestamps)."""
    return Table(spark, path, _DATED_EVENT_SCHEMA, partition_by="event_date")


def append_events(table: Table, events: DataFrame) -> None:
    """Append events to an `event_table`, rebalancing so files and tasks scale with daily volume."""
    table.append(_with_event_date(events).hint("rebalance", "event_date"))


def replace_events(table: Table, events: DataFrame) -> None:
    """Overwrite an `event_table` with rows previously read from it."""
    table.replace(events.hint("rebalance", "event_date"))


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date(event_time_ms()))


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, adding each event's occurrence count as `copies`."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))


def find_missing_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the multiset difference: n `incoming` and m `existing` copies give max(n - m, 0) rows.

    Nulls and empty strings are treated as equal, because CSV cannot distinguish them. Unlike
    `exceptAll`, this distributes the copies of a heavily duplicated event across tasks.
    """
    net_counts = (
        incoming.select(*EVENT_COLUMNS, F.lit(1).alias("copies"))
        .unionByName(existing.select(*EVENT_COLUMNS, F.lit(-1).alias("copies")))
        .withColumns({name: null_if_empty(name) for name in TEXT_COLUMNS})
        .groupBy(*EVENT_COLUMNS)
        .agg(*sum_columns("copies"))
    )
    return explode_range(net_counts, "copy", F.lit(1), "copies").select(*EVENT_COLUMNS)


def merge_events(table: Table, incoming: DataFrame) -> DataFrame:
    """Append the incoming events that are missing from an `event_table`. The merge is idempotent.

    Only the date partitions covered by `incoming` are compared. Returns the table's
    `rows_before`, `rows_added` and `rows_after` per `event_date`.
    """
    existing = table.read()
    incoming = materialize(_with_event_date(incoming))
    dates = [
        row.event_date for row in incoming.select("event_date").distinct().collect()
    ]
    overlap = existing.filter(
        F.col("event_date").isin(dates) | F.col("event_date").isNull()
    )
    append_events(table, find_missing_events(overlap, incoming))
    rows_before = F.count_if(~F.col("after"))
    rows_after = F.count_if("after")
    return (
        existing.select("event_date", F.lit(False).alias("after"))
        .union(table.read().select("event_date", F.lit(True)))
        .groupBy("event_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )
