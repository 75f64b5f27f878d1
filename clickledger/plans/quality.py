"""Data quality checks for missing, invalid, late and duplicate records in inputs and outputs."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions import evaluate_once
from clickledger.functions.events import is_type, sum_if, sum_columns
from clickledger.functions.numbers import usable_price
from clickledger.functions.text import empty_if_null, is_non_empty, with_quoted_numbers
from clickledger.functions.times import event_time_ms, floor_to
from clickledger.operators.counting import filter_not_null
from clickledger.operators.export_lines import parse_fields_by_position
from clickledger.operators.messages import (
    filter_accepted_events,
    decode_counts,
    inspect_events,
    filter_rejected,
)
from clickledger.operators.ordered import exact_quantiles, with_running_max
from clickledger.plans.history import stored_counts
from clickledger.schema import EVENT_COLUMNS, ID_COLUMNS, SHOP_TYPES, WINDOW_MS
from clickledger.session import materialize
from clickledger.sources.tables import Table

# The natural key of an event. Exports that swap two non-key columns still match on it.
EVENT_IDENTITY = ("event_time", "event_type", "product_id", "user_id", "user_session")

_DELAY_QUANTILES = {
    "median_delay_ms": Fraction(1, 2),
    "p99_delay_ms": Fraction(99, 100),
}


class RejectedMessagesError(ValueError):
    """Raised in strict mode when messages fail validation."""


def quarantine_messages(
    messages: DataFrame, quarantine: Table, strict: bool = False
) -> None:
    """Overwrite `quarantine` with the invalid messages and their rejection reasons.

    With `strict`, raise if any are rejected. They are written first so they can be inspected.
    """
    quarantine.replace(filter_rejected(inspect_events(messages)))
    if strict and (rejected_count := quarantine.read().count()):
        raise RejectedMessagesError(
            f"{rejected_count} messages were rejected; see {quarantine.path}"
        )


def profile_events(events: DataFrame) -> DataFrame:
    """Compute each column's null, distinct and invalid counts and its top value's frequency.

    Each column is scanned and aggregated separately, which adds up to one full scan of a columnar
    log. Its validation rule is then evaluated once per distinct value.
    """
    rules = {
        "event_time": event_time_ms().isNotNull(),
        "event_type": is_type(*SHOP_TYPES),
        "category_code": ~F.array_contains(F.split("category_code", r"\."), ""),
        "brand": is_non_empty("brand"),
        "price": usable_price().isNotNull(),
        "user_session": is_non_empty("user_session"),
    } | {name: F.col(name) > 0 for name in ID_COLUMNS}
    profiles = [_profile_column(events, name, rules[name]) for name in EVENT_COLUMNS]
    return reduce(DataFrame.union, profiles)


def _profile_column(events: DataFrame, name: str, is_valid: Column) -> DataFrame:
    is_not_null = F.col(name).isNotNull()
    row_count = F.col("count")
    value_counts = events.groupBy(name).count()
    return value_counts.agg(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        sum_if(~is_not_null, row_count).alias("null_count"),
        F.count(name).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(is_not_null, row_count))).alias("top_value_rows"),
        sum_if(is_not_null & ~is_valid, row_count).alias("invalid_count"),
    )


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the topic's missing and surplus events against the exports, per hour and type."""

    def select_event_keys(events: DataFrame, exported: int) -> DataFrame:
        return events.select(
            *[empty_if_null(name).alias(name) for name in EVENT_IDENTITY],
            F.lit(exported).alias("exported"),
            F.lit(1 - exported).alias("received"),
        )

    quoted_messages = messages.withColumn(
        "msg_value", evaluate_once(with_quoted_numbers("msg_value"))
    )
    matched_count = F.col("matched")
    return (
        select_event_keys(parse_fields_by_position(lines), exported=1)
        .unionByName(
            select_event_keys(
                filter_accepted_events(quoted_messages, EVENT_IDENTITY), exported=0
            )
        )
        .groupBy(*EVENT_IDENTITY)
        .agg(*sum_columns("exported", "received"))
        .groupBy(F.substring("event_time", 1, 13).alias("hour_text"), "event_type")
        .agg(
            *sum_columns("exported", "received"),
            F.sum(F.least("exported", "received")).alias("matched"),
        )
        .withColumn("missing", F.col("exported") - matched_count)
        .withColumn("surplus", F.col("received") - matched_count)
    )


def profile_delivery(messages: DataFrame) -> DataFrame:
    """Compute skipped offsets, exact delay quantiles and out-of-order counts per topic partition.

    Use the result to choose a watermark delay for event-time jobs.
    """
    deliveries = materialize(
        inspect_events(messages, ["event_time"])
        .withColumn("time_ms", evaluate_once(event_time_ms()))
        .withColumn("delay_ms", F.unix_millis("arrived_at") - F.col("time_ms"))
        .select("msg_partition", "msg_offset", "time_ms", "delay_ms")
    )
    deliveries_with_max = with_running_max(
        deliveries, "time_ms", keys=["msg_partition"], position="msg_offset"
    )
    totals = deliveries_with_max.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        (F.max("msg_offset") - F.min("msg_offset") - (F.count("*") - 1)).alias(
            "skipped_offsets"
        ),
        F.count("time_ms").alias("timed_count"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("time_ms") < F.col("running")).alias("out_of_order_count"),
    )
    quantiles = exact_quantiles(
        deliveries, ["msg_partition"], "delay_ms", _DELAY_QUANTILES
    )
    return totals.join(quantiles, "msg_partition", "left").select(
        "msg_partition",
        "message_count",
        "skipped_offsets",
        "timed_count",
        *_DELAY_QUANTILES,
        "max_delay_ms",
        "out_of_order_count",
    )


def audit_sinks(
    messages: DataFrame, cells: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return mismatches between the count topic and the count history, by window and event type.

    Payloads have no timestamp, so each is assigned to the last window that ended before it arrived.
    """
    published = (
        decode_counts(messages)
        .select(
            floor_to(F.unix_millis("arrived_at"), window_ms).alias("window_end_ms"),
            F.explode("counts").alias("event_type", "published_count"),
        )
        .groupBy("window_end_ms", "event_type")
        .agg(*sum_columns("published_count"))
    )
    stored = stored_counts(cells).withColumnRenamed("event_count", "stored_count")
    status = (
        F.when(F.col("stored_count").isNull(), "not_stored")
        .when(F.col("published_count").isNull(), "not_published")
        .otherwise("different")
    )
    return (
        published.join(
            filter_not_null(stored, "stored_count"),
            ["window_end_ms", "event_type"],
            "full",
        )
        .filter(~F.col("published_count").eqNullSafe(F.col("stored_count")))
        .withColumn("status", status)
    )
