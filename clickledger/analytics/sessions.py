"""Session summaries by session token, and gap-based sessionization of events into visits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, revenue, sum_columns, type_counts
from clickledger.functions.text import is_non_empty
from clickledger.functions.times import MINUTE_MS
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.skew import HOT_KEY_ROWS, split_hot_keys
from clickledger.operators.spans import merge_spans, span_pieces
from clickledger.schema import COUNT_COLUMNS, PURCHASE
from clickledger.session import shuffle_partitions


def summarize_sessions(
    events: DataFrame, huge_session: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per session token with its time range, counts and revenue.

    Regular sessions take one shuffle and count distinct users and products with `collect_set`.
    Sessions with more than `huge_session` events are hot keys and are distributed across tasks by
    user and product id, which takes three shuffles.
    """
    session_events = events.filter(is_non_empty("user_session"))
    # Only purchase prices are needed, so null out the rest to reduce shuffle size.
    session_events = session_events.withColumn(
        "price", F.when(is_type(PURCHASE), F.col("price"))
    )
    regular_events, hot_events = split_hot_keys(
        session_events, "user_session", huge_session
    )
    # Pin the partition count to prevent AQE coalescing: the compressed shuffle size understates
    # the memory the aggregation needs.
    num_partitions = shuffle_partitions(events.sparkSession)
    summary = _summarize(
        filter_timed_events(regular_events).repartition(num_partitions, "user_session"),
        _collect_set_size,
    )
    if hot_events is None:
        return summary
    return summary.unionByName(
        _summarize(filter_timed_events(hot_events), F.count_distinct)
    )


def _collect_set_size(name: str) -> Column:
    return F.size(F.collect_set(name)).cast("long")


def _summarize(events: DataFrame, count_distinct: Callable[[str], Column]) -> DataFrame:
    return (
        # Pre-aggregate to reduce the input to the distinct counts, which are expensive per row.
        events.groupBy("user_session", "user_id", "product_id")
        .agg(
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            F.count("*").alias("event_count"),
            *type_counts(),
            revenue(),
        )
        .groupBy("user_session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *sum_columns("event_count", *COUNT_COLUMNS),
            count_distinct("user_id").alias("user_count"),
            count_distinct("product_id").alias("product_count"),
            *sum_columns("revenue"),
        )
    )


def sessionize_visits(events: DataFrame, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Return each user's visits, numbered in time order. A gap over `gap_ms` starts a new visit."""
    partial_spans = span_pieces(
        filter_timed_events(filter_not_null(events, "user_id")),
        "user_id",
        "time_ms",
        gap_ms,
        [
            F.count("*").alias("event_count"),
            F.count_if(is_type(PURCHASE)).alias("purchase_count"),
        ],
    )
    visits = merge_spans(
        partial_spans, "user_id", gap_ms, sum_columns("event_count", "purchase_count")
    )
    return visits.withColumnsRenamed(
        {"span_no": "visit_no", "span_start": "start_ms", "span_end": "end_ms"}
    )
