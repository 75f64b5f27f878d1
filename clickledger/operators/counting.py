"""Core event filters and counts, shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, evaluate_once
from clickledger.functions.events import is_type, type_counts
from clickledger.functions.text import has_text, top_category
from clickledger.functions.times import event_time_ms
from clickledger.operators.skew import broadcast_if_small
from clickledger.schema import SHOP_TYPES, VIEW


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Parse `event_time` into `time_ms`, dropping events where it cannot be parsed."""
    return events.withColumn("time_ms", evaluate_once(event_time_ms())).filter(
        F.col("time_ms").isNotNull()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_by_brands(events: DataFrame, listed_brands: DataFrame) -> DataFrame:
    """Keep events whose brand is in `listed_brands`."""
    return events.join(broadcast_if_small(listed_brands), "brand", "left_semi").select(
        events.columns
    )


def count_event_types(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute `event_count` by `keys` and `event_type`, including undocumented types."""
    return events.groupBy(*keys, "event_type").agg(F.count("*").alias("event_count"))


def count_category_views(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute `view_count` by `keys` and top-level `category`, excluding blank category codes."""
    return (
        events.filter(is_type(VIEW) & has_text("category_code"))
        .groupBy(*keys, top_category().alias("category"))
        .agg(F.count("*").alias("view_count"))
    )


def count_by_brand(events: DataFrame) -> DataFrame:
    """Count views, cart additions and purchases per brand in one pass. Nulls form one group."""
    return events.filter(is_type(*SHOP_TYPES)).groupBy("brand").agg(*type_counts())


def rank_brands(counts: DataFrame, column: str) -> DataFrame:
    """Return brands with a positive count in `column`, sorted by that count descending."""
    return (
        counts.filter(F.col(column) > 0)
        .select("brand", column)
        .orderBy(F.desc(column), F.asc_nulls_last("brand"))
    )
