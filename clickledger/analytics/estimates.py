"""Approximate reports. Each task aggregates its rows into sketches to keep shuffles small."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_columns
from clickledger.functions.numbers import usable_price
from clickledger.functions.sketches import (
    distinct_sketch,
    intersection_size,
    set_sketch,
    union_size,
)
from clickledger.functions.text import is_non_empty
from clickledger.functions.times import utc_date, week_start
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.skew import broadcast_if_small
from clickledger.schema import SHOP_TYPES
from clickledger.session import materialize
from clickledger.sources.tables import DailyTable

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def visitor_summary_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table that stores one sketch of user ids per brand and day."""
    schema = "brand STRING, event_date DATE, event_count BIGINT, users BINARY"
    return DailyTable(spark, path, schema, sort_by=["brand"])


def summarize_visitors(events: DataFrame, table: DailyTable) -> None:
    """Write daily visitor summaries, overwriting the partitions for the dates in `events`."""
    table.replace_days(
        filter_timed_events(
            filter_not_null(events, "user_id").filter(is_non_empty("brand"))
        )
        .groupBy("brand", utc_date("time_ms").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"), distinct_sketch("user_id").alias("users")
        )
    )


def estimate_brand_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate each brand's daily, weekly and overall distinct visitors from the summaries alone."""
    period_starts = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("brand", "grain", "period_start")
        .agg(
            *sum_columns("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
        )
    )


def estimate_price_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per brand and event type.

    Each quantile is an observed price, with a relative rank error of about `rank_error`.
    """
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        events.filter(is_type(*SHOP_TYPES) & usable_price().isNotNull())
        .groupBy("brand", "event_type")
        .agg(F.count("*").alias("price_count"), quantiles.alias("levels"))
        .withColumns(
            {name: F.col("levels")[i] for i, name in enumerate(PRICE_QUANTILES)}
        )
        .drop("levels")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products with at least `min_share` of a type's events, using a frequent-items sketch.

    Counts are accurate to within `max_error` times the type's total. There are no false negatives,
    but products up to twice `max_error` below `min_share` may be included.
    """
    threshold = min_share - max_error
    max_products = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    top_products = F.expr(
        f"approx_top_k(product_id, {max_products}, {max_items_tracked})"
    )
    return (
        filter_not_null(events, "product_id")
        .filter(is_type(*SHOP_TYPES))
        .groupBy("event_type")
        .agg(F.count("*").alias("type_total"), top_products.alias("leaders"))
        .select("*", F.inline("leaders").alias("product_id", "count_estimate"))
        .filter(F.col("count_estimate") >= threshold * F.col("type_total"))
        .select("event_type", "product_id", "type_total", "count_estimate")
    )


def estimate_audience_overlap(events: DataFrame, listed_brands: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of listed brands.

    The log is scanned once to build a sketch per brand; only the sketches are joined pairwise.
    """
    # Union in the brand list with null user ids so brands without visitors get an empty sketch.
    visits = events.join(broadcast_if_small(listed_brands), "brand").select(
        *listed_brands.columns, "user_id"
    )
    audiences = materialize(
        visits.unionByName(listed_brands, allowMissingColumns=True)
        .groupBy("list_position", "brand")
        .agg(set_sketch("user_id").alias("users"))
    )
    left, right = (
        audiences.toDF(*[f"{c}_{side}" for c in audiences.columns]) for side in "ab"
    )
    join_condition = F.col("list_position_a") < F.col("list_position_b")
    pairs = left.join(broadcast_if_small(right), join_condition)
    union_estimate = union_size("users_a", "users_b")
    return pairs.select(
        "brand_a",
        "brand_b",
        union_estimate.alias("either_estimate"),
        F.least(intersection_size("users_a", "users_b"), union_estimate).alias(
            "both_estimate"
        ),
    )
