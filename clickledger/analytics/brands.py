"""Brand reports: revenue, category cube, conversion funnel, brand switching and view spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, revenue, sum_columns, type_counts
from clickledger.functions.text import is_non_empty, top_category
from clickledger.functions.times import DAY_MS, HOUR_MS, floor_to, utc_date, week_start
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.journeys import link_session_steps, build_step_transitions
from clickledger.schema import CART, COUNT_COLUMNS, PURCHASE, SHOP_TYPES, VIEW
from clickledger.session import materialize

_BASELINE_DAYS = 7


def compute_weekly_revenue(events: DataFrame) -> DataFrame:
    """Return event counts, buyers, revenue and previous-week revenue per brand and week."""
    week = F.col("week_start")
    previous_week_window = (
        Window.partitionBy("brand").orderBy(F.unix_date(week)).rangeBetween(-7, -7)
    )
    return (
        filter_timed_events(events.filter(is_type(*SHOP_TYPES)))
        .groupBy("brand", week_start(utc_date("time_ms")).alias("week_start"))
        .agg(
            *type_counts(),
            F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id"))).alias(
                "buyer_count"
            ),
            revenue(),
        )
        .withColumns(
            {
                "purchases_per_view": F.try_divide("purchase_count", "view_count"),
                "previous_revenue": F.coalesce(
                    F.sum("revenue").over(previous_week_window), F.lit(0.0)
                ),
            }
        )
    )


def build_category_cube(events: DataFrame) -> DataFrame:
    """Return event and exact visitor counts at each `grain` of a brand and top category cube."""
    grains = F.lit(["brand_category", "brand", "category", "total"])
    return (
        events.filter(is_type(*SHOP_TYPES))
        .groupBy("brand", top_category().alias("category"), "user_id")
        .agg(*type_counts())
        .cube("brand", "category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *sum_columns(*COUNT_COLUMNS),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select("grain", "brand", "category", *COUNT_COLUMNS, "user_count")
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per brand at each stage of the ordered view, cart, purchase funnel.

    The first view and last cart addition determine the first two stages. Only sessions with a
    purchase are joined back to the events, to find a cart addition between view and purchase.
    """
    time = F.col("time_ms")
    first_view = F.col("first_view")
    funnel_keys = ["brand", "user_session"]
    valid_events = events.filter(is_non_empty("brand") & is_non_empty("user_session"))
    purchase_after_view = F.when(
        F.col("last_purchase") >= first_view,
        F.struct("user_session", first_view, "last_purchase"),
    )
    stages = materialize(
        filter_timed_events(valid_events.filter(is_type(*SHOP_TYPES)))
        .groupBy(funnel_keys)
        .agg(
            F.min(F.when(is_type(VIEW), time)).alias("first_view"),
            F.max(F.when(is_type(CART), time)).alias("last_cart"),
            F.max(F.when(is_type(PURCHASE), time)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
        .groupBy("brand", purchase_after_view.alias("buyer"))
        .agg(
            F.count("*").alias("viewed_sessions"),
            F.count_if(F.col("last_cart") >= first_view).alias("carted_sessions"),
        )
    )
    converted = (
        filter_timed_events(valid_events.filter(is_type(CART)))
        .select(*funnel_keys, time)
        .distinct()
        .join(stages.select("brand", "buyer.*"), funnel_keys)
        .filter(time.between(first_view, F.col("last_purchase")))
    )
    return (
        stages.unionByName(
            converted.select(funnel_keys).distinct(), allowMissingColumns=True
        )
        .groupBy("brand")
        .agg(
            *sum_columns("viewed_sessions", "carted_sessions"),
            F.count("user_session").alias("purchased_sessions"),
        )
        .withColumns(
            {
                "cart_rate": F.col("carted_sessions") / F.col("viewed_sessions"),
                "purchase_rate": F.try_divide("purchased_sessions", "carted_sessions"),
            }
        )
    )


def count_brand_switches(events: DataFrame) -> DataFrame:
    """Count brand-to-brand transitions between consecutive views, and their distinct sessions."""
    steps = link_session_steps(
        events.filter(is_type(VIEW) & is_non_empty("brand")), "brand"
    )
    from_brand_window = Window.partitionBy("from_brand")
    return (
        filter_not_null(build_step_transitions(steps), "source")
        .groupBy(F.col("source").alias("from_brand"), F.col("target").alias("to_brand"))
        .agg(
            F.sum("moves").alias("move_count"),
            F.count_distinct("user_session").alias("session_count"),
        )
        .withColumn(
            "share", F.col("move_count") / F.sum("move_count").over(from_brand_window)
        )
    )


def detect_view_spikes(
    events: DataFrame, min_views: int = 10, factor: int = 3
) -> DataFrame:
    """Return the hours in which a brand's views exceed `factor` times its baseline.

    The baseline is the median for the same hour over the previous seven days. The log's first week
    has too little history and produces no rows.
    """
    hour = F.col("hour_start_ms")
    views = F.col("view_count")
    lookback_ms = _BASELINE_DAYS * DAY_MS
    hourly = materialize(
        filter_timed_events(events.filter(is_type(VIEW) & is_non_empty("brand")))
        .groupBy("brand", floor_to("time_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(F.count("*").alias("view_count"))
    )
    same_hour_window = Window.partitionBy("brand", F.pmod(hour, DAY_MS))
    baseline_window = same_hour_window.orderBy(hour).rangeBetween(-lookback_ms, -1)
    # Hours without views have no row. They would sort last, so a missing median is 0.
    counts_desc = F.sort_array(F.collect_list(views).over(baseline_window), asc=False)
    return (
        hourly.withColumn(
            "usual_count", F.coalesce(F.get(counts_desc, _BASELINE_DAYS // 2), F.lit(0))
        )
        .filter((views >= min_views) & (views > factor * F.col("usual_count")))
        .filter(hour >= hourly.agg(F.min(hour) + lookback_ms).scalar())
    )
