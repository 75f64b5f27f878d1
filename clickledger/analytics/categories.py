"""Reports over the dot-separated category hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_columns, type_counts
from clickledger.functions.text import has_text, top_category
from clickledger.functions.times import utc_date
from clickledger.operators.counting import (
    count_category_views,
    filter_not_null,
    filter_timed_events,
)
from clickledger.operators.ordered import top_k
from clickledger.schema import COUNT_COLUMNS, SHOP_TYPES


def compute_daily_trend(events: DataFrame) -> DataFrame:
    """Return daily views, share, rank and week-over-week growth per top-level category."""
    views = F.col("view_count")
    day_window = Window.partitionBy("event_date")
    category_window = Window.partitionBy("category").orderBy(F.unix_date("event_date"))
    views_7d = F.sum(views).over(category_window.rangeBetween(-6, 0))
    previous_views_7d = F.sum(views).over(category_window.rangeBetween(-13, -7))
    return count_category_views(
        filter_timed_events(events), utc_date("time_ms").alias("event_date")
    ).select(
        "category",
        "event_date",
        views,
        (views / F.sum(views).over(day_window)).alias("day_share"),
        F.rank().over(day_window.orderBy(views.desc())).alias("day_rank"),
        views_7d.alias("views_7d"),
        (views_7d / previous_views_7d).alias("growth"),
    )


def rollup_category_tree(events: DataFrame) -> DataFrame:
    """Return event counts and exact distinct product counts for every category tree node.

    Events are pre-aggregated by category code and product before being exploded to ancestor nodes.
    """
    depths = F.sequence(F.lit(1), F.size(F.split("category_code", r"\.")))
    path = F.expr("substring_index(category_code, '.', depth)")
    return (
        _filter_categorized_events(events)
        .groupBy("category_code", "product_id")
        .agg(*type_counts())
        .withColumn("depth", F.explode(depths))
        .groupBy(path.alias("category_path"), "depth")
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            F.count_distinct("product_id").alias("product_count")
        )
    )


def get_best_sellers(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most purchased products per top-level category, breaking ties by views."""
    counts = (
        filter_not_null(_filter_categorized_events(events), "product_id")
        .groupBy(top_category().alias("category"), "product_id")
        .agg(*type_counts())
    )
    order = [F.desc("purchase_count"), F.desc("view_count"), "product_id"]
    ranked = top_k(counts, ["category"], order, k)
    return ranked.select("category", "place", "product_id", *COUNT_COLUMNS)


def _filter_categorized_events(events: DataFrame) -> DataFrame:
    return events.filter(is_type(*SHOP_TYPES) & has_text("category_code"))
