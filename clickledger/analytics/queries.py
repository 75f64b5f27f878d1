"""Entry points for running the reports on a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.analytics import (
    activity,
    affinity,
    brands,
    categories,
    estimates,
    journeys,
    products,
    sessions,
    users,
)
from clickledger.functions.events import is_type
from clickledger.functions.times import window_end
from clickledger.operators import counting
from clickledger.schema import CART, PURCHASE, VIEW
from clickledger.session import new_scratch_path
from clickledger.sources.dataset import ShopData
from clickledger.sources.tables import Table


def brand_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per brand, sorted by views descending."""
    counts = counting.count_by_brand(ShopData(spark, data_dir).events())
    return counts.orderBy(F.desc("view_count"), F.asc_nulls_last("brand"))


def _rank_brands_by_event_type(
    spark: SparkSession, data_dir: str, event_type: str
) -> DataFrame:
    events = ShopData(spark, data_dir).events().filter(is_type(event_type))
    return counting.rank_brands(counting.count_by_brand(events), f"{event_type}_count")


def views_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count for each viewed brand, in descending order."""
    return _rank_brands_by_event_type(spark, data_dir, VIEW)


def carts_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart addition count for each carted brand, in descending order."""
    return _rank_brands_by_event_type(spark, data_dir, CART)


def purchases_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count for each purchased brand, in descending order."""
    return _rank_brands_by_event_type(spark, data_dir, PURCHASE)


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type over the whole log, including undocumented types."""
    return counting.count_event_types(ShopData(spark, data_dir).events())


def category_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per top-level category over the whole log."""
    return counting.count_category_views(ShopData(spark, data_dir).events())


def window_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical views per top-level category in two-second event-time windows."""
    events = counting.filter_timed_events(ShopData(spark, data_dir).events())
    return counting.count_category_views(
        events, window_end("time_ms").alias("window_end_ms")
    )


def activity_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled two-second counts from the event topic, with a moving average of views."""
    return activity.get_gap_filled_series(
        ShopData(spark, data_dir).event_topic().read()
    )


def brand_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, buyers, revenue and previous-week revenue per brand and week."""
    return brands.compute_weekly_revenue(ShopData(spark, data_dir).events())


def brand_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and visitors by brand and top-level category, with subtotals and a total."""
    return brands.build_category_cube(ShopData(spark, data_dir).events())


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per brand at each stage of the ordered view, cart, purchase funnel."""
    return brands.compute_funnel(ShopData(spark, data_dir).events())


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand-to-brand transitions between consecutive views within a session."""
    return brands.count_brand_switches(ShopData(spark, data_dir).events())


def brand_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a brand's views spiked well above its baseline."""
    return brands.detect_view_spikes(ShopData(spark, data_dir).events())


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, share, rank and week-over-week growth per top-level category."""
    return categories.compute_daily_trend(ShopData(spark, data_dir).events())


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct products for every node of the category tree."""
    return categories.rollup_category_tree(ShopData(spark, data_dir).events())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each top-level category."""
    return categories.get_best_sellers(ShopData(spark, data_dir).events())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals (SCD Type 2)."""
    return products.build_price_history(ShopData(spark, data_dir).events())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that users last carted at least a day ago and have not purchased since."""
    return products.find_abandoned_carts(ShopData(spark, data_dir).events())


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of the product in the preceding week."""
    return products.attribute_purchases(ShopData(spark, data_dir).events())


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same session, with their lift."""
    return affinity.compute_purchase_pairs(ShopData(spark, data_dir).events())


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five neighbors by Jaccard similarity of their viewing sessions."""
    return affinity.find_similar_products(ShopData(spark, data_dir).events())


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent cart itemsets, as candidates for product bundles."""
    return affinity.find_frequent_itemsets(ShopData(spark, data_dir).events())


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between consecutive product views."""
    return journeys.rank_products(ShopData(spark, data_dir).events())


def journey_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a purchase follows a view or cart addition in each category."""
    return journeys.compute_purchase_probability(ShopData(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each session's time range, activity and revenue."""
    table = Table(spark, new_scratch_path(spark, "sessions"))
    table.replace(sessions.summarize_sessions(ShopData(spark, data_dir).events()))
    return table.read()


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    return sessions.sessionize_visits(ShopData(spark, data_dir).events())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's returning users and buyers in every subsequent week."""
    return users.compute_retention(ShopData(spark, data_dir).events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts and new user counts for each day."""
    return users.count_active_users(ShopData(spark, data_dir).events())


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return users.score_buyers(ShopData(spark, data_dir).events())


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely crawlers: users with bot-like view rates and no cart additions or purchases."""
    return users.find_crawlers(ShopData(spark, data_dir).events())


def link_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user ids connected by shared sessions into visitor identities."""
    return users.link_identities(ShopData(spark, data_dir).events())


def approx_brand_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor sketches per brand, then estimate daily, weekly and overall visitors."""
    table = estimates.visitor_summary_table(
        spark, new_scratch_path(spark, "visitor-summaries")
    )
    estimates.summarize_visitors(ShopData(spark, data_dir).events(), table)
    return estimates.estimate_brand_visitors(table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per brand for views, cart additions and purchases."""
    return estimates.estimate_price_quantiles(ShopData(spark, data_dir).events())


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of views, cart additions or purchases."""
    return estimates.find_heavy_hitters(ShopData(spark, data_dir).events())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared visitors for each pair of listed brands."""
    data = ShopData(spark, data_dir)
    return estimates.estimate_audience_overlap(data.events(), data.listed_brands())
