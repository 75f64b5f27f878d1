"""Entry points that run the models on a data directory. Each takes `(spark, data_dir)`.

Models that predict future behavior train on events before `cutoff`, holding out later events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import (
    anomalies,
    categories,
    forecast,
    purchase,
    recommendation,
    segments,
)
from clickledger.session import new_scratch_path
from clickledger.sources.dataset import ShopData

DEFAULT_CUTOFF = date(2024, 3, 4)


def session_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a purchase model on sessions' first two minutes, then score later sessions."""
    model_path = new_scratch_path(spark, "purchase-model")
    return purchase.train_and_score(
        ShopData(spark, data_dir).events(), cutoff, model_path
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user from their views, cart additions and purchases."""
    return recommendation.recommend(ShopData(spark, data_dir).events(), cutoff)


def forecast_hourly_events(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast two weeks of hourly views, cart additions and purchases for each listed brand."""
    data = ShopData(spark, data_dir)
    return forecast.forecast_hours(data.events(), data.listed_brands(), cutoff)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, cart and purchase counts."""
    return segments.segment_shoppers(ShopData(spark, data_dir).events())


def infer_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a top-level category for every product, including those whose events have none."""
    return categories.infer_categories(ShopData(spark, data_dir).events())


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per session to catch scraping and fraud that fixed rules miss."""
    return anomalies.detect_anomalies(ShopData(spark, data_dir).events())
