"""The product table: each product's last known category, brand and price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numbers import usable_price
from clickledger.functions.text import null_if_empty
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.sources.tables import Table

_ATTRIBUTES = ("category_id", "category_code", "brand", "price")
_SCHEMA = """
    product_id BIGINT, first_seen_ms BIGINT, last_seen_ms BIGINT,
    category_id STRUCT<seen_ms: BIGINT, value: BIGINT>,
    category_code STRUCT<seen_ms: BIGINT, value: STRING>,
    brand STRUCT<seen_ms: BIGINT, value: STRING>,
    price STRUCT<seen_ms: BIGINT, value: DOUBLE>
"""


class ProductCatalog:
    """Product table that keeps the maximum (event time, value) pair for each attribute.

    Merges are idempotent and order-independent, and a late event never overwrites a newer value.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events into the table."""
        self._table.replace(
            _aggregate_product_observations(events)
            .unionByName(self._table.read())
            .groupBy("product_id")
            .agg(
                F.min("first_seen_ms").alias("first_seen_ms"),
                *[F.max(name).alias(name) for name in ("last_seen_ms", *_ATTRIBUTES)],
            )
        )

    def read(self) -> DataFrame:
        """Return one row per product. An attribute is null if no valid value was ever observed."""
        return self._table.read().withColumns(
            {name: F.col(name)["value"] for name in _ATTRIBUTES}
        )


def _aggregate_product_observations(events: DataFrame) -> DataFrame:
    """Compute the first and last seen times for each product and attribute combination.

    The merge requires a sort, so this cheaper pre-aggregation reduces it to a few rows per product.
    """
    cleaned_attributes = {
        "category_id": F.col("category_id"),
        "category_code": null_if_empty("category_code"),
        "brand": null_if_empty("brand"),
        "price": usable_price(),
    }
    seen_ms = F.col("last_seen_ms").alias("seen_ms")

    def with_timestamp(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(seen_ms, value.alias("value")))

    return (
        filter_timed_events(filter_not_null(events, "product_id"))
        .groupBy("product_id", *_ATTRIBUTES)
        .agg(
            F.min("time_ms").alias("first_seen_ms"),
            F.max("time_ms").alias("last_seen_ms"),
        )
        .withColumns(
            {name: with_timestamp(value) for name, value in cleaned_attributes.items()}
        )
    )
