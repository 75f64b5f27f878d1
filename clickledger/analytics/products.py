"""Product reports: price history, abandoned carts and purchase attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type
from clickledger.functions.numbers import usable_price
from clickledger.functions.times import DAY_MS, SECOND_MS, WEEK_MS
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.ordered import aggregate_trailing_window, with_previous
from clickledger.operators.skew import skew_safe_join
from clickledger.schema import CART, PURCHASE, VIEW
from clickledger.session import materialize

_USER_PRODUCT_KEYS = ("user_id", "product_id")


def build_price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, keeping the highest price within a second."""
    prices = (
        filter_timed_events(
            filter_not_null(events, "product_id").filter(usable_price().isNotNull())
        )
        .groupBy("product_id", F.col("time_ms").alias("valid_from_ms"))
        .agg(F.max("price").alias("price"))
    )
    valid_from = F.col("valid_from_ms")
    by_product = {"keys": ["product_id"], "block_length": DAY_MS}
    lagged = with_previous(
        prices, "previous_price", "price", position=valid_from, **by_product
    )
    changes = materialize(
        lagged.filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    # A lag in reverse time order acts as a lead: the next price change ends the period.
    periods = with_previous(
        changes, "valid_to_ms", valid_from, position=-valid_from, **by_product
    )
    return periods.select(
        "product_id", valid_from, "valid_to_ms", "price", "previous_price"
    )


def find_abandoned_carts(events: DataFrame, idle_ms: int = DAY_MS) -> DataFrame:
    """Return products that a user last carted at least `idle_ms` ago and has not purchased since.

    Idle time is measured against the latest event, so results on historical logs are reproducible.
    """
    time = F.col("time_ms")
    valid_events = filter_timed_events(filter_not_null(events, *_USER_PRODUCT_KEYS))
    last_cart = F.max(
        F.when(is_type(CART), F.struct(time, usable_price().alias("price")))
    )
    carted_at = F.col("last_cart.time_ms")
    return (
        valid_events.filter(is_type(CART, PURCHASE))
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            last_cart.alias("last_cart"),
            F.count_if(is_type(CART)).alias("cart_count"),
            F.max(F.when(is_type(PURCHASE), time)).alias("bought_at"),
        )
        .filter(carted_at <= valid_events.agg(F.max(time) - idle_ms).scalar())
        .filter(F.col("bought_at").isNull() | (F.col("bought_at") < carted_at))
        .select(
            *_USER_PRODUCT_KEYS,
            carted_at.alias("last_cart_ms"),
            "cart_count",
            "last_cart.price",
        )
    )


def attribute_purchases(events: DataFrame, reach_ms: int = WEEK_MS) -> DataFrame:
    """Attribute purchases to the buyer's views of the product in the preceding `reach_ms`.

    Returns one row per user, product and second with a purchase. A trailing window over views and
    purchases avoids a range join that would generate every view-purchase pair.
    """
    purchased_keys = materialize(
        events.filter(is_type(PURCHASE)).select(*_USER_PRODUCT_KEYS).distinct()
    )
    filtered = filter_not_null(events, *_USER_PRODUCT_KEYS).filter(
        is_type(VIEW, PURCHASE)
    )
    filtered = filtered.select(*_USER_PRODUCT_KEYS, "event_time", "event_type")
    # Most views lead to no purchase; the semi join drops them before aggregation and sorting.
    counts_per_second = (
        filter_timed_events(
            skew_safe_join(filtered, purchased_keys, _USER_PRODUCT_KEYS, "left_semi")
        )
        .groupBy(*_USER_PRODUCT_KEYS, "time_ms")
        .agg(
            F.count_if(is_type(VIEW)).alias("views"),
            F.count_if(is_type(PURCHASE)).alias("purchase_count"),
        )
    )
    with_views = aggregate_trailing_window(
        counts_per_second,
        keys=_USER_PRODUCT_KEYS,
        position="time_ms",
        reach=reach_ms,
        block_length=4 * reach_ms,
        sums={"view_count": "views"},
        latest={"last_view_ms": F.col("views") > 0},
    )
    seconds_to_purchase = (F.col("time_ms") - F.col("last_view_ms")) / SECOND_MS
    return with_views.filter(F.col("purchase_count") > 0).select(
        *_USER_PRODUCT_KEYS,
        F.col("time_ms").alias("purchase_ms"),
        "purchase_count",
        "view_count",
        "last_view_ms",
        seconds_to_purchase.cast("long").alias("seconds_to_purchase"),
    )
