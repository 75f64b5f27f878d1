"""User analytics: retention, active users, RFM scores, crawler detection, identity resolution."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_if, sum_columns
from clickledger.functions.text import is_non_empty, null_if_empty
from clickledger.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    event_time_ms,
    utc_date,
    week_start,
)
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.graphs import connected_components
from clickledger.operators.ordered import exact_quantiles, aggregate_trailing_window
from clickledger.operators.skew import skew_safe_join
from clickledger.schema import CART, PURCHASE, VIEW
from clickledger.session import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)
_SCORE_LEVELS = 5
_PRICE_LIMIT = 1e9


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for each first-seen-week cohort."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_timed_events(filter_not_null(events, "user_id"))
        .groupBy("user_id", week_start(utc_date("time_ms")).alias("week"))
        .agg(F.bool_or(is_type(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("bought").alias("buying_users"),
        )
        .select(
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            "buying_users",
            (F.col("active_users") / cohort_users).alias("retention"),
        )
    )


def count_active_users(
    events: DataFrame, window_days: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """For each day with events, count new users and exact distinct users per trailing window.

    Each active day is carried forward until the user's next active day, so every user is counted
    once without a distinct count per window. Only a small aggregate by day and gap is exploded.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
    )
    age = F.col("age")
    return (
        filter_timed_events(filter_not_null(events, "user_id"))
        .select("user_id", utc_date("time_ms").alias("day"))
        .distinct()
        .select(
            "day",
            gap_days.alias("pause"),
            F.lag("day").over(user_window).isNull().alias("new"),
        )
        .groupBy("day", "pause", "new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1)))
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *[
                sum_if(age < days, "count").alias(f"users_{days}d")
                for days in window_days
            ],
            sum_if(F.col("new") & (age == 0), "count").alias("new_users"),
            F.bool_or(age == 0).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def score_buyers(events: DataFrame) -> DataFrame:
    """Assign each buyer quintile scores from 1 to 5 for recency, frequency and spend (RFM).

    A score is 1 plus the number of quintile bounds that the buyer exceeds. The twelve bounds are
    exact and computed without a single-partition sort. Equal values get equal scores.
    """
    price = F.col("price")
    price_cents = F.round(price * 100).cast("long")
    buyer_totals = materialize(
        filter_timed_events(
            filter_not_null(events, "user_id").filter(is_type(PURCHASE))
        )
        .groupBy("user_id")
        .agg(
            F.unix_date(utc_date(F.max("time_ms"))).alias("last_day"),
            F.count("*").alias("purchase_count"),
            sum_if((price > 0) & (price < _PRICE_LIMIT), price_cents).alias(
                "spend_cents"
            ),
        )
    )
    measure_by_score = {
        "recency_score": "last_day",
        "frequency_score": "purchase_count",
        "spend_score": "spend_cents",
    }
    probabilities = {
        f"bound_{n}": Fraction(n, _SCORE_LEVELS) for n in range(1, _SCORE_LEVELS)
    }
    measure_values = buyer_totals.unpivot(
        [], list(measure_by_score.values()), "measure", "value"
    )
    quintiles = exact_quantiles(
        measure_values, ["measure"], "value", probabilities
    ).collect()
    bounds = {measure: cutoffs for measure, *cutoffs in quintiles}

    def compute_score(measure: str) -> Column:
        exceeded = (
            (F.col(measure) > bound).cast("int") for bound in bounds.get(measure, ())
        )
        return sum(exceeded, F.lit(1))

    return buyer_totals.select(
        "user_id",
        (buyer_totals.agg(F.max("last_day")).scalar() - F.col("last_day")).alias(
            "recency_days"
        ),
        "purchase_count",
        "spend_cents",
        *[
            compute_score(measure).alias(name)
            for name, measure in measure_by_score.items()
        ],
    )


def find_crawlers(
    events: DataFrame, min_peak_views: int = 20, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find users with at least `min_peak_views` views in `window_ms` and no carts or purchases."""
    is_cart_or_purchase = is_type(CART, PURCHASE) & event_time_ms().isNotNull()
    candidates = materialize(
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(
            F.count_if(is_type(VIEW)).alias("views"),
            F.count_if(is_cart_or_purchase).alias("shopping"),
        )
        .filter((F.col("views") >= min_peak_views) & (F.col("shopping") == 0))
        .select("user_id")
    )
    all_views = events.filter(is_type(VIEW))
    candidate_views = filter_timed_events(
        skew_safe_join(all_views, candidates, ["user_id"], "left_semi")
    )
    views = materialize(
        candidate_views.select("user_id", "time_ms", "product_id", "user_session")
    )
    rolling_counts = aggregate_trailing_window(
        views.groupBy("user_id", "time_ms").agg(F.count("*").alias("view_count")),
        keys=["user_id"],
        position="time_ms",
        reach=window_ms - 1,
        block_length=max(HOUR_MS, window_ms),
        sums={"burst": "view_count"},
    )
    peaks = rolling_counts.groupBy("user_id").agg(
        F.max("burst").alias("peak_views"), *sum_columns("view_count")
    )
    distinct_counts = views.groupBy("user_id").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct(null_if_empty("user_session")).alias("session_count"),
    )
    return peaks.filter(F.col("peak_views") >= min_peak_views).join(
        distinct_counts, "user_id"
    )


def link_identities(events: DataFrame) -> DataFrame:
    """Map each user id to the smallest id linked to it, directly or transitively, by sessions."""
    user_events = filter_not_null(events, "user_id")
    session_users = user_events.filter(is_non_empty("user_session")).select(
        "user_session", "user_id"
    )
    shared_sessions = materialize(
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("smallest"), F.max("user_id").alias("largest"))
        .filter(F.col("smallest") < F.col("largest"))
    )
    # Linking each id to its session's minimum gives the same components as linking all pairs.
    edges = skew_safe_join(session_users.distinct(), shared_sessions, ["user_session"])
    edges = edges.select(F.col("user_id").alias("a"), F.col("smallest").alias("b"))
    components = connected_components(edges).toDF("user_id", "visitor_id")
    group_sizes = materialize(
        components.groupBy("visitor_id").agg((F.count("*") + 1).alias("group_size"))
    )
    visitors = (
        user_events.select("user_id", F.col("user_id").alias("visitor_id"))
        .unionByName(components)
        .groupBy("user_id")
        .agg(F.min("visitor_id").alias("visitor_id"))
    )
    return skew_safe_join(visitors, group_sizes, ["visitor_id"], "left").select(
        "user_id", "visitor_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
