"""Hourly forecasts of each listed brand's views, cart additions and purchases.

Individual series are too sparse to estimate seasonality. The trend, day-of-week and hour-of-day
components are fitted on all series pooled together, then scaled by each series' historical share.

Every day with events is included, with its raw counts. Days are down-weighted by age and by
deviation from their weekday's median, which limits the impact of promotions and bad timestamps.
The trend and weekday factors are shrunk toward flat priors, which matter less as history grows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_if
from clickledger.functions.times import HOUR_MS, midnight_ms
from clickledger.operators.counting import (
    count_event_types,
    filter_by_brands,
    filter_timed_events,
)
from clickledger.schema import SHOP_TYPES
from clickledger.session import materialize

# Deviation from the median daily event count that can be attributed to random noise.
_NOISE_FLOOR_EVENTS = 20
# Strength of the flat priors: in days for the weekday factors, in squared days for the trend.
_WEEKDAY_PRIOR = 0.25
_TREND_PRIOR = 25.0
_MIN_WEIGHT = 1e-100
_SERIES_KEYS = ["brand", "event_type"]


def forecast_hours(
    events: DataFrame,
    listed_brands: DataFrame,
    cutoff: date,
    hours: int = 336,
    half_life_days: float = 56.0,
    deviation_scale: float = 0.4,
) -> DataFrame:
    """Return the hourly `forecast` and `actual_count` over a horizon of `hours` from `cutoff`.

    A day's weight halves with every `half_life_days` of age. It roughly halves again when its
    relative deviation from the weekday median reaches `deviation_scale`, and drops quickly after.
    """
    start_ms = midnight_ms(cutoff)
    hour = F.floor((F.col("time_ms") - start_ms) / HOUR_MS).alias("hour")
    shop_events = filter_timed_events(
        filter_by_brands(events.filter(is_type(*SHOP_TYPES)), listed_brands)
    )
    hourly_counts = materialize(count_event_types(shop_events, "brand", hour))

    history = hourly_counts.filter(F.col("hour") < 0).withColumn("day", _day_index())
    day_weights = materialize(
        _compute_day_weights(history, half_life_days, deviation_scale)
    )
    history = history.join(day_weights, "day").withColumn(
        "weighted", F.col("weight") * F.col("event_count")
    )
    weighted_total = history.agg(F.sum("weighted")).scalar()
    shares = history.groupBy(*_SERIES_KEYS).agg(
        (F.sum("weighted") / weighted_total).alias("share")
    )
    return (
        listed_brands.select(
            "brand", F.explode(F.lit(list(SHOP_TYPES))).alias("event_type")
        )
        .join(shares, _SERIES_KEYS, "left")
        .withColumn(
            "hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1)))
        )
        .join(hourly_counts, [*_SERIES_KEYS, "hour"], "left")
        .select(
            *_SERIES_KEYS,
            (start_ms + F.col("hour") * HOUR_MS).alias("hour_start_ms"),
            F.zeroifnull("event_count").alias("actual_count"),
            F.zeroifnull(
                F.col("share")
                * _expected_daily_volume(day_weights)
                * _hour_share(history)
            ).alias("forecast"),
        )
    )


def _day_index() -> Column:
    return F.floor(F.col("hour") / 24)


def _compute_day_weights(
    history: DataFrame, half_life_days: float, deviation_scale: float
) -> DataFrame:
    """Return the event `volume` and sample `weight` for each `day`."""
    weekday_median = F.median("volume").over(Window.partitionBy(F.pmod("day", 7)))
    deviation = (F.col("volume") - weekday_median) / (
        deviation_scale * weekday_median + _NOISE_FLOOR_EVENTS
    )
    weight = F.pow(2.0, F.col("day") / half_life_days) / (1 + deviation**4)
    daily_counts = history.groupBy("day").agg(F.sum("event_count").alias("volume"))
    return daily_counts.withColumn("weight", weight + _MIN_WEIGHT)


def _expected_daily_volume(day_weights: DataFrame) -> Column:
    """Predict total volume for the day containing `hour`: a linear trend times a weekday factor."""
    weight, volume = F.col("weight"), F.col("volume")
    # Regress on each week's midpoint so that weekday seasonality is not mistaken for a trend.
    midweek = 7 * F.floor(F.col("day") / 7) + 3
    terms = [F.lit(1), volume, midweek, midweek * midweek, midweek * volume]
    weighted_sums = [F.sum(weight * term) for term in terms]
    weekday_sums = dict(
        day_weights.groupBy(F.pmod("day", 7)).agg(F.array(*weighted_sums)).collect()
    )
    if not weekday_sums:
        return F.lit(0.0)
    total_weight, *moment_sums = map(sum, zip(*weekday_sums.values(), strict=True))
    mean_y, mean_x, mean_xx, mean_xy = (value / total_weight for value in moment_sums)
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + _TREND_PRIOR)
    factors = [1.0] * 7
    for weekday, (weekday_weight, weekday_volume, *_) in weekday_sums.items():
        factors[weekday] = (weekday_volume / mean_y + _WEEKDAY_PRIOR) / (
            weekday_weight + _WEEKDAY_PRIOR
        )
    return F.greatest(
        mean_y + slope * (_day_index() - mean_x), F.lit(0.0)
    ) * _cyclic_lookup(factors, _day_index())


def _hour_share(history: DataFrame) -> Column:
    """Return the fraction of daily volume expected in `hour`."""
    hour_of_day = F.pmod("hour", 24)
    volumes = history.agg(
        *[sum_if(hour_of_day == hour, "weighted") + 1 for hour in range(24)]
    ).first()
    return _cyclic_lookup(list(volumes), F.col("hour")) / sum(volumes)


def _cyclic_lookup(values: list[float], index: Column) -> Column:
    return F.get(F.lit(values), F.pmod(index, len(values)).cast("int"))
