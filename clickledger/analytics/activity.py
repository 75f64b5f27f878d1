"""Gap-filled time series for the live chart, rebuilt from the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import type_counts
from clickledger.functions.times import window_end
from clickledger.operators.fan_out import explode_range
from clickledger.operators.messages import filter_accepted_events
from clickledger.operators.ordered import BLOCK_LENGTH, aggregate_trailing_window
from clickledger.schema import COUNT_COLUMNS, RECENT_POINTS, WINDOW_MS
from clickledger.session import materialize


def get_gap_filled_series(
    messages: DataFrame,
    window_ms: int = WINDOW_MS,
    moving_avg_windows: int = RECENT_POINTS,
) -> DataFrame:
    """Return counts and a moving average of views for every window from first to last event."""
    window_no = (window_end(F.unix_millis("arrived_at"), window_ms) / window_ms).cast(
        "long"
    )
    counts = materialize(
        filter_accepted_events(messages)
        .groupBy(window_no.alias("window_no"))
        .agg(*type_counts())
    )
    bounds = counts.agg(
        F.min("window_no").alias("first"), F.max("window_no").alias("last")
    )
    series = aggregate_trailing_window(
        explode_range(bounds, "window_no", "first", "last")
        .join(counts, "window_no", "left")
        .fillna(0, COUNT_COLUMNS),
        keys=[],
        position="window_no",
        reach=moving_avg_windows - 1,
        block_length=max(BLOCK_LENGTH, moving_avg_windows),
        sums={"recent_views": "view_count"},
    )
    window_count = F.least(
        F.col("window_no") - F.col("first") + 1, F.lit(moving_avg_windows)
    )
    return series.select(
        (F.col("window_no") * window_ms).alias("window_end_ms"),
        *COUNT_COLUMNS,
        (F.col("recent_views") / window_count).alias("view_average"),
    )
