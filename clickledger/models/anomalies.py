"""Session anomaly detection using the histogram-based outlier score (HBOS).

Each session feature is binned on a log2 scale. The model is the session count per bin, and a
session's score is the total surprisal of its bins, in bits. See Goldstein and Dengel,
"Histogram-based Outlier Score" (2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.analytics.sessions import summarize_sessions
from clickledger.functions.times import MINUTE_MS
from clickledger.session import materialize

# Session count per bin, by feature. Bins double in width, so a feature has at most 1,025.
Histograms = dict[str, dict[int, int]]


def fit_histograms(sessions: DataFrame) -> Histograms:
    """Build a histogram for each feature from the output of `summarize_sessions`."""
    bins = _feature_bins()
    binned = sessions.select(
        [bin_index.alias(feature) for feature, bin_index in bins.items()]
    )
    counts = (
        binned.unpivot([], list(bins), "trait", "bin").groupBy("trait", "bin").count()
    )
    histograms: Histograms = {feature: {} for feature in bins}
    for feature, bin_index, count in counts.collect():
        histograms[feature][bin_index] = count
    return histograms


def score_sessions(sessions: DataFrame, histograms: Histograms) -> DataFrame:
    """Add the anomaly score (`oddness`) and its top contributing feature (`oddest_trait`)."""
    surprisals = {
        feature: _surprisal(bin_index, histograms[feature])
        for feature, bin_index in _feature_bins().items()
    }
    contributions = [
        F.struct(bits.alias("bits"), F.lit(feature).alias("trait"))
        for feature, bits in surprisals.items()
    ]
    return sessions.withColumns(
        {
            "oddness": sum(surprisals.values()),
            "oddest_trait": F.greatest(*contributions)["trait"],
        }
    )


def detect_anomalies(events: DataFrame) -> DataFrame:
    """Score every session in `events` against histograms fitted on the same sessions."""
    sessions = materialize(summarize_sessions(events))
    return score_sessions(sessions, fit_histograms(sessions))


def _feature_bins() -> dict[str, Column]:
    minutes = (F.col("end_ms") - F.col("start_ms")) / MINUTE_MS
    features = {
        "products": F.col("product_count"),
        "duration": minutes,
        "speed": F.col("event_count") / (minutes + 1),
        "repetition": F.col("event_count") / F.greatest("product_count", F.lit(1)),
        "users": F.col("user_count") - 1,
        "carts_without_views": F.col("cart_count") - F.col("view_count"),
        "purchases_without_carts": F.col("purchase_count") - F.col("cart_count"),
        "revenue": F.col("revenue"),
    }
    return {
        name: F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))
        for name, value in features.items()
    }


def _surprisal(bin_index: Column, histogram: dict[int, int]) -> Column:
    """Return a bin's surprisal in bits. Add-one smoothing keeps it finite for unseen bins."""
    counts = F.map_from_arrays(
        F.lit(list(histogram)).cast("array<bigint>"),
        F.lit(list(histogram.values())).cast("array<bigint>"),
    )
    return F.log2((sum(histogram.values()) + 1) / (F.zeroifnull(counts[bin_index]) + 1))
