"""Quality rules: fixed thresholds, plus robust outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    squared_distance,
)
from clickledger.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Minimum standard deviation of each transformed feature. Even for a very uniform source, these
# floors tolerate roughly: words 1.8 times as long, one symbol per seven words, 50% duplicate
# lines, or 25% uppercase, digit or punctuation characters.
MIN_FEATURE_SCALES = {
    "word_length": 0.09,
    "symbols": 0.06,
    "duplicate_lines": 0.12,
    "repeats": 0.12,
    "stutters": 0.07,
    "capitals": 0.06,
    "digits": 0.08,
    "punctuation": 0.05,
}
# Added to each ratio's denominator for smoothing, since ratios from short texts are noisy.
_PSEUDOCOUNTS = {"n_words": 20, "word_chars": 100, "n_lines": 4}


def evaluate_quality(
    documents: DataFrame,
    alpha: float = 1e-6,
    support_fraction: float = 0.6,
    min_rows: int = 50,
) -> DataFrame:
    """Return `doc_id`, the `compute_text_statistics` counts, `base_failed`, `distance` and `kept`.

    A document fails the base rules if it has fewer than 20 words or over 30% of its words are in
    repeated windows. A minimum covariance determinant (MCD) estimate is fitted to the rest per
    `lang` and `source`, ignoring the most outlying `1 - support_fraction` of rows. A document is
    rejected if its Mahalanobis `distance` has a p-value below `alpha`, assuming normal data.

    A source with fewer than `min_rows` distinct feature vectors in a language falls back to the
    language-level estimate, and then to the corpus-level one. If the corpus is also too small,
    `distance` is null and only the base rules apply. A null `lang` or `source` forms its own group,
    and null text has no words. Returns one row per input row, including duplicates.
    """
    counts = materialize(compute_text_statistics(documents, "lang", "source"))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features_df = counts.withColumns(
        {"base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive, **_features()}
    )
    # Deduplicate the feature vectors so heavily duplicated documents cannot dominate the estimate.
    valid_df = features_df.filter(~F.col("base_failed")).select(
        "lang", "source", *MIN_FEATURE_SCALES
    )
    vectors = materialize(
        valid_df.distinct().select(*MIN_FEATURE_SCALES, _stratum_keys().alias("strata"))
    )
    vectors = vectors.select(*MIN_FEATURE_SCALES, F.explode("strata").alias("stratum"))
    estimates = fit_estimates(vectors, MIN_FEATURE_SCALES, support_fraction, min_rows)

    join_key = _stratum_keys()[0].alias("own")
    strata = (
        counts.select("lang", "source")
        .distinct()
        .select(join_key, F.posexplode(_stratum_keys()))
    )
    most_specific_estimates = (
        skew_safe_join(strata.toDF("own", "level", "stratum"), estimates, ["stratum"])
        .groupBy("own")
        .agg(*(F.min_by(name, "level").alias(name) for name in ("center", "whitening")))
    )
    max_distance = chi_square_quantile(1 - alpha, len(MIN_FEATURE_SCALES)) ** 0.5
    is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return (
        skew_safe_join(
            features_df.select("*", join_key),
            materialize(most_specific_estimates),
            ["own"],
            "left",
        )
        .withColumn("distance", F.sqrt(squared_distance(list(MIN_FEATURE_SCALES))))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")
    )


def _stratum_keys() -> Column:
    """Return a document's stratum keys, from the most specific to the whole corpus."""
    return F.array(
        F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    )


def _features() -> dict[str, Column]:
    """Build ratio features with variance-stabilizing log or square root transforms."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / (F.col(denominator) + _PSEUDOCOUNTS[denominator])

    return {
        "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "symbols": F.sqrt(F.log1p(ratio("n_symbols", "n_words"))),
        "duplicate_lines": F.sqrt(ratio("n_dup_lines", "n_lines")),
        "repeats": F.sqrt(ratio("n_repeat_words", "n_words")),
        "stutters": F.sqrt(ratio("n_stutters", "n_words")),
        "capitals": F.sqrt(ratio("n_capitals", "word_chars")),
        "digits": F.sqrt(ratio("n_digits", "word_chars")),
        "punctuation": F.sqrt(ratio("n_punctuation", "word_chars")),
    }
