"""Predict whether a session converts to a purchase from its first two minutes."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type
from clickledger.functions.times import MINUTE_MS, floor_to, midnight_ms
from clickledger.operators.journeys import with_session_start
from clickledger.schema import CART, PURCHASE, VIEW
from clickledger.session import materialize

OBSERVATION_WINDOW_MS = 2 * MINUTE_MS
_TIME_STEP_MS = 10_000
_FEATURE_COLUMNS = ("views", "carts", "first_cart_ms", "last_event_ms")


def extract_early_session_features(
    events: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return each session's `start_ms`, `bought` label and features from its first two minutes.

    For sessions that start before `cutoff`, events at or after the cutoff are ignored.
    """
    time_ms = F.col("time_ms")
    session_events = with_session_start(events)
    if cutoff:
        cutoff_ms = midnight_ms(cutoff)
        session_events = session_events.filter(
            (F.col("start_ms") >= cutoff_ms) | (time_ms < cutoff_ms)
        )
    elapsed = floor_to(time_ms - F.col("start_ms"), _TIME_STEP_MS)
    in_window = elapsed < OBSERVATION_WINDOW_MS
    return session_events.groupBy("user_session", "start_ms").agg(
        (F.count_if(is_type(PURCHASE)) > 0).alias("bought"),
        F.count_if(in_window & is_type(VIEW)).alias("views"),
        F.count_if(in_window & is_type(CART)).alias("carts"),
        F.min(F.when(in_window & is_type(CART), elapsed)).alias("first_cart_ms"),
        F.max(F.when(in_window & is_type(VIEW, CART), elapsed)).alias("last_event_ms"),
    )


def train(session_features: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Fit a logistic regression on `extract_early_session_features` rows and save it to a new path.

    Sessions with the same features and label become one weighted row, keeping iterations cheap.
    """
    weighted = session_features.groupBy("bought", *_FEATURE_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    # One pseudo-count per class keeps the fit finite when the data is empty or has only one class.
    pseudo_counts = session_features.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("bought"), F.lit(1).alias("weight")
    )
    examples = _with_features(
        weighted.unionByName(pseudo_counts, allowMissingColumns=True)
    )
    examples = materialize(examples.withColumn("label", F.col("bought").cast("double")))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5).fit(
        examples
    )
    model.save(model_path)
    return model


def score(session_features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each session's predicted purchase `probability` and its `bought` label."""
    return model.transform(_with_features(session_features)).select(
        "user_session", "bought", vector_to_array("probability")[1].alias("probability")
    )


def train_and_score(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on sessions that start before `cutoff` and score the remaining sessions."""
    session_features = materialize(extract_early_session_features(events, cutoff))
    is_train = F.col("start_ms") < midnight_ms(cutoff)
    return score(
        session_features.filter(~is_train),
        train(session_features.filter(is_train), model_path),
    )


def _with_features(session_features: DataFrame) -> DataFrame:
    views, carts, first_cart_ms, last_event_ms = map(F.zeroifnull, _FEATURE_COLUMNS)
    features = F.array(
        F.log1p(views),
        F.log1p(carts),
        (carts > 0).cast("double"),
        first_cart_ms / OBSERVATION_WINDOW_MS,
        last_event_ms / OBSERVATION_WINDOW_MS,
    )
    return session_features.withColumn("features", array_to_vector(features))
