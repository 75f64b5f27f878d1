"""Document quality classification with a Naive Bayes SVM (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams" (2012): a linear SVM over binary n-gram
features scaled by their class log-count ratios. It is trained with the method of Hsieh et al.,
"A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008), and its margins are
calibrated to probabilities with Platt scaling.
"""

import string
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm import ragged, tasks
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.skew import materialize_lookup_table
from clickledger.session import materialize, scratch_space

DEFAULT_SCORE_THRESHOLD = 0.7

# Tokens are runs of punctuation (class 2) or of other non-whitespace characters (class 1).
_TOKEN_KINDS = ragged.NON_WHITESPACE.astype(np.uint8) + ragged.byte_set(
    string.punctuation.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_CALIBRATION_FOLDS = 5
_MAX_PASSES = 500


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and weight per hashed n-gram. Model size is independent of the data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's margin from its scaled, L2-normalized features."""
        scaled = self.ratios[features]
        norms = np.sqrt(ragged.segment_sum(scaled * scaled, offsets, np.float64))
        dot_products = ragged.segment_sum(
            scaled * self.weights[features], offsets, np.float64
        )
        return dot_products / np.maximum(norms, 1e-12) + self.bias


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    feature_bits: int = 20,
    cost: float = 1.0,
    max_rows: int = 20_000,
    max_entries: int = 10_000_000,
) -> QualityModel:
    """Train on the documents that have a `quality` of 0 or 1 in `labels`.

    Log-count ratios are computed from all labeled documents. The SVM and its calibration are
    fitted on a hash-based sample of at most `max_rows` whole documents and `max_entries` n-grams
    in total. A fifth of the sample is held out for calibration.

    Null IDs and other label values are ignored. If an ID has multiple labels, the lowest is used.
    With no negative examples every text scores 1; with only negative examples every text scores 0.
    """
    with scratch_space(documents.sparkSession):
        examples = _build_training_examples(documents, labels, feature_bits)
        count_fn = partial(_count_by_class, 1 << feature_bits)
        counts = tasks.sum_arrays(
            tasks.map_partitions(examples, count_fn, tasks.ARRAY_SEGMENT_SCHEMA)
        )
        if len(counts) < 2:
            zeros = np.zeros(1 << feature_bits, np.float32)
            return QualityModel(zeros, zeros, -np.inf if "0" in counts else np.inf)
        rows, sample_labels = _sample_examples(examples, max_rows, max_entries)
    return _fit(np.stack([counts["0"], counts["1"]]), rows, sample_labels, cost)


def score_documents(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, a quality `score` in [0, 1], and `predicted` (1 if `score >= threshold`).

    The score depends only on the document's full text. Null or empty text has no n-grams and is
    scored from the bias alone. Returns one row per input row, including duplicates and rows with a
    null `doc_id`.
    """
    score = _score_column(documents.sparkSession, model)
    scored_df = documents.select(F.col("doc_id").cast("long"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `score_documents` predicts as high quality, with all columns unchanged.

    Each row is scored from its own text within its partition, so no join or shuffle is needed.
    """
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)


def ngram_indicators(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed unigrams and bigrams of each text, and the per-text offsets.

    Binary features cannot capture consecutive repetition, so a token that repeats the previous one
    is replaced by the running repeat count, regardless of the word.
    """
    tokens = ragged.split_words(texts, _TOKEN_KINDS)
    token_ids, vocabulary = ragged.factorize(tokens.values)
    token_bytes = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64)[
        token_ids
    ]
    row_ids = ragged.segment_ids(tokens.offsets)
    same_row = row_ids[1:] == row_ids[:-1]

    positions = np.arange(len(hashes))
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = same_row & (token_ids[1:] == token_ids[:-1])
    repeat_counts = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    hashes[is_repeat] = repeat_counts[is_repeat].astype(np.uint64) * _HASH_MULTIPLIER

    bigrams = (hashes[:-1] * _HASH_MULTIPLIER + hashes[1:]) * _HASH_MULTIPLIER
    features = np.concatenate([hashes, bigrams[same_row]]) >> np.uint64(
        64 - feature_bits
    )
    keys = np.sort(
        np.concatenate([row_ids, row_ids[1:][same_row]]) << 32 | features.view(np.int64)
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    dimensions: int,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimize (|w|^2 + b^2) / 2 + cost * the sum of hinge losses.

    Each row is a sparse vector of (feature indices, values). Each step solves exactly for one
    row's dual variable. The solver converges when no projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(dimensions, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0), cost)
            if dual != duals[i]:
                step = float((dual - duals[i]) * signs[i])
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            return weights, bias
    warnings.warn(
        f"The hinge loss has not converged in {_MAX_PASSES} passes", stacklevel=2
    )
    return weights, bias


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    feature_bits = len(model.ratios).bit_length() - 1

    def score(texts: pa.Array) -> np.ndarray:
        return _logistic(model_bc.value.margins(*ngram_indicators(texts, feature_bits)))

    return tasks.text_score(spark, score)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, feature_bits: int
) -> DataFrame:
    """Materialize the n-gram features and label of each labeled document."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    valid_labels = valid_labels.agg(F.min("quality").cast("int")).toDF(
        "doc_id", "quality"
    )

    def featurize(batch: pa.RecordBatch) -> Columns:
        features, offsets = ngram_indicators(batch["text"], feature_bits)
        packed = ragged.binary_array(features, features.itemsize * offsets)
        return {
            "doc_id": batch["doc_id"],
            "quality": batch["quality"],
            "features": packed,
        }

    labeled_df = tasks.select_texts(documents).join(
        materialize_lookup_table(valid_labels), "doc_id"
    )
    schema = "doc_id BIGINT, quality INT, features BINARY"
    examples = tasks.map_texts(labeled_df, featurize, schema)
    # Row IDs are stable once materialized, and they distinguish duplicate rows.
    return materialize(examples.withColumn("row", F.monotonically_increasing_id()))


def _count_by_class(dimensions: int, batches: Batches) -> Iterator[Columns]:
    """Count each n-gram's document frequency for every class present in a partition."""
    counts: dict[int, np.ndarray] = {}
    for _, quality, features, _ in tasks.as_tuples(batches):
        if quality not in counts:
            counts[quality] = np.zeros(dimensions, np.int32)
        counts[quality][np.frombuffer(features, np.int32)] += 1
    for quality, values in counts.items():
        yield tasks.to_array_segments(str(quality), values)


def _sample_examples(
    examples: DataFrame, max_rows: int, max_entries: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels of the documents with the lowest ID hashes, up to both limits."""
    id_hash = F.xxhash64("doc_id").alias("draw")
    sort_cols = ["draw", "row"]
    n_entries = F.octet_length("features") / np.dtype(np.int32).itemsize
    candidates = (
        examples.select(id_hash, "row", n_entries.alias("entries"))
        .orderBy(sort_cols)
        .limit(max_rows)
    )
    running_total = F.sum("entries").over(Window.orderBy(sort_cols))
    selected_df = candidates.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_entries
    )
    sample_df = examples.join(F.broadcast(selected_df), "row", "left_semi")
    rows = sorted(sample_df.select(id_hash, "quality", "features").toLocalIterator())
    features = [np.frombuffer(row["features"], np.int32) for row in rows]
    return features, np.array([row["quality"] for row in rows], np.int64)


def _fit(
    counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    # Smooth in proportion to each class's total so that unseen n-grams get a log-count ratio of 0.
    priors = counts.sum(axis=1, keepdims=True) + 1
    priors /= priors.min()

    def compute_log_ratios(class_counts: np.ndarray) -> np.ndarray:
        log_neg, log_pos = np.log1p(class_counts / priors)
        return (log_pos - log_neg).astype(np.float32)

    def scale_leave_one_out(
        features: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scale a row using counts that exclude its own contribution, to avoid label leakage."""
        other_counts = counts.take(features, axis=1)
        other_counts[label] -= 1
        values = compute_log_ratios(other_counts)
        return features, values / max(np.linalg.norm(values), np.float32(1e-12))

    scaled = list(map(scale_leave_one_out, rows, labels))
    n_calib = len(scaled) // _CALIBRATION_FOLDS
    signs = 2.0 * labels - 1
    weights, bias = dual_coordinate_descent(
        scaled[n_calib:], signs[n_calib:], counts.shape[1], cost
    )
    if len(set(labels[:n_calib])) < 2:
        n_calib = len(scaled)
    margins = np.array(
        [weights[features] @ values + bias for features, values in scaled[:n_calib]]
    )
    slope, intercept = _fit_platt_scaling(margins, labels[:n_calib])
    return QualityModel(
        compute_log_ratios(counts), slope * weights, slope * bias + intercept
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels with Newton's method and return its slope and intercept."""
    n_neg, n_pos = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _logistic(inputs @ coefficients)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - scores))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
