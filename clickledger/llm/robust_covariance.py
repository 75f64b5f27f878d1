"""Distributed minimum covariance determinant (MCD) estimation for many groups of any size.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999): refit on the rows nearest to the current estimate.
Each step is a single aggregation that sums each group's moments in narrow bins of Mahalanobis
distance (`shell`), which reduces a group of any size to a few hundred rows before the shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm import tasks
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

_ESTIMATE_SCHEMA = "stratum STRING, center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE, gain DOUBLE"
_BINS_PER_LOG_UNIT = 16
_MIN_BIN_DISTANCE = 1e-3
_REWEIGHTING_QUANTILE = 0.975

# Maps each bin's squared distance and row count to its weight in the fit, between 0 and 1.
_Selection = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_estimates(
    vectors: DataFrame,
    floors: Mapping[str, float],
    support: float = 0.6,
    min_rows: int = 50,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit a `center` and `whitening` matrix for each `stratum` with at least `min_rows` rows.

    `floors` maps feature columns, which must be finite and bounded, to standard deviations whose
    squares are added to the covariance diagonal, as in the regularised MCD. Without them, a
    feature that is 0 in most rows would make the covariance singular.

    Starting from the medians, each stratum is refitted on the nearest `support` fraction of its
    rows until no log-determinant decreases by more than `tolerance`. A final reweighting step
    includes all inliers. The result is materialized.
    """
    medians = F.array(*(F.median(F.round(name, 2)) for name in floors))
    whitening = np.diag([1 / floor for floor in floors.values()]).ravel().tolist()
    estimates = materialize(
        vectors.groupBy("stratum")
        .agg(medians.alias("center"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= min_rows)
        .withColumns({"whitening": F.lit(whitening), "log_det": F.lit(math.inf)})
    )

    def select_nearest(_: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.clip((support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1)

    def reweight(distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        is_inlier = distances <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(floors))
        return np.maximum(is_inlier, select_nearest(distances, counts))

    while True:
        estimates = _refit(vectors, estimates, floors, select_nearest, support)
        if estimates.filter(F.col("gain") > tolerance).isEmpty():
            return _refit(
                vectors, estimates, floors, reweight, _REWEIGHTING_QUANTILE
            ).drop("gain")


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance for rows already joined to their estimate."""
    centered = [f"({name} - center[{i}])" for i, name in enumerate(features)]
    whitened = [
        " + ".join(
            f"whitening[{i * len(features) + j}] * {centered[j]}" for j in range(i + 1)
        )
        for i in range(len(features))
    ]
    return F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile using the method of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the ratio of the covariance of normal data to that of its most central `fraction`."""
    variance = 2 / (9 * (dof + 2))
    cube_root = (chi_square_quantile(fraction, dof) / (dof + 2)) ** (1 / 3)
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _refit(
    vectors: DataFrame,
    estimates: DataFrame,
    floors: Mapping[str, float],
    select: _Selection,
    fraction: float,
) -> DataFrame:
    """Refit on the rows chosen by `select`, assumed to be the central `fraction` of normal data."""
    bin_id = F.floor(
        F.log(squared_distance(list(floors)) + _MIN_BIN_DISTANCE) * _BINS_PER_LOG_UNIT
    )
    products = combinations_with_replacement(["1D", *floors], 2)
    moments = F.expr(f"array({', '.join(f'sum({a} * {b})' for a, b in products)})")
    binned_moments = (
        skew_safe_join(vectors, estimates, ["stratum"])
        .groupBy("stratum", "log_det", bin_id.alias("shell"))
        .agg(moments.alias("moments"))
        .repartition("stratum")
        .sortWithinPartitions("stratum", "shell")
    )
    factor = _consistency_factor(fraction, len(floors))
    kernel = partial(
        _estimate_from_moments, np.array(list(floors.values())), select, factor
    )
    return materialize(tasks.map_partitions(binned_moments, kernel, _ESTIMATE_SCHEMA))


def _estimate_from_moments(
    floors: np.ndarray, select: _Selection, factor: float, batches: Batches
) -> Iterator[Columns]:
    upper = np.triu_indices(len(floors) + 1)
    for bins in tasks.rebatch_by_key(batches, "stratum"):
        sums = bins["moments"].flatten().to_numpy().reshape(len(bins), -1)
        distances = np.exp(bins["shell"].to_numpy() / _BINS_PER_LOG_UNIT)
        weighted_sums = select(distances, sums[:, 0]) @ sums
        moments = np.zeros((len(floors) + 1,) * 2)
        moments[upper] = moments.T[upper] = weighted_sums / weighted_sums[0]
        center = moments[0, 1:]
        covariance = factor * (moments[1:, 1:] - np.outer(center, center))
        cholesky = np.linalg.cholesky(covariance + np.diag(floors**2))
        log_det = 2 * np.log(np.diag(cholesky)).sum()
        # Gain is measured against the lowest determinant so far. The floors give it a lower
        # bound, which guarantees termination.
        best_log_det = bins["log_det"][0].as_py()
        yield {
            "stratum": bins["stratum"][:1],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky).ravel()],
            "log_det": [min(log_det, best_log_det)],
            "gain": [best_log_det - log_det],
        }
