"""Shopper segmentation: k-means on each user's log-scaled view, cart and purchase counts.

Users with identical counts become one weighted point, so the iterations run on a small table.
Centroids are initialized from equal-sized activity quantiles, which MLlib's k-means does not
support. This makes the result deterministic and never worse than the quantile baseline, and it
prevents an outlier such as a crawler from getting its own cluster through random initialization.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import sum_if, type_counts
from clickledger.operators.counting import filter_not_null
from clickledger.operators.ordered import with_running_sum
from clickledger.schema import COUNT_COLUMNS
from clickledger.session import materialize

Centroids = list[list[float]]

_DIMENSIONS = range(len(COUNT_COLUMNS))


class _IterationResult(NamedTuple):
    """Updated centroids, the fraction of users reassigned, and whether no cluster is empty."""

    means: Centroids
    moved: float
    all_used: bool


def segment_shoppers(
    events: DataFrame,
    num_segments: int = 5,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each user's event counts and zero-based `segment`.

    Converges once the fraction of users closer to another segment's centroid is at most
    `tolerance`. Raises `RuntimeError` if it does not converge within `max_iterations`.
    """
    users = materialize(
        filter_not_null(events, "user_id").groupBy("user_id").agg(*type_counts())
    )
    points = materialize(users.groupBy(*COUNT_COLUMNS).agg(F.count("*").alias("users")))
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return users.withColumn("segment", F.lit(0))

    features = points.withColumn("point", _feature_vector())
    assignment = _nearest_centroid(_initial_centroids(features, num_segments))
    step = _lloyd_step(features, assignment, assignment, num_segments)
    for _ in range(max_iterations):
        next_assignment = _nearest_centroid(step.means)
        next_step = _lloyd_step(features, next_assignment, assignment, num_segments)
        if step.all_used and next_step.moved <= tolerance:
            break
        assignment, step = next_assignment, next_step
    else:
        raise RuntimeError(
            f"The segments have not settled in {max_iterations} iterations"
        )
    segment_id = assignment["number"].alias("segment")
    return users.withColumn("point", _feature_vector()).select(
        *users.columns, segment_id
    )


def _initial_centroids(points: DataFrame, num_segments: int) -> Centroids:
    """Return the mean of each activity quantile bucket. Boundary points split their weight."""
    activity = F.floor(sum(F.col("point")[axis] for axis in _DIMENSIONS) * 1_000_000)
    ranked = with_running_sum(
        points, "users", keys=[], position=activity, then_by=COUNT_COLUMNS
    )
    bucket_size = F.col("overall") / num_segments
    end = F.col("running")

    def weight_in_bucket(bucket: int) -> Column:
        overlap = F.least(end, bucket_size * (bucket + 1)) - F.greatest(
            end - F.col("users"), bucket_size * bucket
        )
        return F.greatest(overlap, F.lit(0.0))

    return list(
        ranked.agg(
            *[_mean(weight_in_bucket(bucket)) for bucket in range(num_segments)]
        ).first()
    )


def _lloyd_step(
    points: DataFrame,
    assignment: Column,
    previous_assignment: Column,
    num_segments: int,
) -> _IterationResult:
    """Run one step of Lloyd's algorithm, reseeding empty clusters at the highest-cost point."""
    user_count = F.col("users")
    cluster_stats = (
        points.select(
            "*", assignment.alias("segment"), previous_assignment.alias("earlier")
        )
        .groupBy("segment.number")
        .agg(
            _mean(user_count).alias("mean"),
            F.sum(user_count).alias("users"),
            sum_if(
                F.col("segment.number") != F.col("earlier.number"), user_count
            ).alias("moved"),
            F.max(F.struct(user_count * F.col("segment.distance"), "point")).alias(
                "worst"
            ),
        )
        .collect()
    )
    centroids = {row.number: row.mean for row in cluster_stats}
    _, highest_cost_point = max(row.worst for row in cluster_stats)
    return _IterationResult(
        means=[
            centroids.get(segment_id, highest_cost_point)
            for segment_id in range(num_segments)
        ],
        moved=sum(row.moved for row in cluster_stats)
        / sum(row.users for row in cluster_stats),
        all_used=len(centroids) == num_segments,
    )


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, COUNT_COLUMNS))


def _mean(weight: Column) -> Column:
    point = F.col("point")
    total_weight = F.sum(weight)
    return F.array(
        *[F.sum(weight * point[axis]) / total_weight for axis in _DIMENSIONS]
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index (`number`) and squared `distance` of the centroid nearest to `point`."""
    point = F.col("point")

    def compute_distance(centroid: Column, index: Column) -> Column:
        distance = sum((point[axis] - centroid[axis]) ** 2 for axis in _DIMENSIONS)
        return F.struct(distance.alias("distance"), index.alias("number"))

    # A single literal avoids many JVM calls and codegen recompilation when the centroids change.
    centroids_literal = F.from_json(
        F.lit(json.dumps(centroids)), "array<array<double>>"
    )
    return F.array_min(F.transform(centroids_literal, compute_distance))
