"""Find near-duplicate embeddings using tiled int8 matrix products with rigorous error bounds.

Write a unit vector as x = s q + e, with int8 codes q, a scale s and the residual e. Then

    |x.y - s_x s_y (q_x.q_y)| <= |e_x| + |e_y| + |e_x| |e_y|

by Cauchy-Schwarz. Only pairs whose upper bound reaches the threshold are recomputed in double
precision, so the result matches an exact all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm import tasks, tiles
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.graphs import connected_components
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

_MAX_QUANTIZED_VALUE = 127
# A sum of this many code products stays below 2^24, where single-precision BLAS is exact.
_MAX_EXACT_TERMS = 1024
# Allows for rounding error in the bound itself, which is evaluated in single precision.
_ROUNDING_TOLERANCE = 1e-5
_ROWS_PER_BLOCK = 256


@dataclass(frozen=True)
class Quantized:
    """Unit vectors quantized to int8 codes, with a scale and residual norm per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantized":
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes, scales.astype(np.float32), errors.astype(np.float32))

    def upper_bounds(self, other: "Quantized") -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair."""
        bounds = sum(
            self.codes[:, start : start + _MAX_EXACT_TERMS].astype(np.float32)
            @ other.codes[:, start : start + _MAX_EXACT_TERMS].astype(np.float32).T
            for start in range(0, self.codes.shape[1], _MAX_EXACT_TERMS)
        )
        bounds *= np.outer(self.scales, other.scales)
        bounds += np.outer(1 + self.errors, 1 + other.errors)
        return bounds - (1 - _ROUNDING_TOLERANCE)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Link vectors with the same `label` whose cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked),
    `component_id` (the minimum id in the connected component) and `kept` (the row has that id).

    A row has no links if its `vec_id` or `label` is null, or its `embedding` is null, empty, zero,
    or has a null or non-finite element. Vectors with different dimensions never link. Identical
    vectors always link and are deduplicated before comparison. Rows sharing a `vec_id` are one
    node: their vectors are compared individually and share a component. A null id is not `kept`.

    An exact result requires work quadratic in the number of distinct vectors per label, but no
    task holds more than two tiles of about `tile_rows` rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("content", F.when(_is_valid_embedding(), _content_key()))
    distinct_vectors = materialize(
        rows.filter(F.col("content").isNotNull())
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dimensions", F.size("embedding"))
    )
    group_keys = ["label", "dimensions"]
    with_group_sizes = skew_safe_join(
        distinct_vectors,
        materialize(distinct_vectors.groupBy(group_keys).count()),
        group_keys,
    )
    tile_pairs = tiles.replicate_to_tile_pairs(
        with_group_sizes, group_keys, "content", F.col("count"), tile_rows
    )
    matches = tasks.map_partitions(
        tile_pairs.select(
            "meeting", "side", "content", "first_id", "copies", "embedding"
        ),
        partial(_compare_tile_pairs, threshold),
        "content BINARY, a BIGINT, b BIGINT, links BIGINT",
    )
    matches = materialize(matches)

    link_counts = matches.groupBy("content").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    linked_vectors = distinct_vectors.join(link_counts, "content", "left").filter(
        n_links > 0
    )
    linked_vectors = materialize(
        linked_vectors.select("content", "first_id", n_links.alias("n_links"))
    )
    members = skew_safe_join(
        rows.select("vec_id", "content"), linked_vectors, ["content"], "left"
    )
    members = materialize(members.drop("content"))

    edges = matches.select("a", "b").union(members.select("vec_id", "first_id"))
    roots = connected_components(edges).toDF("vec_id", "root")
    component_id = F.coalesce("root", "vec_id")
    return skew_safe_join(members, roots, ["vec_id"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_id_and_label & is_finite & F.exists("embedding", lambda x: x != 0)


def _content_key() -> Column:
    """Return the SHA-256 of the label and vector, for use as a join key."""
    without_negative_zero = F.transform(
        "embedding", lambda x: x + F.lit(0).cast("tinyint")
    )
    return F.unhex(F.sha2(F.struct("label", without_negative_zero).cast("string"), 256))


def _compare_tile_pairs(threshold: float, batches: Batches) -> Iterator[Columns]:
    """Yield the link count and spanning forest root of each linked vector, per tile pair."""
    for tile_pair in tasks.rebatch_by_key(batches, "meeting"):
        ids, copies, side = (
            tile_pair[name].to_numpy() for name in ("first_id", "copies", "side")
        )
        link_counts = np.zeros(len(ids), np.int64)
        union_find = tiles.UnionFind(len(ids))
        for left, right in _find_similar_pairs(
            _normalize_vectors(tile_pair["embedding"]), side, threshold
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.link(left, right)
        linked_indices = np.flatnonzero(link_counts)
        yield {
            "content": tile_pair["content"].take(linked_indices),
            "a": ids[linked_indices],
            "b": ids[union_find.roots[linked_indices]],
            "links": link_counts[linked_indices],
        }


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(
        axis=1, keepdims=True
    )  # Rescale to avoid overflow when squaring
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_similar_pairs(
    unit_vectors: np.ndarray, side: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs in blocks, across two tiles or within one tile."""
    left_indices = np.flatnonzero(side <= 0)
    right_indices = np.flatnonzero(side >= 0)
    right_quantized = Quantized.of(unit_vectors[right_indices])
    for start in range(0, len(left_indices), _ROWS_PER_BLOCK):
        block = left_indices[start : start + _ROWS_PER_BLOCK]
        is_candidate = (
            Quantized.of(unit_vectors[block]).upper_bounds(right_quantized) >= threshold
        )
        if side[0] == 0:
            is_candidate &= block[:, None] < right_indices
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row])
            similarities = (
                unit_vectors[right_indices[candidates]] @ unit_vectors[block[row]]
            )
            is_candidate[row, candidates] = similarities >= threshold
        rows, columns = np.nonzero(is_candidate)
        yield block[rows], right_indices[columns]
