import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries, tiles
from clickledger.llm.embedding_dedup import Quantized, find_near_duplicate_vectors
from tests.comparing import assert_rows
from tests.llm.samples import components, make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def brute_force(rows, threshold=0.93):
    unit_vectors = {
        n: np.array(vector) / np.linalg.norm(vector) for n, vector, _ in rows
    }
    edges = [
        (a, b)
        for (a, _, label_a), (b, _, label_b) in combinations(rows, 2)
        if label_a == label_b and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = components(unit_vectors, edges)
    return [(n, degrees[n], roots[n], roots[n] == n) for n in unit_vectors]


@pytest.mark.parametrize("dimensions", [1, 3, 64, 3000])
def test_cosine_similarity_never_exceeds_quantized_upper_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [rng.standard_cauchy((100, dimensions)), np.ones((2, dimensions))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        Quantized.of(unit_vectors).upper_bounds(Quantized.of(unit_vectors))
        >= unit_vectors @ unit_vectors.T
    ).all()


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_matches_are_exact_near_similarity_threshold(spark, tile_rows):
    rng = np.random.default_rng(0)
    # Within each cluster, cosine similarities fall on both sides of the threshold.
    centers = rng.normal(size=(4, 24))
    vectors = list(np.repeat(centers, 40, axis=0) + rng.normal(0, 0.32, (160, 24)))
    for cosine in (0.93 - 1e-6, 0.93 + 1e-6):
        direction, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        vectors += [
            direction,
            50 * (cosine * direction + math.sqrt(1 - cosine**2) * orthogonal),
        ]
    vectors += [vectors[0]] * 80
    rows = [
        (n, np.float32(vector).tolist(), int(n % 5 == 4))
        for n, vector in enumerate(vectors)
    ]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), tile_rows=tile_rows
    )
    assert_rows(result, brute_force(rows))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(30, [1.0, 0.0], 1), (31, [1.0, -0.0], 1)]
    rows += [(32, [3e38, 1e37], 1), (33, [1e-44, 0.0], 1)]
    rows += [(40, [0.0, 1.0], 1), (40, [0.0, 1.0], 1), (None, [0.0, 1.0], 1)]
    duplicates = [(n, 3, 30, n == 30) for n in range(30, 34)] + [(40, 1, 40, True)] * 2
    result = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    )
    assert_rows(result, [*singletons, *duplicates, (None, 0, None, False)])


def test_vectors_with_same_id_share_a_component(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (5, [0.0, 1.0], 1),
        (7, [0.1, 1.0], 1),
    ]
    result = find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
    assert_rows(result, [(n, 1, 1, n == 1) for n, _, _ in rows])


def test_skewed_group_is_limited_to_two_tiles_per_task(spark):
    skewed_df = spark.range(2000).withColumn("label", F.lit(1))
    sizes = (
        tiles.replicate_to_tile_pairs(skewed_df, ["label"], "id", F.lit(2000), 200)
        .groupBy("meeting")
        .count()
    )
    assert sizes.count() == 10 * 11 // 2 and sizes.agg(F.max("count")).first()[0] < 500


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force(
        corpus.embeddings().select("vec_id", "embedding", "label").collect()
    )
    assert_rows(queries.embedding_components(spark, corpus.folder), expected)
