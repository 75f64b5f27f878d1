"""Test that hot keys are distributed across partitions with broadcast joins and AQE disabled."""

import random

import pytest
from pyspark.sql import functions as F

from clickledger.analytics import affinity, products, users
from clickledger.models import categories, recommendation
from clickledger.operators import fan_out, graphs, skew
from clickledger.portable_sql import load_sql
from clickledger.sources.dataset import ShopData
from tests.comparing import assert_matches_sql, assert_rows
from tests.measuring import measure_output_rows
from tests.samples import event, make_df, write_data_folder

TASKS = 12


@pytest.fixture
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed events: each user views product 0 in a shared session, plus a unique product."""
    rows = [
        event(
            user_id,
            event_type,
            user_id=user_id,
            product_id=product_id,
            user_session=session_id,
            **fields,
        )
        for user_id in range(1, 1501)
        for fields in [
            {
                "category_id": user_id % 3,
                "category_code": "ab"[user_id % 2],
                "price": 9.0,
            }
        ]
        for product_id, session_id in [(0, "shared"), (user_id, f"own-{user_id}")]
        for event_type in ["view", "purchase"][: 1 + user_id % 2]
    ]
    return write_data_folder(tmp_path_factory.mktemp("hot"), {"shop_events": rows})


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def assert_balanced_partitions(df):
    counts = count_rows_per_partition(df)
    assert max(counts) <= 2 * sum(counts) / TASKS


def capture_results(monkeypatch, module, function_name):
    """Patch a function and return a list that collects the DataFrames returned by later calls."""
    original = getattr(module, function_name)
    results = []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, function_name, spy)
    return results


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END").alias(
        "key"
    )
    left_df = unaided.range(6000).select(join_key, "id")
    right_df = make_df(
        unaided,
        [(n // 2, n) for n in range(4000)] + [(None, 0)],
        "key long, value long",
    )
    joined_df = skew.salted_join(left_df, right_df, ["key"], how)
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())
    assert_balanced_partitions(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        recommendation.recommend,
        categories.infer_categories,
        users.link_identities,
        products.attribute_purchases,
    ],
)
def test_jobs_distribute_hot_keys_across_partitions(
    spark, unaided, hot_dir, monkeypatch, job
):
    expected = job(ShopData(spark, hot_dir).events()).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    join_results = capture_results(monkeypatch, skew, "salted_join")
    assert_rows(job(ShopData(unaided, hot_dir).events()), expected)
    assert join_results
    for joined_df in join_results:
        assert_balanced_partitions(joined_df)


def test_connected_components_avoids_skew_on_star_graph(unaided, monkeypatch):
    join_results = capture_results(monkeypatch, graphs, "salted_join")
    edges_df = unaided.range(2000).select(
        F.col("id").alias("a"), F.lit(2000).cast("long").alias("b")
    )
    components_df = graphs.connected_components(edges_df, broadcast_edges=0)
    assert_rows(components_df, [(node, 0) for node in range(1, 2001)])
    assert join_results
    for joined_df in join_results:
        assert_balanced_partitions(joined_df)


def test_large_basket_is_repartitioned_before_slicing(unaided):
    schema = (
        "user_session string, prefix array<long>, product_id long, basket_count long"
    )
    basket_df = make_df(unaided, [("s", [], n, 3) for n in range(600)], schema)
    counts = count_rows_per_partition(affinity._extend_itemsets(basket_df))
    assert sum(counts) == 600 * 599 // 2 and max(counts) <= sum(counts) / 3


def test_unrelated_long_sessions_are_pruned_and_tiled(unaided, tmp_path, monkeypatch):
    rng, catalog = random.Random(5), range(600)
    sessions = [
        [p for p in catalog if rng.random() < (p % 100 + 10) / 130] for _ in range(20)
    ]
    sessions += [catalog[start::100] for start in range(100)] * 12
    rows = [
        event(product_id=product_id, user_session=f"s{session_index}")
        for session_index, product_ids in enumerate(sessions)
        for product_id in product_ids
    ]
    data_dir = write_data_folder(tmp_path, {"shop_events": rows})

    count_pairs, pair_dfs = fan_out._counted, []
    monkeypatch.setattr(
        fan_out, "_counted", lambda df: count_pairs(pair_dfs.append(df) or df)
    )
    result_df = affinity.find_similar_products(
        ShopData(unaided, data_dir).events(), long_session=100
    )
    assert_matches_sql(
        result_df, data_dir, load_sql("clickledger.analytics", "also_viewed_products")
    )
    total_pairs = sum(len(product_ids) ** 2 for product_ids in sessions[:20])
    counts = count_rows_per_partition(pair_dfs[-1])
    assert sum(counts) < total_pairs / 4 and max(counts, default=0) < total_pairs / 16


def test_single_session_pairs_are_not_shuffled(unaided, tmp_path, monkeypatch):
    rng = random.Random(6)
    num_sessions = 40
    session_length = 300
    rows = [
        event(product_id=product_id, user_session=f"s{session_index}")
        for session_index in range(num_sessions)
        for product_id in rng.sample(range(12_000), session_length)
    ]
    data_dir = write_data_folder(tmp_path, {"shop_events": rows})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    reference_sql = load_sql("clickledger.analytics", "also_viewed_products")
    with measure_output_rows(unaided) as output_row_counts:
        result_df = affinity.find_similar_products(ShopData(unaided, data_dir).events())
        assert_matches_sql(result_df, data_dir, reference_sql)
    total_pairs = num_sessions * session_length * (session_length - 1) / 2
    assert 0 < sum(output_row_counts) < total_pairs / 4


def test_hot_item_pairs_are_partitioned_by_less_frequent_item(unaided):
    rows = [row for n in range(1, 1201) for row in [(n, 0, 1200), (n, n, None)]]
    members_df = make_df(unaided, rows, "group long, item long, weight long")
    pairs_df = fan_out.count_small_group_cooccurrences(
        members_df, "group", "item", "weight"
    )
    assert_rows(pairs_df, [(n, 0, 1) for n in range(1, 1201)])
    assert_balanced_partitions(pairs_df)
