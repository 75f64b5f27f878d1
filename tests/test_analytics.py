"""Brute-force checks for reports with no SQL equivalent, and tests for hot-key code paths."""

import random

import pytest

from clickledger.analytics import affinity, queries
from clickledger.analytics.sessions import summarize_sessions
from clickledger.operators import skew
from clickledger.portable_sql import load_sql
from clickledger.sources.dataset import ShopData
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows
from tests.measuring import measure_output_rows
from tests.samples import event, make_events_df, epoch_ms_at, write_data_folder

BRUTE_FORCE = {
    queries.link_user_identities: brute_force.visitors,
    queries.product_browse_rank: brute_force.browse_rank,
    queries.journey_purchase_probability: brute_force.purchase_chances,
    queries.frequent_cart_sets: brute_force.frequent_sets,
}
ALSO_VIEWED_SQL = load_sql("clickledger.analytics", "also_viewed_products")


@pytest.fixture(scope="module")
def hot_session_dir(tmp_path_factory):
    """Write skewed data: short sessions, two that view nearly the whole catalog, and one that buys all of it."""
    rng = random.Random(4)
    catalog = range(1200)
    sessions = [("view", "bot-1", catalog), ("view", "bot-2", catalog[50:])]
    sessions += [("purchase", "bot-1", catalog)]
    sessions += [("view", f"s{n}", rng.sample(catalog[:90], 4)) for n in range(150)]
    sessions += [
        ("cart", f"c{n}", catalog[n // 2 * 3 : n // 2 * 3 + 3]) for n in range(800)
    ]
    rows = [
        event(0, event_type, product_id=product_id, user_session=session_id)
        for event_type, session_id, product_ids in sessions
        for product_id in product_ids
    ]
    return write_data_folder(tmp_path_factory.mktemp("hot"), {"shop_events": rows})


@pytest.mark.parametrize("query", BRUTE_FORCE)
@pytest.mark.parametrize("data", ["odd_dir", "shop_dir"])
def test_query_matches_brute_force(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = BRUTE_FORCE[query](brute_force.load_events(data_dir))
    assert expected
    assert_rows(query(spark, data_dir), expected)


def test_frequent_itemsets_count_full_catalog_basket(spark, hot_session_dir):
    expected = brute_force.frequent_sets(brute_force.load_events(hot_session_dir))
    assert len(expected) == 400 * 4
    assert_rows(queries.frequent_cart_sets(spark, hot_session_dir), expected)


def test_similar_products_count_full_catalog_sessions(spark, hot_session_dir):
    result_df = queries.also_viewed_products(spark, hot_session_dir)
    assert_matches_sql(result_df, hot_session_dir, ALSO_VIEWED_SQL)


@pytest.mark.parametrize("long_session", [0, 5])
def test_similar_products_are_independent_of_long_session_threshold(
    spark, shop_dir, long_session
):
    events_df = ShopData(spark, shop_dir).events()
    result_df = affinity.find_similar_products(events_df, long_session=long_session)
    assert_matches_sql(result_df, shop_dir, ALSO_VIEWED_SQL)


@pytest.mark.parametrize(
    "query",
    [queries.purchase_last_view, queries.crawler_users, queries.bought_together],
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reference_sql = load_sql("clickledger.analytics", query.__name__)
    assert_matches_sql(query(no_broadcast_spark, odd_dir), odd_dir, reference_sql)


@pytest.mark.parametrize("huge_session", [0, 2, 100])
def test_session_summaries_are_independent_of_skew_threshold(spark, huge_session):
    # The invalid events are synthetic test data.
    rows = [
        event(1, "purchase", user_session="a", user_id=1, product_id=7, price=2.5)
    ] * 2
    rows += [
        event(2, "view", user_session="a", user_id=2, product_id=7, price=9.0),
        event(3, "cart", user_session="a", product_id=8),
        event(4, "purchase", user_session="a", user_id=2, price=float("nan")),
        event(5, None, user_session=" "),
        event(user_session="a", user_id=3, event_time="noon"),
        event(user_session="untimed", event_time=None),
        event(user_session=""),
        event(user_session=None),
    ]
    summary_df = summarize_sessions(make_events_df(spark, rows), huge_session)
    assert_rows(
        summary_df,
        [
            ("a", epoch_ms_at(1), epoch_ms_at(4), 5, 1, 1, 3, 2, 2, 5.0),
            (" ", epoch_ms_at(5), epoch_ms_at(5), 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )
    assert [dtype for _, dtype in summary_df.dtypes] == [
        "string",
        *["bigint"] * 8,
        "double",
    ]
    assert_rows(summarize_sessions(make_events_df(spark, []), huge_session), [])


def test_unskewed_session_events_are_shuffled_once(spark):
    rows = [
        event(n, user_session=f"s{n // 50}", user_id=1, product_id=n)
        for n in range(2000)
    ]
    with measure_output_rows(spark) as output_counts:
        summary_rows = summarize_sessions(make_events_df(spark, rows)).collect()
    assert [(row.user_count, row.product_count) for row in summary_rows] == [
        (1, 50)
    ] * 40
    assert sum(output_counts) < 1.5 * len(rows)


@pytest.mark.parametrize("tasks", [3, 11])
def test_unskewed_session_partitions_are_not_coalesced(spark, tasks):
    configured_spark = spark.newSession()
    configured_spark.conf.set("spark.sql.shuffle.partitions", tasks)
    events_df = make_events_df(
        configured_spark, [event(user_session=f"s{n}") for n in range(100)]
    )
    assert summarize_sessions(events_df).rdd.getNumPartitions() == tasks


def test_skewed_session_is_aggregated_before_shuffle(spark):
    rows = [
        event(n, user_session="bot", user_id=n % 2, product_id=n % 3)
        for n in range(6000)
    ]
    with measure_output_rows(spark) as output_counts:
        summary_df = summarize_sessions(make_events_df(spark, rows), huge_session=100)
        assert_rows(
            summary_df,
            [("bot", epoch_ms_at(0), epoch_ms_at(5999), 6000, 6000, 0, 0, 2, 3, 0.0)],
        )
    assert sum(output_counts) < len(rows) / 2


def test_brands_are_sorted_by_view_count_descending(spark, shop_dir):
    for query in (queries.brand_event_counts, queries.views_per_brand):
        view_counts = [row.view_count for row in query(spark, shop_dir).collect()]
        assert view_counts == sorted(view_counts, reverse=True)


def test_brand_report_scans_once_with_column_pruning_and_filter_pushdown(
    spark, shop_dir, capsys
):
    queries.brand_event_counts(spark, shop_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<event_type:string,brand:string>" in plan
    assert "PushedFilters: [In(event_type, [cart,purchase,view])]" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, shop_dir, capsys):
    queries.top_products_per_category(spark, shop_dir).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out
