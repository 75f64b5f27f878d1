"""Tests that approximate queries match the exact results within their documented error bounds."""

import bisect
import itertools
import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from clickledger.analytics import queries
from clickledger.schema import SHOP_TYPES
from tests.brute_force import group_by, load_events
from tests.comparing import sql_rows
from tests.samples import DAY, event, write_data_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose user and product cardinality is too high for a sketch to count exactly."""
    rng = random.Random(5)
    rows = [
        event(
            rng.randrange(10) * DAY,
            product_id=rng.randrange(rng.choice([70, 10**6, 10**6])),
            brand=rng.choice("aab"),
            price=rng.lognormvariate(3, 1),
            user_id=1_730_000_000_000_000_000 + rng.randrange(400_000),
        )
        for _ in range(250_000)
    ]
    tables = {"shop_events": rows, "listed_brands": [(1, "b"), (2, "a"), (3, "unsold")]}
    return write_data_folder(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module", params=["odd_dir", "shop_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    return load_events(data_dir)


def test_brand_visitors(spark, data_dir, events):
    visits = [
        ((e.brand, grain, period_start), e.user_id)
        for e in events
        if e.brand and e.time and e.user_id is not None
        for day in [e.time.date()]
        for grain, period_start in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]
    ]
    users_by_group = group_by(visits, lambda visit: visit[0], lambda visit: visit[1])
    rows = queries.approx_brand_visitors(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(users_by_group.keys())
    for row in rows:
        user_ids = users_by_group[row[:3]]
        assert row.event_count == len(user_ids)
        assert (
            1 <= row.user_estimate == pytest.approx(len(set(user_ids)), rel=0.05, abs=2)
        )


def test_price_quantiles(spark, data_dir, events):
    priced_events = [
        e
        for e in events
        if e.event_type in SHOP_TYPES and 0 < (e.price or 0) < math.inf
    ]
    prices_by_group = group_by(
        priced_events, lambda e: (e.brand, e.event_type), lambda e: e.price
    )
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(prices_by_group.keys())
    for brand, event_type, count, *quantiles in rows:
        prices = sorted(prices_by_group[brand, event_type])
        assert count == len(prices)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in prices
            assert (
                bisect.bisect_left(prices, quantile)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(prices, quantile)
                >= (probability - 0.005) * count - 1
            )


def test_heavy_hitter_products(spark, data_dir, events):
    product_events = [
        e for e in events if e.event_type in SHOP_TYPES and e.product_id is not None
    ]
    totals = Counter(e.event_type for e in product_events)
    counts = Counter((e.event_type, e.product_id) for e in product_events)
    rows = queries.approx_heavy_products(spark, data_dir).collect()

    def find_heavy_hitters(min_share):
        return {
            key for key, count in counts.items() if count >= min_share * totals[key[0]]
        }

    assert (
        set()
        < find_heavy_hitters(0.005)
        <= {row[:2] for row in rows}
        <= find_heavy_hitters(0.004)
    )
    for row in rows:
        assert row.type_total == totals[row.event_type]
        assert abs(row.count_estimate - counts[row[:2]]) <= 0.001 * row.type_total


def test_audience_overlap(spark, data_dir, events):
    listed_brands = [
        brand for _, brand in sorted(sql_rows(data_dir, "SELECT * FROM listed_brands"))
    ]
    users_by_brand = group_by(events, lambda e: e.brand, lambda e: e.user_id)
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.combinations(listed_brands, 2)
    )
    for brand_a, brand_b, union_estimate, intersection_estimate in rows:
        users_a = set(users_by_brand[brand_a]) - {None}
        users_b = set(users_by_brand[brand_b]) - {None}
        tolerance = max(0.03 * len(users_a | users_b), 2)
        assert abs(union_estimate - len(users_a | users_b)) <= tolerance
        assert abs(intersection_estimate - len(users_a & users_b)) <= tolerance
        assert (
            0 <= intersection_estimate <= (union_estimate if users_a and users_b else 0)
        )
