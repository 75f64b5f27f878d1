"""The skew-safe operators against brute force, with blocks small enough to be crossed often."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickledger.operators import fan_out, graphs, journeys, ordered, skew
from clickledger.sources.dataset import ShopData
from tests import brute_force
from tests.comparing import assert_rows
from tests.samples import make_df

_rng = random.Random(3)
ROWS = [
    (key, at, _rng.randint(-3, 9))
    for key, size in [("hot", 120), ("sparse", 9), ("single", 1)]
    for at in sorted(_rng.sample(range(-80, 120), size))
]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "key string, at long, value long").repartition(3)


def values_between(key, first, last):
    return [value for other, at, value in ROWS if other == key and first <= at <= last]


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_previous_value_across_blocks(rows, block_length):
    result = ordered.with_previous(
        rows,
        "previous",
        "value",
        keys=["key"],
        position="at",
        block_length=block_length,
    )
    wanted = [
        (k, at, v, [None, *values_between(k, -math.inf, at - 1)][-1])
        for k, at, v in ROWS
    ]
    assert_rows(result, wanted)


@pytest.mark.parametrize(
    ("operator", "total"),
    [(ordered.with_running_sum, sum), (ordered.with_running_max, max)],
)
def test_running_totals_across_blocks(rows, operator, total):
    result = operator(rows, "value", keys=["key"], position="at", block_length=7)
    wanted = [
        (
            k,
            at,
            v,
            *[total(values_between(k, -math.inf, last)) for last in (at, math.inf)],
        )
        for k, at, v in ROWS
    ]
    assert_rows(result, wanted)


@pytest.mark.parametrize(("reach", "block_length"), [(0, 3), (5, 5), (5, 16)])
def test_looking_back_across_blocks(rows, reach, block_length):
    result = ordered.aggregate_trailing_window(
        rows,
        keys=["key"],
        position="at",
        reach=reach,
        block_length=block_length,
        sums={"total": "value"},
        latest={"last_negative": F.col("value") < 0},
    )

    def last_negative(key, at):
        return max(
            (t for k, t, v in ROWS if k == key and v < 0 <= at - t <= reach),
            default=None,
        )

    wanted = [
        (k, at, v, sum(values_between(k, at - reach, at)), last_negative(k, at))
        for k, at, v in ROWS
    ]
    assert_rows(result, wanted)


def test_a_reach_beyond_the_next_block_is_refused(rows):
    with pytest.raises(ValueError, match="reach"):
        ordered.aggregate_trailing_window(
            rows, keys=[], position="at", reach=9, block_length=8
        )


def test_exact_quantiles(rows):
    shares = {"low": Fraction(1, 5), "middle": Fraction(1, 2), "top": Fraction(1)}
    spread = rows.withColumn("value", F.col("value") * 40_000)
    wanted = []
    for key in ("hot", "sparse", "single"):
        values = sorted(
            40_000 * value for value in values_between(key, -math.inf, math.inf)
        )
        wanted.append(
            (key, *[values[math.ceil(q * len(values)) - 1] for q in shares.values()])
        )
    assert_rows(ordered.exact_quantiles(spread, ["key"], "value", shares), wanted)


def test_starts_and_moves_do_not_depend_on_which_sessions_are_huge(spark, odd_dir):
    events = ShopData(spark, odd_dir).events().filter("brand IS NOT NULL")

    def moves(huge_session):
        arrivals = journeys.build_step_transitions(
            journeys.link_session_steps(events, "brand", huge_session)
        )
        return arrivals.groupBy("user_session", "source", "target").sum("moves")

    def starts(huge_session):
        started = journeys.with_session_start(events, huge_session)
        return started.select("user_session", "time_ms", "start_ms")

    for result in (starts, moves):
        assert_rows(result(huge_session=12), result(huge_session=10_000).collect())


def test_only_a_side_of_measured_size_is_broadcast(spark):
    few_but_wide = spark.range(40).select(F.repeat(F.lit("x"), 1 << 20))
    assert skew.fits_broadcast(spark.range(0))
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(1_000_000))
    assert skew.broadcast_if_small(few_but_wide) is few_but_wide


def test_a_long_range_is_spread_over_tasks(spark):
    ends = make_df(
        spark, [(-3, 96), (5, 5), (2, 1), (None, 4)], "first long, last long"
    )
    exploded = fan_out.explode_range(ends, "n", "first", "last", chunk=7)
    assert_rows(exploded, [(-3, 96, n) for n in range(-3, 97)] + [(5, 5, 5)])
    assert (
        exploded.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 50
    )


def test_tiles_count_each_pair_once(spark):
    groups = {"large": range(23), "exact": range(4), "small": [2, 40], "single": [3]}
    members = [(name, item) for name, items in groups.items() for item in items]
    pairs = Counter(
        pair for items in groups.values() for pair in itertools.combinations(items, 2)
    )
    shared = fan_out.count_cooccurrences(
        make_df(spark, members, "g string, i long"), "g", "i", tile=4
    )
    assert_rows(shared, [(*pair, count) for pair, count in pairs.items()])


@pytest.mark.parametrize("broadcast_edges", [0, 1000], ids=["shuffled", "broadcast"])
def test_components_of_a_long_chain_a_star_and_a_cycle(spark, broadcast_edges):
    chain = random.Random(1).sample(range(-50, 50), 100)
    links = [*itertools.pairwise(chain), *[(500, n) for n in range(400, 600)]]
    links += [(701, 702), (702, 703), (703, 701), (702, 701), (900, 900)]
    roots = brute_force.components(links)
    found = graphs.connected_components(
        make_df(spark, links, "a long, b long"), broadcast_edges
    )
    assert_rows(found, [(node, root) for node, root in roots.items() if node != root])


@pytest.mark.parametrize("broadcast_nodes", [0, 100], ids=["sharded", "broadcast"])
def test_linear_iteration(spark, broadcast_nodes):
    rng = random.Random(2)
    nodes = [(n, rng.random(), rng.random()) for n in range(12)]
    edges = [(0, n, 0.1) for n in range(10)] + [
        (n, rng.randrange(10), 0.4) for n in range(1, 11)
    ]
    values = {node: value for node, value, _ in nodes}
    for _ in range(7):
        values = {
            node: constant
            + sum(weight * values[a] for a, b, weight in edges if b == node)
            for node, _, constant in nodes
        }
    result = graphs.iterate_linear(
        make_df(spark, nodes, "node long, value double, constant double"),
        make_df(spark, edges, "source long, target long, weight double"),
        steps=7,
        broadcast_nodes=broadcast_nodes,
        edges_per_shard=3,
    )
    assert_rows(result, values.items())
