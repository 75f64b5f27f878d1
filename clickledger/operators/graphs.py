"""Iterative graph algorithms using joins and aggregations, materialized to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import MAX_BROADCAST_ROWS, salted_join
from clickledger.session import cached, materialize, shuffle_partitions

EDGES_PER_SHARD = 100_000
_EDGES_PER_TASK = 40_000
_CHECKPOINT_INTERVAL = 7

_Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def connected_components(
    links: DataFrame, broadcast_edges: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node of its component.

    `links` has columns `a` and `b`. Root nodes have no output row. Implements the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    edge count never increases, and a chain of length n converges in about log n iterations.
    """
    endpoints = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    edges = materialize(
        links.filter(F.col("a") != F.col("b")).select(endpoints).distinct()
    )
    # The smaller side of each join has at most one row per edge.
    join_fn = _broadcast_join if edges.count() <= broadcast_edges else _salted_left_join
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, join_fn), join_fn))
    return edges


def _broadcast_join(edges: DataFrame, lowest: DataFrame, end: str) -> DataFrame:
    return edges.join(F.broadcast(lowest), end, "left")


def _salted_left_join(edges: DataFrame, lowest: DataFrame, end: str) -> DataFrame:
    return salted_join(edges, lowest, [end], "left")


def _large_star(edges: DataFrame, join_fn: _Join) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_fn(edges, min_roots, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, join_fn: _Join) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_fn(edges, min_roots, "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "node").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()


def iterate_linear(
    nodes: DataFrame,
    edges: DataFrame,
    steps: int,
    broadcast_nodes: int = MAX_BROADCAST_ROWS,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Iterate `value[target] = constant[target] + sum(weight * value[source])` `steps` times.

    `nodes` has `node`, its initial `value` and its `constant`.
    `edges` has `source`, `target` and `weight`. The result has `node` and `value`.

    Edges are partitioned once and cached. For up to `broadcast_nodes` nodes, the values are
    broadcast, so iterations need no shuffle. For larger graphs, the values are shuffled to the
    edge partitions, and the edges of high-degree sources are sharded.
    """
    # Zero-weight self-loops add each node's constant and retain nodes with no incoming edges.
    source = F.col("node").alias("source")
    target = F.col("node").alias("target")
    self_loops = nodes.select(source, target, F.lit(0.0).alias("weight"), "constant")
    terms = materialize(
        edges.withColumn("constant", F.lit(0.0)).unionByName(self_loops)
    )
    values = nodes.select(source, "value")
    num_partitions = min(
        terms.count() // _EDGES_PER_TASK + 1, shuffle_partitions(nodes.sparkSession)
    )
    if nodes.count() <= broadcast_nodes:
        step_fn = _broadcast_step
        terms = terms.repartition(num_partitions, "target")
    else:
        num_shards = F.ceil(F.count("*") / edges_per_shard)
        shard_counts = materialize(
            terms.groupBy("source").agg(num_shards.alias("shards"))
        )
        shard_id = F.pmod(F.xxhash64("target"), F.col("shards"))
        values = values.join(shard_counts, "source")
        terms = terms.join(shard_counts, "source").withColumn("shard", shard_id)
        step_fn = _sharded_step
        terms = terms.repartition(num_partitions, "source", "shard")

    with cached(terms):
        for iteration in range(1, steps + 1):
            values = step_fn(terms, values).withColumnRenamed("target", "source")
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == steps:
                values = materialize(values)
    return values.select(F.col("source").alias("node"), "value")


def _next_value() -> Column:
    return F.sum(F.col("weight") * F.col("value") + F.col("constant")).alias("value")


def _broadcast_step(terms: DataFrame, values: DataFrame) -> DataFrame:
    return (
        terms.join(F.broadcast(values), "source").groupBy("target").agg(_next_value())
    )


def _sharded_step(terms: DataFrame, values: DataFrame) -> DataFrame:
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    replicated_values = values.select("source", "value", shard_ids).hint("shuffle_hash")
    target_shard_count = F.max(
        F.when(F.col("source") == F.col("target"), F.col("shards"))
    )
    return (
        terms.join(replicated_values, ["source", "shard"])
        .groupBy("target")
        .agg(_next_value(), target_shard_count.alias("shards"))
    )
