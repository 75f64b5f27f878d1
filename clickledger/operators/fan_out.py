"""Fan-out operators that repartition their input before expanding it into a much larger output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.operators.skew import split_hot_keys, skew_safe_join
from clickledger.session import materialize, shuffle_partitions

_ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to aggregate `rows` narrow rows in memory."""
    return max(shuffle_partitions(spark), rows // _ROWS_PER_TASK + 1)


def explode_range(
    rows: DataFrame,
    name: str,
    start: ColumnOrName,
    end: ColumnOrName,
    chunk: int = 10_000,
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, added as column `name`.

    Rows with an empty range are dropped. Long ranges are split into chunks and distributed
    across tasks, so they are never held in a single array.
    """
    start, end = as_column(start), as_column(end)
    chunk_end = F.least(F.col("_chunk") + chunk - 1, end)
    return (
        rows.filter(start <= end)
        .withColumn("_chunk", F.explode(F.sequence(start, end, F.lit(chunk))))
        .repartition(shuffle_partitions(rows.sparkSession), "_chunk", *rows.columns)
        .withColumn(name, F.explode(F.sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )


def count_cooccurrences(
    members: DataFrame,
    group: str,
    item: str,
    tile: int = 256,
    wanted: Column | None = None,
) -> DataFrame:
    """Count the groups containing each item pair (`item_a` < `item_b`) as `shared`.

    `members` must be unique on (`group`, `item`). Pair generation is quadratic in group size, so
    groups over `tile` items are split into tiles, with a separate shuffle key per tile pair.
    The optional `wanted` predicate filters pairs as they are generated, before they are shuffled.
    """
    small_groups, large_groups = split_hot_keys(members, group, tile)
    pairs = _pairs_in_groups(small_groups, group, item)
    if large_groups is not None:
        pairs = pairs.union(_pairs_in_tiles(large_groups, group, item, tile))
    return _counted(pairs if wanted is None else pairs.filter(wanted))


def count_small_group_cooccurrences(
    members: DataFrame, group: str, item: str, weight: str
) -> DataFrame:
    """Like `count_cooccurrences`, but for small groups. Each pair appears once, in either order.

    Pairs are never shuffled. Each item is shuffled with the list of items that follow it in its
    group, so its pairs are generated and counted in one task. Items are sorted by `weight`, nulls
    first. Any per-item weight gives the same counts; high weights keep frequent items' lists short.
    """
    sorted_items = F.sort_array(F.collect_list(F.struct(weight, item)))[item]
    size = F.size("items")
    item_lists = materialize(
        members.groupBy(group).agg(sorted_items.alias("items")).drop(group)
    )
    ordered_pair_count = (
        item_lists.agg(F.sum(size.cast("long") * (size - 1))).first()[0] or 0
    )
    return (
        item_lists.select("items", F.posexplode("items").alias("index", "item_a"))
        .filter(F.col("index") < size - 1)
        .select("item_a", F.slice("items", F.col("index") + 2, size).alias("later"))
        .repartition(
            estimate_task_count(members.sparkSession, ordered_pair_count // 2), "item_a"
        )
        .select("item_a", F.explode("later").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared"))
    )


def _counted(pairs: DataFrame) -> DataFrame:
    canonical_pairs = pairs.filter(F.col("item_a") < F.col("item_b"))
    return canonical_pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))


def _pairs_in_groups(members: DataFrame, group: str, item: str) -> DataFrame:
    return _join_item_pairs(
        members.select(group, item), members.select(group, item), [group], item
    )


def _pairs_in_tiles(members: DataFrame, group: str, item: str, tile: int) -> DataFrame:
    tile_counts = materialize(
        members.groupBy(group).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    )
    replicated = skew_safe_join(members, tile_counts, [group]).select(
        group,
        F.pmod(F.xxhash64(item), F.col("tiles")),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
        item,
    )
    row_tiles = replicated.toDF(group, "row", "column", item)
    column_tiles = replicated.toDF(group, "column", "row", item)
    return _join_item_pairs(row_tiles, column_tiles, [group, "row", "column"], item)


def _join_item_pairs(
    left: DataFrame, right: DataFrame, keys: list[str], item: str
) -> DataFrame:
    """Pair items on `keys`. Partitions are not coalesced, as input size understates the work."""
    num_partitions = shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *keys).withColumnRenamed(item, "item_a")
    right = right.repartition(num_partitions, *keys).withColumnRenamed(item, "item_b")
    return left.join(right.hint("merge"), keys).select("item_a", "item_b")
