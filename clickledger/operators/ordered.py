"""Skew-resistant window operators.

A standard window processes all rows of a key in one task. These operators split each key into
blocks along an integer `position`, usually a timestamp, apply the window within each block, and
propagate only the state that crosses block boundaries. Callers pre-aggregate to about one row per
position, which bounds the block size regardless of data volume.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.functions.times import floor_to

BLOCK_LENGTH = 1 << 14


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with a 1-based row number in `place`.

    Spark also pushes the row number limit below the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_previous(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    position: ColumnOrName,
    then_by: Sequence[ColumnOrName] = (),
    block_length: int,
) -> DataFrame:
    """Add column `name` with the previous row's `value` per key, or null for the first row.

    `position` and `then_by` must order the rows of a key without ties. A second window, over
    only the first and last row of each block, computes the lag across block boundaries.
    """
    value = as_column(value)
    order_by = [position, *then_by]
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    flagged = rows.withColumn("_block", floor_to(position, block_length)).withColumns(
        {
            name: F.lag(value).over(block_window),
            "_first": F.lag("_block").over(block_window).isNull(),
            "_last": F.lead("_block").over(block_window).isNull(),
        }
    )
    block_starts = (
        flagged.filter(F.col("_first") | F.col("_last"))
        .withColumn(
            name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("_first")
    )
    remaining_rows = flagged.filter(~F.col("_first"))
    return remaining_rows.unionByName(block_starts).drop("_block", "_first", "_last")


def with_running_sum(
    rows: DataFrame,
    value: str,
    *,
    keys: Sequence[str],
    position: ColumnOrName,
    then_by: Sequence[ColumnOrName] = (),
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add the inclusive running sum (`running`) and total (`overall`) of `value` per key."""
    return _prefix_scan(
        rows, value, keys, [position, *then_by], block_length, F.sum, _add_offset
    )


def with_running_max(
    rows: DataFrame,
    value: str,
    *,
    keys: Sequence[str],
    position: ColumnOrName,
    then_by: Sequence[ColumnOrName] = (),
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add the inclusive running maximum (`running`) and maximum (`overall`) of `value` per key."""
    return _prefix_scan(
        rows, value, keys, [position, *then_by], block_length, F.max, F.greatest
    )


def _add_offset(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def _prefix_scan(
    rows: DataFrame,
    value: str,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block_length: int,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a prefix scan within each block and combine it with the aggregate of preceding blocks."""
    block_keys = [*keys, "_block"]
    rows = rows.withColumn("_block", floor_to(order_by[0], block_length))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_prefixes = (
        rows.groupBy(*block_keys)
        .agg(agg_fn(value).alias("_total"))
        .select(
            *block_keys,
            agg_fn("_total").over(preceding_window).alias("_carried"),
            agg_fn("_total").over(full_window).alias("overall"),
        )
    )
    local_scan = agg_fn(value).over(Window.partitionBy(*block_keys).orderBy(*order_by))
    return (
        rows.withColumn("running", local_scan)
        .join(block_prefixes, block_keys)
        .withColumn("running", combine_fn(F.col("running"), F.col("_carried")))
        .drop("_block", "_carried")
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return, per key and named quantile q, the smallest `value` with cumulative fraction >= q.

    Values must be integers, and nulls are ignored. Spark's built-in exact percentile would collect
    every value of a key in one task's memory.
    """
    histogram = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    cumulative = with_running_sum(histogram, "count", keys=keys, position=value)

    def reaches_quantile(q: Fraction) -> Column:
        return F.col("running") * q.denominator >= F.col("overall") * q.numerator

    return cumulative.groupBy(*keys).agg(
        *[
            F.min(F.when(reaches_quantile(q), F.col(value))).alias(name)
            for name, q in quantiles.items()
        ]
    )


def aggregate_trailing_window(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    position: ColumnOrName,
    reach: int,
    block_length: int,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each key's rows over the inclusive range from `position - reach` to `position`.

    `sums` maps output columns to the columns to sum. `latest` maps output columns to conditions;
    each holds the last position in the window where its condition was true, or null.

    Rows near the end of a block are replicated into the next, so blocks are independent. Each sum
    is the difference of two running sums, so its cost does not grow with the window length.
    """
    if block_length < reach:
        raise ValueError("A block must be at least as long as the reach")
    position_col = F.col("_position")
    source_block = floor_to(position_col, block_length)
    blocks = F.array_distinct(
        F.array(source_block, floor_to(position_col + reach, block_length))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    running_window = block_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = block_window.rangeBetween(Window.unboundedPreceding, -reach - 1)

    columns = {}
    for name, value in (sums or {}).items():
        expired_sum = F.coalesce(F.sum(value).over(expired_window), F.lit(0))
        columns[name] = F.sum(value).over(running_window) - expired_sum
    for name, condition in (latest or {}).items():
        last_match = F.max(F.when(condition, position_col)).over(running_window)
        columns[name] = F.when(last_match >= position_col - reach, last_match)
    return (
        rows.withColumn("_position", as_column(position))
        .withColumn("_block", F.explode(blocks))
        .withColumns(columns)
        .filter(F.col("_block") == source_block)
        .drop("_position", "_block")
    )
