"""All-pairs comparison within groups of any size, in bounded tasks and without materializing pairs.

Each group is hash-partitioned into tiles, and each pair of tiles is compared in one task. The task
emits its matches as a spanning forest, so a clique of n members produces only n - 1 rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.session import shuffle_partitions


def replicate_to_tile_pairs(
    df: DataFrame, group_cols: Sequence[str], id_col: str, size: Column, tile_rows: int
) -> DataFrame:
    """Replicate each row for every pairing of its tile with a tile in its group, including itself.

    `size` is the group's row count. `meeting` identifies the tile pair. `side` is 0 when a tile is
    paired with itself, and -1 or 1 otherwise. A tile pair's rows are contiguous in one partition.
    """
    num_tiles = F.ceil(size / tile_rows)
    tile = F.pmod(F.xxhash64(id_col), num_tiles)
    other = F.col("_other")
    replicated = df.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        *df.columns,
        F.concat_ws(
            " ", *group_cols, F.least(tile, other), F.greatest(tile, other)
        ).alias("meeting"),
        F.signum(tile - other).cast("int").alias("side"),
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    partitioned = replicated.repartition(shuffle_partitions(df.sparkSession), "meeting")
    return partitioned.sortWithinPartitions("meeting")


class UnionFind:
    """Vectorized union-find over the rows of one task, which merges edges in batches."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[i]`. A set's root is its lowest row index."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
