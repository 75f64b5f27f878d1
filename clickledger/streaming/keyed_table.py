"""Tables that store both the state and the output of a streaming job.

Spark's state store either grows without bound or drops data that arrives behind the watermark.
A time-partitioned table avoids both: a batch reads only the partitions (slots) it touches, so its
cost is independent of the stream's age, and arbitrarily late data is accepted.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import HOUR_MS, floor_to
from clickledger.session import cached
from clickledger.sources.tables import Table, empty_dataframe

_METADATA_COLUMNS = ("batch_id", "slot")
_FEW_SLOTS = 64


class KeyedTable:
    """A merge-on-read table. Batches append changed rows, and reads return the latest per key.

    Rows are partitioned on the `time` column into slots of `slot_length`, in that column's units.
    `time` must be one of the keys if batches read state back from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
        slot_length: int = HOUR_MS,
    ):
        storage_schema = f"{schema}, batch_id BIGINT, slot BIGINT"
        self._table = Table(spark, path, storage_schema, partition_by="slot")
        self._columns = [
            name for name in self._table.schema.names if name not in _METADATA_COLUMNS
        ]
        self._keys = list(keys)
        self._time = time
        self._slot_length = slot_length

    def read(self, start: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally from time `start` on, pruning older slots."""
        return self._current(
            self._table.read() if start is None else self._stored_from(start)
        )

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self._table.location() is None

    def holding(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache `df` for reuse during a merge. A new table does not reuse it, so skips caching."""
        return nullcontext(df) if self.is_new() else cached(df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of `df` as the latest version of their keys."""
        self._table.append(self._stamped(df, batch_id))

    def near(
        self, df: DataFrame, batch_id: int, matching: Sequence[str], reach: int = 0
    ) -> DataFrame:
        """Read the state before `batch_id` from the slots within `reach` of the times in `df`.

        Versions are resolved only for rows that match `df` on the key columns in `matching`.
        """
        if self.is_new():
            return self._no_rows()
        stored_df = self._table.read_partitions(self._slots_near(df, reach))
        return self._before(batch_id, stored_df.join(df, list(matching), "left_semi"))

    def since(self, start: int, batch_id: int) -> DataFrame:
        """Read the state before `batch_id` for rows at or after time `start`."""
        if self.is_new():
            return self._no_rows()
        return self._before(batch_id, self._stored_from(start))

    def add(
        self, partial_df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge a batch's partial aggregates into the stored aggregates."""
        with self.holding(partial_df):
            combined_df = partial_df.unionByName(
                self.near(partial_df, batch_id, self._keys)
            )
            self.upsert(combined_df.groupBy(*self._keys).agg(*agg_exprs), batch_id)

    def compact(self) -> None:
        """Rewrite the table without superseded rows. Its job must be stopped.

        The last batch is preserved as written, because the job may still replay it.
        """
        stored_df = self._table.read()
        last_batch_id = stored_df.agg(F.max("batch_id")).first()[0]
        if last_batch_id is not None:
            base_df = self._stamped(
                self._before(last_batch_id, stored_df), last_batch_id - 1
            )
            compacted_df = base_df.unionByName(
                stored_df.filter(F.col("batch_id") == last_batch_id)
            )
            self._table.replace(compacted_df.hint("rebalance", "slot"))

    def _slot(self) -> Column:
        return floor_to(self._time, self._slot_length).alias("slot")

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self._columns, F.lit(batch_id).alias("batch_id"), self._slot()
        )

    def _slots_near(self, df: DataFrame, reach: int) -> list[int]:
        """Return the slots within `reach` of the times in `df`.

        Bad clocks can produce any number of slots, so above `_FEW_SLOTS` only those that exist
        in the table are collected.
        """
        margin = math.ceil(reach / self._slot_length) * self._slot_length
        nearby = F.sequence(
            self._slot() - margin, self._slot() + margin, F.lit(self._slot_length)
        )
        slots_df = df.select(F.explode(nearby).alias("slot")).distinct()
        rows = slots_df.head(_FEW_SLOTS + 1)
        if len(rows) > _FEW_SLOTS:
            rows = slots_df.filter(
                F.col("slot").isin(*map(int, self._table.partitions()))
            ).collect()
        return [row.slot for row in rows]

    def _no_rows(self) -> DataFrame:
        return empty_dataframe(self._table.spark, self._table.schema).select(
            self._columns
        )

    def _stored_from(self, start: int) -> DataFrame:
        slots = map(int, self._table.partitions())
        slots_in_range = [slot for slot in slots if slot + self._slot_length > start]
        return self._table.read_partitions(slots_in_range).filter(
            F.col(self._time) >= start
        )

    def _before(self, batch_id: int, stored_df: DataFrame) -> DataFrame:
        return self._current(stored_df.filter(F.col("batch_id") < batch_id))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self._keys]
        latest_values = F.max_by(F.struct(*value_columns), "batch_id")
        return (
            stored_df.groupBy(*self._keys)
            .agg(latest_values.alias("newest"))
            .select(
                [
                    name if name in self._keys else f"newest.{name}"
                    for name in self._columns
                ]
            )
        )
