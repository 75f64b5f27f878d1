"""Windowed counts for jobs that trigger every few seconds and cannot rescan a whole partition."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.events import sum_columns
from clickledger.functions.times import MINUTE_MS
from clickledger.session import changed_settings, run_concurrently
from clickledger.sources.tables import Table
from clickledger.streaming.keyed_table import KeyedTable

_WINDOW_COLUMN = "window_end_ms"
# Batches up to this many rows are merged in a single task, avoiding shuffles for every sink.
_COUNTS_PER_TASK = 5_000
# AQE replanning and whole-stage codegen would take longer than that task itself.
_SINGLE_TASK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "1",
}


class BatchStats(NamedTuple):
    """A batch's number of count rows, its earliest window, and the time its input has reached."""

    counts: int
    earliest_ms: int | None
    now_ms: int | None


class RunningTotals(KeyedTable):
    """Running sums by `window_end_ms` and `keys`, with a snapshot of the last `horizon_ms`.

    Every batch adds a file to a partition, whereas the snapshot is overwritten. A batch therefore
    reads one small file and falls back to the partitions only for older windows. The partitions
    are the source of truth: the snapshot is rebuilt from them after a restart or a failed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        count_columns: Sequence[str],
        horizon_ms: int,
    ):
        key_fields = [f"{_WINDOW_COLUMN} BIGINT", *(f"{name} STRING" for name in keys)]
        schema = ", ".join(key_fields + [f"{name} BIGINT" for name in count_columns])
        super().__init__(
            spark, path, schema, [_WINDOW_COLUMN, *keys], _WINDOW_COLUMN, 15 * MINUTE_MS
        )
        self._sums = [*sum_columns(*count_columns), F.max("own").alias("own")]
        self._horizon_ms = horizon_ms
        self._copy = Table(spark, f"{path}-newest", schema)
        self._copy_start_ms, self._copy_serves = 0, None

    def add_batch(
        self,
        counts: DataFrame,
        batch_id: int,
        stats: BatchStats,
        sinks: Sequence[Callable[[DataFrame], None]] = (),
    ) -> None:
        """Merge a batch's cached `counts` and send the affected windows' totals to each sink."""
        has_snapshot, self._copy_serves = self._copy_serves == batch_id, None
        if stats.counts:
            start_ms = stats.now_ms - self._horizon_ms
            if has_snapshot and self._copy_start_ms <= stats.now_ms:
                state = self._copy.read()
            else:
                state, self._copy_start_ms = self.since(start_ms, batch_id), start_ms
            if stats.earliest_ms < self._copy_start_ms:
                late_df = counts.filter(F.col(_WINDOW_COLUMN) < self._copy_start_ms)
                state = state.unionByName(
                    self.near(late_df, batch_id, matching=[_WINDOW_COLUMN])
                )
            self._copy_start_ms = max(start_ms, self._copy_start_ms)

            is_small = stats.counts <= _COUNTS_PER_TASK
            merged_df = self._merged(counts, state, is_small)
            updates_df = merged_df.filter("changed")
            writes = [partial(sink, updates_df) for sink in sinks]
            writes.append(partial(self.upsert, updates_df, batch_id))
            snapshot_df = merged_df.filter(F.col(_WINDOW_COLUMN) >= self._copy_start_ms)
            # Retain the previous snapshot, which the concurrent writes may still be reading.
            writes.append(partial(self._copy.replace, snapshot_df, keep=2))
            with changed_settings(
                counts.sparkSession, _SINGLE_TASK_SETTINGS if is_small else {}
            ):
                run_concurrently(counts.sparkSession, writes)
        if has_snapshot or stats.counts:
            self._copy_serves = batch_id + 1

    def _merged(self, counts: DataFrame, state: DataFrame, is_small: bool) -> DataFrame:
        df = counts.selectExpr(*self._columns, "true AS own")
        df = df.union(state.selectExpr(*self._columns, "false"))
        totals = (
            (df.coalesce(1) if is_small else df).groupBy(self._keys).agg(*self._sums)
        )
        return totals.selectExpr(
            "*", f"max(own) OVER (PARTITION BY {_WINDOW_COLUMN}) AS changed"
        )
