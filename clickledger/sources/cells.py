"""Wide-column result tables made of versioned cells.

A cell is keyed by (`row_key`, `family`, `qualifier`). Every write adds a version, and the highest
`version_ms` holds the current value. This supports sparse columns, upserts by key and idempotent
retries on plain Parquet. Counts are stored as decimal strings.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.functions.numbers import parse_count
from clickledger.functions.times import HOUR_MS, floor_to, time_key_ms, utc_date
from clickledger.schema import CELL_KEY, CELL_SCHEMA
from clickledger.session import shuffle_partitions
from clickledger.sources.tables import Table

_MAX_VERSION = 2**63 - 1
_UNDATED_FILES = 8


def counts_to_cells(
    df: DataFrame,
    row_key: ColumnOrName,
    family: str,
    qualifier: ColumnOrName,
    count_col: str,
) -> DataFrame:
    """Convert counts to cells for `CellTable.upsert`."""
    return df.select(
        as_column(row_key).alias("row_key"),
        F.lit(family).alias("family"),
        as_column(qualifier).alias("qualifier"),
        F.col(count_col).cast("string").alias("cell_value"),
    )


def get_latest_versions(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with its discarded row count in `rows_dropped`."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version_ms").alias("version_ms"),
        F.max_by("cell_value", "version_ms").alias("cell_value"),
        (F.count("*") - 1).alias("rows_dropped"),
    )


def get_current_values(cells: DataFrame) -> DataFrame:
    """Return one row per cell with its current `cell_value`."""
    return get_latest_versions(cells).select(*CELL_KEY, "cell_value")


def get_current_counts(cells: DataFrame, family: str) -> DataFrame:
    """Return `row_key`, `qualifier` and the current `event_count` for one column family.

    The count is null if the current value is not a valid count; older versions are never used.
    """
    return (
        cells.filter(F.col("family") == family)
        .groupBy("row_key", "qualifier")
        .agg(F.max_by(parse_count("cell_value"), "version_ms").alias("event_count"))
    )


class CellTable:
    """A persistent table of cells, such as the brand report. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = self._open(spark, path)

    def read(self) -> DataFrame:
        """Read all stored versions."""
        return self._table.read()

    def clear(self) -> None:
        """Create or truncate the table."""
        self._table.clear()

    def replace(self, cells: DataFrame, tag: str | None = None) -> None:
        """Atomically overwrite the table with `cells`, adding a `version_ms` column if missing."""
        if "version_ms" not in cells.columns:
            cells = _stamped(cells, _now_ms())
        self._table.replace(
            self._laid_out(cells, shuffle_partitions(cells.sparkSession)), tag
        )

    def has_tag(self, tag: str) -> bool:
        """Return whether the last `replace` used this tag."""
        return self._table.has_tag(tag)

    def put(self, cells: DataFrame, version_ms: int) -> None:
        """Append `cells` with the given version, without reading the table."""
        self._table.append(self._laid_out(_stamped(cells, version_ms)))

    def upsert(self, cells: DataFrame) -> None:
        """Upsert `cells`, superseding any stored versions. Other cells are unchanged."""
        existing = self.read().select(CELL_SCHEMA.names)
        latest_version = existing.agg(F.max("version_ms")).first()[0] or 0
        if latest_version < _MAX_VERSION:
            self.put(cells, max(latest_version + 1, _now_ms()))
        else:
            # A higher version would overflow, so drop the stored versions of these cells instead.
            unchanged = existing.join(cells, list(CELL_KEY), "left_anti")
            self.replace(unchanged.unionByName(_stamped(cells, _now_ms())))

    def _open(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, path, CELL_SCHEMA)

    def _laid_out(
        self, cells: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Prepare `cells` for writing (a no-op by default). Bulk writes pass `num_partitions`."""
        return cells


class HistoryTable(CellTable):
    """The count history, stored as cells keyed by timestamp.

    The table is partitioned by `history_date`, the UTC date of the row key, which is null for keys
    in any other format. `rows_dropped` is set on cells written by compaction.
    """

    def read_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read all cell versions in the inclusive date range, pruning all other partitions."""
        cells = self.read()
        history_date = F.col("history_date")
        if start_date:
            cells = cells.filter(history_date >= start_date)
        return cells.filter(history_date <= end_date) if end_date else cells

    def _open(self, spark: SparkSession, path: str) -> Table:
        schema = f"{CELL_SCHEMA.toDDL()}, history_date DATE, rows_dropped BIGINT"
        return Table(spark, path, schema, partition_by="history_date")

    def _laid_out(
        self, cells: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Repartition and sort `cells` to write at most four files per date.

        The number of windows per day is bounded, so the files stay small.
        """
        time_ms = time_key_ms()
        bucket = F.coalesce(
            floor_to(time_ms, 6 * HOUR_MS), F.pmod(F.hash("row_key"), _UNDATED_FILES)
        )
        dated = cells.withColumn("history_date", utc_date(time_ms))
        keys = ["history_date", bucket]
        partitioned = (
            dated.repartition(num_partitions, *keys)
            if num_partitions
            else dated.repartition(*keys)
        )
        return partitioned.sortWithinPartitions("history_date", "row_key")


def _stamped(cells: DataFrame, version_ms: int) -> DataFrame:
    return cells.withColumn("version_ms", F.lit(version_ms).cast("long"))


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
