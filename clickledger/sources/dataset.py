"""Readers for a data directory that stores each of the shop's tables as `<name>.parquet`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.schema import CELL_SCHEMA, DEFAULT_BRANDS, EVENT_SCHEMA, REVIEW_SCHEMA
from clickledger.sources.folders import Folder, resolve_current_path
from clickledger.sources.topics import FolderTopic


@dataclass(frozen=True)
class ShopData:
    """Reads the shop's tables with explicit schemas to avoid schema inference."""

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        """Read the typed event log. It has no event id, and every column is nullable."""
        return self._read("shop_events", EVENT_SCHEMA)

    def app_events(self) -> DataFrame:
        """Read the app's event log, which has the same schema but separate sessions."""
        return self._read("app_events", EVENT_SCHEMA)

    def session_reviews(self) -> DataFrame:
        """Read the staff verdicts for reviewed sessions. A higher `review_id` is more recent."""
        return self._read("session_reviews", REVIEW_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the archived CSV exports, one row per line."""
        lines = self._read(
            "export_lines", "file_id BIGINT, line_no BIGINT, line_text STRING"
        )
        return lines.withColumn("is_header", F.col("line_no") == 1)

    def event_topic(self) -> FolderTopic:
        """Return the archived topic of raw events."""
        return self._archive("event_messages")

    def count_topic(self) -> FolderTopic:
        """Return the archived topic of live counts."""
        return self._archive("count_messages")

    def history_cells(self) -> DataFrame:
        """Read all cell versions of the count history."""
        return self._read("history_cells", CELL_SCHEMA)

    def report_cells(self) -> DataFrame:
        """Read all cell versions of the brand report."""
        return self._read("report_cells", CELL_SCHEMA)

    def listed_brands(self) -> DataFrame:
        """Read the dashboard brands and their display order."""
        return self._read("listed_brands", "list_position BIGINT, brand STRING")

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _archive(self, name: str) -> FolderTopic:
        # A topic that does not exist yet reads as empty, but a missing archive is an error.
        if not Folder(self.spark, self._path(name)).exists():
            raise FileNotFoundError(self._path(name))
        return FolderTopic(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def read_events(
    spark: SparkSession, path: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the nine event columns from Parquet files or a table written by this library.

    If the table is partitioned by `event_date`, only the partitions for the given `days` are read.
    """
    events = spark.read.schema(EVENT_SCHEMA).parquet(resolve_current_path(spark, path))
    if days and "event_date" in events.columns:
        events = events.filter(F.col("event_date").isin(*days))
    return events.select(EVENT_SCHEMA.names)


def create_brand_list(
    spark: SparkSession, brands: Sequence[str] = DEFAULT_BRANDS
) -> DataFrame:
    """Create a DataFrame of 1-based `list_position` and `brand` from brand names."""
    names = F.lit(list(brands)).cast("array<string>")
    return (
        spark.range(1)
        .select(F.posexplode(names).alias("index", "brand"))
        .select((F.col("index") + 1).cast("long").alias("list_position"), "brand")
    )
