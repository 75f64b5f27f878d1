"""The brand report: view, cart addition and purchase counts, keyed by brand."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_if
from clickledger.functions.text import empty_if_null, is_non_empty
from clickledger.operators.counting import count_by_brand, rank_brands
from clickledger.schema import (
    COUNT_COLUMNS,
    LEADERBOARD_SIZE,
    REPORT_FAMILY,
    SHOP_TYPES,
)
from clickledger.session import materialize, run_concurrently
from clickledger.sources.cells import CellTable, counts_to_cells, get_current_counts
from clickledger.sources.exports import ExportSource, read_events_csv

logger = logging.getLogger(__name__)


def refresh_report(
    spark: SparkSession,
    csv_path: ExportSource,
    report: CellTable,
    show: bool = True,
    multiline: bool = False,
) -> int:
    """Rebuild the report from the CSV files under `csv_path`, which are parsed once.

    The table is overwritten atomically with all three counts, so readers see either the old
    report or the new one. With `show`, the input schema and each metric's top brands are printed.
    Returns the number of counted events excluded from the report because they have no brand.
    """
    events = read_events_csv(spark, csv_path, multiline)
    counts = materialize(count_by_brand(events))

    def show_preview() -> None:
        if show:
            events.printSchema()
            for column in COUNT_COLUMNS:
                rank_brands(counts, column).show(LEADERBOARD_SIZE)

    run_concurrently(
        spark, [lambda: report.replace(report_cells(counts)), show_preview]
    )
    return _count_unbranded(counts)


def refresh_column(events: DataFrame, report: CellTable, event_type: str) -> int:
    """Recount one event type and upsert it by brand, leaving all other cells unchanged.

    Brands with no events of this type keep their stored count. Returns the number of events
    excluded because they have no brand.
    """
    if event_type not in SHOP_TYPES:
        raise ValueError(f"The report has no column for {event_type!r}")
    counts = materialize(count_by_brand(events.filter(is_type(event_type))))
    report.upsert(report_cells(counts))
    return _count_unbranded(counts)


def reconcile_report(events: DataFrame, report: CellTable) -> None:
    """Recount `events` and upsert only the counts that differ from the report, including zeros."""
    counts = count_by_brand(events.filter(is_non_empty("brand")))
    stored = unpivot_report(read_report(report.read())).withColumnRenamed(
        "event_count", "stored"
    )
    mismatches = materialize(
        unpivot_report(counts)
        .join(stored, ["brand", "metric"], "full")
        .fillna(0, ["event_count", "stored"])
        .filter(F.col("event_count") != F.col("stored"))
    )
    if not mismatches.isEmpty():
        report.upsert(
            counts_to_cells(mismatches, "brand", REPORT_FAMILY, "metric", "event_count")
        )


def report_cells(counts: DataFrame) -> DataFrame:
    """Convert `count_by_brand` output to cells, skipping zero counts and rows without a brand."""
    unpivoted = unpivot_report(counts.filter(is_non_empty("brand"))).filter(
        F.col("event_count") > 0
    )
    return counts_to_cells(unpivoted, "brand", REPORT_FAMILY, "metric", "event_count")


def read_report(cells: DataFrame) -> DataFrame:
    """Pivot the stored cells to one row per brand. Missing or unparseable counts default to 0."""
    counts = get_current_counts(
        cells.filter(F.col("qualifier").isin(*COUNT_COLUMNS)), REPORT_FAMILY
    )
    return counts.groupBy(F.col("row_key").alias("brand")).agg(
        *[
            sum_if(F.col("qualifier") == name, "event_count").alias(name)
            for name in COUNT_COLUMNS
        ]
    )


def lookup_report(cells: DataFrame, brand_list: DataFrame) -> DataFrame:
    """Return the stored counts for `brand_list` in list order, filling missing counts with 0."""
    matched = cells.join(
        brand_list.select(F.col("brand").alias("row_key")), "row_key", "left_semi"
    )
    return (
        brand_list.join(read_report(matched), "brand", "left")
        .select("list_position", "brand", *COUNT_COLUMNS)
        .fillna(0, COUNT_COLUMNS)
        .orderBy("list_position")
    )


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a report to long format for charts: one `event_count` per input row and `metric`."""
    id_columns = [name for name in report.columns if name not in COUNT_COLUMNS]
    return report.unpivot(id_columns, list(COUNT_COLUMNS), "metric", "event_count")


def _count_unbranded(counts: DataFrame) -> int:
    total = sum(F.col(name) for name in COUNT_COLUMNS)
    unbranded_count = counts.agg(sum_if(empty_if_null("brand") == "", total)).first()[0]
    level = logging.WARNING if unbranded_count else logging.INFO
    logger.log(
        level,
        "%d counted events had no brand and are not in the report",
        unbranded_count,
    )
    return unbranded_count
