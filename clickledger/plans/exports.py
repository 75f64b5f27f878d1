"""Jobs that create, load and publish CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.counting import filter_by_brands
from clickledger.operators.export_lines import build_messages_by_header, validate_lines
from clickledger.plans.brand_report import refresh_report
from clickledger.session import run_concurrently
from clickledger.sources.cells import CellTable
from clickledger.sources.exports import (
    ExportSource,
    read_checked_events_csv,
    read_export_lines,
    write_events_csv,
)
from clickledger.sources.tables import Table
from clickledger.sources.topics import Topic


def extract_brands(events: DataFrame, brand_list: DataFrame, path: str) -> Table:
    """Write the events of the listed brands as CSV files, overwriting any previous extract."""
    return write_events_csv(filter_by_brands(events, brand_list), path)


def validate_exports(
    spark: SparkSession, csv_path: str, multiline: bool = False
) -> DataFrame:
    """Return one validation row per file. Loading maps columns by position, hiding bad headers."""
    return validate_lines(read_export_lines(spark, csv_path, multiline))


def load_exports(
    spark: SparkSession, csv_path: str, table: Table, multiline: bool = False
) -> None:
    """Overwrite `table` with typed events from the files. Malformed lines are flagged and kept."""
    table.replace(read_checked_events_csv(spark, csv_path, multiline))


def publish_exports(
    spark: SparkSession, csv_path: ExportSource, topic: Topic, multiline: bool = False
) -> None:
    """Publish each CSV row as a keyless JSON message, with field names from its file's header."""
    topic.publish(
        build_messages_by_header(read_export_lines(spark, csv_path, multiline))
    )


def report_and_publish(
    spark: SparkSession,
    csv_path: str,
    report: CellTable,
    topic: Topic,
    show: bool = True,
    multiline: bool = False,
) -> None:
    """Rebuild the brand report from the files and publish their rows concurrently.

    File listing and detection of headers and record boundaries run once for both jobs.
    """
    lines = read_export_lines(spark, csv_path, multiline, shared=True)
    jobs = [
        partial(refresh_report, spark, lines, report, show),
        partial(publish_exports, spark, lines, topic),
    ]
    run_concurrently(spark, jobs)
