"""CLI commands that run the batch and streaming jobs on input and output paths.

An `events` argument is a Parquet directory or a table written by this library. A topic is a
directory or `kafka://host:port/name`. A streaming command checkpoints under `folder` and runs until
it is stopped; with `once`, it stops after processing the available data. With `multiline`, quoted
CSV values may contain line breaks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.messages import encode_events
from clickledger.plans import adhoc, event_log, exports, history, quality
from clickledger.plans.brand_report import (
    lookup_report,
    refresh_column,
    refresh_report,
    unpivot_report,
)
from clickledger.plans.catalog import ProductCatalog
from clickledger.plans.purge import find_invalid_sessions, purge_sessions
from clickledger.registry import QUERIES
from clickledger.schema import DEFAULT_BRANDS, REVIEW_SCHEMA, WINDOW_MS
from clickledger.sources.cells import CellTable, HistoryTable
from clickledger.sources.dataset import create_brand_list, read_events
from clickledger.sources.exports import read_events_csv, stream_export_files
from clickledger.sources.tables import Table
from clickledger.sources.topics import open_topic
from clickledger.streaming.brand_reports import IncrementalReport, ListedBrandReport
from clickledger.streaming.conversion import CartConversion
from clickledger.streaming.end_to_end import run_all
from clickledger.streaming.event_clock import EventTimeCounts
from clickledger.streaming.job import MicroBatchJob, StreamJob
from clickledger.streaming.landing import EventLanding
from clickledger.streaming.live_counts import LiveCounts
from clickledger.streaming.recent_activity import RecentActivity
from clickledger.streaming.sessions import ResendFilter, UserVisits
from clickledger.streaming.traffic import ActiveUsers, TrendingCategories

# Name -> (job class, result reader) for jobs that need only a topic and a working directory.
STREAMING_JOBS = {
    "recent-activity": (RecentActivity, RecentActivity.series),
    "landing": (EventLanding, EventLanding.events),
    "event-time": (EventTimeCounts, EventTimeCounts.counts),
    "trending": (TrendingCategories, TrendingCategories.leaders),
    "active-users": (ActiveUsers, ActiveUsers.estimates),
    "resends": (ResendFilter, ResendFilter.kept),
    "visits": (UserVisits, UserVisits.visits),
    "carts": (CartConversion, CartConversion.carts),
}


def run_chain(
    spark: SparkSession,
    csv: str,
    folder: str,
    brands: Sequence[str] = DEFAULT_BRANDS,
    multiline: bool = False,
) -> DataFrame:
    """Run the full pipeline from CSV files to dashboard data, starting from empty stores."""
    return run_all(spark, csv, folder, multiline=multiline).panels(
        create_brand_list(spark, brands)
    )


def brand_report(
    spark: SparkSession, csv: str, report: str, multiline: bool = False
) -> None:
    """Rebuild the brand report from CSV files."""
    refresh_report(spark, csv, CellTable(spark, report), multiline=multiline)


def report_column(
    spark: SparkSession, events: str, report: str, event_type: str
) -> None:
    """Recompute one event type's counts in the brand report, leaving other cells unchanged."""
    refresh_column(read_events(spark, events), CellTable(spark, report), event_type)


def serve_report(
    spark: SparkSession,
    report: str,
    brands: Sequence[str] = DEFAULT_BRANDS,
    series: bool = False,
) -> DataFrame:
    """Read stored counts for the given brands; with --series, one row per brand and measure."""
    brand_counts = lookup_report(
        CellTable(spark, report).read(), create_brand_list(spark, brands)
    )
    return unpivot_report(brand_counts) if series else brand_counts


def extract(
    spark: SparkSession, events: str, csv: str, brands: Sequence[str] = DEFAULT_BRANDS
) -> None:
    """Export events for the given brands as CSV files, overwriting any previous extract."""
    exports.extract_brands(
        read_events(spark, events), create_brand_list(spark, brands), csv
    )


def validate(spark: SparkSession, csv: str, multiline: bool = False) -> DataFrame:
    """Validate the header and count the invalid lines of each CSV file."""
    return exports.validate_exports(spark, csv, multiline)


def load(spark: SparkSession, csv: str, table: str, multiline: bool = False) -> None:
    """Overwrite a table with typed events from CSV files, flagging malformed lines."""
    exports.load_exports(spark, csv, Table(spark, table), multiline)


def merge(
    spark: SparkSession, csv: str, table: str, multiline: bool = False
) -> DataFrame:
    """Merge events from CSV files into a date-partitioned table, skipping existing events."""
    incoming_events = read_events_csv(spark, csv, multiline)
    return event_log.merge_events(event_log.event_table(spark, table), incoming_events)


def purge(spark: SparkSession, reviews: str, table: str, report: str) -> DataFrame:
    """Delete sessions reviewed as scraping or fraud from an event table, and correct its report."""
    invalid_sessions = find_invalid_sessions(
        spark.read.schema(REVIEW_SCHEMA).parquet(reviews)
    )
    return purge_sessions(
        event_log.event_table(spark, table), CellTable(spark, report), invalid_sessions
    )


def publish(spark: SparkSession, csv: str, topic: str, multiline: bool = False) -> None:
    """Publish each CSV row as a JSON message."""
    exports.publish_exports(spark, csv, open_topic(spark, topic), multiline)


def replay(spark: SparkSession, events: str, topic: str) -> None:
    """Publish each stored event as a JSON message."""
    open_topic(spark, topic).publish(encode_events(read_events(spark, events)))


def quarantine(
    spark: SparkSession, topic: str, table: str, strict: bool = False
) -> None:
    """Write invalid event messages to a quarantine table; with --strict, fail if there are any."""
    quality.quarantine_messages(
        open_topic(spark, topic).read(), Table(spark, table), strict
    )


def catalog(spark: SparkSession, events: str, table: str) -> DataFrame:
    """Merge a batch of events into the product catalog."""
    products = ProductCatalog(spark, table)
    products.merge(read_events(spark, events))
    return products.read()


def show_history(
    spark: SparkSession, table: str, first: str = "", last: str = ""
) -> DataFrame:
    """Read the count history as a time series, from --first to --last (yyyy-mm-dd)."""
    date_bounds = [date.fromisoformat(day) if day else None for day in (first, last)]
    cells = HistoryTable(spark, table).read_days(*date_bounds)
    return history.history_series(cells).orderBy("window_end_ms")


def recount_history(spark: SparkSession, topic: str, table: str) -> None:
    """Recompute the count history from the retained event messages."""
    history.recount_messages(
        open_topic(spark, topic).read(), HistoryTable(spark, table)
    )


def compact_history(spark: SparkSession, table: str) -> None:
    """Compact the count history, dropping superseded versions. Stop the live job first."""
    history_table = HistoryTable(spark, table)
    history.compact(history_table.read(), history_table)


def backfill(
    spark: SparkSession, events: str, table: str, days: Sequence[str] = ()
) -> None:
    """Backfill two-second event-time counts for the given days (yyyy-mm-dd), or all by default."""
    dates = [date.fromisoformat(day) for day in days] or None
    target = history.backfill_table(spark, table)
    history.backfill(read_events(spark, events, dates), target, dates)


def sql(
    spark: SparkSession, events: str, text: str, view: str = adhoc.EVENTS_VIEW
) -> DataFrame:
    """Run a SQL query against the events, exposed as a named view."""
    return adhoc.query_events(read_events(spark, events), text, view)


def sql_csv(
    spark: SparkSession,
    csv: str,
    text: str,
    view: str = adhoc.EVENTS_VIEW,
    multiline: bool = False,
) -> DataFrame:
    """Run a SQL query directly against CSV files, exposed as a typed view."""
    return adhoc.query_exports(spark, csv, [text], view, multiline)[0]


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a registered query on a data directory."""
    return _resolve_choice(QUERIES, name)(spark, data_dir)


def live_counts(
    spark: SparkSession,
    topic: str,
    folder: str,
    history_table: str,
    count_topic: str,
    window_ms: int = WINDOW_MS,
    wall_clock: bool = False,
    fresh: bool = False,
    once: bool = False,
) -> None:
    """Write event counts per two-second window to the count history and the count topic.

    With --wall-clock, each micro-batch is one window. With --fresh, the history is truncated and
    all retained messages are reprocessed.
    """
    job = LiveCounts(
        spark,
        folder,
        HistoryTable(spark, history_table),
        open_topic(spark, count_topic),
        window_ms=window_ms,
        wall_clock=wall_clock,
        fresh=fresh,
    )
    _run(job, open_topic(spark, topic).stream(), once)


def live_brands(
    spark: SparkSession,
    topic: str,
    folder: str,
    brands: Sequence[str] = DEFAULT_BRANDS,
    once: bool = False,
) -> DataFrame:
    """Maintain running counts for the given brands from the event topic."""
    job = ListedBrandReport(spark, folder, create_brand_list(spark, brands))
    _run(job, open_topic(spark, topic).stream(), once)
    return job.report()


def watch_exports(
    spark: SparkSession,
    csv: str,
    folder: str,
    report: str,
    multiline: bool = False,
    once: bool = False,
) -> None:
    """Watch a directory and add each new CSV file to the brand report exactly once."""
    job = IncrementalReport(spark, folder, CellTable(spark, report), multiline)
    _run(job, stream_export_files(spark, csv), once)


def follow(
    spark: SparkSession,
    job: str,
    topic: str,
    folder: str,
    fresh: bool = False,
    once: bool = False,
) -> None:
    """Run the named streaming job on a topic.

    recent-activity consumes the count topic. landing, event-time, trending, active-users, resends,
    visits and carts consume the event topic.
    """
    job_class, _ = _resolve_choice(STREAMING_JOBS, job)
    _run(job_class(spark, folder, fresh=fresh), open_topic(spark, topic).stream(), once)


def result(spark: SparkSession, job: str, folder: str) -> DataFrame:
    """Read the current result of a job started with `follow`, even while it is running."""
    job_class, read_result = _resolve_choice(STREAMING_JOBS, job)
    return read_result(job_class(spark, folder))


def compact_job(spark: SparkSession, job: str, folder: str) -> None:
    """Compact the tables of a stopped live-counts or `follow` job into fewer files."""
    jobs = {
        name: job_class
        for name, (job_class, _) in STREAMING_JOBS.items()
        if issubclass(job_class, MicroBatchJob)
    }
    _resolve_choice(jobs | {"live-counts": LiveCounts}, job)(spark, folder).compact()


def _run(job: StreamJob, stream: DataFrame, once: bool) -> None:
    if once:
        job.catch_up(stream)
    else:
        job.start(stream).awaitTermination()


def _resolve_choice[T](choices: dict[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


COMMANDS = (
    run_chain,
    brand_report,
    report_column,
    serve_report,
    extract,
    validate,
    load,
    merge,
    purge,
    publish,
    replay,
    quarantine,
    catalog,
    show_history,
    recount_history,
    compact_history,
    backfill,
    sql,
    sql_csv,
    query,
    live_counts,
    live_brands,
    watch_exports,
    follow,
    result,
    compact_job,
)
