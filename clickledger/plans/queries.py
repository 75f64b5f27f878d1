"""Entry points for the batch jobs that run on a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. The data directory is read-only: jobs that
maintain a table create a new one in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.counting import count_by_brand
from clickledger.operators.export_lines import parse_events_by_position, validate_lines
from clickledger.operators.messages import (
    build_chart_points,
    decode_events,
    encode_events,
)
from clickledger.plans import adhoc, brand_report, event_log, exports, purge, quality
from clickledger.plans.catalog import ProductCatalog
from clickledger.schema import PURCHASE, VIEW
from clickledger.session import new_scratch_path
from clickledger.sources.cells import CellTable, HistoryTable, get_current_values
from clickledger.sources.dataset import ShopData
from clickledger.sources.tables import Table
from clickledger.sources.topics import FolderTopic

PURCHASES_PER_BRAND_SQL = f"""
    SELECT brand, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count
    FROM {adhoc.EVENTS_VIEW}
    WHERE event_type = 'purchase'
    GROUP BY brand
"""


def extract_listed_brand_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event log to the listed brands, write it as CSV and read it back."""
    data = ShopData(spark, data_dir)
    path = new_scratch_path(spark, "extract")
    return exports.extract_brands(data.events(), data.listed_brands(), path).read()


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and count the malformed lines of each archived export."""
    return validate_lines(ShopData(spark, data_dir).export_lines())


def merge_export_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing exported events into a copy of the event log, and count them per day."""
    data = ShopData(spark, data_dir)
    table = event_log.event_table(spark, new_scratch_path(spark, "events"))
    event_log.append_events(table, data.events())
    return event_log.merge_events(table, parse_events_by_position(data.export_lines()))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log without exact duplicates, recording each event's occurrence count."""
    table = Table(spark, new_scratch_path(spark, "distinct-events"))
    table.replace(event_log.distinct_events(ShopData(spark, data_dir).events()))
    return table.read()


def purge_invalid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge scraping and fraud sessions from a copy of both logs, and update the brand report."""
    data = ShopData(spark, data_dir)
    events = data.events().unionByName(data.app_events())
    event_table = event_log.event_table(spark, new_scratch_path(spark, "events"))
    report = CellTable(spark, new_scratch_path(spark, "report"))
    event_log.append_events(event_table, events)
    report.replace(brand_report.report_cells(count_by_brand(events)))
    removed = purge.purge_sessions(
        event_table, report, purge.find_invalid_sessions(data.session_reviews())
    )
    return (
        brand_report.read_report(report.read()).join(removed, "brand", "left").fillna(0)
    )


def product_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog from two loads that overlap in time: views, then other events."""
    events = ShopData(spark, data_dir).events()
    is_view = F.col("event_type").eqNullSafe(VIEW)
    catalog = ProductCatalog(spark, new_scratch_path(spark, "catalog"))
    catalog.merge(events.filter(is_view))
    catalog.merge(events.filter(~is_view))
    return catalog.read()


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log onto a topic, and return the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "event-topic"))
    topic.publish(encode_events(ShopData(spark, data_dir).events()))
    return topic.read().select("msg_key", "msg_value")


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the retained event topic into a typed event log that any report can use."""
    return decode_events(ShopData(spark, data_dir).event_topic().read())


def decode_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full count topic into a dense series of views, cart additions and purchases."""
    return build_chart_points(ShopData(spark, data_dir).count_topic().read())


def quarantine_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event messages with their rejection reasons."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    quality.quarantine_messages(
        ShopData(spark, data_dir).event_topic().read(), quarantine
    )
    return quarantine.read()


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the event log for nulls, invalid values and skew."""
    return quality.profile_events(ShopData(spark, data_dir).events())


def reconcile_export_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event topic against the exports to find missing or duplicate events."""
    data = ShopData(spark, data_dir)
    return quality.reconcile(data.export_lines(), data.event_topic().read())


def topic_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped offsets, delays and out-of-order messages per event topic partition."""
    return quality.profile_delivery(ShopData(spark, data_dir).event_topic().read())


def audit_count_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where the count topic does not match the count history."""
    data = ShopData(spark, data_dir)
    return quality.audit_sinks(data.count_topic().read(), data.history_cells())


def serve_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts for the listed brands, in list order."""
    data = ShopData(spark, data_dir)
    return brand_report.lookup_report(data.report_cells(), data.listed_brands())


def brand_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored counts for the listed brands into one chart series per measure."""
    return brand_report.unpivot_report(serve_brand_report(spark, data_dir))


def upsert_report_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the purchase counts in a copy of the stored report, and return all its cells."""
    data = ShopData(spark, data_dir)
    report = CellTable(spark, new_scratch_path(spark, "report"))
    report.replace(data.report_cells())
    brand_report.refresh_column(data.events(), report, PURCHASE)
    return get_current_values(report.read())


def top_brands_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 brands by views, by cart additions and by purchases."""
    return adhoc.brand_leaderboards(ShopData(spark, data_dir).events())


def adhoc_event_sql(
    spark: SparkSession, data_dir: str, text: str = PURCHASES_PER_BRAND_SQL
) -> DataFrame:
    """Run a SQL query against the `shop_events` view and store the result."""
    result = adhoc.query_events(ShopData(spark, data_dir).events(), text)
    return adhoc.show_or_store(result, new_scratch_path(spark, "sql-result"))
