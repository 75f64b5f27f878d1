"""Purge abusive sessions from the event log and correct the report counts they inflated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.text import is_non_empty
from clickledger.operators.skew import skew_safe_join
from clickledger.plans.brand_report import reconcile_report
from clickledger.plans.event_log import replace_events
from clickledger.schema import INVALID_VERDICTS
from clickledger.session import materialize
from clickledger.sources.cells import CellTable
from clickledger.sources.tables import Table


def find_invalid_sessions(reviews: DataFrame) -> DataFrame:
    """Return sessions whose latest verdict is scraping or fraud. Earlier verdicts are ignored."""
    latest_verdict = F.max(F.struct("review_id", "verdict"))["verdict"]
    return (
        reviews.filter(is_non_empty("user_session"))
        .groupBy("user_session")
        .agg(latest_verdict.alias("verdict"))
        .filter(F.col("verdict").isin(*INVALID_VERDICTS))
        .select("user_session")
    )


def purge_sessions(
    event_log: Table, report: CellTable, sessions: DataFrame
) -> DataFrame:
    """Delete the events of `sessions` from an `event_table`, and return `removed_count` per brand.

    The log is overwritten atomically, and only if it contains matching events. The report is then
    reconciled against the log rather than decremented. This makes the purge idempotent, and a rerun
    repairs the report if an earlier run was interrupted between the two writes.
    """
    if event_log.location() is None:
        raise FileNotFoundError(f"No event table has been written to {event_log.path}")
    events = event_log.read()
    sessions = materialize(sessions)
    to_delete = skew_safe_join(events, sessions, ["user_session"], "left_semi")
    removed_counts = materialize(
        to_delete.groupBy("brand").agg(F.count("*").alias("removed_count"))
    )
    if not removed_counts.isEmpty():
        replace_events(
            event_log, skew_safe_join(events, sessions, ["user_session"], "left_anti")
        )
    reconcile_report(event_log.read(), report)
    return removed_counts
