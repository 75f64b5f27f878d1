"""End-to-end pipeline from CSV files to the dashboard's data stores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.brand_report import lookup_report
from clickledger.plans.exports import report_and_publish
from clickledger.schema import COUNT_COLUMNS
from clickledger.sources.cells import CellTable, HistoryTable
from clickledger.sources.folders import Folder, Generations
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.live_counts import LiveCounts
from clickledger.streaming.recent_activity import RecentActivity


@dataclass(frozen=True)
class Dashboard:
    """The data stores that back a dashboard."""

    report: CellTable
    history: HistoryTable
    activity: RecentActivity

    def panels(self, listed_brands: DataFrame) -> DataFrame:
        """Return counts per listed brand (panel `brand`) and the live totals (panel `live`)."""
        brand_counts = lookup_report(self.report.read(), listed_brands).select(
            F.lit("brand").alias("panel"), F.col("brand").alias("label"), *COUNT_COLUMNS
        )
        totals = self.activity.totals().withColumns(
            {"panel": F.lit("live"), "label": F.lit("all")}
        )
        return brand_counts.unionByName(totals)


def run_all(
    spark: SparkSession,
    csv_path: str,
    base_dir: str,
    show: bool = True,
    multiline: bool = False,
) -> Dashboard:
    """Run every job on the CSV files, starting from empty stores under `base_dir`.

    The files are aggregated into the brand report and published as event messages. The live job
    aggregates those into the history table and the count topic, which the dashboard consumes.
    """
    run_dir = Generations(Folder(spark, base_dir)).start_empty().path
    report = CellTable(spark, f"{run_dir}/report")
    history = HistoryTable(spark, f"{run_dir}/history")
    events = FolderTopic(spark, f"{run_dir}/event-topic")
    counts = FolderTopic(spark, f"{run_dir}/count-topic")

    report_and_publish(spark, csv_path, report, events, show, multiline)
    LiveCounts(spark, f"{run_dir}/live", history, counts, show=show).catch_up(
        events.stream()
    )
    activity = RecentActivity(spark, f"{run_dir}/activity").catch_up(counts.stream())
    return Dashboard(report, history, activity)
