"""Entry points that replay a data directory's archived topics through the streaming jobs.

Each takes `(spark, data_dir)`, runs its job to the end of the archive and returns the result.
Every run uses a new checkpoint and new tables in the session's shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.messages import get_latest_count_messages
from clickledger.schema import HISTORY_FAMILY
from clickledger.session import new_scratch_path
from clickledger.sources.cells import HistoryTable, get_current_counts
from clickledger.sources.dataset import ShopData
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.recent_activity import RecentActivity


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopData(spark, data_dir).event_topic().stream()


def recent_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the count topic and return the latest 15 points of the live chart."""
    job = RecentActivity(spark, new_scratch_path(spark, "activity"))
    job.catch_up(ShopData(spark, data_dir).count_topic().stream())
    return job.series().drop("window_end_ms")
