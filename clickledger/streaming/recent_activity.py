"""The dashboard's consumer of the count topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.counting import filter_not_null
from clickledger.operators.messages import count_header, decode_counts, dense_counts
from clickledger.schema import COUNT_COLUMNS, MESSAGE_ID, RECENT_POINTS
from clickledger.session import cached, run_concurrently
from clickledger.sources.tables import Table
from clickledger.streaming.job import MicroBatchJob
from clickledger.streaming.keyed_table import KeyedTable

_POINT_KEY = ("time_ms", "point_id")
_ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID)
_CHART_ORDER = ("time_ms", *_ARRIVAL_ORDER)
_POINT_SCHEMA = """
    time_ms BIGINT, point_id STRING, version BIGINT,
    arrived_at TIMESTAMP, msg_partition BIGINT, msg_offset BIGINT,
    window_end_ms BIGINT, view_count BIGINT, cart_count BIGINT, purchase_count BIGINT
"""


class RecentActivity(MicroBatchJob):
    """Converts count messages to chart points and materializes the latest `size` for serving.

    Messages with a window header are keyed by window end, regardless of arrival time, and the
    highest version is kept. Any other count message becomes a separate point at its arrival time.
    Unrelated and malformed messages are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        *,
        size: int = RECENT_POINTS,
        fresh: bool = False,
    ):
        super().__init__(spark, job_dir, fresh)
        self._size = size
        self._newest = Table(spark, self.path("newest"), _POINT_SCHEMA)
        schema = f"{_POINT_SCHEMA}, stored_ms BIGINT"
        self.points = KeyedTable(
            spark, self.path("points"), schema, _POINT_KEY, time="stored_ms"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_end = count_header("window_end_ms")
        return filter_not_null(decode_counts(stream), "counts").select(
            F.coalesce(window_end, F.unix_millis("arrived_at")).alias("time_ms"),
            F.when(window_end.isNull(), F.concat_ws("/", *MESSAGE_ID)).alias(
                "point_id"
            ),
            count_header("version").alias("version"),
            *_ARRIVAL_ORDER,
            window_end.alias("window_end_ms"),
            *dense_counts(),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_latest_per_point(batch_df)) as points:
            if points.isEmpty():
                return
            candidates = (
                self._take_newest(points).unionByName(self._newest.read()).coalesce(1)
            )
            updates_df = points.withColumn(
                "stored_ms", F.unix_millis(F.current_timestamp())
            )
            writes = [
                lambda: self.points.upsert(updates_df, batch_id),
                lambda: self._newest.replace(
                    self._take_newest(_get_latest_per_point(candidates))
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def series(self) -> DataFrame:
        """Return the latest points, numbered from 1, oldest first. `window_end_ms` may be null."""
        point = F.struct(*_CHART_ORDER, "window_end_ms", *COUNT_COLUMNS)
        return (
            self._newest.read()
            .agg(F.sort_array(F.collect_list(point)).alias("points"))
            .select(F.posexplode("points").alias("index", "point"))
            .select(
                (F.col("index") + 1).alias("point_no"),
                "point.window_end_ms",
                F.unix_millis("point.arrived_at").alias("received_ms"),
                *[f"point.{name}" for name in COUNT_COLUMNS],
            )
        )

    def totals(self, since_ms: int | None = None) -> DataFrame:
        """Sum the three counts into one row, over all points or those stored since `since_ms`."""
        return self.points.read(since_ms).agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]
        )

    def _take_newest(self, points: DataFrame) -> DataFrame:
        return points.orderBy(*map(F.desc, _CHART_ORDER)).limit(self._size)


def _get_latest_per_point(points: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("version", *_ARRIVAL_ORDER, "window_end_ms", *COUNT_COLUMNS)
    )
    return (
        points.groupBy(*_POINT_KEY)
        .agg(latest.alias("last"))
        .select(*_POINT_KEY, "last.*")
    )
