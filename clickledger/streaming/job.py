"""Base classes that give streaming jobs a working directory and two trigger modes."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickledger.sources.folders import Folder, Generations
from clickledger.streaming.keyed_table import KeyedTable

_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `job_dir`.

    A job created on the same directory resumes from the checkpoint. With `fresh`, the checkpoint
    and tables are reset together to keep them consistent, and the stream is read from the start.
    """

    trigger_interval = "2 seconds"

    def __init__(self, spark: SparkSession, job_dir: str, fresh: bool = False):
        self.spark = spark
        runs = Generations(Folder(spark, job_dir))
        previous_run = None if fresh else runs.current()
        self._folder = (previous_run or runs.start_empty()).path

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process `stream` with one batch per `interval` until the returned query is stopped."""
        return self._start(stream, processingTime=interval or self.trigger_interval)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data currently available in `stream`, then stop."""
        self._start(stream, availableNow=True).awaitTermination()
        return self

    def path(self, name: str) -> str:
        """Return the path of `name` within the job's directory."""
        return f"{self._folder}/{name}"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer(stream).option("checkpointLocation", self.path("progress"))
        return writer.trigger(**trigger).start()


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into its tables using `foreachBatch`.

    Results can be read while the job runs. Read methods that accept `since_ms` skip data that
    ended before that time without scanning its files.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Select columns here, as pruning stops at `foreachBatch`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch. Must be idempotent, as Spark replays the last batch after a failure."""

    def compact(self) -> None:
        """Rewrite the job's keyed tables without superseded rows. The job must not be running."""
        for table in vars(self).values():
            if isinstance(table, KeyedTable):
                table.compact()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce small cached results. This must be set on the stream's own session.
        batch_df.sparkSession.conf.set(_COALESCE_CACHES, True)
        self.process(batch_df, batch_id)
