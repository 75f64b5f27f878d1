"""File-based tables that can be overwritten without disrupting concurrent readers."""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.session import shuffle_partitions
from clickledger.sources.folders import Folder, Generations

# Number of generations retained for slow readers when a job repeatedly overwrites a table.
KEPT_GENERATIONS = 30


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer for `df` with an isolated staging directory.

    Writes to the same path normally share a staging directory, so a commit would also publish
    files left by a crashed write. A new attempt ID isolates this write. The `_SUCCESS` marker is
    disabled because it is meaningless for a directory that is continually appended to.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return (
        df.write.mode("append")
        .option("mapreduce.job.application.attempt.id", attempt_id)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )


class _FileTable:
    """Base class with the read and write logic shared by file-based tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str | bool] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._generations = Generations(Folder(spark, path))
        self._partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})

    def _load(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(
            paths, self._format, self.schema, **self._options, **options
        )
        return df.select(self.schema.names) if self.schema else df

    def _write(self, df: DataFrame, generation: Folder) -> None:
        writer = create_append_writer(df.to(self.schema) if self.schema else df)
        writer.save(
            generation.path,
            self._format,
            partitionBy=self._partition_by,
            **self._options,
        )


class Table(_FileTable):
    """A table backed by a directory of data files, Parquet by default.

    With `partition_by`, the table is partitioned by that column. Each task writes one file per
    partition value it holds, so callers should repartition first. The schema is optional for
    an unpartitioned Parquet table.
    """

    def location(self) -> str | None:
        """Return the current data directory for external tools, or None before the first write."""
        current = self._generations.current()
        return current.path if current else None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in it."""
        location = self.location()
        return self._load([location] if location else [])

    def partitions(self) -> list[str]:
        """List the partition values as they appear in directory names."""
        current = self._generations.current()
        return current.partition_values(self._partition_by) if current else []

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are skipped."""
        current = self._generations.current()
        if current is None:
            return self._load([])
        partition_dirs = (current / f"{self._partition_by}={value}" for value in values)
        return self._load(
            [d.path for d in partition_dirs if d.exists()], basePath=current.path
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        self._write(df, self._generations.current() or self._generations.start_empty())

    def replace(
        self, df: DataFrame, tag: str | None = None, keep: int | None = None
    ) -> None:
        """Atomically overwrite the table with `df`, which may be derived from the table itself.

        `tag` is committed with the data so that a retry can check `has_tag`. `keep` is how many of
        the generations written by this instance to retain, and defaults to `KEPT_GENERATIONS`.
        """
        generation = self._generations.begin()
        self._write(df, generation)
        if tag:
            generation.mark(f"_TAG-{tag}")
        self._generations.publish(generation)
        self._generations.prune_own(keep or KEPT_GENERATIONS)

    def has_tag(self, tag: str) -> bool:
        """Return whether the current generation was written with `tag`."""
        current = self._generations.current()
        return current is not None and (current / f"_TAG-{tag}").exists()

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._generations.start_empty()


class DailyTable(_FileTable):
    """An aggregate table partitioned by `event_date`, with per-partition overwrite.

    Each write creates a generation containing only the dates it covers, and reads take each date
    from the latest generation that has it. Each partition is a single file, which suits aggregates
    whose row count does not grow with traffic.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: Sequence[str]
    ):
        super().__init__(spark, path, schema, partition_by="event_date")
        self._sort_by = sort_by

    def replace_days(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite the date partitions present in `df`, or exactly `days` if given."""
        generation = self._generations.begin()
        if days is not None:
            df = df.filter(F.col("event_date").isin(*days))
            for day in days:
                (generation / f"event_date={day.isoformat()}").create()
        partitioned_df = df.repartition(shuffle_partitions(self.spark), "event_date")
        self._write(
            partitioned_df.sortWithinPartitions("event_date", *self._sort_by),
            generation,
        )
        self._generations.publish(generation)

    def read(self) -> DataFrame:
        """Read the latest version of every date partition."""
        latest_paths: dict[str, str] = {}
        for generation in self._generations.published():
            for day in generation.partition_values("event_date"):
                latest_paths.setdefault(day, f"{generation.path}/event_date={day}")
        return self._load(list(latest_paths.values()), basePath=self.path)
