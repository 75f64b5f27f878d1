"""Kafka-backed and file-backed message topics. Both return rows matching `MESSAGE_SCHEMA`."""

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.schema import MESSAGE_SCHEMA
from clickledger.sources.folders import Folder
from clickledger.sources.tables import create_append_writer, empty_dataframe

_HEADERS_TYPE = MESSAGE_SCHEMA["headers"].dataType


class Topic(ABC):
    """A message log that supports batch reads, streaming reads and publishing."""

    spark: SparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest retained message."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish rows with `msg_key`, `msg_value` and an optional `headers` map."""


class FolderTopic(Topic):
    """A Parquet-backed topic, used as an archive or when no broker is available.

    `options` are passed to the file stream source, for example `maxFilesPerTrigger`.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return empty_dataframe(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder.path)

    def stream(self) -> DataFrame:
        path = self._folder.path
        if self._folder.is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            parent, _, filename = path.rpartition("/")
            path = f"{parent or '.'}/{{{filename}}}"
        elif not self._folder.exists():
            self._folder.create()
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self._options)
            .parquet(path)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages under a new `msg_partition` per call to keep message IDs unique."""
        self.store(
            _with_headers(messages).withColumns(
                {
                    "msg_partition": F.lit(time.time_ns()),
                    "msg_offset": F.monotonically_increasing_id(),
                    "arrived_at": F.current_timestamp(),
                }
            )
        )

    def store(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and arrival time."""
        create_append_writer(_with_headers(messages).to(MESSAGE_SCHEMA)).parquet(
            self._folder.path
        )


class KafkaTopic(Topic):
    """A Kafka topic. Requires the `spark-sql-kafka` package in the Spark session.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        common = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Allow the offset range of a hot topic partition to be split across tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **common,
        }
        self.write_options = {"topic": name, **common}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(format="kafka", **self.write_options)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at `kafka://host:port/name` or a path. Append options as `?name=value`."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), options)
    return FolderTopic(spark, location, options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, keeping the first value of each header key."""
    keys = F.col("headers.key")
    deduped = F.filter(
        "headers", lambda header, i: F.array_position(keys, header.key) == i + 1
    )
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.map_from_entries(deduped).cast(_HEADERS_TYPE).alias("headers"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return _with_headers(messages).select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.map_entries(F.col("headers").cast("map<string,binary>")).alias("headers"),
    )


def _with_headers(messages: DataFrame) -> DataFrame:
    if "headers" in messages.columns:
        return messages
    return messages.withColumn("headers", F.lit(None).cast(_HEADERS_TYPE))
