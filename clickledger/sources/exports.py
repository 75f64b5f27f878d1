"""Readers and writers for the shop's CSV exports, which have a header and RFC 4180 quoting."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.operators.export_lines import (
    parse_checked_events,
    parse_events_by_position,
)
from clickledger.operators.fan_out import explode_range
from clickledger.schema import EVENT_SCHEMA
from clickledger.session import materialize, with_fixed_splits
from clickledger.sources.folders import resolve_current_path
from clickledger.sources.tables import Table, empty_dataframe

# A directory, a list of files, or the DataFrame that `read_export_lines` returned for either.
ExportSource = str | Sequence[str] | DataFrame

# A table of CSV files with this tag is always read as multi-line.
_MULTILINE_TAG = "multiline"
_FILE_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_CSV_OPTIONS = {
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "multiLine": True,
}


def read_events_csv(
    spark: SparkSession, path: ExportSource, multiline: bool = False
) -> DataFrame:
    """Read events from CSV files using the fixed event schema. See `read_export_lines`.

    Fields are mapped by position, regardless of the header. Empty, missing or unparsable fields
    become null, any extra fields are ignored, and empty lines are skipped.
    """
    return parse_events_by_position(read_export_lines(spark, path, multiline))


def read_checked_events_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read events like `read_events_csv`, adding `source_file` and a `malformed` flag."""
    events = parse_checked_events(read_export_lines(spark, path, multiline))
    return events.withColumnRenamed("file_id", "source_file")


def read_export_lines(
    spark: SparkSession,
    path: ExportSource,
    multiline: bool = False,
    *,
    shared: bool = False
) -> DataFrame:
    """Read every raw line from a directory or file list as `file_id`, `is_header`, `line_text`.

    The file id is the file's path, and the first line is always treated as the header. With
    `multiline`, a record can span line breaks inside quoted values; files from `write_events_csv`
    are always read this way. In both modes, large files are split across tasks.

    A DataFrame from an earlier call is returned unchanged, so several jobs can reuse it. With
    `shared`, headers and blank lines are materialized eagerly, which saves one scan per action.
    """
    if isinstance(path, DataFrame):
        return path
    if isinstance(path, str):
        multiline = multiline or Table(spark, path).has_tag(_MULTILINE_TAG)
        paths = [resolve_current_path(spark, path)]
    else:
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in path]
    return (
        _read_multiline_records(spark, paths)
        if multiline
        else _read_single_line_records(spark, paths, shared)
    )


def stream_export_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each file that lands under a directory, without opening the files."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, recursiveFileLookup=True).select("path")


def write_events_csv(events: DataFrame, path: str) -> Table:
    """Overwrite the CSV files at `path`. Values round-trip, but empty strings become null."""
    table = Table(
        events.sparkSession, path, EVENT_SCHEMA, file_format="csv", options=_CSV_OPTIONS
    )
    table.replace(events, _MULTILINE_TAG)
    return table


def _file_id() -> Column:
    return F.col("_metadata.file_path").alias("file_id")


def _read_text_lines(
    spark: SparkSession, paths: list[str], line_sep: str | None = None
) -> DataFrame:
    """Read lines with their sort keys: `split` (a byte offset in the file), then `position`."""
    return spark.read.text(paths, lineSep=line_sep, recursiveFileLookup=True).select(
        _file_id(),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )


def _read_single_line_records(
    spark: SparkSession, paths: list[str], shared: bool
) -> DataFrame:
    """Read data lines with the CSV reader to avoid a shuffle, then restore the lines it skips."""
    # With no quoting and a separator that no line contains, the CSV reader returns whole lines.
    data_lines = spark.read.csv(
        paths,
        "line_text STRING",
        sep="\r",
        quote="",
        header=True,
        recursiveFileLookup=True,
    ).select(_file_id(), F.lit(False).alias("is_header"), "line_text")

    # It skips blank lines and the first non-blank line. A second scan aggregates those per file.
    text = F.col("line_text")
    is_blank = F.col("blank").isNotNull()
    first_split_position = F.when(F.col("split") == 0, F.col("position"))
    skipped = (
        _read_text_lines(spark, paths)
        .withColumn("blank", F.when(~text.rlike(r"[^\x00-\x20]"), text))
        .filter(is_blank | first_split_position.isNotNull())
        .groupBy("file_id", "blank")
        .agg(
            F.count("*").alias("lines"),
            F.min(first_split_position).alias("at"),
            F.min_by(text, first_split_position).alias("first"),
        )
        .select(
            "file_id",
            F.coalesce("blank", "first").alias("line_text"),
            F.when(is_blank, F.col("lines")).when(F.isnotnull("at"), 1).alias("copies"),
            (F.col("at") == F.min("at").over(Window.partitionBy("file_id"))).alias(
                "leads"
            ),
        )
    )
    is_header = F.col("leads").eqNullSafe(True) & (F.col("copy") == 1)
    restored = explode_range(skipped, "copy", F.lit(1), "copies")
    restored = restored.select("file_id", is_header.alias("is_header"), text)
    return data_lines.union(materialize(restored) if shared else restored)


def _read_multiline_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV records, concatenating lines where a quoted value spans them.

    A line with an odd number of quotes toggles the quote state (the `turns` column), so a running
    count of toggles shows whether each file split starts or ends inside a quoted value. Only
    single-line headers and records that cross a split boundary are shuffled and materialized; the
    rest are assembled within their partitions.
    """
    text = F.col("line_text")
    position = F.col("position")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    lines = _read_text_lines(with_fixed_splits(spark), paths, "\n").withColumn(
        "turns", quote_count % 2
    )
    toggle_summary = materialize(_summarize_quote_toggles(lines))
    # Only one row per split, which Spark tracks anyway. A broadcast join preserves line order.
    splits = F.broadcast(toggle_summary)

    toggles_before = F.col("turns_before")
    toggles_after = F.col("turns_after")
    in_head = (toggles_before % 2 == 1) & (
        position <= F.coalesce("first_turn", position)
    )
    in_tail = (toggles_after % 2 == 1) & (position >= F.col("last_turn"))
    is_first_split = F.col("split") == 0
    is_header = is_first_split & (position == F.col("start"))
    starts_with_toggle = F.col("first_turn").eqNullSafe(F.col("start"))
    # Key each materialized record by the ordinal of its opening toggle. Single-line headers use 0.
    record_key = (
        F.when(in_head, toggles_before)
        .when(in_tail, toggles_after)
        .when(is_header & ~starts_with_toggle, 0)
    )
    lines = lines.join(splits, ["file_id", "split"]).withColumns(
        {"is_header": is_header, "edge": record_key}
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", position, text)))[
        "line_text"
    ]
    boundary_records = materialize(
        lines.filter(F.isnotnull("edge"))
        .groupBy("file_id", "edge")
        .agg(F.bool_or("is_header").alias("is_header"), sorted_lines.alias("parts"))
        .select("file_id", "is_header", F.array_join("parts", "\n").alias("line_text"))
    )
    local_records = _join_lines_within_partitions(lines.filter(F.isnull("edge")))
    local_records = local_records.join(
        splits.select("start", "file_id"), "start"
    ).select(boundary_records.columns)
    if toggle_summary.filter(is_first_split & starts_with_toggle).isEmpty():
        # All headers are materialized, so filtering for them need not rescan the source files.
        local_records = local_records.withColumn("is_header", F.lit(False))
    # Starting from an empty DataFrame binds the result to the caller's session.
    records = (
        empty_dataframe(spark, boundary_records.schema)
        .union(boundary_records)
        .union(local_records)
    )
    return records.withColumn("line_text", F.regexp_replace(text, r"\r\z", ""))


def _summarize_quote_toggles(lines: DataFrame) -> DataFrame:
    """Return each split's start, first and last toggle positions, and per-file running counts."""
    toggle_position = F.when(F.col("turns") == 1, F.col("position"))
    running_count = F.sum("turns").over(Window.partitionBy("file_id").orderBy("split"))
    return (
        lines.groupBy("file_id", "split")
        .agg(
            F.sum("turns").alias("turns"),
            F.min("position").alias("start"),
            F.min(toggle_position).alias("first_turn"),
            F.max(toggle_position).alias("last_turn"),
        )
        .withColumns(
            {
                "turns_before": running_count - F.col("turns"),
                "turns_after": running_count,
            }
        )
        .drop("turns")
    )


def _join_lines_within_partitions(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records without the shuffle that a window function would need.

    All lines of a record must be in the same partition and in order.
    """

    # Nested so that it is pickled by value and executors need not import this package.
    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for input_batch in batches:
            batch = pa.concat_batches([*remainder, input_batch])
            end_offsets = (
                np.flatnonzero(np.cumsum(batch["turns"].to_numpy()) % 2 == 0) + 1
            )
            offsets = np.concatenate([[0], end_offsets]).astype(np.int32)
            record_lines = pa.ListArray.from_arrays(offsets, batch["line_text"])
            record_texts = pc.binary_join(
                record_lines, pa.scalar("\n", batch["line_text"].type)
            )
            first_rows = batch.select(["start", "is_header"]).take(offsets[:-1])
            yield first_rows.append_column("line_text", record_texts)
            remainder = [batch.slice(offsets[-1])]

    return lines.select("start", "is_header", "turns", "line_text").mapInArrow(
        assemble_records, "start BIGINT, is_header BOOLEAN, line_text STRING"
    )
