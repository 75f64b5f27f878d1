"""Helpers for running NumPy kernels on executors over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise, starmap
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.session import get_shared_folder
from clickledger.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

TEXT_BYTES_PER_BATCH = 2 << 20
ARRAY_SEGMENT_SCHEMA = "name STRING, segment INT, values BINARY"

_SEGMENT_LENGTH = 1 << 15
_TASKS_PER_SUBTOTAL = 512
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    rows: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `kernel` on each partition. It must yield the columns of `schema`, keyed by name."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        with _use_shared_allocator():
            for columns in kernel(batches):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Run `kernel` on batches with about `text_bytes` bytes in the `text` column."""
    return map_partitions(
        rows, lambda batches: map(kernel, rebatch_by_size(batches, text_bytes)), schema
    )


def text_score(spark: SparkSession, kernel: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score `sanitized_text("text")` with `kernel` in a UDF. Other columns stay in the JVM."""
    _ship_package(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        with _use_shared_allocator():
            batches = rebatch_by_size([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(kernel(batch["text"]) for batch in batches)])
            )

    return score(sanitized_text("text"))


def rebatch_by_size(
    batches: Batches, limit: int = TEXT_BYTES_PER_BATCH, column: str = "text"
) -> Batches:
    """Split batches to hold `limit` bytes of a text or list column, plus at most one extra row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = values.value_lengths().to_numpy() * np.int64(
                values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        yield from starmap(batch.slice, _slice_bounds(sizes, limit))


def bucket_by_length(batches: Batches, limit: int) -> Batches:
    """Split like `rebatch_by_size`, grouping similar-length texts for `ragged.time_major_order`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(sizes, kind="stable")
        for start, length in _slice_bounds(sizes[order], limit):
            yield batch.take(order[start : start + length])


def as_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, converting them in small chunks."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=64):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def as_columns(rows: Sequence[Mapping[str, object]]) -> Columns:
    """Convert one or more rows with the same keys to the columnar format that kernels yield."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def batch_items[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches `limit`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Yield one batch per run of equal values in the `key` column, which must not contain nulls."""

    def iter_runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *encoded.run_ends.to_pylist()])
            for value, (start, end) in zip(
                encoded.values.to_pylist(), bounds, strict=True
            ):
                yield value, batch[start:end]

    for _, chunks in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, the sanitized `text`, and `extra_cols` cast to strings."""
    string_cols = [F.col(name).cast("string") for name in extra_cols]
    return documents.select(
        F.col("doc_id").cast("long"), sanitized_text("text"), *string_cols
    )


def to_array_segments(name: str, values: np.ndarray) -> Columns:
    """Serialize a task's array into `ARRAY_SEGMENT_SCHEMA` rows for `sum_arrays`."""
    flat = values.astype(np.float64).ravel()
    segments = np.split(flat, range(_SEGMENT_LENGTH, len(flat), _SEGMENT_LENGTH))
    return {
        "name": [name] * len(segments),
        "segment": np.arange(len(segments)),
        "values": [segment.tobytes() for segment in segments],
    }


def sum_arrays(segments: DataFrame) -> dict[str, np.ndarray]:
    """Sum per-task arrays by name with a tree aggregation, collecting only the flattened totals."""
    key_cols = ["name", "segment"]
    for salt_cols in ([F.floor(F.spark_partition_id() / _TASKS_PER_SUBTOTAL)], []):
        partitioned = segments.repartition(*key_cols, *salt_cols).sortWithinPartitions(
            *key_cols
        )
        segments = map_partitions(partitioned, _sum_segments, ARRAY_SEGMENT_SCHEMA)
    totals = sorted(segments.collect(), key=itemgetter(0, 1))
    return {
        name: np.concatenate([np.frombuffer(row["values"]) for row in rows])
        for name, rows in groupby(totals, itemgetter(0))
    }


@contextmanager
def _use_shared_allocator() -> Iterator[None]:
    """Use one allocator so Arrow and NumPy reuse each other's memory, as workers outlive tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.default_memory_pool().release_unused()


def _slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return zip(starts, lengths, strict=True)


def _sum_segments(batches: Batches) -> Iterator[Columns]:
    for (name, segment), rows in groupby(as_tuples(batches), itemgetter(0, 1)):
        total = sum(np.frombuffer(values) for _, _, values in rows)
        yield {"name": [name], "segment": [segment], "values": [total.tobytes()]}


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    context.addPyFile(
        Folder(spark, get_shared_folder(spark)).write(name, buffer.getvalue())
    )
    _contexts_with_package.add(context)
