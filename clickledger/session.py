"""Spark session helpers and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of each column slows plans that are built once per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_scratch_space: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("clickledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session in which every scan of a DataFrame uses the same file splits.

    Otherwise split boundaries depend on the current settings and core count, which can change.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the program ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="clickledger-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_scratch_space.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside a `with` block on exit.

    DataFrames built in the block may depend on them, so write those out before the block exits.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _scratch_space.set(folder.path)
        try:
            yield
        finally:
            _scratch_space.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage via Parquet files that survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override settings inside a `with` block. No other thread may be using the session."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent actions concurrently. A failure is raised only after all have finished."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group and scratch space context.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()
