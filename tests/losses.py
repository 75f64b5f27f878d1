"""Simulate executor loss in a local Spark session."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failures.
LOSSES = 3


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output and cached blocks at one-second intervals."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        for _ in range(LOSSES):
            time.sleep(1)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(simulate_executor_loss)
        yield
        future.result()
