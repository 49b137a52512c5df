"""Spark session setup with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# The kernels frequently allocate and free multi-megabyte arrays. These thresholds let malloc reuse that memory
# instead of releasing it to the OS and incurring page faults on the next allocation.
WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(256 * 2**20),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("sensorlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    spark.sparkContext.environment = WORKER_ENVIRONMENT | spark.sparkContext.environment
    return spark


@contextmanager
def reusing_worker_memory(spark: SparkSession) -> Iterator[None]:
    """Apply ``WORKER_ENVIRONMENT`` to Python tasks started in this context, even on an externally created session."""
    sc = spark.sparkContext
    original_env = sc.environment
    sc.environment = WORKER_ENVIRONMENT | original_env
    try:
        yield
    finally:
        sc.environment = original_env
