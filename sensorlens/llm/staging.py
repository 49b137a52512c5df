"""Helpers for staging intermediate results of long-running jobs in shared storage.

Spark retains shuffle files until their plan is garbage-collected. A staged result never reads its shuffle files
again, so they are released immediately. A job then needs disk space for its largest step rather than for all steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlens.workspace import materialize, releasing_shuffles

# Keep row groups small: a reader may buffer a whole row group of long arrays, at up to 20x its on-disk size.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 64,
}


def stage_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint and release its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        # Spark reads the shuffle cleanup setting when a DataFrame is created, so create a new one.
        return materialize(df.select("*"))


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Unlike a checkpoint, it is compressed and has a known size."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
