"""Readers and writers for plain Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from sensorlens import schemas
from sensorlens.sources.folders import is_file

TABLE_SCHEMAS = {
    "panel_readings": schemas.READINGS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "plant_records": schemas.PLANT_RECORDS_SCHEMA,
    "fault_labels": schemas.LABELS_SCHEMA,
    "cluster_metrics": schemas.METRICS_SCHEMA,
    "lookup_requests": schemas.REQUESTS_SCHEMA,
    "run_triggers": schemas.TRIGGERS_SCHEMA,
    "model_weights": schemas.WEIGHTS_SCHEMA,
}

WIDE_ROW_GROUP_BYTES = 16 * 2**20
GRIDS_PER_ROW_GROUP = WIDE_ROW_GROUP_BYTES // (8 * math.prod(schemas.GRID_SHAPE))
DEVICE_BUCKETS = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def device_bucket(device_id: Column | str = "device_id") -> Column:
    """Return a device's hash bucket, used to partition tables that are looked up by device."""
    return F.pmod(F.xxhash64(device_id), F.lit(DEVICE_BUCKETS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table, raising ``ValueError`` if a declared column is missing or has a different type."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{path} does not have the declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def wide_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer tuned for rows that hold thousands of numbers.

    Spark reads up to 4,096 rows of a row group at once, so row groups are kept small to bound reader memory.
    The writer checks their size frequently, because a short series may be followed by very long ones.
    Dictionary encoding, statistics and compression do not help with noisy floats and are disabled.
    """
    options = {
        "compression": "none",
        "parquet.block.size": WIDE_ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 4,
        "parquet.page.size.row.check.max": 256,
        "parquet.size.statistics.enabled": False,
    }
    for field in frame.schema:
        if isinstance(field.dataType, (ArrayType, BinaryType)):
            column_path = (
                f"{field.name}.list.element"
                if isinstance(field.dataType, ArrayType)
                else field.name
            )
            options[f"parquet.enable.dictionary#{column_path}"] = False
            options[f"parquet.column.statistics.enabled#{column_path}"] = False
    return frame.write.options(**options)


def grid_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a ``wide_writer`` with lossless compression, for rows that each hold the grids of one series.

    Short series have repeated bins and unlit sensors report zeros. Such rows compress to almost nothing, so row
    groups are also limited by row count.
    """
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.row.count.limit": GRIDS_PER_ROW_GROUP,
    }
    return wide_writer(frame).options(**options)


def delta_encoding_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a ``wide_writer`` that stores integers and decimals with bit-packed delta encoding."""
    return wide_writer(frame).option("parquet.writer.version", "v2")


def narrow_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer for individual readings or messages, which compress well. Row groups match ``wide_writer``."""
    return delta_encoding_writer(frame).option("compression", "zstd")


def write_wide_table(
    frame: DataFrame,
    path: str,
    *partition_by: str,
    writer: Callable[[DataFrame], DataFrameWriter] = wide_writer,
) -> DataFrame:
    """Write wide rows to a new table and return a DataFrame that reads from it."""
    writer(frame).partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).filter(F.lit(False)).select(columns)


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    if not partition_dirs:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(
        *(f"{path}/{partition_dir}" for partition_dir in partition_dirs)
    ).select(*schema.names)


def overwrite_partitions(
    writer: DataFrameWriter, path: str, partition_columns: Sequence[str]
) -> None:
    """Overwrite only the partitions present in the written data (dynamic partition overwrite)."""
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).parquet(path)


def clear_partition(df: DataFrame, partition_dir: str) -> None:
    """Truncate a partition that no longer has any rows, which ``overwrite_partitions`` would leave unchanged."""
    df.limit(0).write.mode("overwrite").parquet(partition_dir)
