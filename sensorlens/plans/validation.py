"""Splitting an archive of readings into accepted and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.readings import verdict
from sensorlens.operators.quality import count_validation_results
from sensorlens.schemas import READINGS_SCHEMA
from sensorlens.sources.tables import read_with_schema_check

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def validate_readings(
    spark: SparkSession, readings_path: str, output_path: str
) -> DataFrame:
    """Write every reading unchanged to ``output=accepted`` or ``output=quarantine``, and count the written rows.

    Both partitions come from one scan and one commit, so each row lands in exactly one. Concurrent output writers
    are enabled, since each task would otherwise sort all its readings in memory by the partition column.
    """
    validated_df = (
        read_with_schema_check(spark, readings_path, READINGS_SCHEMA)
        .withColumn("verdict", verdict())
        .withColumn(
            "output",
            F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine"),
        )
    )
    previous_max_writers = spark.conf.get(_MAX_WRITERS_SETTING)
    # Spark falls back to sorting on reaching the limit, so set it to the number of output partitions plus one.
    spark.conf.set(_MAX_WRITERS_SETTING, "3")
    try:
        validated_df.write.partitionBy("output").parquet(output_path)
    finally:
        spark.conf.set(_MAX_WRITERS_SETTING, previous_max_writers)
    return count_validation_results(
        spark.read.schema(validated_df.schema).parquet(output_path)
    )
