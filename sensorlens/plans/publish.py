"""Publishing records polled from the plant to the message log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.messages import encode
from sensorlens.operators.plant import parse_records
from sensorlens.schemas import PLANT_RECORDS_SCHEMA
from sensorlens.sources.folders import exists
from sensorlens.sources.messages import MessageLog
from sensorlens.sources.tables import read_with_schema_check
from sensorlens.workspace import materialize


def publish_records(
    spark: SparkSession, records_path: str, log: MessageLog, rejected_path: str
) -> None:
    """Publish each successfully parsed record to its topic, and append the rest to ``rejected_path`` with their status.

    Reruns are idempotent for the rejected records and for a Parquet log. Kafka receives duplicate messages.
    """
    is_ok = F.col("status") == "ok"
    parsed_df = parse_records(
        read_with_schema_check(spark, records_path, PLANT_RECORDS_SCHEMA)
    )
    parsed_df = materialize(
        parsed_df.withColumn("record_text", F.when(~is_ok, F.col("record_text")))
    )
    rejected_df = parsed_df.filter(~is_ok).select(*PLANT_RECORDS_SCHEMA.names, "status")
    if exists(spark, rejected_path):
        in_id_range = F.col("record_id").between(
            *rejected_df.agg(F.min("record_id"), F.max("record_id")).first()
        )
        existing_df = (
            spark.read.schema("record_id long")
            .parquet(rejected_path)
            .filter(in_id_range)
        )
        rejected_df = rejected_df.join(existing_df, "record_id", "anti")
    rejected_df.write.mode("append").parquet(rejected_path)
    log.publish(encode(parsed_df.filter(is_ok)))
