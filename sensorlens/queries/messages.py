"""Queries over raw plant records and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import message_reports
from sensorlens.operators.messages import decode
from sensorlens.operators.plant import parse_format
from sensorlens.plans.publish import publish_records
from sensorlens.queries.inputs import message_log
from sensorlens.schemas import READING_COLUMNS
from sensorlens.sources.messages import ParquetLog
from sensorlens.sources.tables import read_table, table_path
from sensorlens.workspace import new_temp_path


def parse_plant_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON plant records into typed readings and flag malformed records."""
    records_df = read_table(spark, data_dir, "plant_records")
    return parse_format(records_df, "json").select(
        "record_id", "status", *READING_COLUMNS
    )


def parse_plant_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV plant records into typed readings and flag malformed records."""
    records_df = read_table(spark, data_dir, "plant_records")
    return parse_format(records_df, "csv").select(
        "record_id", "status", *READING_COLUMNS
    )


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled records and return each record's status and hex-encoded message key and value."""
    log = ParquetLog(new_temp_path(spark, "log"))
    rejected_path = new_temp_path(spark, "rejected")
    publish_records(spark, table_path(data_dir, "plant_records"), log, rejected_path)
    published_df = log.read(spark).select(
        F.col("msg_offset").alias("record_id"),
        "topic",
        F.lit("published").alias("status"),
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.lower(F.hex("msg_value")).alias("value_hex"),
    )
    rejected_df = spark.read.schema(
        "record_id long, topic string, status string"
    ).parquet(rejected_path)
    return published_df.unionByName(rejected_df, allowMissingColumns=True)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message and return its broker metadata, decode status and reading."""
    metadata_columns = ("topic", "msg_partition", "msg_offset", "broker_ts")
    return decode(message_log(data_dir).read(spark)).select(
        *metadata_columns, "status", *READING_COLUMNS
    )


def message_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily offset range and message volume of each topic partition."""
    return message_reports.compute_offset_ranges(message_log(data_dir).read(spark))


def run_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, name and message count of the batch for each run trigger."""
    return message_reports.plan_runs(
        read_table(spark, data_dir, "run_triggers"), message_log(data_dir).read(spark)
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, incomplete, malformed, key-mismatched and duplicate messages per batch."""
    return message_reports.build_quality_report(message_log(data_dir).read(spark))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise panel-to-broker latency per batch, to help choose the allowed lateness for windows."""
    return message_reports.compute_arrival_delays(message_log(data_dir).read(spark))


def batch_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reading counts by broker time against counts by event time."""
    return message_reports.reconcile_daily_counts(message_log(data_dir).read(spark))


def reporting_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting panels per topic and hour using only message keys."""
    return message_reports.estimate_reporting_devices(message_log(data_dir).read(spark))
