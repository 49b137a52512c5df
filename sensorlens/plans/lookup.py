"""Lookups of a single device's classified readings or live status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.fleet import attach_batch_classes
from sensorlens.operators.lookups import build_readings_response, build_status_responses
from sensorlens.operators.messages import get_usable_readings
from sensorlens.schemas import BATCH_KEYS, READING_COLUMNS
from sensorlens.sources.batches import BatchTable, collect_batches, gold_readings_table
from sensorlens.sources.messages import MessageLog
from sensorlens.streaming.windows import look_up_status


def get_classified_readings(
    log: MessageLog,
    gold: BatchTable,
    device_id: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Return a device's usable readings in the UTC date range, each with the class of its batch.

    Only batches with gold rows for the device are read. Within them, a message is only decoded if its key matches
    the device ID, or is null or invalid UTF-8.
    """
    classes_df = gold.read_device(device_id, first_day, last_day)
    message_key = F.try_validate_utf8(F.col("msg_key").cast("string"))
    messages_df = log.read(gold.spark, collect_batches(classes_df)).filter(
        F.coalesce(message_key == device_id, F.lit(True))
    )
    return attach_batch_classes(
        get_usable_readings(messages_df).select(*BATCH_KEYS, *READING_COLUMNS),
        classes_df,
    )


def write_gold_readings(log: MessageLog, gold: BatchTable) -> None:
    """Backfill classified readings for gold UTC-day batches that lack them, so that lookups need not read the log."""
    table = gold_readings_table(gold.spark, gold.path)
    missing_batches = [
        batch for batch in collect_batches(gold.read()) if not table.has(batch)
    ]
    if missing_batches:
        table.replace(
            attach_batch_classes(
                get_usable_readings(log.read(gold.spark, missing_batches)),
                gold.read(missing_batches),
            ),
            missing_batches,
        )


def look_up_readings(
    spark: SparkSession,
    gold_path: str,
    device_id: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Return a single-row response from the output of ``write_gold_readings``. The date range is inclusive."""
    readings = gold_readings_table(spark, gold_path).read_device(
        device_id, first_day, last_day
    )
    return build_readings_response(readings, device_id)


def answer_live_requests(location: str, requests: DataFrame) -> DataFrame:
    """Return a response for each distinct request from the status stream's table at ``location``."""
    return build_status_responses(
        look_up_status(location, requests.select("request_id", "device_id").distinct())
    )


def look_up_live_device(
    spark: SparkSession, location: str, device_id: str | None
) -> DataFrame:
    """Return a single-row response for a device from the status stream's table at ``location``."""
    request_df = spark.range(1).select(
        F.lit(device_id).cast("string").alias("device_id")
    )
    return build_status_responses(look_up_status(location, request_df))
