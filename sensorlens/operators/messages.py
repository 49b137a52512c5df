"""Decode messages into readings and encode readings as messages. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.avro import (
    is_valid_reading,
    pack_reading,
    reading_fields,
    unpack_reading,
)
from sensorlens.functions.columns import evaluate_once
from sensorlens.functions.readings import is_usable
from sensorlens.functions.time import utc_day
from sensorlens.schemas import SENSORS


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``status`` (ok, tombstone or malformed), reading columns and ``batch_date``.

    ``device_id`` comes from the message key, since the log is partitioned by it. It falls back to the payload's ID
    only when the key is null or invalid UTF-8. ``key_mismatch`` flags messages where the two differ.
    """
    payload = F.col("payload")
    fields = {
        name: F.when(F.col("is_valid"), field)
        for name, field in reading_fields(payload).items()
    }
    key = F.try_validate_utf8(F.col("msg_key").cast("string"))
    decoded_columns = {
        "status": F.when(F.col("is_valid"), "ok")
        .when(F.isnull("msg_value"), "tombstone")
        .otherwise("malformed"),
        **fields,
        "device_id": F.coalesce(key, fields["device_id"]),
        "key_mismatch": F.coalesce(key != fields["device_id"], F.lit(False)),
    }
    return (
        messages.withColumn("payload", unpack_reading("msg_value"))
        .withColumn("is_valid", is_valid_reading(payload))
        .select(
            *messages.columns,
            evaluate_once(**decoded_columns),
            utc_day("broker_ts").alias("batch_date"),
        )
    )


def get_usable_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with a complete, finite reading."""
    return decode(messages).filter(is_usable())


def encode(readings: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the device ID) and ``msg_value`` (the Avro-encoded record) to each reading."""
    value = pack_reading(
        F.col("device_id"), F.col("ts"), [F.col(sensor) for sensor in SENSORS]
    )
    return readings.withColumns(
        {"msg_key": F.col("device_id").cast("binary"), "msg_value": value}
    )
