"""Build per-device lookup responses from the classification results."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorlens.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    day_start,
    floor_div,
    micros_between,
    utc_day,
)
from sensorlens.operators.skew import join_lookup
from sensorlens.schemas import GOLD_READINGS_SCHEMA, build_schema

# Maps each response body field to its gold column, in output order.
BODY_FIELDS = {
    "deviceID": "device_id",
    "topic": "topic",
    "batch_date": "batch_date",
    "n_samples": "n_samples",
    "fault_class": "fault_class",
}
EMPTY_BODY = json.dumps(dict.fromkeys(BODY_FIELDS, []), separators=(",", ":"))
STATUS_OK = 200

# Field-to-column mappings for the readings response and the live status response.
READING_FIELDS = {
    "deviceID": "device_id",
    "topic": "topic",
    "batch_date": "batch_date",
    "timestamp": "ts",
    "voltage": "voltage",
    "current": "amperage",
    "temperature": "temperature",
    "irradiance": "irradiance",
    "fault_class": "fault_class",
}
STATUS_FIELDS = {
    "deviceID": "device_id",
    **{
        name: name
        for name in (
            "window_start",
            "last_ts",
            "n_samples",
            "fault_class",
            "fault_label",
        )
    },
}
_JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Each day's results are published by the 13:00 UTC run on the following day.
PUBLICATION_DELAY_SECONDS = DAY + 13 * HOUR


def _response_columns(extra_columns: Sequence[str] = ()) -> list[Column]:
    """Return aggregate expressions for a device's ``n_rows`` and column-oriented JSON ``body``.

    The collected list stays small because a device has at most one gold row per batch.
    """
    row = F.struct(
        "batch_date", "topic", "device_id", "n_samples", "fault_class", *extra_columns
    )
    rows = F.sort_array(F.collect_list(row))
    field_to_column = {**BODY_FIELDS, **{name: name for name in extra_columns}}
    fields = [rows[column].alias(field) for field, column in field_to_column.items()]
    return [F.count("*").alias("n_rows"), F.to_json(F.struct(*fields)).alias("body")]


def look_up_device(
    gold: DataFrame, device_id: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a single-row response for a device, with optional extra gold columns. Unknown devices get empty lists."""
    response = gold.filter(F.col("device_id") == device_id).agg(
        *_response_columns(extra_columns)
    )
    return response.select(
        F.lit(device_id).alias("device_id"), F.lit(STATUS_OK).alias("status_code"), "*"
    )


def build_lookup_responses(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a response for each request. Each device's body is built once, however often it is requested."""
    requested_gold = gold.join(
        requests.select("device_id").distinct(), "device_id", "semi"
    )
    responses = requested_gold.groupBy("device_id").agg(*_response_columns())
    return join_lookup(
        requests.select("request_id", "device_id").distinct(),
        responses,
        ["device_id"],
        "left",
    ).select(
        "request_id",
        "device_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("body", F.lit(EMPTY_BODY)).alias("body"),
    )


def build_readings_response(gold_readings: DataFrame, device_id: str) -> DataFrame:
    """Return one row whose JSON ``body`` lists a device's readings, sorted by time, topic, partition and offset."""
    sort_columns = ("ts", "topic", "msg_partition", "msg_offset")
    value_columns = [
        column for column in READING_FIELDS.values() if column not in sort_columns
    ]
    aggregated = gold_readings.filter(F.col("device_id") == device_id).agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct(*sort_columns, *value_columns))).alias(
            "rows"
        ),
    )
    fields = [
        F.col("rows")[column].alias(field) for field, column in READING_FIELDS.items()
    ]
    body = F.to_json(F.struct(*fields), _JSON_TIME_OPTIONS).alias("body")
    return aggregated.select(
        F.lit(device_id).alias("device_id"),
        F.lit(STATUS_OK).alias("status_code"),
        "n_rows",
        body,
    )


def parse_readings_response(response: DataFrame) -> DataFrame:
    """Parse the ``body`` from ``build_readings_response`` into one row per reading, indexed by ``entry_index``."""
    field_types = {
        field: ArrayType(GOLD_READINGS_SCHEMA[column].dataType)
        for field, column in READING_FIELDS.items()
    }
    parsed = response.select(
        F.from_json(
            "body",
            build_schema(**field_types),
            _JSON_TIME_OPTIONS | {"mode": "FAILFAST"},
        ).alias("lists")
    )
    entries = parsed.select("lists.*").select(
        F.posexplode(F.arrays_zip(*field_types)).alias("entry_index", "entry")
    )
    return entries.select("entry_index", "entry.*").toDF(
        "entry_index", *READING_FIELDS.values()
    )


def build_status_responses(requests: DataFrame) -> DataFrame:
    """Serialize each request's joined status columns, which are null for unknown devices, as a JSON response."""
    n_rows = F.isnotnull("window_start").cast("int")
    fields = [
        F.slice(F.array(column), 1, n_rows).alias(field)
        for field, column in STATUS_FIELDS.items()
    ]
    return requests.select(
        *requests.drop(*STATUS_FIELDS.values()).columns,
        "device_id",
        F.lit(STATUS_OK).alias("status_code"),
        n_rows.cast("long").alias("n_rows"),
        F.to_json(F.struct(*fields), _JSON_TIME_OPTIONS).alias("body"),
    )


def get_results_as_of(
    predictions: DataFrame,
    requests: DataFrame,
    delay_seconds: int = PUBLICATION_DELAY_SECONDS,
) -> DataFrame:
    """Return the latest daily result published as of each request, and its age at that time.

    The as-of join is computed once per device and day, so frequently requested devices do not skew the window.
    """
    visible_day = utc_day(add_seconds("requested_ts", -delay_seconds))
    requests_with_day = requests.withColumn("day", visible_day)
    results = predictions.select(
        "device_id",
        F.col("reading_day").alias("day"),
        F.struct("reading_day", "fault_class").alias("result"),
    )
    requested_days = (
        requests_with_day.filter(F.isnotnull("device_id"))
        .select("device_id", "day")
        .distinct()
    )
    latest = F.max("result").over(Window.partitionBy("device_id").orderBy("day"))
    as_of_results = (
        results.unionByName(requested_days, allowMissingColumns=True)
        .withColumn("latest", latest)
        .filter(F.isnull("result") & F.isnotnull("latest"))
        .select("device_id", "day", "latest.*")
    )
    published_ts = add_seconds(day_start("reading_day"), delay_seconds)
    return join_lookup(
        requests_with_day.distinct(), as_of_results, ["device_id", "day"], "left"
    ).select(
        "request_id",
        "device_id",
        "reading_day",
        "fault_class",
        floor_div(
            micros_between(published_ts, "requested_ts"), MICROS_PER_SECOND
        ).alias("age_seconds"),
    )
