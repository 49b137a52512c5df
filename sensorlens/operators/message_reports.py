"""Message log reports: offset ranges, data quality and arrival latency for each daily batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import is_usable
from sensorlens.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    batch_name,
    bucket_start,
    day_start,
    micros_between,
    previous_day,
    utc_day,
)
from sensorlens.operators.messages import decode, get_usable_readings
from sensorlens.operators.ranks import exact_percentiles
from sensorlens.schemas import BATCH_KEYS, READING_COLUMNS
from sensorlens.workspace import materialize

# Gives a standard error of about 0.8%, using at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Compute each daily batch's offset range and message volume per partition. ``end_offset`` is exclusive."""
    return messages.groupBy(
        "topic", "msg_partition", utc_day("broker_ts").alias("batch_date")
    ).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count("*").alias("n_messages"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )


def plan_runs(triggers: DataFrame, messages: DataFrame) -> DataFrame:
    """Map each trigger to the previous UTC day's batch, with its time bounds, name and message count."""
    message_counts = messages.groupBy(
        "topic", utc_day("broker_ts").alias("batch_date")
    ).count()
    start_ms = F.unix_millis(day_start("batch_date"))
    return (
        triggers.withColumn("batch_date", previous_day("triggered_ts"))
        .join(message_counts, list(BATCH_KEYS), "left")
        .select(
            "run_id",
            *BATCH_KEYS,
            start_ms.alias("start_ms"),
            (start_ms + DAY * 1000 - 1).alias("end_ms"),
            batch_name(*BATCH_KEYS).alias("batch_name"),
            F.coalesce("count", F.lit(0)).alias("n_messages"),
        )
    )


def build_quality_report(messages: DataFrame) -> DataFrame:
    """Count each batch's messages by data quality category.

    Messages are decoded once and aggregated by reading, then device, then batch, so the duplicate and distinct
    device counts come from the same rollup.
    """
    status = F.col("status")
    counts = {
        "n_messages": F.count("*"),
        "n_tombstones": F.count_if(status == "tombstone"),
        "n_malformed": F.count_if(status == "malformed"),
        "n_incomplete": F.count_if((status == "ok") & ~F.col("usable")),
        "n_usable": F.count_if("usable"),
        "n_key_mismatch": F.count_if("key_mismatch"),
    }
    sums = [F.sum(name).alias(name) for name in (*counts, "n_repeats")]
    return (
        decode(messages)
        .withColumn("usable", is_usable())
        .groupBy(
            *BATCH_KEYS,
            *(
                F.when(F.col("usable"), F.col(name)).alias(name)
                for name in READING_COLUMNS
            ),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("n_repeats", F.greatest(F.col("n_usable") - 1, F.lit(0)))
        .groupBy(*BATCH_KEYS, "device_id")
        .agg(*sums)
        .groupBy(*BATCH_KEYS)
        .agg(*sums, F.count("device_id").alias("n_devices"))
    )


def compute_arrival_delays(
    messages: DataFrame, late_threshold_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Summarize the delay from event time to broker time per batch, with exact percentiles."""
    delays = materialize(
        decode(messages)
        .filter(F.isnotnull("ts"))
        .select(
            *BATCH_KEYS,
            micros_between("ts", "broker_ts").alias("delay"),
            (utc_day("ts") != F.col("batch_date")).alias("other_day"),
        )
    )
    delay = F.col("delay")

    def get_percentile_seconds(percent: int) -> Column:
        return F.max(F.when(F.col("percent") == percent, delay)) / MICROS_PER_SECOND

    counts = delays.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("n_readings"),
        F.count_if(delay < 0).alias("n_early"),
        F.count_if(delay > late_threshold_seconds * MICROS_PER_SECOND).alias("n_late"),
        F.count_if("other_day").alias("n_other_day"),
    )
    percentiles = (
        exact_percentiles(delays, BATCH_KEYS, "delay", (50, 99, 100))
        .groupBy(*BATCH_KEYS)
        .agg(
            get_percentile_seconds(50).alias("median_delay_s"),
            get_percentile_seconds(99).alias("p99_delay_s"),
            get_percentile_seconds(100).alias("max_delay_s"),
        )
    )
    return counts.join(percentiles, list(BATCH_KEYS))


def reconcile_daily_counts(messages: DataFrame) -> DataFrame:
    """Reconcile each device's daily reading counts by arrival time (batch) and by event time (streaming)."""
    day_pair_counts = (
        get_usable_readings(messages)
        .groupBy("device_id", "batch_date", utc_day("ts").alias("event_day"))
        .count()
    )
    count = F.col("count")
    zero = F.lit(0).cast("long")
    same_day_count = F.when(F.col("batch_date") == F.col("event_day"), count).otherwise(
        zero
    )
    count_columns = ("n_by_arrival", "n_by_event", "n_both")
    arrival_row = ("batch_date", count, zero, same_day_count)
    event_row = ("event_day", zero, count, zero)
    return (
        day_pair_counts.select(
            "device_id",
            F.stack(F.lit(2), *arrival_row, *event_row).alias(
                "calendar_day", *count_columns
            ),
        )
        .groupBy("device_id", "calendar_day")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("agrees", F.least(*count_columns) == F.greatest(*count_columns))
    )


def estimate_reporting_devices(messages: DataFrame) -> DataFrame:
    """Estimate distinct message keys per topic and hour, and since midnight UTC by merging hourly HLL sketches."""
    hourly_sketches = (
        messages.filter(F.isnotnull("msg_key")).groupBy(
            "topic", bucket_start("broker_ts", HOUR).alias("hour_start")
        )
        # Hash the key first: the sketch ignores empty byte strings, which are valid keys.
        .agg(
            F.count("*").alias("n_messages"),
            F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_LG_CONFIG_K).alias("keys"),
        )
    )
    cumulative_window = Window.partitionBy("topic", utc_day("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_sketches.select(
        "topic",
        "hour_start",
        "n_messages",
        F.hll_sketch_estimate("keys").alias("devices_in_hour"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(cumulative_window)).alias(
            "devices_so_far"
        ),
    )
