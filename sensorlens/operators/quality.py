"""Data quality checks that catch faulty sensors and sparse series before they distort the scalograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import (
    finite_or_null,
    has_finite_sensors,
    has_device_and_timestamp,
    is_serial_number,
    is_usable,
)
from sensorlens.functions.time import (
    DAY,
    MICROS_PER_SECOND,
    bucket_index,
    floor_div,
    micros_between,
    utc_day,
)
from sensorlens.operators.series import with_reading_day
from sensorlens.schemas import DEVICE_DAY, SAMPLE_SECONDS, SENSORS

STUCK_MIN_SAMPLES = 30


def count_validation_results(validated_readings: DataFrame) -> DataFrame:
    """Count rows, distinct devices and rows with a malformed device ID per ``verdict``."""
    is_malformed_id = ~is_serial_number(F.col("device_id"))
    return (
        validated_readings.groupBy("verdict", "device_id")
        .count()
        .groupBy("verdict")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("device_id").alias("n_devices"),
            F.sum(F.when(is_malformed_id, F.col("count")).otherwise(0)).alias(
                "n_odd_ids"
            ),
        )
    )


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Compute each sensor's counts, range, mean and ``health`` (dead, stuck or ok) per device and day."""

    def profile_sensor(sensor: str) -> Column:
        finite_value = finite_or_null(sensor).cast("double")
        return F.struct(
            F.lit(sensor).alias("sensor"),
            (F.count("*") - F.count(sensor)).alias("n_null"),
            (F.count(sensor) - F.count(finite_value)).alias("n_nonfinite"),
            F.count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )

    is_stuck = (F.col("n_finite") >= STUCK_MIN_SAMPLES) & (
        F.col("min_value") == F.col("max_value")
    )
    return (
        with_reading_day(readings.filter(has_device_and_timestamp()))
        .groupBy(*DEVICE_DAY)
        .agg(F.array(*map(profile_sensor, SENSORS)).alias("profiles"))
        .select(*DEVICE_DAY, F.inline("profiles"))
        .withColumn(
            "health",
            F.when(F.col("n_finite") == 0, "dead")
            .when(is_stuck, "stuck")
            .otherwise("ok"),
        )
    )


def compute_daily_coverage(
    readings: DataFrame, sample_seconds: int = SAMPLE_SECONDS
) -> DataFrame:
    """Compute the fraction of sampling slots that have a usable reading, per device and day."""
    usable_count = F.col("usable")
    return (
        with_reading_day(readings.filter(has_device_and_timestamp()))
        .groupBy(*DEVICE_DAY, bucket_index("ts", sample_seconds))
        .agg(
            F.count_if(has_finite_sensors()).alias("usable"),
            F.count("*").alias("delivered"),
        )
        .groupBy(*DEVICE_DAY)
        .agg(
            F.sum(usable_count).alias("n_samples"),
            F.sum(F.col("delivered") - usable_count).alias("n_dropped"),
            F.count_if(usable_count > 0).alias("n_slots"),
            F.count_if(usable_count > 1).alias("n_crowded_slots"),
        )
        .withColumn("coverage", F.col("n_slots") / (DAY // sample_seconds))
    )


def find_gaps(readings: DataFrame, sample_seconds: int = SAMPLE_SECONDS) -> DataFrame:
    """Find gaps of at least two sampling periods between a device's usable readings within a day.

    Readings are first bucketed by the minimum gap length. A gap cannot fit inside one bucket, so only each bucket's
    first and last timestamps are needed. This bounds the window partition size even for skewed device IDs.
    """
    min_gap_seconds = 2 * sample_seconds
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        with_reading_day(readings.filter(is_usable()))
        .groupBy(*DEVICE_DAY, bucket_index("ts", min_gap_seconds))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
        .withColumn(
            "gap_end",
            F.lead("first_ts").over(
                Window.partitionBy(*DEVICE_DAY).orderBy("first_ts")
            ),
        )
        .filter(gap_micros >= min_gap_seconds * MICROS_PER_SECOND)
        .select(
            "device_id",
            "gap_start",
            "gap_end",
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            (floor_div(gap_micros, sample_seconds * MICROS_PER_SECOND) - 1).alias(
                "n_missed"
            ),
        )
    )


def compute_sensor_quantiles(readings: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Approximate each sensor's daily 1st, 50th and 99th percentiles, with a rank error of ``1 / accuracy``."""

    def summarize_sensor(sensor: str) -> Column:
        finite_value = finite_or_null(sensor)
        quantiles = F.percentile_approx(finite_value, [0.01, 0.5, 0.99], accuracy)
        quantile_columns = (
            quantiles[index].alias(name)
            for index, name in enumerate(("p01", "p50", "p99"))
        )
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(finite_value).alias("n_values"),
            *quantile_columns,
        )

    return (
        readings.filter(F.isnotnull("ts"))
        .groupBy(utc_day("ts").alias("reading_day"))
        .agg(F.array(*map(summarize_sensor, SENSORS)).alias("summaries"))
        .select("reading_day", F.inline("summaries"))
        .filter(F.col("n_values") > 0)
    )


def find_overactive_devices(
    readings: DataFrame, min_fraction: float = 0.02
) -> DataFrame:
    """Find heavy hitters: device IDs that account for more than ``min_fraction`` of all readings with an ID.

    A frequent-items sketch yields at most ``2 / min_fraction`` candidates with no false negatives. A second pass
    counts those candidates exactly, and neither pass shuffles a row per device.
    """
    device_ids = readings.select("device_id").filter(F.isnotnull("device_id"))
    candidates = device_ids.stat.freqItems(["device_id"], min_fraction / 2).first()[0]
    return (
        device_ids.groupBy(
            F.when(F.col("device_id").isin(candidates), F.col("device_id")).alias(
                "device_id"
            )
        )
        .agg(F.count("*").alias("estimated_rows"))
        .agg(
            F.collect_list(F.struct("device_id", "estimated_rows")).alias("candidates"),
            F.sum("estimated_rows").alias("n_total"),
        )
        .select(F.inline("candidates"), "n_total")
        .filter(
            F.isnotnull("device_id")
            & (F.col("estimated_rows") > min_fraction * F.col("n_total"))
        )
    )
