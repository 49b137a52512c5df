"""Assembling and resampling each device's time series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.readings import (
    has_finite_sensors,
    has_device_and_timestamp,
    is_usable,
)
from sensorlens.functions.time import MINUTE, bucket_index, bucket_start, utc_day
from sensorlens.operators.segments import MAX_SEGMENT_SAMPLES, segment_series
from sensorlens.operators.skew import (
    HOT_KEY_ROW_THRESHOLD,
    range_partition_groups,
    join_lookup,
    profile_skew,
    compute_task_count,
)
from sensorlens.schemas import DEVICE_DAY, SAMPLE_SECONDS, SENSORS
from sensorlens.workspace import materialize

# A task holds all its buckets in memory, and in the worst case there is one bucket per reading.
BUCKETED_ROWS_PER_TASK = 400_000


def with_reading_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_day", utc_day("ts"))


def filter_identified_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a device and timestamp, and add their UTC day. Series operators filter out unusable ones."""
    return with_reading_day(readings.filter(has_device_and_timestamp()))


def get_usable_daily_readings(readings: DataFrame) -> DataFrame:
    """Return the usable readings with their UTC day as ``reading_day``."""
    return with_reading_day(readings.filter(is_usable()))


def collect_series_segments(
    readings: DataFrame, keys: Sequence[str], max_samples: int = MAX_SEGMENT_SAMPLES
) -> DataFrame:
    """Collect usable readings into aligned sensor arrays, up to ``max_samples`` per row from offset ``first_sample``."""
    sensor_arrays = [F.col("samples")[sensor].alias(sensor) for sensor in SENSORS]
    segments = segment_series(readings, keys, max_samples=max_samples).rows
    return segments.select(
        *keys, "n_samples", F.col("start").alias("first_sample"), *sensor_arrays
    )


def assemble_series(
    readings: DataFrame, keys: Sequence[str], max_samples: int = MAX_SEGMENT_SAMPLES
) -> DataFrame:
    """Collect usable readings into one row per series, with four aligned sensor arrays in time order.

    A long series is sorted across the cluster and its segments are only concatenated at the end. The resulting row
    must fit Spark's 2 GB limit; ``collect_series_segments`` has no limit, and no other operator needs this format.
    """
    segments = segment_series(readings, keys, max_samples=max_samples)
    columns = [
        *keys,
        "n_samples",
        F.element_at("samples", 1)["ts"].alias("first_ts"),
        F.element_at("samples", -1)["ts"].alias("last_ts"),
        *(F.col("samples")[sensor].alias(sensor) for sensor in SENSORS),
    ]
    unsplit_df = segments.whole.select(columns)
    if segments.cut is None:
        return unsplit_df
    concatenated_df = (
        segments.cut.select(*columns, "start")
        .groupBy(*keys, "n_samples")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sort_array(F.collect_list(F.struct("start", *SENSORS))).alias("pieces"),
        )
        .withColumns({sensor: F.flatten(F.col("pieces")[sensor]) for sensor in SENSORS})
    )
    return unsplit_df.unionByName(concatenated_df.drop("pieces"))


def compute_running_history(
    readings: DataFrame,
    sensor: str = "voltage",
    length: int = 15,
    max_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return the day's running count of sensor values and the last ``length`` of them, per device and timestamp.

    Readings with the same timestamp all count, ordered by value. Nulls are skipped; NaN and infinities are not.
    """
    rows = filter_identified_readings(readings).select(
        *DEVICE_DAY, "ts", F.col(sensor).alias("value")
    )
    skew_profile = profile_skew(rows, DEVICE_DAY, max_rows)
    small_groups_df = (
        rows if skew_profile.is_large is None else rows.filter(~skew_profile.is_large)
    )
    partitioned_df = small_groups_df.repartition(
        compute_task_count(rows.sparkSession, skew_profile.small_rows), *DEVICE_DAY
    )
    history_df = _collect_recent_values(
        _with_running_count(partitioned_df, DEVICE_DAY), DEVICE_DAY, length
    )
    if skew_profile.is_large is not None:
        num_tasks = compute_task_count(rows.sparkSession, skew_profile.large_rows)
        large_groups_df = _with_partitioned_running_count(
            materialize(rows.filter(skew_profile.is_large)), length, num_tasks
        )
        history_df = history_df.unionByName(
            _collect_recent_values(large_groups_df, [*DEVICE_DAY, "part"], length)
        )
    return history_df.withColumnRenamed("recent", f"recent_{sensor}")


def _with_running_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("ts", "value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn("n_history", F.count("value").over(running_window))


def _with_partitioned_running_count(
    rows: DataFrame, length: int, num_tasks: int
) -> DataFrame:
    """Range-partition large device days, compute a running count across partitions, and add lookback rows to each."""
    partitioned_df = range_partition_groups(
        rows, DEVICE_DAY, ("ts", "value"), num_tasks
    )
    partition_keys = [*DEVICE_DAY, "part"]
    start_offset = F.col("before")
    end_offset = F.col("through")
    n_history = F.col("n_history")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.count("value").alias("n_values"))
        .withColumn(
            "through",
            F.sum("n_values").over(Window.partitionBy(*DEVICE_DAY).orderBy("part")),
        )
        .withColumn("before", end_offset - F.col("n_values"))
    )
    local_counts_df = _with_running_count(
        partitioned_df.repartitionById(num_tasks, "part"), partition_keys
    )
    global_counts_df = join_lookup(
        local_counts_df, offsets_df, partition_keys
    ).withColumn("n_history", n_history + start_offset)
    tail_rows_df = global_counts_df.filter(
        F.isnotnull("value") & (n_history > end_offset - length)
    )
    lookback_keys_df = offsets_df.select(
        *partition_keys,
        F.explode(F.sequence(start_offset - length + 1, start_offset)).alias(
            "n_history"
        ),
    )
    lookback_df = lookback_keys_df.join(
        tail_rows_df.select(*DEVICE_DAY, "n_history", "value"),
        [*DEVICE_DAY, "n_history"],
    )
    return global_counts_df.unionByName(
        lookback_df, allowMissingColumns=True
    ).repartitionById(num_tasks, "part")


def _collect_recent_values(
    counts_df: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """Return one row per device and timestamp. Lookback rows (null ``ts``) only feed the trailing window."""
    trailing_window = (
        Window.partitionBy(*keys).orderBy("n_history").rangeBetween(1 - length, 0)
    )
    return (
        counts_df.withColumn("recent", F.collect_list("value").over(trailing_window))
        .filter(F.isnotnull("ts"))
        .groupBy(*DEVICE_DAY, "ts")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("n_history").alias("n_history"),
            F.max_by("recent", "n_history").alias("recent"),
        )
        .drop("reading_day")
    )


def downsample(
    readings: DataFrame,
    seconds: int = 5 * MINUTE,
    max_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Average each sensor's usable readings per device and time bucket."""
    return reduce(
        DataFrame.union, _compute_bucket_means(readings, seconds, max_rows)
    ).drop("reading_day")


def regular_grid(
    readings: DataFrame,
    seconds: int = SAMPLE_SECONDS,
    max_filled: int = 15,
    max_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Resample to slot means on a regular grid, interpolating gaps of up to ``max_filled`` slots within a day."""
    filled_dfs = (
        _fill_gaps(means_df, seconds, max_filled)
        for means_df in _compute_bucket_means(readings, seconds, max_rows)
    )
    return reduce(DataFrame.union, filled_dfs)


def _compute_bucket_means(
    readings: DataFrame, seconds: int, max_rows: int
) -> list[DataFrame]:
    """Compute bucket means separately for normal device days and for any with over ``max_rows`` readings.

    Normal days are repartitioned first, with the task count derived from the row count. Only skewed days, which
    have few buckets relative to their readings, are pre-aggregated map-side.
    """
    rows = (
        readings.filter(has_device_and_timestamp())
        .select(
            "device_id", bucket_start("ts", seconds).alias("bucket_start"), *SENSORS
        )
        .withColumn("reading_day", utc_day("bucket_start"))
    )
    skew_profile = profile_skew(rows, DEVICE_DAY, max_rows)
    rows = rows.filter(has_finite_sensors())
    small_groups_df = (
        rows if skew_profile.is_large is None else rows.filter(~skew_profile.is_large)
    )
    subsets = [
        small_groups_df.repartition(
            compute_task_count(
                rows.sparkSession, skew_profile.small_rows, BUCKETED_ROWS_PER_TASK
            ),
            *DEVICE_DAY,
        )
    ]
    if skew_profile.is_large is not None:
        subsets.append(rows.filter(skew_profile.is_large))
    aggregations = [
        F.count("*").alias("n_readings"),
        *(F.avg(sensor).alias(sensor) for sensor in SENSORS),
    ]
    return [
        subset.groupBy(*DEVICE_DAY, "bucket_start").agg(*aggregations)
        for subset in subsets
    ]


def _fill_gaps(means_df: DataFrame, seconds: int, max_filled: int) -> DataFrame:
    day_window = Window.partitionBy(*DEVICE_DAY).orderBy("slot")
    slots_df = means_df.withColumn(
        "slot", bucket_index("bucket_start", seconds)
    ).withColumns(
        {f"next_{name}": F.lead(name).over(day_window) for name in ("slot", *SENSORS)}
    )
    distance = F.col("next_slot") - F.col("slot")
    step = F.col("step")
    n_filled = F.when(distance - 1 <= max_filled, distance - 1).otherwise(0)
    interpolated_columns = [
        F.when(step == 0, F.col(sensor))
        .otherwise(
            F.col(sensor) + (F.col(f"next_{sensor}") - F.col(sensor)) * step / distance
        )
        .alias(sensor)
        for sensor in SENSORS
    ]
    return slots_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_filled))
    ).select(
        "device_id",
        F.timestamp_seconds((F.col("slot") + step) * seconds).alias("slot_start"),
        F.when(step == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
        *interpolated_columns,
    )
