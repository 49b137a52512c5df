"""Data quality and time series queries over the archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import quality, series
from sensorlens.plans.validation import validate_readings
from sensorlens.queries.inputs import readings, load_daily_readings
from sensorlens.schemas import DEVICE_DAY
from sensorlens.sources.tables import table_path
from sensorlens.workspace import new_temp_path


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into accepted and quarantined readings, and count rows per validation result."""
    return validate_readings(
        spark, table_path(data_dir, "panel_readings"), new_temp_path(spark, "validated")
    )


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor per day and flag dead or stuck sensors."""
    return quality.profile_sensors(readings(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel's coverage of the 4,320 daily sampling slots."""
    return quality.compute_daily_coverage(readings(spark, data_dir))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each panel's time series, which the wavelet transform would silently ignore."""
    return quality.find_gaps(readings(spark, data_dir))


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles for each sensor across the fleet."""
    return quality.compute_sensor_quantiles(readings(spark, data_dir))


def overactive_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs that account for more than 2 percent of all readings, such as the factory default ID."""
    return quality.find_overactive_devices(readings(spark, data_dir))


def device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each panel's daily readings into four aligned sensor arrays ordered by timestamp."""
    return series.assemble_series(load_daily_readings(spark, data_dir), DEVICE_DAY)


def device_series_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each panel's daily sensor arrays in bounded-length segments, for series too large for one row."""
    return series.collect_series_segments(
        load_daily_readings(spark, data_dir), DEVICE_DAY
    )


def running_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's running count of voltage samples and the last 15 values at each reading timestamp."""
    return series.compute_running_history(readings(spark, data_dir), "voltage", 15)


def series_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a regular 20-second grid and interpolate short gaps."""
    return series.regular_grid(readings(spark, data_dir))


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor to five-minute means."""
    return series.downsample(readings(spark, data_dir))
