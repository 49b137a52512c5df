"""Validation rules that readings must pass before the wavelet transform."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.functions.columns import all_of, any_of
from sensorlens.schemas import SENSORS


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(column_name: str) -> Column:
    return F.when(is_finite(column_name), F.col(column_name))


def has_device_and_timestamp() -> Column:
    """Check that a reading has a non-null device ID and timestamp."""
    return F.isnotnull("device_id") & F.isnotnull("ts")


def has_finite_sensors() -> Column:
    return all_of(is_finite(sensor) for sensor in SENSORS)


def is_usable() -> Column:
    """Check that every field is valid. Rejecting partial readings keeps a device's four series aligned."""
    return has_device_and_timestamp() & has_finite_sensors()


def verdict() -> Column:
    """Return ``ok`` for a valid reading, otherwise the first rejection reason that applies."""
    return (
        F.when(F.isnull("device_id"), "no_device")
        .when(F.isnull("ts"), "no_time")
        .when(any_of(F.isnull(sensor) for sensor in SENSORS), "null_sensor")
        .when(~has_finite_sensors(), "nonfinite_sensor")
        .otherwise("ok")
    )


def is_serial_number(device_id: Column) -> Column:
    """Check that an ID matches the factory serial number format: ten ASCII letters or digits."""
    return device_id.rlike(r"\A[A-Za-z0-9]{10}\z")
