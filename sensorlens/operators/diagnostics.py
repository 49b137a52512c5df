"""Electrical diagnostics that need no neural network: power loss, voltage-current deviation and I-V curves.

Panels are compared at similar irradiance. Irradiance is restricted to a fixed range and bucketed into bands, so
every baseline here is bounded in size and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.time import HOUR
from sensorlens.operators.examples import TRAIN, get_valid_labels
from sensorlens.operators.series import get_usable_daily_readings
from sensorlens.operators.skew import join_lookup
from sensorlens.schemas import DEVICE_DAY, NO_FAULT, SAMPLE_SECONDS
from sensorlens.workspace import materialize

# Daylight irradiance range and band width, in W/m^2. Yields at most 39 bands.
DAYLIGHT_IRRADIANCE_RANGE = (50, 2000)
BAND_WIDTH = 50

MIN_BASELINE_READINGS = 30
MAX_NORMAL_Z = 3.0
STANDARD_TEMPERATURE = 25

# (low, high, bin width) for each I-V curve axis. Yields at most 20 x 20 x 750 bins.
CURVE_AXES = {
    "irradiance": (*DAYLIGHT_IRRADIANCE_RANGE, 100),
    "temperature": (-50, 150, 10),
    "voltage": (0, 1500, 2),
}

_ELECTRICAL_SENSORS = ("voltage", "amperage")


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def _in_range(name: str, low: int, high: int) -> Column:
    return (F.col(name) >= low) & (F.col(name) < high)


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def filter_daylight_readings(readings: DataFrame) -> DataFrame:
    """Filter to usable readings in the daylight irradiance range, adding ``power`` and the irradiance ``band``."""
    return (
        get_usable_daily_readings(readings)
        .filter(_in_range("irradiance", *DAYLIGHT_IRRADIANCE_RANGE))
        .withColumn("power", _as_double("voltage") * _as_double("amperage"))
        .withColumn("band", F.floor(_as_double("irradiance") / BAND_WIDTH))
    )


def _filter_healthy_readings(readings: DataFrame, labels: DataFrame) -> DataFrame:
    is_healthy = (F.col("label_class") == NO_FAULT) & (F.col("fold") == TRAIN)
    healthy_days = get_valid_labels(labels).filter(is_healthy).select(*DEVICE_DAY)
    return join_lookup(
        filter_daylight_readings(readings), healthy_days, DEVICE_DAY, "semi"
    )


def _with_loss(energy: DataFrame) -> DataFrame:
    loss = energy.withColumn("loss_wh", F.col("expected_wh") - F.col("actual_wh"))
    return loss.withColumn("loss_ratio", _safe_ratio("loss_wh", "expected_wh"))


def compute_energy_shortfall(readings: DataFrame) -> DataFrame:
    """Compare each panel's daily DC energy with the fleet average for the same irradiance bands."""
    daylight = filter_daylight_readings(readings)
    fleet_avg = daylight.groupBy("band").agg(F.avg("power").alias("expected"))
    samples_per_hour = HOUR / SAMPLE_SECONDS
    return _with_loss(
        daylight.join(F.broadcast(fleet_avg), "band")
        .groupBy(*DEVICE_DAY)
        .agg(
            F.count("*").alias("n_readings"),
            (F.sum("power") / samples_per_hour).alias("actual_wh"),
            (F.sum("expected") / samples_per_hour).alias("expected_wh"),
        )
    )


def aggregate_shortfall_by_fault(
    shortfall: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Aggregate energy loss by day and predicted fault class."""
    return _with_loss(
        shortfall.join(predictions, list(DEVICE_DAY))
        .groupBy("reading_day", "fault_class")
        .agg(
            F.count("*").alias("n_devices"),
            *(F.sum(name).alias(name) for name in ("actual_wh", "expected_wh")),
        )
    )


def fit_baseline(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of healthy voltage and current per irradiance band.

    Bands with too few readings or zero variance are dropped.
    """
    return (
        _filter_healthy_readings(readings, labels)
        .groupBy("band")
        .agg(
            F.count("*").alias("n_healthy"),
            *(F.avg(name).alias(f"{name}_mean") for name in _ELECTRICAL_SENSORS),
            *(
                F.stddev_samp(name).alias(f"{name}_deviation")
                for name in _ELECTRICAL_SENSORS
            ),
            *(
                (F.min(name) < F.max(name)).alias(f"{name}_varies")
                for name in _ELECTRICAL_SENSORS
            ),
        )
        .filter(
            (F.col("n_healthy") >= MIN_BASELINE_READINGS)
            & F.col("voltage_varies")
            & F.col("amperage_varies")
        )
        .drop("voltage_varies", "amperage_varies")
    )


def score_deviation(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add voltage and current z-scores, their maximum magnitude ``abs_z`` and the outlier indicator ``flagged``.

    Readings whose band has no baseline are dropped. ``baseline`` must have at most one row per daylight band, as
    returned by ``fit_baseline``. This is validated because it is broadcast.
    """
    baseline = materialize(baseline)
    valid_band = F.when(
        F.col("band").between(
            DAYLIGHT_IRRADIANCE_RANGE[0] // BAND_WIDTH,
            DAYLIGHT_IRRADIANCE_RANGE[1] // BAND_WIDTH - 1,
        ),
        F.floor("band"),
    )
    if baseline.agg(F.count("*") > F.size(F.collect_set(valid_band))).first()[0]:
        raise ValueError(
            "A baseline must have at most one row for each band of daylight, and no others"
        )
    z_scores = {
        f"{name}_z": (_as_double(name) - F.col(f"{name}_mean"))
        / F.col(f"{name}_deviation")
        for name in _ELECTRICAL_SENSORS
    }
    return (
        filter_daylight_readings(readings)
        .join(F.broadcast(baseline), "band")
        .withColumns(z_scores)
        .withColumn("abs_z", F.greatest(*map(F.abs, z_scores)))
        .withColumn("flagged", F.col("abs_z") > MAX_NORMAL_Z)
    )


def summarize_daily_deviation(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count scored and flagged readings and average the signed z-scores per panel and day."""
    return (
        score_deviation(readings, baseline)
        .groupBy(*DEVICE_DAY)
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if("flagged").alias("n_flagged"),
            *(
                F.avg(f"{name}_z").alias(f"mean_{name}_z")
                for name in _ELECTRICAL_SENSORS
            ),
        )
    )


def compare_curves(readings: DataFrame) -> DataFrame:
    """Compare each panel's mean current with the fleet average per (irradiance, temperature, voltage) bin."""
    binned = get_usable_daily_readings(readings)
    for name, (low, high, width) in CURVE_AXES.items():
        lower_edge = (F.floor(_as_double(name) / width) * width).cast("int")
        binned = binned.filter(_in_range(name, low, high)).withColumn(
            f"{name}_from", lower_edge
        )
    bin_columns = [f"{name}_from" for name in CURVE_AXES]
    curves = materialize(
        binned.groupBy("device_id", *bin_columns).agg(
            F.count("*").alias("n_readings"), F.avg("amperage").alias("mean_amperage")
        )
    )
    fleet_avg = curves.groupBy(*bin_columns).agg(
        F.count("*").alias("n_devices"), F.avg("mean_amperage").alias("fleet_amperage")
    )
    amperage_gap = F.col("mean_amperage") - F.col("fleet_amperage")
    return curves.join(F.broadcast(fleet_avg), bin_columns).select(
        *curves.columns,
        "n_devices",
        "fleet_amperage",
        amperage_gap.alias("amperage_gap"),
    )


def _with_power_terms(daylight: DataFrame) -> DataFrame:
    thermal_term = _as_double("irradiance") * (
        _as_double("temperature") - STANDARD_TEMPERATURE
    )
    return daylight.withColumns({"sun": _as_double("irradiance"), "heat": thermal_term})


def fit_power_model(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit ``power = intercept + per_sun * G + per_heat * G * (T - 25)`` to healthy readings by least squares.

    G is irradiance and T is temperature. The coefficients are solved from covariances computed in a single pass.
    Returns one row, or no rows if the solution is not unique.
    """
    var_sun = F.var_pop("sun")
    var_heat = F.var_pop("heat")
    cov_sun_heat = F.covar_pop("sun", "heat")
    cov_sun_power = F.covar_pop("sun", "power")
    cov_heat_power = F.covar_pop("heat", "power")
    determinant = var_sun * var_heat - cov_sun_heat * cov_sun_heat
    sun_coef = F.try_divide(
        cov_sun_power * var_heat - cov_heat_power * cov_sun_heat, determinant
    )
    heat_coef = F.try_divide(
        cov_heat_power * var_sun - cov_sun_power * cov_sun_heat, determinant
    )
    predictors_vary = (F.min("sun") < F.max("sun")) & (F.min("heat") < F.max("heat"))
    return (
        _with_power_terms(_filter_healthy_readings(readings, labels))
        .agg(
            (
                F.avg("power") - sun_coef * F.avg("sun") - heat_coef * F.avg("heat")
            ).alias("intercept"),
            sun_coef.alias("per_sun"),
            heat_coef.alias("per_heat"),
            (predictors_vary & (determinant > 1e-12 * var_sun * var_heat)).alias(
                "is_unique"
            ),
        )
        .filter("is_unique")
        .drop("is_unique")
    )


def score_performance(readings: DataFrame, power_model: DataFrame) -> DataFrame:
    """Compare each panel's daily mean power with the prediction of the model from ``fit_power_model``.

    Returns no rows if ``power_model`` is empty.
    """
    coefficients = power_model.select("intercept", "per_sun", "per_heat").first()
    intercept, sun_coef, heat_coef = coefficients or (0.0, 0.0, 0.0)
    return (
        _with_power_terms(filter_daylight_readings(readings))
        .filter(F.lit(coefficients is not None))
        .groupBy(*DEVICE_DAY)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("power").alias("mean_power_w"),
            F.avg(
                intercept + sun_coef * F.col("sun") + heat_coef * F.col("heat")
            ).alias("expected_power_w"),
        )
        .withColumn(
            "performance_ratio", _safe_ratio("mean_power_w", "expected_power_w")
        )
    )


def compare_detectors(
    scored_examples: DataFrame,
    shortfall: DataFrame,
    deviation: DataFrame,
    max_loss_ratio: float = 0.1,
) -> DataFrame:
    """Compute binary confusion counts and accuracy for the power loss, deviation and neural network detectors."""
    alarm_conditions = {
        "power_loss": F.col("loss_ratio") > max_loss_ratio,
        "vi_deviation": 2 * F.col("n_flagged") > F.col("n_scored"),
        "predict_fault": F.col("fault_class") != NO_FAULT,
    }
    is_faulty = F.col("label_class") != NO_FAULT

    def compute_detector_metrics(detector: str) -> Column:
        alarm = F.coalesce(alarm_conditions[detector], F.lit(False))
        return F.struct(
            F.lit(detector).alias("detector"),
            F.count_if(is_faulty & alarm).alias("true_alarms"),
            F.count_if(~is_faulty & alarm).alias("false_alarms"),
            F.count_if(is_faulty & ~alarm).alias("missed_faults"),
            F.count_if(~is_faulty & ~alarm).alias("true_passes"),
            F.try_divide(F.count_if(is_faulty == alarm), F.count("*")).alias(
                "accuracy"
            ),
        )

    return (
        scored_examples.join(shortfall, list(DEVICE_DAY), "left")
        .join(deviation, list(DEVICE_DAY), "left")
        .agg(
            F.array(*map(compute_detector_metrics, alarm_conditions)).alias("outcomes")
        )
        .select(F.inline("outcomes"))
    )
