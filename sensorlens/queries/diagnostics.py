"""Electrical diagnostics, standalone and compared with the neural network's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import diagnostics
from sensorlens.operators.examples import TEST, filter_by_fold
from sensorlens.operators.scoring import classify_grids
from sensorlens.queries.inputs import (
    examples,
    labels,
    predict_daily_faults,
    readings,
    load_stored_model,
)
from sensorlens.workspace import new_temp_path


def power_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel's daily energy shortfall relative to the fleet in the same irradiance band."""
    return diagnostics.compute_energy_shortfall(readings(spark, data_dir))


def vi_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each panel's daily voltage and current outliers relative to a healthy baseline."""
    readings_df = readings(spark, data_dir)
    return diagnostics.summarize_daily_deviation(
        readings_df, diagnostics.fit_baseline(readings_df, labels(spark, data_dir))
    )


def iv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each panel's current-voltage curve with the fleet's under the same conditions."""
    return diagnostics.compare_curves(readings(spark, data_dir))


def healthy_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of healthy power output, then score each panel's daily performance against it."""
    readings_df = readings(spark, data_dir)
    model_path = new_temp_path(spark, "power-model")
    diagnostics.fit_power_model(readings_df, labels(spark, data_dir)).write.parquet(
        model_path
    )
    return diagnostics.score_performance(readings_df, spark.read.parquet(model_path))


def power_loss_by_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily energy loss by predicted fault."""
    return diagnostics.aggregate_shortfall_by_fault(
        power_loss(spark, data_dir), predict_daily_faults(spark, data_dir)
    )


def diagnosis_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well power loss, deviation and the neural network detect faults on the test fold."""
    predictions_df = classify_grids(
        filter_by_fold(examples(spark, data_dir), TEST),
        load_stored_model(spark, data_dir),
    )
    return diagnostics.compare_detectors(
        predictions_df, power_loss(spark, data_dir), vi_deviation(spark, data_dir)
    )
