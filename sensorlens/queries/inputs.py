"""Input tables and intermediate results shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.kernels.network import Weights
from sensorlens.operators.examples import build_labelled_grids
from sensorlens.operators.scalograms import compute_scalogram_grids
from sensorlens.operators.scoring import classify_grids
from sensorlens.operators.series import filter_identified_readings
from sensorlens.operators.tensors import TensorRows
from sensorlens.plans.predict import Locations
from sensorlens.plans.workflow import backfill_gold
from sensorlens.schemas import DEVICE_DAY
from sensorlens.sources.batches import BatchTable, gold_table
from sensorlens.sources.messages import ParquetLog
from sensorlens.sources.models import load_model
from sensorlens.sources.tables import read_table, table_path
from sensorlens.workspace import new_temp_path


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_readings")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fault_labels")


def message_log(data_dir: str) -> ParquetLog:
    return ParquetLog(table_path(data_dir, "topic_messages"))


def model_path(data_dir: str) -> str:
    return table_path(data_dir, "model_weights")


def load_stored_model(spark: SparkSession, data_dir: str) -> Weights:
    return load_model(spark, model_path(data_dir))


def load_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_identified_readings(readings(spark, data_dir))


def build_daily_grids(spark: SparkSession, data_dir: str) -> TensorRows:
    return compute_scalogram_grids(load_daily_readings(spark, data_dir), DEVICE_DAY)


def examples(spark: SparkSession, data_dir: str) -> TensorRows:
    return build_labelled_grids(readings(spark, data_dir), labels(spark, data_dir))


def predict_daily_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fault class for each device and day in the archive using the stored model."""
    return classify_grids(
        build_daily_grids(spark, data_dir), load_stored_model(spark, data_dir)
    )


def create_temp_locations(spark: SparkSession, data_dir: str) -> Locations:
    """Return the stored model path and new temporary paths for the silver and gold tables."""
    return Locations(
        model_path(data_dir),
        new_temp_path(spark, "silver"),
        new_temp_path(spark, "gold"),
    )


def backfill_gold_table(spark: SparkSession, data_dir: str) -> BatchTable:
    """Backfill a new gold table from the full message log."""
    gold_path = new_temp_path(spark, "gold")
    backfill_gold(spark, message_log(data_dir), model_path(data_dir), gold_path)
    return gold_table(spark, gold_path)
