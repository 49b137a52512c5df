"""The table of each panel's current status, updated incrementally from daily predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators.fleet import predictions_to_status, latest_status
from sensorlens.sources.incremental import MergeTable
from sensorlens.sources.tables import device_bucket

_STATUS_SCHEMA = "device_id string, reading_day date, n_samples long, fault_class long, fault_label string, last_fault_day date"


def status_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, path, _STATUS_SCHEMA, device_bucket(), latest_status)


def merge_predictions(predictions: DataFrame, path: str) -> None:
    """Upsert daily predictions into the status table. Loads are idempotent and may arrive out of order."""
    table = status_table(predictions.sparkSession, path)
    table.append(latest_status(predictions_to_status(predictions)), table.next_load())
