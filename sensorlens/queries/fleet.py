"""Fleet-level queries over the daily fault predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import fleet
from sensorlens.operators.diagnostics import compute_energy_shortfall
from sensorlens.operators.lookups import get_results_as_of
from sensorlens.plans.status import merge_predictions, status_table
from sensorlens.queries.inputs import predict_daily_faults, readings
from sensorlens.sources.tables import read_table
from sensorlens.workspace import materialize, new_temp_path

REPLAY_THROUGH = date(2024, 2, 25)


def readings_with_fault_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw reading to its panel's predicted fault class for that day."""
    return fleet.attach_classes(
        readings(spark, data_dir), predict_daily_faults(spark, data_dir)
    )


def device_status(
    spark: SparkSession, data_dir: str, replay_through: date = REPLAY_THROUGH
) -> DataFrame:
    """Return each panel's current status after upserting recent predictions and then replaying older ones."""
    predictions_df = materialize(predict_daily_faults(spark, data_dir))
    status_path = new_temp_path(spark, "status")
    merge_predictions(
        predictions_df.filter(F.col("reading_day") >= replay_through), status_path
    )
    merge_predictions(
        predictions_df.filter(F.col("reading_day") <= replay_through), status_path
    )
    return status_table(spark, status_path).read()


def status_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each lookup request to the prediction available at request time."""
    return get_results_as_of(
        predict_daily_faults(spark, data_dir),
        read_table(spark, data_dir, "lookup_requests"),
    )


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day, last day and subsequent state of each fault episode."""
    return fleet.find_fault_episodes(predict_daily_faults(spark, data_dir))


def fault_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-to-day transition probabilities between fault states."""
    return fleet.compute_transition_matrix(predict_daily_faults(spark, data_dir))


def maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 faulty panels per day by energy loss, to prioritise repairs."""
    return fleet.build_maintenance_list(
        predict_daily_faults(spark, data_dir),
        compute_energy_shortfall(readings(spark, data_dir)),
    )
