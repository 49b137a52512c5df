"""Dashboard and maintenance reports built from the daily fault predictions.

Each device has one prediction per day, so a per-device window is bounded by the number of days, regardless of
reading volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.operators.scoring import count_class_pairs
from sensorlens.operators.series import with_reading_day
from sensorlens.operators.skew import join_lookup
from sensorlens.schemas import BATCH_KEYS, DEVICE_DAY, FAULT_LABELS, NO_FAULT


def attach_classes(readings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join ``fault_class`` onto all readings, including unusable ones, by device and day."""
    classes = predictions.select(*DEVICE_DAY, "fault_class")
    return join_lookup(with_reading_day(readings), classes, DEVICE_DAY, "left").select(
        *readings.columns, "fault_class"
    )


def attach_batch_classes(decoded: DataFrame, gold: DataFrame) -> DataFrame:
    """Build reading-grain gold rows by joining each decoded message to its device's fault class for that batch."""
    join_keys = [*BATCH_KEYS, "device_id"]
    return join_lookup(
        decoded, gold.select(*join_keys, "fault_class", "fault_label"), join_keys
    )


def predictions_to_status(predictions: DataFrame) -> DataFrame:
    """Convert each daily prediction to a status row that ``latest_status`` can merge."""
    last_fault_day = F.when(
        F.col("fault_class") != NO_FAULT, F.col("reading_day")
    ).alias("last_fault_day")
    return predictions.select(
        *DEVICE_DAY, "n_samples", "fault_class", "fault_label", last_fault_day
    )


def latest_status(statuses: DataFrame) -> DataFrame:
    """Merge status rows into the latest status per device, breaking ties by the higher ``n_samples``.

    The result is unaffected by input order or duplicates.
    """
    latest = F.max(
        F.struct("reading_day", "n_samples", "fault_class", "fault_label")
    ).alias("latest")
    merged = statuses.groupBy("device_id").agg(
        latest, F.max("last_fault_day").alias("last_fault_day")
    )
    return merged.select("device_id", "latest.*", "last_fault_day")


def summarize_batches(gold: DataFrame) -> DataFrame:
    """Count devices per topic, day and fault class, including how many were not in that class the previous day."""
    device_class_window = Window.partitionBy(
        "topic", "device_id", "fault_class"
    ).orderBy("batch_date")
    is_new = (
        ~F.lag("batch_date")
        .over(device_class_window)
        .eqNullSafe(F.date_sub("batch_date", 1))
    )

    def summarize_class(fault_class: int, label: str) -> Column:
        is_in_class = F.col("fault_class") == fault_class
        return F.struct(
            F.lit(fault_class).cast("long").alias("fault_class"),
            F.lit(label).alias("fault_label"),
            F.count_if(is_in_class).alias("n_devices"),
            (F.count_if(is_in_class) / F.count("*")).alias("device_share"),
            F.count_if(is_in_class & F.col("is_new")).alias("n_new"),
        )

    return (
        gold.withColumn("is_new", is_new)
        .groupBy("topic", "batch_date")
        .agg(
            F.array(
                *(summarize_class(*pair) for pair in enumerate(FAULT_LABELS))
            ).alias("states")
        )
        .select("topic", "batch_date", F.inline("states"))
    )


def _with_next_class(predictions: DataFrame) -> DataFrame:
    device_window = Window.partitionBy("device_id").orderBy("reading_day")
    has_next_day = F.lead("reading_day").over(device_window) == F.date_add(
        "reading_day", 1
    )
    return predictions.withColumn(
        "next_class", F.when(has_next_day, F.lead("fault_class").over(device_window))
    )


def find_fault_episodes(predictions: DataFrame) -> DataFrame:
    """Group each device's consecutive days with the same fault into episodes, with the class that followed each."""
    is_last_day = ~F.col("next_class").eqNullSafe(F.col("fault_class"))
    preceding_window = (
        Window.partitionBy("device_id")
        .orderBy("reading_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_next_class(predictions)
        .withColumn("episode", F.count_if(is_last_day).over(preceding_window))
        .filter(F.col("fault_class") != NO_FAULT)
        .groupBy("device_id", "episode")
        .agg(
            F.min("reading_day").alias("start_day"),
            F.max("reading_day").alias("end_day"),
            F.count("*").alias("n_days"),
            F.min("fault_class").alias("fault_class"),
            F.max_by("next_class", "reading_day").alias("next_class"),
        )
        .drop("episode")
    )


def compute_transition_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the day-to-day transition probabilities between fault classes."""
    transitions = _with_next_class(predictions).filter(F.isnotnull("next_class"))
    return count_class_pairs(transitions, "fault_class", "next_class").select(
        F.col("fault_class").alias("from_class"),
        F.col("next_class").alias("to_class"),
        F.col("count").alias("n_pairs"),
        F.try_divide(
            "count", F.sum("count").over(Window.partitionBy("fault_class"))
        ).alias("probability"),
    )


def build_maintenance_list(
    predictions: DataFrame,
    shortfall: DataFrame,
    max_per_day: int = 20,
    min_loss_wh: float = 0.001,
) -> DataFrame:
    """Return each day's top faulty panels by energy loss. Spark applies the limit per task before the shuffle."""
    priority_window = Window.partitionBy("reading_day").orderBy(
        F.desc("loss_wh"), "device_id"
    )
    return (
        predictions.filter(F.col("fault_class") != NO_FAULT)
        .join(shortfall.filter(F.col("loss_wh") > min_loss_wh), list(DEVICE_DAY))
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= max_per_day)
        .select(
            "reading_day",
            "device_id",
            "priority",
            "fault_class",
            "fault_label",
            "loss_wh",
        )
    )
