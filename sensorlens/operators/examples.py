"""Build labelled scalogram examples for training and evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.scaling import CELL_SCHEMA, cell_coordinates
from sensorlens.operators.scalograms import compute_scalogram_grids
from sensorlens.operators.series import filter_identified_readings
from sensorlens.operators.skew import BROADCAST_THRESHOLD_BYTES, measure_size_bytes
from sensorlens.operators.tensors import TensorRows, add
from sensorlens.schemas import DEVICE_DAY, N_CLASSES
from sensorlens.workspace import materialize

TRAIN, TEST = "train", "test"
EXAMPLE_KEYS = (*DEVICE_DAY, "fold", "label_class")


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct ``EXAMPLE_KEYS`` of labels with a valid class and fold."""
    return (
        labels.filter(
            F.col("label_class").between(0, N_CLASSES - 1)
            & F.col("fold").isin(TRAIN, TEST)
        )
        .withColumnRenamed("label_day", "reading_day")
        .select(*EXAMPLE_KEYS)
        .distinct()
    )


def build_labelled_grids(
    readings: DataFrame,
    labels: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> TensorRows:
    """Compute the unscaled scalogram grid for each labelled device and day, skipping unlabelled series.

    If the labels are small enough to broadcast, unlabelled readings are also filtered out before the shuffle.
    """
    valid_labels = materialize(get_valid_labels(labels))
    if measure_size_bytes(valid_labels) > broadcast_bytes:
        return compute_scalogram_grids(
            filter_identified_readings(readings), DEVICE_DAY, wanted=valid_labels
        )
    return compute_scalogram_grids(
        filter_identified_readings(readings).join(
            F.broadcast(valid_labels), list(DEVICE_DAY)
        ),
        EXAMPLE_KEYS,
    )


def filter_by_fold(examples: TensorRows, fold: str) -> TensorRows:
    return examples.with_rows(examples.rows.filter(F.col("fold") == fold))


def mean_by_class(examples: TensorRows) -> DataFrame:
    """Compute the mean grid of each fault class, with one row per class and cell."""

    def to_cell_columns(count_and_sum: tuple[int, np.ndarray]) -> list[np.ndarray]:
        count, total = count_and_sum
        return [*cell_coordinates(), total.ravel() / count, np.full(total.size, count)]

    return examples.reduce(
        ["label_class"],
        lambda tensors: (len(tensors), tensors.sum(axis=0)),
        add,
        to_cell_columns,
        f"{CELL_SCHEMA}, mean_value double, n_examples long",
    )
