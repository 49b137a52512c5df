"""Distributed model inference and evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.faults import argmax, cross_entropy, fault_label
from sensorlens.kernels.network import Network, Weights
from sensorlens.operators.scaling import (
    prepare_model_images,
    scale_by_group,
    stack_channels,
)
from sensorlens.operators.scalograms import compute_scalogram_grids
from sensorlens.operators.tensors import TensorRows, cache_per_task
from sensorlens.schemas import DEVICE_DAY, GRID_SHAPE, N_CLASSES
from sensorlens.sources.models import check_model_size


def _broadcast_network(spark: SparkSession, model: Weights) -> Callable[[], Network]:
    check_model_size(model)
    model_bc = spark.sparkContext.broadcast(model)
    return cache_per_task(lambda: Network(model_bc.value))


def embed_images(images: TensorRows, model: Weights) -> TensorRows:
    """Compute each image's embedding: the activations before the last layer."""
    get_network = _broadcast_network(images.rows.sparkSession, model)
    return images.then(lambda tensors: get_network().embeddings(tensors))


def classify_images(images: TensorRows, model: Weights) -> DataFrame:
    """Add the predicted ``fault_class`` and its ``fault_label`` to each row."""
    get_network = _broadcast_network(images.rows.sparkSession, model)
    classified = images.then(lambda tensors: get_network().classes(tensors)).to_frame(
        "fault_class long"
    )
    return classified.withColumn("fault_label", fault_label(F.col("fault_class")))


def classify_grids(grids: TensorRows, model: Weights) -> DataFrame:
    """Classify unscaled grids, using the ranges stored with the model."""
    return classify_images(prepare_model_images(grids, model), model)


def classify(readings: DataFrame, keys: Sequence[str], model: Weights) -> DataFrame:
    """Classify each series of valid readings. After one shuffle, transform, scaling and inference run in one stage."""
    return classify_grids(compute_scalogram_grids(readings, keys), model)


def score_grids(grids: TensorRows, model: Weights) -> DataFrame:
    """Like ``classify_grids``, but also return all six ``probabilities`` and the top ``probability``, at extra cost."""
    get_network = _broadcast_network(grids.rows.sparkSession, model)
    scored = prepare_model_images(grids, model).then(
        lambda tensors: np.exp(get_network().log_probabilities(tensors))
    )
    return with_prediction(scored.to_frame("probabilities array<double>"))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``fault_class``, ``fault_label`` and ``probability`` to rows with ``probabilities``."""
    return scored.withColumn("fault_class", argmax("probabilities")).withColumns(
        {
            "fault_label": fault_label(F.col("fault_class")),
            "probability": F.array_max("probabilities"),
        }
    )


def compare_scaling_methods(daily_grids: TensorRows, model: Weights) -> DataFrame:
    """Cross-tabulate each day's predictions using the model's stored ranges against ranges refitted to that day."""
    grids = daily_grids.stored(GRID_SHAPE)
    baseline = classify_grids(grids, model).select(
        *DEVICE_DAY, F.col("fault_class").alias("stored_class")
    )
    refitted = classify_images(
        stack_channels(scale_by_group(grids, ["reading_day"])), model
    )
    return (
        baseline.join(
            refitted.select(*DEVICE_DAY, F.col("fault_class").alias("refitted_class")),
            list(DEVICE_DAY),
        )
        .groupBy("reading_day", "stored_class", "refitted_class")
        .agg(F.count("*").alias("n_series"))
        .withColumn(
            "day_share",
            F.col("n_series")
            / F.sum("n_series").over(Window.partitionBy("reading_day")),
        )
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute the accuracy and cross-entropy of scored examples, per fold."""
    label = F.col("label_class")
    n_correct = F.count_if(F.col("fault_class") == label)
    return scored.groupBy("fold").agg(
        F.count("*").alias("n_examples"),
        n_correct.alias("n_correct"),
        (n_correct / F.count("*")).alias("accuracy"),
        F.avg(cross_entropy("probabilities", label)).alias("cross_entropy"),
    )


def count_class_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the row ``count`` for each of the 36 class pairs, with zero for pairs that never occur."""
    pair_id = F.col("id")
    counts = df.groupBy(
        (F.col(first_col) * N_CLASSES + F.col(second_col)).cast("long").alias("id")
    ).count()
    return (
        df.sparkSession.range(N_CLASSES**2, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.floor(pair_id / N_CLASSES).alias(first_col),
            (pair_id % N_CLASSES).alias(second_col),
            F.coalesce("count", F.lit(0)).alias("count"),
        )
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count examples by actual and predicted class. On the diagonal, the two shares are recall and precision."""
    totals = {
        name: F.sum("count").over(Window.partitionBy(name))
        for name in ("label_class", "fault_class")
    }
    return count_class_pairs(scored, "label_class", "fault_class").select(
        F.col("label_class").cast("int"),
        "fault_class",
        F.col("count").alias("n_examples"),
        F.try_divide("count", totals["label_class"]).alias("share_of_label"),
        F.try_divide("count", totals["fault_class"]).alias("share_of_predicted"),
    )
