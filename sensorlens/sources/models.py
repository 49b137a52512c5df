"""Model persistence. A model is a table with one row per tensor, covering its weights and input scaling ranges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlens.kernels.network import Architecture, Weights
from sensorlens.schemas import WEIGHTS_SCHEMA
from sensorlens.sources.tables import wide_writer

# Models are sent to every executor, so their size is limited.
MAX_MODEL_BYTES = 256 * 2**20


class ModelError(ValueError):
    """Raised when a model is too large or does not match its architecture."""


def check_model_size(*models: Weights) -> int:
    """Return the total size of the models in bytes, raising ``ModelError`` if it exceeds the limit."""
    size = sum(tensor.nbytes for model in models for tensor in model.values())
    if size > MAX_MODEL_BYTES:
        raise ModelError(
            f"Weights of {size} bytes exceed the limit of {MAX_MODEL_BYTES}"
        )
    return size


def load_model(
    spark: SparkSession, path: str, architecture: Architecture = Architecture()
) -> Weights:
    """Load a network's weights and input scaling ranges."""
    scaling_shapes = dict.fromkeys(("input_min", "input_max"), architecture.image_shape)
    return _load_tensors(spark, path, {**architecture.shapes, **scaling_shapes})


def _load_tensors(
    spark: SparkSession, path: str, shapes: dict[str, tuple[int, ...]]
) -> Weights:
    """Load and validate exactly the tensors in ``shapes``. Arrays larger than any expected shape are never collected."""
    within_size_limit = F.array_size("weights") <= max(map(math.prod, shapes.values()))
    table = (
        spark.read.schema(WEIGHTS_SCHEMA)
        .parquet(path)
        .withColumn("weights", F.when(within_size_limit, F.col("weights")))
        .limit(len(shapes) + 1)
        .toArrow()
    )
    model = {}
    for name, shape, values in zip(
        table["tensor"].to_pylist(), table["shape"].to_pylist(), table["weights"]
    ):
        if name not in shapes or name in model:
            raise ModelError(f"{path} has an unknown or repeated tensor {name}")
        if (
            shape != list(shapes[name])
            or not values.is_valid
            or len(values) != math.prod(shape)
        ):
            raise ModelError(
                f"{name} in {path} must have the shape {list(shapes[name])} and as many values"
            )
        model[name] = values.values.to_numpy(zero_copy_only=False).reshape(shape)
        if not np.isfinite(model[name]).all():
            raise ModelError(f"{name} in {path} has null or non-finite values")
    if missing := sorted(shapes.keys() - model.keys()):
        raise ModelError(f"{path} lacks the tensors {', '.join(missing)}")
    return model


def save_model(
    spark: SparkSession, model: Weights, path: str, mode: str = "errorifexists"
) -> None:
    table = pa.table(
        {
            "tensor": list(model),
            "shape": pa.array(
                [tensor.shape for tensor in model.values()], pa.list_(pa.int32())
            ),
            "weights": [tensor.astype(np.float32).ravel() for tensor in model.values()],
        }
    )
    wide_writer(spark.createDataFrame(table, WEIGHTS_SCHEMA).coalesce(1)).mode(
        mode
    ).parquet(path)
