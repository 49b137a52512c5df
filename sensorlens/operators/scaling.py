"""Min-max scaling of scalograms. Ranges are computed per cell position, across series."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.kernels.network import Weights
from sensorlens.operators.scalograms import (
    compute_scalogram_grids,
    flatten_sensor_grids,
)
from sensorlens.operators.segments import SERIES_PER_TASK
from sensorlens.operators.skew import join_lookup
from sensorlens.operators.tensors import TensorRows, to_numpy
from sensorlens.schemas import GRID_SHAPE, SENSORS, VECTOR_COLUMNS

# Each group's ranges take 256 KB, so this caps the broadcast at 32 MB.
MAX_BROADCAST_GROUPS = 128

# Relative tolerance below which a range is treated as zero, to absorb rounding errors from the transform.
_RANGE_EPSILON = 1e-10

# Compact vectors are rounded to multiples of this step, with an error of at most 5e-10.
QUANTIZATION_STEP = 2.0**-30

CELL_SCHEMA = "sensor string, scale int, time_bin int"

RangeStats = tuple[int, np.ndarray, np.ndarray]


def extent(tensors: np.ndarray) -> RangeStats:
    """Return the tensor count and the element-wise minimum and maximum."""
    return len(tensors), tensors.min(axis=0), tensors.max(axis=0)


def widen(left: RangeStats, right: RangeStats) -> RangeStats:
    return (
        left[0] + right[0],
        np.minimum(left[1], right[1]),
        np.maximum(left[2], right[2]),
    )


def min_max_scale(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Map ``low..high`` to 0..1 without clipping. Positions with a zero range map to 0.5."""
    is_constant = np.abs(high - low) <= _RANGE_EPSILON * np.abs(high)
    scaled = values - low
    scaled /= np.where(is_constant, 1, high - low)
    if is_constant.any():
        np.copyto(scaled, 0.5, where=is_constant)
    return scaled


def cell_coordinates() -> list[np.ndarray]:
    """Return the ``CELL_SCHEMA`` column values for a flattened grid."""
    channel, scale, time_bin = np.indices(GRID_SHAPE, np.int32).reshape(
        len(GRID_SHAPE), -1
    )
    return [np.array(SENSORS)[channel], scale + 1, time_bin]


def fit_ranges(grids: TensorRows, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``min_value``, ``max_value`` and ``n_series`` for each group and cell position."""

    def to_cell_columns(stats: RangeStats) -> list[np.ndarray]:
        count, low, high = stats
        return [
            *cell_coordinates(),
            low.ravel(),
            high.ravel(),
            np.full(low.size, count),
        ]

    schema = f"{CELL_SCHEMA}, min_value double, max_value double, n_series long"
    return grids.reduce(keys, extent, widen, to_cell_columns, schema)


def scale_with_ranges(grids: TensorRows, ranges: DataFrame) -> TensorRows:
    """Scale every grid with the ``fit_ranges`` output for a single group, which must have exactly one row per cell."""
    channel = F.array_position(F.lit(list(SENSORS)), F.col("sensor"))
    n_cells = math.prod(GRID_SHAPE)
    # Fetch one extra row to detect a table with too many rows.
    cells = ranges.orderBy(channel, "scale", "time_bin").limit(n_cells + 1).toArrow()
    coordinates = (cells[name].to_numpy() for name in ("sensor", "scale", "time_bin"))
    if not all(map(np.array_equal, coordinates, cell_coordinates())):
        raise ValueError(
            f"Ranges must have exactly one row for each of the {n_cells} cells of a grid"
        )
    low, high = (
        cells[name].to_numpy().reshape(GRID_SHAPE)
        for name in ("min_value", "max_value")
    )
    return grids.then(lambda tensors: min_max_scale(tensors, low, high))


def scale_by_group(
    grids: TensorRows, keys: Sequence[str], max_groups: int = MAX_BROADCAST_GROUPS
) -> TensorRows:
    """Scale every grid with the ranges of its own group, such as its day.

    Ranges are broadcast for up to ``max_groups`` groups and joined to the rows otherwise. The grids are read
    twice, once to fit and once to scale, so materialize them with ``stored`` first.
    """
    grouped = grids.with_rows(
        grids.rows.withColumn("group", F.to_json(F.struct(*keys))), "group"
    )
    ranges = grouped.reduce(
        ["group"],
        extent,
        widen,
        lambda stats: [bound[None] for bound in stats[1:]],
        "low array<double>, high array<double>",
    )
    collected_ranges = ranges.limit(max_groups + 1).toArrow()
    if len(collected_ranges) > max_groups:
        joined = join_lookup(grouped.rows, ranges, ["group"], max_rows=SERIES_PER_TASK)
        return grouped.with_rows(joined, "low", "high").then(
            lambda tensors, low, high: min_max_scale(
                tensors, low.reshape(tensors.shape), high.reshape(tensors.shape)
            ),
            "low",
            "high",
        )
    ranges_bc = grids.rows.sparkSession.sparkContext.broadcast(
        {
            group: (low.reshape(GRID_SHAPE), high.reshape(GRID_SHAPE))
            for batch in collected_ranges.to_batches()
            if len(batch)
            for group, low, high in zip(*map(to_numpy, batch.columns))
        }
    )

    def scale_batch(tensors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                min_max_scale(tensor, *ranges_bc.value[group])
                for tensor, group in zip(tensors, groups)
            ]
        )

    return grouped.then(scale_batch, "group")


def scale_with_model_ranges(grids: TensorRows, model: Weights) -> TensorRows:
    """Truncate grids to the wavelet scales the model was trained on, then apply its stored min-max ranges."""
    low, high = _get_model_grid_ranges(model)
    return grids.then(
        lambda tensors: min_max_scale(tensors[:, :, : low.shape[1]], low, high)
    )


def build_feature_vectors(
    readings: DataFrame,
    batch_keys: Sequence[str],
    model: Weights | None = None,
    compact: bool = False,
) -> DataFrame:
    """Build four normalised scalogram vectors per device.

    Scaling uses the ranges of ``model`` if given, or ranges fitted across the devices that share ``batch_keys``.
    ``compact`` quantizes values to multiples of ``QUANTIZATION_STEP``. They remain doubles, but their low-order
    bytes become zero, which reduces the compressed table size by more than a third.
    """
    grids = compute_scalogram_grids(readings, ["device_id", *batch_keys])
    scaled = (
        scale_with_model_ranges(grids, model)
        if model
        else scale_by_group(grids.stored(GRID_SHAPE), batch_keys)
    )
    if compact:
        scaled = scaled.then(
            lambda tensors: np.rint(tensors / QUANTIZATION_STEP) * QUANTIZATION_STEP
        )
    return flatten_sensor_grids(scaled, VECTOR_COLUMNS)


def stack_channels(grids: TensorRows) -> TensorRows:
    """Transpose grids to channels-last (scale, bin, sensor) images, with one channel per sensor."""
    return grids.then(
        lambda tensors: np.ascontiguousarray(tensors.transpose(0, 2, 3, 1))
    )


def prepare_model_images(grids: TensorRows, model: Weights) -> TensorRows:
    """Convert unscaled grids to the model's input images."""
    return stack_channels(scale_with_model_ranges(grids, model))


def summarize_vectors(
    vectors: TensorRows, weights: np.ndarray, prefix: str, data_type: str
) -> DataFrame:
    """Compute the minimum, maximum, mean and weighted mean along the tensors' last axis."""

    def compute_stats(values: np.ndarray) -> tuple[np.ndarray, ...]:
        return (
            values.min(axis=-1),
            values.max(axis=-1),
            values.mean(axis=-1),
            values @ weights / weights.sum(),
        )

    names = (f"{prefix}_min", f"{prefix}_max", f"{prefix}_mean", "weighted_mean")
    return vectors.then(compute_stats).to_frame(
        ", ".join(f"{name} {data_type}" for name in names)
    )


def with_cell_mean(grids: TensorRows, col_name: str) -> DataFrame:
    """Add the mean of each grid's cells as the column ``col_name``."""
    return grids.then(
        lambda tensors: tensors.reshape(len(tensors), -1).mean(axis=1)
    ).to_frame(f"{col_name} double")


def compute_range_drift(
    grids: TensorRows, keys: Sequence[str], model: Weights
) -> DataFrame:
    """Measure drift from the model's ranges per group and sensor, ignoring positions where its range is zero."""
    low, high = _get_model_grid_ranges(model)
    has_range = high > low
    n_valid_cells = has_range.sum(axis=(1, 2))

    def summarize_batch(tensors: np.ndarray) -> tuple[RangeStats, np.ndarray]:
        out_of_range_counts = [
            (mask & has_range).sum(axis=(0, 2, 3))
            for mask in (tensors < low, tensors > high)
        ]
        return extent(tensors), np.array(out_of_range_counts)

    def finalize(summary: tuple[RangeStats, np.ndarray]) -> list:
        (count, group_low, group_high), out_of_range_counts = summary
        ratios = np.divide(
            group_high - group_low, high - low, out=np.zeros_like(low), where=has_range
        )
        sums = [*(out_of_range_counts / count), ratios.sum(axis=(1, 2))]
        means = [
            pa.array(total / np.maximum(n_valid_cells, 1), mask=n_valid_cells == 0)
            for total in sums
        ]
        return [np.array(SENSORS), np.full(len(SENSORS), count), *means]

    return grids.then(lambda tensors: tensors[:, :, : low.shape[1]]).reduce(
        keys,
        summarize_batch,
        lambda left, right: (widen(left[0], right[0]), left[1] + right[1]),
        finalize,
        "sensor string, n_series long, share_below double, share_above double, range_ratio double",
    )


def _get_model_grid_ranges(model: Weights) -> list[np.ndarray]:
    """Return the model's input minimums and maximums in (sensor, scale, bin) grid layout."""
    return [
        np.ascontiguousarray(model[name].transpose(2, 0, 1), np.float64)
        for name in ("input_min", "input_max")
    ]
