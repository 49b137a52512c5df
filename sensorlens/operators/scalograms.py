"""Per-series wavelet transforms and the features derived from them.

The transforms take readings and the ``keys`` that identify a series. Samples are treated as evenly spaced, and
each series is zero-padded. There are 64 coefficients per sample, so they are reduced in the task that computes
them and never shuffled. See ``segment_series`` for ``max_samples`` and ``wanted``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.kernels.wavelets import MORLET, FilterBank, Wavelet, resize
from sensorlens.operators.segments import MAX_SEGMENT_SAMPLES, Segment, segment_series
from sensorlens.operators.tensors import TensorRows
from sensorlens.schemas import GRID_SHAPE, N_BINS, N_SCALES, SAMPLE_SECONDS, SENSORS

SCALES = tuple(range(1, N_SCALES + 1))
FINE_SCALES = (1, 2)
GRID_COLUMNS = tuple(f"{sensor}_grid" for sensor in SENSORS)

_PROBE_COLUMNS = ("coef_first", "coef_middle", "coef_last")

# Precision and scale of the widest decimal that Parquet stores as an integer, and a safe magnitude limit for it.
_DIGITS, _PLACES = 18, 6
_DECIMAL_LIMIT = 10.0 ** (_DIGITS - _PLACES - 1)


def sensor_name(channel: Column) -> Column:
    return F.get(F.lit(list(SENSORS)), channel.cast("int"))


def scale_frequency(
    scale: Column, wavelet: Wavelet = MORLET, sample_seconds: float = SAMPLE_SECONDS
) -> Column:
    """Return the peak response frequency of a wavelet scale, in Hz."""
    return wavelet.centre_frequency / (scale * sample_seconds)


def explode_scales(rows: DataFrame, **arrays: Column | str) -> DataFrame:
    """Explode flat (sensor, scale) arrays to one row per ``sensor`` and ``scale``. Keywords name the output columns."""
    flat_index = F.col("place")
    return (
        rows.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(len(SENSORS) * N_SCALES - 1)))
        )
        .withColumns(
            {
                "sensor": sensor_name(F.floor(flat_index / N_SCALES)),
                "scale": flat_index % N_SCALES + 1,
            }
        )
        .withColumns({name: F.get(array, flat_index) for name, array in arrays.items()})
        .drop("place")
    )


def _transform_segment(bank: FilterBank, segment: Segment) -> np.ndarray:
    return bank.transform(segment.values, segment.own.start, segment.own.stop)


def _compute_energy(coefficients: np.ndarray) -> np.ndarray:
    return np.einsum("cst,cst->cs", coefficients, coefficients)


def _build_nullable_lists(
    is_present: np.ndarray, length: int, values: pa.Array
) -> pa.Array:
    """Build a list array with ``length`` consecutive values per row where ``is_present``, and null elsewhere."""
    offsets = np.append(0, is_present.cumsum() * length).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_present))


def _encode_as_decimals(values: np.ndarray) -> list[pa.Array]:
    """Return two list columns: decimals for the rows within the decimal limit, and original values for the rest."""
    fits = np.abs(values).max(axis=1) < _DECIMAL_LIMIT
    # An Arrow decimal128 is two 64-bit words. Here the high word is only the sign extension.
    words = np.empty((fits.sum() * values.shape[1], 2), np.int64)
    words[:, 0] = np.rint(values[fits].ravel() * 10**_PLACES)
    words[:, 1] = words[:, 0] >> 63
    decimals = pa.Array.from_buffers(
        pa.decimal128(_DIGITS, _PLACES), len(words), [None, pa.py_buffer(words)]
    )
    doubles = pa.array(values[~fits].ravel())
    return [
        _build_nullable_lists(fits, values.shape[1], decimals),
        _build_nullable_lists(~fits, values.shape[1], doubles),
    ]


def compute_coefficient_blocks(
    readings: DataFrame,
    keys: Sequence[str],
    wavelet: Wavelet = MORLET,
    scales: Sequence[int] = SCALES,
    element: str = "float",
    max_samples: int = MAX_SEGMENT_SAMPLES,
) -> DataFrame:
    """Compute all signed wavelet coefficients, with one row per series, sensor, scale and segment.

    ``coefficients[i]`` corresponds to sample ``first_sample + i``. ``element`` is the array element type: float
    (matching the sensor columns), double or decimal. Each row also has its minimum and maximum, plus the series'
    first, middle and last coefficients if they fall in that segment, all as doubles, so queries can skip the arrays.

    Decimals have a scale of six. Rows that exceed the decimal limit store doubles in ``large_coefficients`` instead,
    so ``coalesce(coefficients, large_coefficients)`` returns the values of any row.
    """
    bank = FilterBank(wavelet, scales)
    array_ddl, encode = {
        "float": ("array<float>", lambda values: [values.astype(np.float32)]),
        "double": ("array<double>", lambda values: [values]),
        "decimal": (
            f"array<decimal({_DIGITS}, {_PLACES})>, large_coefficients array<double>",
            _encode_as_decimals,
        ),
    }[element]
    sensor_column = pa.array(np.repeat(SENSORS, len(scales)))
    scale_column = np.tile(np.array(scales, np.int32), len(SENSORS))

    def build_blocks(segment: Segment) -> list:
        values = _transform_segment(bank, segment).reshape(len(scale_column), -1)
        probe_columns = [
            (
                values[:, sample - segment.start]
                if segment.start <= sample < segment.stop
                else pa.nulls(len(values), pa.float64())
            )
            for sample in (0, segment.n_samples // 2, segment.n_samples - 1)
        ]
        key_columns = [sensor_column, scale_column, np.full(len(values), segment.start)]
        return [
            *key_columns,
            *probe_columns,
            values.min(axis=1),
            values.max(axis=1),
            *encode(values),
        ]

    stats_ddl = ", ".join(
        f"{name} double" for name in (*_PROBE_COLUMNS, "coef_min", "coef_max")
    )
    schema = f"sensor string, scale int, first_sample long, {stats_ddl}, coefficients {array_ddl}"
    return segment_series(readings, keys, bank.reach, max_samples).flat_map(
        build_blocks, schema
    )


def summarize_coefficients(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate stored ``compute_coefficient_blocks`` output to one row of statistics per series, sensor and scale."""
    group_keys = [*keys, "sensor", "scale", "n_samples"]
    is_unsplit = F.isnotnull("coef_first") & F.isnotnull("coef_last")
    merged = (
        blocks.filter(~is_unsplit)
        .groupBy(*group_keys)
        .agg(
            *(F.max(name).alias(name) for name in _PROBE_COLUMNS),
            F.min("coef_min").alias("coef_min"),
            F.max("coef_max").alias("coef_max"),
        )
    )
    return blocks.filter(is_unsplit).select(*merged.columns).unionByName(merged)


def compute_scalogram_grids(
    readings: DataFrame,
    keys: Sequence[str],
    wavelet: Wavelet = MORLET,
    nearest: bool = False,
    max_samples: int = MAX_SEGMENT_SAMPLES,
    wanted: DataFrame | None = None,
) -> TensorRows:
    """Compute each series' scalograms as a fixed-size (sensor, scale, bin) grid, with its keys and ``n_samples``.

    Each cell is the mean magnitude over its time bin, since signed coefficients oscillate and would cancel out.
    With ``nearest``, it is the signed coefficient of the bin's first sample instead.
    """
    bank = FilterBank(wavelet, SCALES)

    def compute_grid(segment: Segment) -> np.ndarray:
        values = _transform_segment(bank, segment).reshape(len(SENSORS) * N_SCALES, -1)
        return resize(
            values, segment.start, segment.n_samples, N_BINS, nearest
        ).reshape(GRID_SHAPE)

    return segment_series(readings, keys, bank.reach, max_samples, wanted).sum(
        compute_grid, GRID_SHAPE
    )


def flatten_sensor_grids(
    grids: TensorRows, col_names: Sequence[str] = GRID_COLUMNS
) -> DataFrame:
    """Flatten each grid to one array column per sensor, indexed by ``(scale - 1) * 64 + bin``."""
    schema = ", ".join(f"{name} array<double>" for name in col_names)
    return grids.then(lambda tensors: tuple(tensors.swapaxes(0, 1))).to_frame(schema)


def summarize_grids(grids: TensorRows) -> DataFrame:
    """Return the first, middle and last cell, the mean and the maximum per grid, sensor and scale."""
    names = ("cell_first", "cell_middle", "cell_last", "cell_mean", "cell_max")

    def compute_stats(cells: np.ndarray) -> tuple[np.ndarray, ...]:
        return (
            cells[..., 0],
            cells[..., N_BINS // 2],
            cells[..., -1],
            cells.mean(axis=-1),
            cells.max(axis=-1),
        )

    stats_df = grids.then(compute_stats).to_frame(
        ", ".join(f"{name} array<double>" for name in names)
    )
    return explode_scales(stats_df, **{name: name for name in names})


def energy_by_scale(
    readings: DataFrame, keys: Sequence[str], max_samples: int = MAX_SEGMENT_SAMPLES
) -> DataFrame:
    """Compute the Morlet energy per series, sensor and scale, and its share of that sensor's total."""
    bank = FilterBank(MORLET, SCALES)
    energies = (
        segment_series(readings, keys, bank.reach, max_samples)
        .sum(
            lambda segment: _compute_energy(_transform_segment(bank, segment)),
            GRID_SHAPE[:2],
        )
        .then(
            lambda energy: (
                energy,
                energy.sum(axis=2, keepdims=True).repeat(N_SCALES, axis=2),
            )
        )
        .to_frame("energy array<double>, total array<double>")
    )
    return explode_scales(energies, energy="energy", total="total").select(
        *keys,
        "sensor",
        "scale",
        scale_frequency(F.col("scale")).alias("frequency_hz"),
        "energy",
        F.try_divide("energy", "total").alias("energy_share"),
    )


def strongest_scale(
    readings: DataFrame,
    keys: Sequence[str],
    sample_seconds: int = SAMPLE_SECONDS,
    max_samples: int = MAX_SEGMENT_SAMPLES,
) -> DataFrame:
    """Find the highest-energy scale per series and sensor after mean-centring. Constant sensors are omitted."""
    bank = FilterBank(MORLET, SCALES)

    def compute_centred_energy(segment: Segment, sums: np.ndarray) -> np.ndarray:
        means = sums / segment.n_samples
        # A constant signal must centre to exactly zero, even if its mean has a rounding error.
        centred = np.where(
            np.isclose(segment.values, means, rtol=1e-13, atol=0),
            0,
            segment.values - means,
        )
        return _compute_energy(
            _transform_segment(bank, segment._replace(values=centred))
        )

    segments, aggregator = segment_series(
        readings, keys, bank.reach, max_samples
    ).with_total(
        lambda segment: segment.values[:, segment.own].sum(axis=1, keepdims=True),
        (len(SENSORS), 1),
        compute_centred_energy,
    )
    peaks = (
        segments.sum(aggregator, GRID_SHAPE[:2])
        .then(
            lambda energy: (
                energy.argmax(axis=2).astype(np.int32) + 1,
                energy.max(axis=2),
            )
        )
        .to_frame("scale array<int>, energy array<double>")
        .withColumn("sensor", F.lit(list(SENSORS)))
    )
    return (
        peaks.select(
            *keys, "n_samples", F.inline(F.arrays_zip("sensor", "scale", "energy"))
        )
        .filter(F.col("energy") > 0)
        .select(*keys, "sensor", "n_samples", "scale", "energy")
        .withColumn(
            "period_s", F.col("scale") * sample_seconds / MORLET.centre_frequency
        )
    )


def find_bursts(
    readings: DataFrame,
    keys: Sequence[str],
    min_ratio: float = 12.0,
    min_energy: float = 0.01,
    max_samples: int = MAX_SEGMENT_SAMPLES,
) -> DataFrame:
    """Find samples whose energy at the two finest scales exceeds ``min_energy`` and ``min_ratio`` times the series mean.

    Samples within the filter radius of either end are excluded, because zero padding introduces an artificial step.
    """
    bank = FilterBank(MORLET, FINE_SCALES)

    def compute_interior_energy(segment: Segment) -> np.ndarray:
        sample_indices = np.arange(segment.start, segment.stop)
        is_interior = (sample_indices >= bank.reach) & (
            sample_indices <= segment.n_samples - bank.reach
        )
        return np.square(_transform_segment(bank, segment)).sum(axis=1) * is_interior

    def detect_bursts(segment: Segment, sums: np.ndarray) -> list[np.ndarray]:
        energy = compute_interior_energy(segment)
        means = sums / max(segment.n_samples - 2 * bank.reach + 1, 1)
        channel, sample = np.nonzero(
            energy > np.maximum(min_ratio * means, min_energy)[:, None]
        )
        burst_values = energy[channel, sample]
        return [
            channel,
            sample + segment.start,
            segment.micros[segment.own][sample],
            burst_values,
            burst_values / means[channel],
        ]

    segments, kernel = segment_series(
        readings, keys, bank.reach, max_samples
    ).with_total(
        lambda segment: compute_interior_energy(segment).sum(axis=1),
        (len(SENSORS),),
        detect_bursts,
    )
    bursts = segments.flat_map(
        kernel,
        "channel long, sample_index long, micros long, energy double, ratio double",
    )
    return bursts.select(
        *keys,
        sensor_name(F.col("channel")).alias("sensor"),
        "sample_index",
        F.timestamp_micros("micros").alias("ts"),
        "energy",
        F.col("ratio").alias("energy_ratio"),
    )


def burst_energy(
    readings: DataFrame,
    keys: Sequence[str],
    sensor: str = "voltage",
    max_samples: int = MAX_SEGMENT_SAMPLES,
) -> DataFrame:
    """Compute one sensor's total energy at the two finest scales, per series."""
    bank = FilterBank(MORLET, FINE_SCALES)
    channel = SENSORS.index(sensor)
    return (
        segment_series(readings, keys, bank.reach, max_samples)
        .sum(
            lambda segment: _compute_energy(_transform_segment(bank, segment))[channel],
            (len(FINE_SCALES),),
        )
        .then(lambda energy: energy.sum(axis=1))
        .to_frame("burst_energy double")
    )
