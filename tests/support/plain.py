"""Single-node reference implementations of the wavelet transform and the network, for small test tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from itertools import accumulate

import numpy as np

from tests.support import wire
from tests.support.tables import read_rows

SENSORS = ("voltage", "amperage", "temperature", "irradiance")
LABELS = (
    "Line-Line",
    "Line-Ground",
    "Open Circuit",
    "Partial Shading",
    "Arc Fault",
    "none",
)

WAVELETS = {
    "morlet": (8, lambda u: math.exp(-u * u / 2) * math.cos(5 * u)),
    "mexican_hat": (
        8,
        lambda u: 2
        * (1 - u * u)
        * math.exp(-u * u / 2)
        / (math.sqrt(3) * math.pi**0.25),
    ),
    "gaussian": (5, lambda u: -2 * u * math.exp(-u * u) / (math.pi / 2) ** 0.25),
}


@cache
def _taps(wavelet: str, scale: int) -> np.ndarray:
    bound, wavelet_fn = WAVELETS[wavelet]
    step = 2 * bound / 1023
    integral = [
        step * total
        for total in accumulate(wavelet_fn(j * step - bound) for j in range(1024))
    ]
    half_width = bound * scale

    def scaled_integral(k: int) -> float:
        return (
            integral[1023 * k // (2 * half_width)] if 0 <= k <= 2 * half_width else 0.0
        )

    offsets = range(-half_width - 1, half_width + 2)
    return np.array(
        [
            math.sqrt(scale)
            * (scaled_integral(half_width + d + 1) - scaled_integral(half_width + d))
            for d in offsets
        ]
    )


def transform(
    values: np.ndarray, wavelet: str = "morlet", scales: Iterable[int] = range(1, 65)
) -> np.ndarray:
    """Compute the continuous wavelet transform of a (sensor, sample) array, with shape (sensor, scale, sample)."""
    filters = [_taps(wavelet, scale) for scale in scales]
    return np.array(
        [
            [np.correlate(np.pad(row, len(taps) // 2), taps) for taps in filters]
            for row in values
        ]
    )


def bucket_means_grid(values: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(transform(values))
    n = values.shape[1]
    bins = [
        magnitudes[:, :, math.floor(b * n / 64) : math.ceil((b + 1) * n / 64)].mean(
            axis=2
        )
        for b in range(64)
    ]
    return np.stack(bins, axis=2)


def min_max_scale(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.where(high == low, 0.5, (values - low) / (high - low))


def min_max_scale_by_group(grids: dict, group_key_fn: Callable) -> dict:
    grids_by_group = defaultdict(list)
    for key, grid in grids.items():
        grids_by_group[group_key_fn(key)].append(grid)
    ranges = {
        group: (np.min(stack, axis=0), np.max(stack, axis=0))
        for group, stack in grids_by_group.items()
    }
    return {
        key: min_max_scale(grid, *ranges[group_key_fn(key)])
        for key, grid in grids.items()
    }


def to_channels_last(grid: np.ndarray) -> np.ndarray:
    return np.stack(list(grid), axis=-1)


def run_network(image: np.ndarray, model: dict, label: int | None = None):
    """Return the class probabilities, plus the loss gradients if a label is given."""
    tape, activations = [], image
    for name in sorted(
        key[: -len("_kernel")] for key in model if key.endswith("_kernel")
    ):
        kernel, bias = model[f"{name}_kernel"], model[f"{name}_bias"]
        if name.startswith("conv"):
            height, width, _ = activations.shape
            inputs = np.pad(activations, [(len(kernel) // 2,) * 2] * 2 + [(0, 0)])
            offsets = np.ndindex(kernel.shape[:2])
            preactivations = bias + sum(
                inputs[y : y + height, x : x + width] @ kernel[y, x] for y, x in offsets
            )
            activations = np.max(
                [
                    np.maximum(preactivations, 0)[y::2, x::2]
                    for y, x in np.ndindex(2, 2)
                ],
                axis=0,
            )
        else:
            inputs = activations.ravel()
            preactivations = inputs @ kernel + bias
            activations = np.maximum(preactivations, 0)
        tape.append((name, inputs, preactivations))
    probabilities = (
        np.exp(preactivations - preactivations.max())
        / np.exp(preactivations - preactivations.max()).sum()
    )
    return (
        probabilities
        if label is None
        else (probabilities, _backward(tape, model, probabilities, label))
    )


def _backward(tape: list, model: dict, probabilities: np.ndarray, label: int) -> dict:
    gradients, upstream = {}, None
    for name, inputs, preactivations in reversed(tape):
        kernel = model[f"{name}_kernel"]
        if name.startswith("dense"):
            delta = (
                probabilities - np.eye(6)[label]
                if upstream is None
                else upstream * (preactivations > 0)
            )
            gradients[f"{name}_kernel"], gradients[f"{name}_bias"] = (
                np.outer(inputs, delta),
                delta,
            )
            upstream = kernel @ delta
            continue
        height, width, _ = preactivations.shape
        pool_argmax = np.argmax(
            [preactivations[y::2, x::2] for y, x in np.ndindex(2, 2)], axis=0
        )
        delta = np.zeros_like(preactivations)
        for index, (y, x) in enumerate(np.ndindex(2, 2)):
            delta[y::2, x::2] = (
                upstream.reshape(pool_argmax.shape)
                * (pool_argmax == index)
                * (preactivations[y::2, x::2] > 0)
            )
        gradients[f"{name}_kernel"], gradients[f"{name}_bias"] = np.zeros_like(
            kernel
        ), delta.sum(axis=(0, 1))
        input_grad = np.zeros_like(inputs)
        padding = len(kernel) // 2
        for y, x in np.ndindex(kernel.shape[:2]):
            patch = inputs[y : y + height, x : x + width]
            gradients[f"{name}_kernel"][y, x] = np.tensordot(
                patch, delta, ([0, 1], [0, 1])
            )
            input_grad[y : y + height, x : x + width] += delta @ kernel[y, x].T
        upstream = input_grad[padding : padding + height, padding : padding + width]
    return gradients


def is_valid_reading(reading: tuple) -> bool:
    return None not in reading and all(map(math.isfinite, reading[2:]))


def group_series_by_key(
    keyed_readings: Iterable[tuple[tuple, tuple]],
) -> dict[tuple, np.ndarray]:
    """Group (key, valid reading) pairs into one time-ordered (sensor, sample) array per key."""
    samples = defaultdict(list)
    for key, reading in keyed_readings:
        samples[key].append(reading[1:])
    return {
        key: np.array([sample[1:] for sample in sorted(rows)]).T
        for key, rows in samples.items()
    }


def _decode_key(key: bytes | None) -> str | None:
    try:
        return key.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


class ReferenceResults:
    """Expected intermediate results for one data directory, as dictionaries indexed by key."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def rows(self, name: str) -> list[tuple]:
        return read_rows(self.data_dir, name)

    @cached_property
    def model(self) -> dict:
        return {
            name: np.reshape(values, shape)
            for name, shape, values in self.rows("model_weights")
        }

    def image(self, grid: np.ndarray) -> np.ndarray:
        return min_max_scale(
            to_channels_last(grid), self.model["input_min"], self.model["input_max"]
        )

    def classify(self, image: np.ndarray) -> int:
        return int(run_network(image, self.model).argmax())

    @cached_property
    def series(self) -> dict:
        return group_series_by_key(
            ((row[0], row[1].date()), row)
            for row in self.rows("panel_readings")
            if is_valid_reading(row)
        )

    def length(self, key: tuple) -> int:
        return self.series[key].shape[1]

    @cached_property
    def grids(self) -> dict:
        return {key: bucket_means_grid(values) for key, values in self.series.items()}

    @cached_property
    def images(self) -> dict:
        return {key: self.image(grid) for key, grid in self.grids.items()}

    @cached_property
    def probabilities(self) -> dict:
        return {
            key: run_network(image, self.model) for key, image in self.images.items()
        }

    @cached_property
    def classes(self) -> dict:
        return {
            key: int(probabilities.argmax())
            for key, probabilities in self.probabilities.items()
        }

    @cached_property
    def examples(self) -> dict:
        """The fold and class of every labelled series."""
        return {
            (device_id, day): (fold, label)
            for device_id, day, label, fold, _ in self.rows("fault_labels")
            if label in range(6)
            and fold in ("train", "test")
            and (device_id, day) in self.series
        }

    def fold(self, name: str) -> dict:
        return {
            key: label for key, (fold, label) in self.examples.items() if fold == name
        }

    @cached_property
    def delivered(self) -> list[tuple]:
        """The topic, broker timestamp and decoded reading of every valid message."""
        valid_messages = []
        for key, value, topic, _, _, broker_ts, _ in self.rows("topic_messages"):
            reading = wire.decode(value or b"") or wire.NULL_READING
            if _decode_key(key) is not None:
                reading = (_decode_key(key), *reading[1:])
            if is_valid_reading(reading):
                valid_messages.append((topic, broker_ts, reading))
        return valid_messages

    def ingest(self, messages: Iterable[tuple]) -> dict:
        """Return the sample count and scaled grid for each (topic, day, device)."""
        series = group_series_by_key(
            ((topic, broker_ts.date(), row[0]), row)
            for topic, broker_ts, row in messages
        )
        scaled = min_max_scale_by_group(
            {key: bucket_means_grid(values) for key, values in series.items()},
            lambda key: key[:2],
        )
        return {key: (series[key].shape[1], grid) for key, grid in scaled.items()}

    @cached_property
    def silver(self) -> dict:
        return self.ingest(self.delivered)

    @cached_property
    def gold(self) -> dict:
        return {
            key: (n_samples, self.classify(to_channels_last(grid)))
            for key, (n_samples, grid) in self.silver.items()
        }

    @cached_property
    def hourly(self) -> dict:
        """The sample count and predicted class for each (device, hour)."""
        keyed_readings = (
            ((row[0], row[1].replace(minute=0, second=0, microsecond=0)), row)
            for *_, row in self.delivered
        )
        return {
            key: (values.shape[1], self.classify(self.image(bucket_means_grid(values))))
            for key, values in group_series_by_key(keyed_readings).items()
        }
