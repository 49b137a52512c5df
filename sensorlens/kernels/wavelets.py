"""Continuous wavelet transform (CWT) of a signal segment."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Block sizes chosen so each step fits in the CPU cache. A tile holds a full day of samples.
_TILE_SIZE = 4600
_CHUNK_SIZE = 256
_MAX_FFT_VALUES = 2**16

# A position is quiet if all samples within this distance are below this fraction of the channel's peak amplitude.
_QUIET_DISTANCE = 3
_QUIET_SHARE = 1e-5


class Wavelet(NamedTuple):
    """A real-valued mother wavelet, sampled at ``grid_points`` points over ``[-support, support]``."""

    shape: Callable[[np.ndarray], np.ndarray]
    support: int
    centre_frequency: float
    grid_points: int = 1024

    def reach(self, scale: int) -> int:
        """Return the filter radius: the number of samples on either side that can affect a coefficient."""
        return self.support * scale + 1

    def taps(self, scale: int) -> np.ndarray:
        """Return a scale's filter taps from offset ``-reach``: the integrated wavelet, resampled and differenced."""
        step = 2 * self.support / (self.grid_points - 1)
        integral = step * np.cumsum(
            self.shape(np.arange(self.grid_points) * step - self.support)
        )
        width = 2 * self.support * scale
        resampled = integral[(self.grid_points - 1) * np.arange(width + 1) // width]
        return np.sqrt(scale) * np.diff(resampled, prepend=0, append=0)


MORLET = Wavelet(lambda u: np.exp(-(u**2) / 2) * np.cos(5 * u), 8, 0.8125)
MEXICAN_HAT = Wavelet(
    lambda u: 2 * (1 - u**2) * np.exp(-(u**2) / 2) / (np.sqrt(3) * np.pi**0.25), 8, 0.25
)
GAUSSIAN_DERIVATIVE = Wavelet(
    lambda u: -2 * u * np.exp(-(u**2)) / (np.pi / 2) ** 0.25, 5, 0.2
)


class FilterBank:
    """Wavelet filters at multiple scales, applied by FFT convolution."""

    def __init__(self, wavelet: Wavelet, scales: Sequence[int]):
        if not scales or min(scales) < 1:
            raise ValueError("Scales must be one or more positive integers")
        self.wavelet = wavelet
        self.scales = tuple(scales)
        self.reach = wavelet.reach(max(scales))
        self._filters = None
        self._spectra = {}

    def transform(self, values: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Compute (channel, scale, sample) coefficients for columns ``start:stop`` of the zero-padded ``values``."""
        result = np.empty((len(values), len(self.scales), stop - start))
        for tile_start in range(start, stop, _TILE_SIZE):
            tile = result[:, :, tile_start - start : tile_start - start + _TILE_SIZE]
            left_overlap = min(tile_start, self.reach)
            samples = values[
                :, tile_start - left_overlap : tile_start + tile.shape[2] + self.reach
            ]
            fft_size = _next_fast_fft_size(
                samples.shape[1] + min(samples.shape[1], self.reach)
            )
            filters = self._spectrum(fft_size)
            step = max(_MAX_FFT_VALUES // fft_size, 1)
            for spectrum, channel in zip(np.fft.rfft(samples, fft_size), tile):
                for scale_index in range(0, len(self.scales), step):
                    filtered = np.fft.irfft(
                        spectrum * filters[scale_index : scale_index + step], fft_size
                    )
                    channel[scale_index : scale_index + step] = filtered[
                        :, left_overlap : left_overlap + tile.shape[2]
                    ]
            self._redo_quiet_stretches(samples, left_overlap, tile)
        return result

    def _redo_quiet_stretches(
        self, samples: np.ndarray, left_overlap: int, tile: np.ndarray
    ) -> None:
        """Recompute low-amplitude regions by direct convolution, where FFT round-off could dominate the signal.

        FFT error scales with the peak amplitude. All-zero input, such as at night, must produce exact zeros, or
        min-max scaling would amplify the noise to the full output range.
        """
        magnitudes = np.abs(samples)
        below_threshold = magnitudes < _QUIET_SHARE * magnitudes.max(
            axis=1, keepdims=True
        )
        tile_slice = slice(left_overlap, left_overlap + tile.shape[2])
        centre_slice = slice(
            self.reach - _QUIET_DISTANCE, self.reach + _QUIET_DISTANCE + 1
        )
        # A zero tap near the filter's centre can cancel a high-amplitude neighbour, so in that case a single
        # neighbour below the threshold is enough to mark a position as quiet.
        has_zero_tap = not self._taps()[:, centre_slice].all()
        for channel in np.flatnonzero(
            below_threshold.sum(axis=1) > (0 if has_zero_tap else _QUIET_DISTANCE)
        ):
            if has_zero_tap:
                is_quiet = _dilate_mask(below_threshold[channel], _QUIET_DISTANCE)[
                    tile_slice
                ]
            else:
                is_quiet = ~_dilate_mask(~below_threshold[channel], _QUIET_DISTANCE)[
                    tile_slice
                ]
            np.copyto(tile[channel], 0, where=is_quiet)
            recompute_positions = np.flatnonzero(
                is_quiet & _dilate_mask(samples[channel] != 0, self.reach)[tile_slice]
            )
            windows = sliding_window_view(
                np.pad(samples[channel], self.reach), 2 * self.reach + 1
            )
            for chunk_start in range(0, len(recompute_positions), _CHUNK_SIZE):
                positions = recompute_positions[chunk_start : chunk_start + _CHUNK_SIZE]
                tile[channel][:, positions] = (
                    self._taps() @ windows[left_overlap + positions].T
                )

    def _taps(self) -> np.ndarray:
        """Return all filters as a centred (scale, offset) matrix, built lazily on the executor."""
        if self._filters is None:
            self._filters = np.zeros((len(self.scales), 2 * self.reach + 1))
            for row, scale in zip(self._filters, self.scales):
                radius = self.wavelet.reach(scale)
                row[self.reach - radius : self.reach + radius] = self.wavelet.taps(
                    scale
                )
        return self._filters

    def _spectrum(self, fft_size: int) -> np.ndarray:
        if fft_size not in self._spectra:
            radius = min(self.reach, (fft_size - 1) // 2)
            offsets = np.arange(-radius, radius + 1)
            wrapped = np.zeros((len(self.scales), fft_size))
            wrapped[:, -offsets] = self._taps()[:, self.reach + offsets]
            self._spectra[fft_size] = np.fft.rfft(wrapped)
        return self._spectra[fft_size]


def _next_fast_fft_size(min_size: int) -> int:
    """Round ``min_size`` up to an efficient FFT length, choosing from a few candidates per power of two."""
    unit = 2 ** max((min_size - 1).bit_length() - 4, 0)
    return next(
        unit * factor for factor in (9, 10, 12, 16) if unit * factor >= min_size
    )


def _dilate_mask(mask: np.ndarray, distance: int) -> np.ndarray:
    """Return a mask that is true wherever ``mask`` has a true value within ``distance`` positions."""
    prefix_sums = np.append(0, mask.cumsum())
    positions = np.arange(len(mask))
    return prefix_sums.take(positions + distance + 1, mode="clip") > prefix_sums.take(
        positions - distance, mode="clip"
    )


def resize(
    coefficients: np.ndarray,
    start: int,
    n_samples: int,
    n_bins: int,
    nearest: bool = False,
) -> np.ndarray:
    """Compute the contribution of (row, sample) coefficients at offset ``start`` to the full series' time bins.

    Each bin is the mean magnitude of its samples or, with ``nearest``, its first sample. Adjacent bins overlap
    when their boundary falls inside a sample, so no bin is empty even for very short series.
    """
    edges = np.arange(n_bins + 1) * n_samples
    bin_starts = edges[:-1] // n_bins
    bin_ends = bin_starts + 1 if nearest else -(-edges[1:] // n_bins)
    binned = np.zeros((len(coefficients), n_bins))
    for chunk_start in range(0, coefficients.shape[1], _CHUNK_SIZE):
        chunk = coefficients[:, chunk_start : chunk_start + _CHUNK_SIZE]
        positions = start + chunk_start + np.arange(chunk.shape[1])[:, None]
        bins = slice(
            bin_ends.searchsorted(positions[0, 0], "right"),
            bin_starts.searchsorted(positions[-1, 0], "right"),
        )
        weights = ((bin_starts[bins] <= positions) & (positions < bin_ends[bins])) / (
            bin_ends[bins] - bin_starts[bins]
        )
        binned[:, bins] += (chunk if nearest else np.abs(chunk)) @ weights
    return binned
