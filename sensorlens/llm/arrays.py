"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table mapping each byte value to a deterministic pseudo-random 64-bit integer.
BYTE_HASH_TABLE = np.frombuffer(hashlib.shake_128(b"byte codes").digest(256 * 8), "<u8")


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``max_size``. An oversized item gets its own range."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield start, stop
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches on row boundaries into slices with about ``max_bytes`` in the ``data`` column."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["data"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]``, in order, as two parallel arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(counts)[parent_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def split_intervals(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each interval, from its start, into chunks of at most ``max_length``. Empty intervals are dropped."""
    interval_indices, chunk_indices = expand_counts(-((starts - ends) // max_length))
    chunk_starts = starts[interval_indices] + chunk_indices * max_length
    return chunk_starts, np.minimum(chunk_starts + max_length, ends[interval_indices])


def rolling_hashes(
    data: np.ndarray, byte_hashes: np.ndarray, base: int, width: int
) -> np.ndarray:
    """Compute the polynomial hash ``hash = hash * base + byte_hashes[byte]`` of every ``width``-byte window.

    ``width`` must be a power of two: each pass doubles the window size instead of advancing byte by byte.
    Arithmetic wraps around on overflow in the dtype of ``byte_hashes``.
    """
    hashes = byte_hashes.take(data)
    for level in range(width.bit_length() - 1):
        half_width = 2**level
        shifted = hashes[:-half_width] * byte_hashes.dtype.type(
            pow(base, half_width, 2 ** (8 * byte_hashes.itemsize))
        )
        hashes = np.add(shifted, hashes[half_width:], out=shifted)
    return hashes
