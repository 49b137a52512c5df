"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own sort spills, the files are written to the executor's local directories. They are anonymous temporary
files that last only as long as the task, so nothing depends on them if the executor is lost.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import deque
from dataclasses import dataclass
from typing import IO

import numpy as np
from numpy.typing import DTypeLike

# Python object overhead per array. It dominates memory use when buckets receive only a few rows at a time.
_ARRAY_OVERHEAD_BYTES = 160


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limit for a queue's buffer. Limits for individual arrays and blocks are fixed fractions of it."""

    queue_bytes: int

    @property
    def block(self) -> int:
        """The number of items to process at once."""
        return max(self.queue_bytes // 2048, 4)

    def array(self, shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, in memory if it fits the budget and memory-mapped otherwise."""
        fits_in_memory = (
            math.prod(shape) * np.dtype(dtype).itemsize <= self.queue_bytes // 4
        )
        return (
            np.zeros(shape, dtype)
            if fits_in_memory
            else _create_memmap_array(shape, dtype)
        )


def create_spill_file() -> IO[bytes]:
    local_dirs = [
        path
        for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(path)
    ]
    return tempfile.TemporaryFile(
        dir=local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
    )


def _create_memmap_array(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class SpillingQueue:
    """A min-priority queue of integer rows, keyed by the first column, with FIFO order for equal keys.

    Keys are range-partitioned into buckets that start at ``edges``. A bucket either covers a single key, with any
    number of rows, or is small enough to be sorted in memory when it is popped. Until then it is stored as a list of
    blocks, which are spilled to disk whenever the buffer exceeds the budget and read back once, sequentially.
    """

    def __init__(self, edges: np.ndarray, budget: MemoryBudget):
        self._edges = edges
        self._budget = budget
        self._on_disk = [deque() for _ in edges[1:]]
        self._in_memory = [deque() for _ in edges[1:]]
        self._buffered_bytes = 0
        self._band = 0

    def push(self, rows: np.ndarray) -> None:
        """Add rows that are sorted by key. No key may be below the lower bound last returned by ``pop``."""
        bounds = rows[:, 0].searchsorted(self._edges)
        buckets = np.flatnonzero(bounds[1:] > bounds[:-1])
        for bucket, start, stop in zip(
            buckets.tolist(), bounds[buckets].tolist(), bounds[buckets + 1].tolist()
        ):
            self._in_memory[bucket].append(rows[start:stop].copy())
        self._buffered_bytes += rows.nbytes + _ARRAY_OVERHEAD_BYTES * len(buckets)
        if self._buffered_bytes > self._budget.queue_bytes:
            self._spill(rows[0])

    def pop(self) -> tuple[np.ndarray, int] | None:
        """Return a sorted batch of the smallest rows and a lower bound on the remaining keys, or None if empty."""
        while not (self._on_disk[self._band] or self._in_memory[self._band]):
            if self._band + 1 == len(self._on_disk):
                return None
            self._band += 1
        spilled = self._on_disk[self._band]
        buffered = self._in_memory[self._band]
        low, high = self._edges[self._band : self._band + 2]
        is_single_key = high == low + 1
        blocks = []
        remaining_capacity = self._budget.block if is_single_key else math.inf
        while spilled and remaining_capacity > 0:
            blocks.append(spilled.popleft())
            remaining_capacity -= len(blocks[-1])
        while buffered and remaining_capacity > 0:
            blocks.append(buffered.popleft())
            remaining_capacity -= len(blocks[-1])
            self._buffered_bytes -= blocks[-1].nbytes + _ARRAY_OVERHEAD_BYTES
        rows = np.concatenate(blocks)
        return (
            (rows, low)
            if is_single_key
            else (rows.take(stable_argsort(rows[:, 0]), axis=0), high)
        )

    def _spill(self, sample_row: np.ndarray) -> None:
        n_rows = sum(len(block) for blocks in self._in_memory for block in blocks)
        free_space = _create_memmap_array((n_rows, len(sample_row)), sample_row.dtype)
        for blocks, spilled in zip(self._in_memory, self._on_disk):
            if blocks:
                segment, free_space = np.split(free_space, [sum(map(len, blocks))])
                np.concatenate(blocks, out=segment)
                spilled.extend(
                    np.split(
                        segment,
                        range(self._budget.block, len(segment), self._budget.block),
                    )
                )
                blocks.clear()
        self._buffered_bytes = 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Keys whose range fits in 16 bits are downcast so that NumPy uses radix sort."""
    if len(keys) and np.ptp(keys) < 2**16:
        keys = (keys - keys.min()).astype(np.uint16)
    return keys.argsort(kind="stable")
