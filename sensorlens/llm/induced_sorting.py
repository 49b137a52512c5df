"""Suffix array and longest common prefix (LCP) construction for one shard, by external-memory induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). An LMS
(leftmost S-type) position, called a *valley* in method names, starts a suffix that is smaller than both of its
neighbors. Once the LMS suffixes are sorted, an ascending and a descending pass over a priority queue induce the
order of all other suffixes. The LMS suffixes are sorted by naming each LMS substring with its rank and recursively
sorting the suffixes of the reduced string of names, which is at most half as long.

Each queued tuple holds a suffix's first symbol, the preceding symbol, its position, and its LCP in bytes with the
suffix queued before it. Strings are read from memory-mapped files, so memory usage depends on the budget rather
than the shard size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorlens.llm.arrays import run_start_mask
from sensorlens.llm.spilling import MemoryBudget, SpillingQueue, stable_argsort

# Suffix positions, and the LCP length in bytes of each suffix with the one listed before it.
SuffixBlock = tuple[np.ndarray, np.ndarray]

_KEY, _INDUCED_KEY, _POSITION, _PREFIX = range(4)
_UNKNOWN = -1
_MIN_BANDS = 32


def iter_suffixes_descending(
    padded_text: np.ndarray, max_prefix: int, budget: MemoryBudget
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of a text in descending order, with LCP lengths capped at ``max_prefix``.

    ``padded_text`` is the text followed by ``max_prefix`` bytes of padding.
    """
    size = len(padded_text) - max_prefix
    if size:
        top_level = _RecursionLevel(
            padded_text[:size], None, 256, np.arange(256).repeat(2)
        )
        yield from _InducedSorter(padded_text, max_prefix, budget).sort(top_level)


@dataclass(frozen=True)
class _RecursionLevel:
    """The string to sort at one recursion level.

    ``offsets`` maps each symbol to its start in the original text, or is None if the symbols are the text's bytes.
    ``quantiles`` are evenly spaced samples of the sorted symbols, so a frequent symbol appears more than once.
    """

    symbols: np.ndarray
    offsets: np.ndarray | None
    alphabet: int
    quantiles: np.ndarray

    def in_text(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets.take(positions)


class _SuffixStack:
    """A buffer of suffix positions and LCP lengths that is read in reverse insertion order."""

    def __init__(self, positions: np.ndarray, lcps: np.ndarray, block: int):
        self._positions = positions
        self._prefixes = lcps
        self._block = block
        self._size = 0

    def extend(self, positions: np.ndarray, lcps: np.ndarray) -> None:
        dest = slice(self._size, self._size + len(positions))
        self._positions[dest], self._prefixes[dest], self._size = (
            positions,
            lcps,
            dest.stop,
        )

    def backwards(self) -> Iterator[SuffixBlock]:
        for stop in range(self._size, 0, -self._block):
            start = max(stop - self._block, 0)
            yield self._positions[start:stop][::-1], np.append(
                _UNKNOWN, self._prefixes[start + 1 : stop][::-1]
            )


class _InducedSorter:
    def __init__(self, padded_text: np.ndarray, max_prefix: int, budget: MemoryBudget):
        self._windows = sliding_window_view(padded_text, max_prefix)
        self._size = len(padded_text) - max_prefix
        self._max_prefix = max_prefix
        self._budget = budget
        self._index_type = np.int32 if len(padded_text) < 2**30 else np.int64
        self._prefix_type = np.min_scalar_type(-max_prefix - 1)
        self._no_key = np.iinfo(self._index_type).max

    def sort(self, level: _RecursionLevel) -> Iterator[SuffixBlock]:
        for tuples in self._induce(
            level, self._sorted_valleys(level).backwards(), with_prefixes=True
        ):
            yield tuples[:, _POSITION], tuples[:, _PREFIX]

    def _sorted_valleys(self, level: _RecursionLevel) -> _SuffixStack:
        """Return the LMS positions in descending suffix order."""
        lms_positions = self._find_valleys(level.symbols)
        sorted_lms = self._stack(len(lms_positions))
        unsorted_lms = (
            (lms_positions[block], _UNKNOWN)
            for block in self._blocks(len(lms_positions))
        )
        for tuples in self._induce(level, unsorted_lms, with_prefixes=False):
            is_chain_end = (tuples[:, _KEY] & 1 == 0) & (
                tuples[:, _INDUCED_KEY] == self._no_key
            )
            positions = tuples[:, _POSITION].compress(is_chain_end)
            sorted_lms.extend(positions[positions > 0], _UNKNOWN)
        reduced_level = self._name_stretches(level, lms_positions, sorted_lms)
        if reduced_level.alphabet < len(lms_positions):
            sorted_lms = self._stack(len(lms_positions))
            for positions, lcps in self.sort(reduced_level):
                sorted_lms.extend(lms_positions.take(positions), lcps)
        return sorted_lms

    def _find_valleys(self, symbols: np.ndarray) -> np.ndarray:
        """Return the LMS positions, where the preceding symbol and the next different symbol are both larger."""
        lms_positions = self._budget.array((len(symbols) // 2,), self._index_type)
        count = 0
        run_starts = np.array([0])
        is_increase = np.array([True])
        for block in self._blocks(len(symbols) - 1):
            before = symbols[block]
            after = symbols[block.start + 1 : block.stop + 1]
            change_indices = np.flatnonzero(before != after)
            run_starts = np.append(run_starts[-1], change_indices + block.start + 1)
            is_increase = np.append(
                is_increase[-1], (before < after).take(change_indices)
            )
            block_lms = run_starts[:-1].compress(is_increase[1:] > is_increase[:-1])
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def _name_stretches(
        self,
        level: _RecursionLevel,
        lms_positions: np.ndarray,
        sorted_lms: _SuffixStack,
    ) -> _RecursionLevel:
        """Build the reduced string, whose symbols are the ranks of the LMS substrings."""
        names, offsets = (
            self._budget.array(lms_positions.shape, self._index_type) for _ in range(2)
        )
        lms_index_lookup = self._budget.array(
            (len(level.symbols) // 2 + 1,), self._index_type
        )
        for block in self._blocks(len(lms_positions)):
            lms_index_lookup[lms_positions[block] // 2] = np.arange(
                block.start, block.stop
            )
            offsets[block] = level.in_text(lms_positions[block])
        stride = min(len(lms_positions) // _MIN_BANDS + 256, self._budget.block)
        alphabet_size = 0
        prev_index = len(lms_positions) - 1
        quantiles = [np.array([0])]
        for positions, _ in sorted_lms.backwards():
            lms_indices = lms_index_lookup.take(positions // 2)
            is_duplicate = _compare_adjacent_lms_substrings(
                level.symbols, lms_positions, np.append(prev_index, lms_indices)
            )
            ranks = alphabet_size - 1 + np.cumsum(~is_duplicate)
            names[lms_indices] = ranks
            quantiles.append(ranks[::stride].copy())
            alphabet_size = int(ranks[-1]) + 1
            prev_index = lms_indices[-1]
        return _RecursionLevel(names, offsets, alphabet_size, np.concatenate(quantiles))

    def _induce(
        self,
        level: _RecursionLevel,
        lms_blocks: Iterable[SuffixBlock],
        with_prefixes: bool,
    ) -> Iterator[np.ndarray]:
        """Return the tuples of all suffixes in descending order, to the extent that the given LMS order determines it."""
        l_type_suffixes = self._stack(len(level.symbols))
        for tuples in self._sweep(level, lms_blocks, False, with_prefixes):
            induced = tuples.compress(tuples[:, _KEY] & 1 == 0, axis=0)
            l_type_suffixes.extend(induced[:, _POSITION], induced[:, _PREFIX])
        return self._sweep(level, l_type_suffixes.backwards(), True, with_prefixes)

    def _sweep(
        self,
        level: _RecursionLevel,
        seeds: Iterable[SuffixBlock],
        descending: bool,
        with_prefixes: bool,
    ) -> Iterator[np.ndarray]:
        """Run one induction pass, yielding suffixes in the order they are popped from the queue.

        Each popped suffix pushes the suffix that starts one symbol earlier, if that one sorts later in this pass.
        A key is twice the symbol's rank in the direction of the pass, plus one for seeds so that they follow the
        induced suffixes with the same first symbol.
        """

        def to_keys(symbols: np.ndarray) -> np.ndarray:
            doubled = np.multiply(symbols, 2, dtype=self._index_type)
            return 2 * (level.alphabet - 1) - doubled if descending else doubled

        queue = SpillingQueue(
            self._band_edges(to_keys(level.quantiles), level.alphabet), self._budget
        )
        if not descending:
            last_position = np.array([len(level.symbols) - 1])
            queue.push(
                self._tuples(
                    level,
                    to_keys,
                    to_keys(level.symbols[last_position]),
                    last_position,
                    _UNKNOWN,
                )
            )
        for positions, lcps in seeds:
            tuples = self._tuples(
                level,
                to_keys,
                to_keys(level.symbols.take(positions)) + 1,
                positions,
                lcps,
            )
            queue.push(
                tuples
                if descending or with_prefixes
                else tuples.take(stable_argsort(tuples[:, _KEY]), axis=0)
            )

        prev_start = self._size
        for batch, key_floor in iter(queue.pop, None):
            popped = self._with_chains(level, to_keys, batch, key_floor)
            induced_keys = popped[:, _INDUCED_KEY].copy()
            source_indices = np.flatnonzero(
                (induced_keys >= key_floor) & (induced_keys != self._no_key)
            )
            source_indices = source_indices.take(
                stable_argsort(induced_keys.take(source_indices))
            )
            source_tuples = popped.take(source_indices, axis=0)
            lcps = _UNKNOWN
            positions = source_tuples[:, _POSITION] - 1
            if with_prefixes:
                starts = level.in_text(popped[:, _POSITION])
                self._complete_prefixes(popped[:, _PREFIX], starts, prev_start)
                symbol_widths = starts[source_indices] - level.in_text(positions)
                lcps = self._induced_prefixes(
                    popped[:, _PREFIX], source_indices, symbol_widths
                )
                prev_start = starts[-1]
            queue.push(
                self._tuples(
                    level, to_keys, source_tuples[:, _INDUCED_KEY], positions, lcps
                )
            )
            yield popped

    def _with_chains(
        self,
        level: _RecursionLevel,
        to_keys: Callable,
        batch: np.ndarray,
        key_floor: int,
    ) -> np.ndarray:
        """Merge a popped batch, in sort order, with all tuples it transitively induces below ``key_floor``.

        Those tuples would otherwise be pushed and immediately popped again, a few at a time. They are ordered by
        key and then by the tuple that induced them, which pointer doubling resolves for chains of any length.
        """
        generations = [batch.compress(batch[:, _INDUCED_KEY] < key_floor, axis=0)]
        n_roots, offset = len(generations[0]), 0
        if not n_roots:
            return batch
        parents = [np.arange(n_roots)]
        while len(
            active_indices := np.flatnonzero(
                generations[-1][:, _INDUCED_KEY] < key_floor
            )
        ):
            parents.append(offset + active_indices)
            source_tuples = generations[-1].take(active_indices, axis=0)
            offset = offset + len(generations[-1])
            keys = source_tuples[:, _INDUCED_KEY]
            positions = source_tuples[:, _POSITION] - 1
            generations.append(self._tuples(level, to_keys, keys, positions, _UNKNOWN))
        chain_tuples = np.concatenate(generations)
        parents = np.concatenate(parents)
        sort_keys = chain_tuples[:, _KEY].astype(np.int64) * (n_roots + 1) + np.minimum(
            np.arange(len(chain_tuples)), n_roots
        )
        for _ in range((len(generations) - 1).bit_length()):
            ranks = np.unique_inverse(sort_keys).inverse_indices
            sort_keys = ranks * len(ranks) + ranks.take(parents)
            parents = parents.take(parents)
        merged = np.concatenate(
            [batch, chain_tuples[n_roots:].take(sort_keys[n_roots:].argsort(), axis=0)]
        )
        return merged.take(merged[:, _KEY].argsort(kind="stable"), axis=0)

    def _tuples(
        self,
        level: _RecursionLevel,
        to_keys: Callable,
        keys: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray | int,
    ) -> np.ndarray:
        """Build queue tuples. The first tuple of each key has no predecessor yet, so its LCP is marked unknown."""
        preceding_keys = to_keys(level.symbols.take(positions - 1))
        tuples = np.empty((len(keys), 4), self._index_type)
        tuples[:, _KEY] = keys
        tuples[:, _INDUCED_KEY] = np.where(
            (preceding_keys >= keys) & (positions > 0), preceding_keys, self._no_key
        )
        tuples[:, _POSITION] = positions
        tuples[:, _PREFIX] = lcps
        tuples[run_start_mask(keys), _PREFIX] = _UNKNOWN
        return tuples

    def _complete_prefixes(
        self, lcps: np.ndarray, starts: np.ndarray, prev_start: int
    ) -> None:
        """Fill in unknown LCP lengths in place by comparing the text directly."""
        unknown = np.flatnonzero(lcps == _UNKNOWN)
        suffix_starts = starts[unknown]
        predecessor_starts = np.where(unknown > 0, starts[unknown - 1], prev_start)
        mismatches = np.ones((len(unknown), self._max_prefix + 1), bool)
        np.not_equal(
            self._windows[suffix_starts],
            self._windows[predecessor_starts],
            out=mismatches[:, :-1],
        )
        lcps[unknown] = np.minimum(
            mismatches.argmax(axis=1),
            self._size - np.maximum(suffix_starts, predecessor_starts),
        )

    def _induced_prefixes(
        self, lcps: np.ndarray, source_indices: np.ndarray, symbol_widths: np.ndarray
    ) -> np.ndarray:
        """Compute the LCPs of induced suffixes: the shared first symbol's width plus the minimum LCP between sources."""
        indices = np.flatnonzero(source_indices[1:] > source_indices[:-1]) + 1
        symbol_widths[indices] += _range_minima(
            lcps.astype(self._prefix_type),
            source_indices[indices - 1] + 1,
            source_indices[indices] + 1,
        )
        return np.minimum(symbol_widths, self._max_prefix)

    def _band_edges(self, quantile_keys: np.ndarray, alphabet_size: int) -> np.ndarray:
        keys, counts = np.unique(quantile_keys, return_counts=True)
        hot_keys = keys[counts > 1]
        return np.unique(
            np.concatenate([[0, 2 * alphabet_size], keys, hot_keys + 1, hot_keys + 2])
        ).astype(keys.dtype)

    def _stack(self, capacity: int) -> _SuffixStack:
        positions, lcps = (
            self._budget.array((capacity,), dtype)
            for dtype in (self._index_type, self._prefix_type)
        )
        return _SuffixStack(positions, lcps, self._budget.block)

    def _blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self._budget.block, size))
            for start in range(0, size, self._budget.block)
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, covering each range with two power-of-two ranges."""
    powers = np.frexp(stops - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power, (prev_row, row) in enumerate(pairwise(table)):
        np.minimum(
            prev_row[: -(2**power)], prev_row[2**power :], out=row[: -(2**power)]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )


def _compare_adjacent_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_indices: np.ndarray
) -> np.ndarray:
    """Return whether each listed LMS substring after the first equals the one listed before it.

    The last LMS substring of the string never equals another.
    """
    starts = lms_positions.take(lms_indices)
    lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts
    is_equal = (lengths[1:] == lengths[:-1]) & (lengths[1:] > 0)
    pending, depth = np.flatnonzero(is_equal), 0
    while len(pending):
        symbols_match = symbols[depth:].take(starts.take(pending)) == symbols[
            depth:
        ].take(starts[1:].take(pending))
        is_equal[pending] = symbols_match
        pending = pending.compress(symbols_match & (lengths.take(pending) > depth))
        depth += 1
    return is_equal
