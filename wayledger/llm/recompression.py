"""Recompression (Jez, JACM 2016) of a word sequence into progressively longer symbols.

Each phase replaces every run of a repeated symbol with a new symbol (block compression), then
partitions the alphabet into left and right symbols and replaces every left-right pair (pair
compression). A new symbol is identified by a hash of its children, and the alphabet is partitioned
on one bit of that hash. All tasks therefore build parts of the same global grammar without
shuffling a dictionary in every phase.

Whether a symbol is created depends on a few surrounding words, called its context. A symbol is
*interior* to a passage that contains its entire context. Identical passages have the same interior
symbols at the same offsets, regardless of where they occur.
"""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

import numpy as np

from wayledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)

# On average, a quarter of adjacent symbol pairs are left-right pairs.
_GROWTH_PER_PHASE = 4 / 3
_NUMBER_BITS = 32


class _Symbols(NamedTuple):
    """Symbols in text order, each with hash `name`, word span `start:end`, context `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Grammar:
    """All levels of symbols over a sequence of word hashes, up to symbols that fill a `window`."""

    def __init__(self, words: np.ndarray, window: int):
        self._words, self._window = words, window
        self._place_value = np.cumprod(np.full(len(words), GOLDEN_GAMMA))
        start = np.arange(len(words), dtype=np.int32)
        level = _Symbols(words, start, start + 1, start, start + 1)
        # Per step: the new symbols, and the delta that each contributes to a passage's hash.
        self._formed = [level]
        self._gains = [words * self._place_value]
        for phase in range(ceil(log(window / 3, _GROWTH_PER_PHASE))):
            level = self._name_pairs(self._name_runs(level), phase)

    def anchors(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select a high-level interior symbol as the content-defined anchor of each window.

        Longer symbols are preferred, with length capped at a quarter of the window, where symbols
        are already rare enough. Ties go to the narrowest context, which fits the most windows, and
        then to the latest symbol. Returns, for each of `starts`, the anchor's hash and an index
        that distinguishes occurrences of the same hash.
        """
        symbols = _Symbols(*map(np.concatenate, zip(*self._formed, strict=True)))
        fits_window = (symbols.high - symbols.low <= self._window) & (symbols.low >= 0)
        indices = np.flatnonzero(fits_window & (symbols.end - symbols.start > 1))
        length = np.minimum(
            symbols.end[indices] - symbols.start[indices], -(-self._window // 4)
        )
        slack = self._window - (symbols.high[indices] - symbols.low[indices])
        priority = length.astype(np.int64) * self._window + slack
        first_window = np.maximum(symbols.high[indices] - self._window, 0)
        best = _max_over_covering_intervals(
            first_window,
            symbols.low[indices],
            priority << _NUMBER_BITS | indices,
            len(self._words),
        )
        # In a window inside one long run, the only interior symbols are the individual words.
        anchor_indices = np.maximum(best[starts] % 2**_NUMBER_BITS, starts)
        return symbols.name[anchor_indices], anchor_indices

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprint each passage by its sequence of highest-level interior symbols.

        The fingerprint is a polynomial hash of that sequence, computed bottom-up: each interior
        symbol adds its own term and subtracts the terms of its children.
        """
        hashes = np.zeros(len(starts), np.uint64)
        for symbols, deltas in zip(self._formed, self._gains, strict=True):
            first = np.searchsorted(symbols.low, starts.astype(np.int32))
            end = np.maximum(
                np.searchsorted(symbols.high, ends.astype(np.int32), "right"), first
            )
            prefix_sums = np.cumulative_sum(deltas, include_initial=True)
            hashes += prefix_sums[end] - prefix_sums[first]
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        return mix64(hashes * np.cumprod(np.full(len(self._words), inverse))[starts])

    def _name_runs(self, level: _Symbols) -> _Symbols:
        offsets = run_offsets(level.name)
        first, last = offsets[:-1], offsets[1:] - 1
        start, end = level.start[first], level.end[last]
        # One word of context per side usually delimits the run; otherwise use the adjacent symbol.
        low = np.minimum(level.low[first], start - 1)
        high = np.maximum(level.high[last], end + 1)
        word = self._words.take
        ambiguous = np.flatnonzero(
            (word(start - 1, mode="clip") == word(end - 1)) & (low >= 0)
        )
        low[ambiguous] = level.low[first[ambiguous] - 1]
        ambiguous = np.flatnonzero(
            (word(end, mode="clip") == word(start)) & (high <= end[-1:])
        )
        high[ambiguous] = level.high[last[ambiguous] + 1]

        new = np.flatnonzero(last > first)
        counts = last[new] - first[new] + 1
        hashes = level.name[first]
        hashes[new] = mix64(hashes[new] * GOLDEN_GAMMA + counts.astype(np.uint64))
        return self._record(
            _Symbols(hashes, start, end, low, high), new, level, first[new], counts
        )

    def _name_pairs(self, level: _Symbols, phase: int) -> _Symbols:
        is_left = (level.name & np.uint64(1 << phase)) == 0
        is_pair_end = np.zeros(len(is_left) + 1, bool)
        is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
        offsets = np.flatnonzero(~is_pair_end)
        first, last = offsets[:-1], offsets[1:] - 1
        # An unpaired symbol depends on the neighbour it could not pair with, so extend its context.
        low = level.low.take(first - ~is_left[first], mode="clip")
        high = level.high.take(last + is_left[last], mode="clip")

        new = np.flatnonzero(last > first)
        hashes = level.name[first]
        hashes[new] = mix64(hashes[new] * GOLDEN_GAMMA + level.name[last[new]])
        next_level = _Symbols(hashes, level.start[first], level.end[last], low, high)
        return self._record(next_level, new, level, first[new], np.full(len(new), 2))

    def _record(
        self,
        level: _Symbols,
        new: np.ndarray,
        prev: _Symbols,
        first: np.ndarray,
        sizes: np.ndarray,
    ) -> _Symbols:
        """Record a level's `new` symbols, which replace `sizes` symbols of `prev` from `first`."""
        parents = _Symbols(*(column[new] for column in level))
        children = concat_ranges(first, sizes)
        child_terms = prev.name[children] * self._place_value[prev.start[children]]
        child_sums = np.add.reduceat(child_terms, lengths_to_offsets(sizes)[:-1])
        self._formed.append(parents)
        self._gains.append(parents.name * self._place_value[parents.start] - child_sums)
        return level


def _max_over_covering_intervals(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value of the intervals `first..last` covering each position, or 0 if none.

    Uses a reverse sparse table: each interval is stored as two power-of-two blocks, and each
    block's maximum is pushed down to its two halves.
    """
    maxima = np.zeros(size, np.int64)
    lengths = last - first + 1
    for bit in reversed(range(int(lengths.max(initial=0)).bit_length())):
        block_size = 1 << bit
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        indices = np.flatnonzero(lengths >> bit == 1)
        np.maximum.at(maxima, first[indices], values[indices])
        np.maximum.at(maxima, last[indices] - block_size + 1, values[indices])
    return maxima
