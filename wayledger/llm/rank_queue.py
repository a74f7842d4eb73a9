"""A priority queue over a fixed range of ranks, using hierarchical bitmaps instead of a heap."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wayledger.llm.arrays import run_offsets

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions for each rank below `size`.

    A set bit marks a non-empty bucket in the lowest bitmap, and a non-zero word of the level below
    in each higher bitmap. Finding the minimum rank takes one find-first-set per level (three for a
    vocabulary of 50,000), regardless of the number of queued positions.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps: list[list[int]] = []
        while size > 1 or not self._bitmaps:
            size = -(-size // _WORD_BITS)
            self._bitmaps.append([0] * size)

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        ranges = pairwise(offsets.tolist())
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), ranges, strict=True
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit
