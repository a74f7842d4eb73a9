"""Word tokenization and shingling of a batch slice into flat arrays of 64-bit hashes.

Hashes depend only on content, so they are consistent across tasks without a shared vocabulary.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wayledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    is_run_start,
    concat_ranges,
    mix64,
)
from wayledger.llm.batches import utf8_bytes

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts. Word `i` is `data[start[i]:end[i]]`; `bounds` holds per-text word offsets."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


class ShingleBags(NamedTuple):
    """Each text's distinct shingle hashes (`names`) in ascending order, with their `counts`."""

    names: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, text_offsets = utf8_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    start = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    end = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, text_offsets))


def hash_words(words: Words) -> np.ndarray:
    """Hash every word in full, eight bytes at a time."""
    blocks = sliding_uint64(words.data)
    length = words.end - words.start
    hashes = mix64(blocks[words.start] & _LOW_BYTE_MASKS[np.minimum(length, 8)])

    long_word_idx = np.flatnonzero(length > 8)
    n_tail_blocks = (length[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_tail_blocks)
    offset = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[words.start[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(length[word_idx] - offset, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(tail_blocks) + offset.astype(np.uint64)))
    return mix64(hashes + length.astype(np.uint64))


def build_shingle_bags(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> ShingleBags:
    """Hash and count each text's `width`-word shingles. A shorter non-empty text is one shingle."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    pad_positions = np.append(
        np.repeat(offsets[1:], pad_lengths), np.full(width - 1, len(word_hashes))
    )
    padded = np.insert(word_hashes, pad_positions, 0)
    lengths = lengths + pad_lengths

    rolling_hashes = np.zeros(lengths.sum(), np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, 0)
    return _build_bags(
        mix64(rolling_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def _build_bags(hashes: np.ndarray, offsets: np.ndarray) -> ShingleBags:
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_boundary = np.append(is_run_start(hashes), True)
    is_boundary[offsets] = True
    run_starts = np.flatnonzero(is_boundary)
    return ShingleBags(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
