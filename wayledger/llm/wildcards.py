"""A bit-parallel automaton that matches many glob patterns at once (Shift-And with gaps).

`?` matches one character and `*` any number, but neither matches a slash. `**` matches anything,
and a backslash escapes the next character.

Each pattern uses one bit for its start state and one per literal byte or `?`. Patterns are packed
contiguously into as many 64-bit words as needed. Each input byte shifts all states by one and
applies that byte's transition mask; the state preceding a star also has a self-loop.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wayledger.llm.batches import utf8_bytes

_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_BYTES = np.arange(256)
_IS_SLASH = _BYTES == ord("/")
_CONTINUES_CHARACTER = _BYTES >> 6 == 0b10
# Number of 64-bit state words processed per batch.
_STATE_WORDS = 2**16


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Multi-pattern glob matcher that finds the first pattern matching an entire text."""

    def __init__(self, patterns: Sequence[str]):
        transitions = []
        self_loops = []
        start_states = []
        accept_states = []

        def add_state(byte_mask: np.ndarray) -> None:
            transitions.append(byte_mask)
            self_loops.append(np.zeros(256, bool))

        for pattern in patterns:
            start_states.append(len(transitions))
            add_state(np.zeros(256, bool))
            for token in _TOKEN_PATTERN.findall(pattern):
                if token in ("*", "**"):
                    self_loops[-1] |= ~_IS_SLASH | (token == "**")
                elif token == "?":
                    add_state(~_IS_SLASH & ~_CONTINUES_CHARACTER)
                    self_loops[-1] |= _CONTINUES_CHARACTER
                else:
                    for byte in token[-1].encode():
                        add_state(_BYTES == byte)
            accept_states.append(len(transitions) - 1)

        self._enters = _pack_bits(np.array(transitions, bool).reshape(-1, 256).T)
        self._stays = _pack_bits(np.array(self_loops, bool).reshape(-1, 256).T)
        self._initial = _pack_bits(
            np.isin(np.arange(len(transitions)), start_states)[None]
        )
        self._ends = np.array(accept_states, np.int64)

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each non-null text, or null."""
        data, offsets = utf8_bytes(texts)
        lengths = np.diff(offsets)
        length_order = np.argsort(-lengths)
        match_idx = np.zeros(len(texts), np.int32)
        batch_size = max(_STATE_WORDS // self._initial.size, 1)
        for batch_start in range(0, len(texts), batch_size):
            rows = length_order[batch_start : batch_start + batch_size]
            states = self._read(data, offsets[rows], lengths[rows])
            is_match = np.unpackbits(states.view(np.uint8), axis=1, bitorder="little")[
                :, self._ends
            ]
            match_idx[rows] = np.column_stack(
                [is_match, np.ones(len(rows), np.uint8)]
            ).argmax(axis=1)
        return pa.array(match_idx, mask=match_idx == len(self._ends))

    def _read(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over all texts in lockstep. Expects descending `lengths`."""
        states = self._initial.repeat(len(starts), axis=0)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for offset, count in enumerate(active_counts.tolist()):
            state = states[:count]
            byte = data[starts[:count] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:count] = shifted & self._enters[byte] | state & self._stays[byte]
        return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words, least significant bit first."""
    padded = np.pad(bits, ((0, 0), (0, 64 - bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
