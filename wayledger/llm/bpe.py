"""Byte-level BPE encoding and decoding with a given vocabulary.

Each task splits its texts into pre-tokens, deduplicates them and stores their bytes in one linked
list. Mergeable adjacent pairs are queued in a `RankQueue`; the lowest-rank bucket is merged as a
batch, skipping entries made stale by earlier merges. Runtime is close to linear in the number of
bytes, even for a multi-megabyte pre-token. No shuffle is required.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wayledger.llm.arrays import lengths_to_offsets
from wayledger.llm.batches import (
    to_list_array,
    to_struct_array,
    release_working_memory,
    make_text_udf,
    utf8_bytes,
)
from wayledger.llm.corpus import sanitize_text
from wayledger.llm.rank_queue import RankQueue

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode version tiktoken uses to classify letters and digits; newer characters count as symbols.
UNICODE_VERSION = "16.0"
# Exclusive upper bound on token ids, which limits the vocabulary sent to every executor.
MAX_TOKENS = 2**20

# Larger slices put more text in one queue, so fewer pre-tokens are merged more than once.
_SLICE_BYTES = 2**23
_NONE = -1


class Vocabulary:
    """A BPE vocabulary in which each token's id is also its merge rank.

    `pattern` is the pre-tokenization regex. It treats the characters in `as_symbols` as symbols.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        as_symbols: str = "",
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"ranks must be distinct numbers from 0 to {MAX_TOKENS - 1}"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._as_symbols = frozenset(as_symbols)
        self.tokens = pa.array(map(id_to_token.get, range(max(ids) + 1)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] * MAX_TOKENS + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._ranks = np.array([*merges, (MAX_TOKENS**2, _NONE)]).T.copy()

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        if text.isascii() or self._as_symbols.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        masked = "".join(
            "\ufffd" if char in self._as_symbols else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the id of the token formed by merging two tokens, or -1 if there is none."""
        pair_keys = np.int64(MAX_TOKENS) * left | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], _NONE)


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file with one base64-encoded token and its rank per line.

    A local path only needs to exist on the driver; a URI is read through Spark.
    """
    if "://" in path:
        lines = [
            row.value for row in spark.read.text(path).limit(MAX_TOKENS + 1).collect()
        ]
    else:
        lines = Path(path).read_text(encoding="ascii").splitlines()
    entries = (line.split() for line in lines if line.strip())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return Vocabulary(
        ranks, pattern, as_symbols=letters_added_after(spark, UNICODE_VERSION)
    )


def letters_added_after(spark: SparkSession, version: str) -> str:
    """Return the letters and digits known to `regex` that were added after a Unicode version.

    Treating them as symbols keeps token ids stable across `regex` versions.
    """
    newer_chars = spark._jvm.com.ibm.icu.text.UnicodeSet(
        f"[:Age={version}:]"
    ).complement()
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    letters = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    return "".join(re.findall(f"{newer_chars.toPattern(True)}+", letters))


def encode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids`, the encoding of the full `text` without special tokens.

    Null text is treated as empty and has no tokens. Every row is encoded regardless of its id,
    including duplicates. Other columns are preserved.
    """
    encode_udf = make_text_udf(partial(encode, vocabulary), "array<int>", _SLICE_BYTES)
    return df.withColumn("token_ids", encode_udf(sanitize_text()))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decode(vocabulary, token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(vocabulary: Vocabulary) -> Column:
    """Encode and decode `text` in one UDF, returning a struct of `token_ids` and `decoded`."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encode(vocabulary, texts)
        return to_struct_array(
            token_ids=token_ids, decoded=decode(vocabulary, token_ids)
        )

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return make_text_udf(encode_and_decode, return_type, _SLICE_BYTES)(sanitize_text())


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode an Arrow array of non-null texts into an array of token id lists."""
    pre_tokens, offsets = _pre_tokenize(vocabulary, texts)
    # The steps alternate between Arrow and NumPy, so their peak memory would otherwise add up.
    release_working_memory()
    distinct_encodings = _TokenList(vocabulary, pre_tokens.dictionary).merged()
    release_working_memory()
    encodings = distinct_encodings.take(pre_tokens.indices)
    return to_list_array(encodings.values, encodings.offsets.to_numpy()[offsets])


def decode(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    """Decode an Arrow array of token id lists into a binary array."""
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    tokens = vocabulary.tokens.take(pc.if_else(in_range, ids, None))
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        token_ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
    )


def _pre_tokenize(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts and each text's offsets into them."""
    per_text = [
        pa.array(vocabulary.split(text), pa.string()) for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(pre_tokens) for pre_tokens in per_text])
    return pa.concat_arrays(per_text).cast(pa.binary()).dictionary_encode(), offsets


class _TokenList:
    """A doubly linked list of the tokens in many pre-tokens, indexed by first byte position.

    Both ends of each pre-token link to a sentinel in the last position, which never merges.
    `_rank` holds each token's merge rank with its successor; a queue entry that differs is stale.
    """

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        data, self._bounds = utf8_bytes(pre_tokens)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        self._vocabulary = vocabulary
        self._token = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self._next = positions + 1
        self._previous = positions - 1
        self._next[self._bounds[1:] - 1] = self._previous[self._bounds[:-1]] = len(data)

        byte_pair_ranks = vocabulary.rank_of(
            vocabulary.byte_ids[:, None], vocabulary.byte_ids
        )
        self._rank = np.full(len(positions), _NONE, np.int32)
        self._rank[:-2] = byte_pair_ranks.astype(np.int32)[data[:-1], data[1:]]
        self._rank[self._bounds[1:] - 1] = _NONE

        # An in-vocabulary pre-token maps directly to its id, even if merging would differ.
        direct_ids = (
            pc.index_in(pre_tokens, vocabulary.tokens).fill_null(_NONE).to_numpy()
        )
        in_vocab = direct_ids != _NONE
        in_vocab_positions = np.flatnonzero(np.repeat(in_vocab, np.diff(self._bounds)))
        self._token[in_vocab_positions] = self._rank[in_vocab_positions] = _NONE
        self._token[self._bounds[:-1][in_vocab]] = direct_ids[in_vocab]

        self._queue = RankQueue(len(vocabulary.tokens))
        self._enqueue(positions)

    def merged(self) -> pa.Array:
        """Apply merges in rank order, leftmost first, and return each pre-token's token ids."""
        while self._queue:
            rank, positions = self._queue.pop()
            positions = positions[self._rank[positions] == rank]
            if len(positions):
                self._merge(rank, self._without_overlaps(np.sort(positions)))
        token_positions = np.flatnonzero(self._token != _NONE)
        return to_list_array(
            self._token[token_positions], token_positions.searchsorted(self._bounds)
        )

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs (e.g. "aaaa")."""
        overlaps = self._next[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left[(indices - run_start) % 2 == 0]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self._next[left]
        before = self._previous[left]
        after = self._next[right]
        token_before = self._token[before]
        follows_merge = np.flatnonzero(before[1:] == right[:-1]) + 1
        before[follows_merge], token_before[follows_merge] = (
            left[follows_merge - 1],
            rank,
        )
        rank_before = self._vocabulary.rank_of(token_before, rank)
        rank_after = self._vocabulary.rank_of(rank, self._token[after])

        # If a merge creates a lower-rank pair, that pair goes first; defer the rest of the bucket.
        min_rank = np.minimum(rank_before.view(np.uint64), rank_after.view(np.uint64))
        preempting = np.flatnonzero(min_rank < rank)
        batch = slice(preempting[0] + 1 if len(preempting) else None)

        self._token[left[batch]] = rank
        self._token[right[batch]] = self._rank[right[batch]] = _NONE
        self._next[left[batch]], self._previous[after[batch]] = (
            after[batch],
            left[batch],
        )
        self._rank[left[batch]] = rank_after[batch]
        self._rank[before[batch]] = rank_before[batch]
        before[follows_merge] = len(self._token) - 1
        deferred = right[self._rank[right] == rank]
        self._enqueue(np.concatenate([left, before[batch], deferred]))

    def _enqueue(self, positions: np.ndarray) -> None:
        positions = positions[self._rank[positions] != _NONE]
        if len(positions):
            self._queue.push(self._rank[positions], positions)
