"""Language-agnostic document features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from wayledger.llm.arrays import segment_sums, is_run_start
from wayledger.llm.batches import utf8_bytes
from wayledger.llm.words import build_shingle_bags, split_words, hash_words

_BYTE_CLASSES = {
    "symbols": bytes(range(128)),
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t\x0b\x0c\r",
    "line_breaks": b"\n",
    "full_stops": b".",
    "exclamations": b"!?",
    "punctuation": b",;:'\"()-",
}
FEATURES = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "log_words",
    "mean_word_bytes",
    "share_of_short_words",
    "share_of_capitalised_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_words",
    "share_of_repeated_trigrams",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURES` for each non-null text. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    word_hashes = hash_words(words)
    lengths = words.end - words.start
    n_bytes = np.diff(utf8_bytes(texts)[1])
    n_words = np.diff(words.bounds)

    byte_class = _build_byte_class_lookup()[words.data]
    bin_idx = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), n_bytes) + byte_class
    )
    class_counts = np.bincount(
        bin_idx, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)
    is_capitalised = byte_class[words.start] == list(_BYTE_CLASSES).index("capitals")
    is_consecutive_repeat = np.append(~is_run_start(word_hashes), False)
    is_consecutive_repeat[words.bounds] = False

    unigrams, trigrams = (
        build_shingle_bags(word_hashes, words.bounds, width) for width in (1, 3)
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(unigrams.bounds))
    np.maximum.at(top_word_counts, text_idx, unigrams.counts)
    word_feature_totals = [
        segment_sums(lengths, words.bounds),
        segment_sums(lengths <= 3, words.bounds),
        segment_sums(is_capitalised, words.bounds),
        top_word_counts,
        segment_sums(is_consecutive_repeat, words.bounds),
        segment_sums(unigrams.counts - 1, unigrams.bounds),
        segment_sums(trigrams.counts - 1, trigrams.bounds),
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            np.log1p(n_words),
            np.column_stack(word_feature_totals) / np.maximum(n_words, 1)[:, None],
        ]
    )


def _build_byte_class_lookup() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        classes[list(byte_values)] = class_id
    return classes
