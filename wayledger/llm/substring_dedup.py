"""Substring deduplication based on the symbols of a recompression grammar.

The *anchor* of a window is one of its high-level interior symbols; equal windows have equal anchors.
Consecutive windows around one anchor form a *span*; there is about one span per seven words.

1. Spans are grouped by anchor across the corpus. A span with a unique anchor has no duplicates.
   A span with the same symbol sequence as an earlier one consists entirely of duplicates.
2. Windows are fingerprinted and compared individually only where an anchor occurs in different
   contexts, which finds the exact boundaries of the duplicates.

Two passages are equal when both their 64-bit anchors and 64-bit fingerprints (`spelling`) match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    flatten,
    lag,
    size,
    struct,
    when,
)

from wayledger.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from wayledger.llm.batches import (
    Columns,
    to_list_array,
    to_struct_array,
    map_batches,
    map_texts,
    slice_by_bytes,
    utf8_bytes,
)
from wayledger.llm.corpus import prepare_documents, store
from wayledger.llm.recompression import Grammar
from wayledger.llm.words import Words, split_words, hash_words

_SPAN_SCHEMA = """
    anchor bigint, spelling bigint, doc_id bigint, start int, windows int,
    is_repeat boolean, is_contested boolean, is_delegate boolean
"""
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: int, end: int>>, kept_text string
"""


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word inside a run of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are compared exactly, and
    windows are evaluated on the original text, before any removal. The result has one row per
    document: `doc_id`, `n_words`, `n_removed`, the `removed` ranges of word positions
    (end exclusive) and `kept_text`, in which the remaining words keep their trailing whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null
    id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    texts_df = prepare_documents(docs)
    is_repeat = col("is_repeat")
    span = struct("start", "windows")

    spans_df = _flag_duplicate_spans(
        texts_df, partial(_extract_spans, window=window), ["anchor"]
    )
    doc_spans_df = store(
        spans_df.filter(is_repeat | col("is_contested"))
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_repeat, span)).alias("repeats"),
            collect_list(when(~is_repeat, span)).alias("contested"),
        )
    )
    # Both consumers of this join reuse the same exchange, so the texts are shuffled only once.
    joined_df = texts_df.join(doc_spans_df, "doc_id", "left")
    ambiguous_df = joined_df.filter(size("contested") > 0).drop("repeats")
    windows_df = _flag_duplicate_spans(
        ambiguous_df,
        partial(_split_ambiguous_spans, window=window),
        ["spelling", "anchor"],
    )
    window_repeats_df = (
        windows_df.filter(is_repeat)
        .groupBy("doc_id")
        .agg(collect_list(span).alias("further"))
    )
    repeats = flatten(array_compact(array("repeats", "further"))).alias("repeats")
    flagged_df = joined_df.join(window_repeats_df, "doc_id", "left").select(
        "doc_id", "text", repeats
    )
    return map_texts(
        flagged_df, partial(_remove_duplicate_ranges, window=window), _RESULT_SCHEMA
    )


def _flag_duplicate_spans(
    docs: DataFrame,
    stretches_of: Callable[[pa.RecordBatch], Columns],
    keys: Sequence[str],
) -> DataFrame:
    """Flag duplicate and ambiguous spans within each group of `keys`.

    `is_repeat` marks spans whose fingerprint occurred earlier, and `is_contested` those whose group
    has several fingerprints. Each batch is compared locally first, and only one representative per
    group is compared globally; the rest are salted by document. This avoids skew on common passages.
    """
    # Batches must be deterministic, or a retried task would choose different representatives.
    docs = docs.sortWithinPartitions("doc_id")
    flagged_df = map_batches(
        docs, partial(_flag_duplicates_in_batch, stretches_of, keys), _SPAN_SCHEMA
    )
    salt = when(~col("is_delegate"), col("doc_id"))
    ordered_window = Window.partitionBy(*keys, "home").orderBy(
        "spelling", "doc_id", "start"
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_repeat = col("is_repeat") | lag("spelling").over(ordered_window).eqNullSafe(
        col("spelling")
    )
    fingerprints_differ = F.min("spelling").over(group_window) != F.max(
        "spelling"
    ).over(group_window)
    return flagged_df.withColumn("home", salt).select(
        "doc_id",
        "start",
        "windows",
        is_repeat.alias("is_repeat"),
        (F.max("is_contested").over(group_window) | fingerprints_differ).alias(
            "is_contested"
        ),
    )


def _flag_duplicates_in_batch(
    stretches_of: Callable[[pa.RecordBatch], Columns],
    keys: Sequence[str],
    docs: pa.RecordBatch,
) -> Iterator[Columns]:
    spans = pa.concat_tables(
        pa.table(stretches_of(docs[chunk])) for chunk in slice_by_bytes(docs["text"])
    )
    spans = spans.combine_chunks().sort_by(
        [(name, "ascending") for name in ("anchor", "spelling", "doc_id", "start")]
    )
    columns = {name: spans[name].to_numpy() for name in spans.column_names}
    is_first = is_run_start(columns["anchor"], columns["spelling"])
    group_keys = [columns[key] for key in keys]
    group_offsets = run_offsets(*group_keys)
    yield columns | {
        "is_repeat": ~is_first,
        "is_contested": np.repeat(
            segment_sums(is_first, group_offsets) > 1, np.diff(group_offsets)
        ),
        "is_delegate": is_run_start(*group_keys),
    }


def _extract_spans(docs: pa.RecordBatch, window: int) -> Columns:
    words = split_words(docs["text"])
    grammar = Grammar(hash_words(words), window)
    n_windows = np.maximum(np.diff(words.bounds) - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    doc_idx = np.repeat(np.arange(len(docs)), n_windows)
    anchor, occurrence = grammar.anchors(starts)
    span_offsets = run_offsets(occurrence)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    return {
        "anchor": anchor[first].view(np.int64),
        "spelling": grammar.spell(starts[first], starts[last] + window).view(np.int64),
        "doc_id": docs["doc_id"].to_numpy()[doc_idx[first]],
        "start": (starts[first] - words.bounds[doc_idx[first]]).astype(np.int32),
        "windows": np.diff(span_offsets).astype(np.int32),
    }


def _split_ambiguous_spans(docs: pa.RecordBatch, window: int) -> Columns:
    """Split ambiguous spans into single windows, recompressing only the words in those spans."""
    words = split_words(docs["text"])
    doc_idx, start, n_windows = _flatten_spans(docs["contested"])
    lengths = n_windows + window - 1
    word_idx = concat_ranges(words.bounds[doc_idx] + start, lengths)
    passages = Words(
        words.data,
        words.start[word_idx],
        words.end[word_idx],
        lengths_to_offsets(lengths),
    )
    grammar = Grammar(hash_words(passages), window)
    starts = concat_ranges(passages.bounds[:-1], n_windows)
    return {
        "anchor": grammar.anchors(starts)[0].view(np.int64),
        "spelling": grammar.spell(starts, starts + window).view(np.int64),
        "doc_id": np.repeat(docs["doc_id"].to_numpy()[doc_idx], n_windows),
        "start": concat_ranges(start, n_windows).astype(np.int32),
        "windows": np.ones(len(starts), np.int32),
    }


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and window count of each span in a list column."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    start, n_windows = (field.to_numpy() for field in spans.flatten().flatten())
    return np.repeat(np.arange(len(spans)), counts), start, n_windows


def _remove_duplicate_ranges(docs: pa.RecordBatch, window: int) -> Columns:
    words = split_words(docs["text"])
    text_offsets = utf8_bytes(docs["text"])[1]
    doc_idx, start, n_windows = _flatten_spans(docs["repeats"])
    start = words.bounds[doc_idx] + start
    doc_idx, start, end = _merge_ranges(doc_idx, start, start + n_windows + window - 1)
    range_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))

    first_byte = words.start[start]
    end_byte = np.minimum(
        np.append(words.start, len(words.data))[end], text_offsets[doc_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([first_byte, end_byte]).ravel(), text_offsets[-1:]]
    )
    output_bytes = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    output_offsets = (
        text_offsets - lengths_to_offsets(end_byte - first_byte)[range_offsets]
    )
    removed_ranges = to_struct_array(
        start=start - words.bounds[doc_idx], end=end - words.bounds[doc_idx]
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.bounds),
        "n_removed": segment_sums(end - start, range_offsets),
        "removed": to_list_array(removed_ranges, range_offsets),
        "kept_text": pa.LargeStringArray.from_buffers(
            len(docs), pa.py_buffer(output_offsets), pa.py_buffer(output_bytes)
        ),
    }


def _merge_ranges(
    doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per document. Assumes no range contains another."""
    order = np.argsort(start)
    doc_idx = doc_idx[order]
    start = start[order]
    end = end[order]
    is_range_start = is_run_start(doc_idx) | (start > np.roll(end, 1))
    return (
        doc_idx[is_range_start],
        start[is_range_start],
        end[np.roll(is_range_start, -1)],
    )
