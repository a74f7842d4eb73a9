"""Blocking for the similarity join: small, overlapping blocks that cover every similar pair.

A single signature tree over the whole corpus would have saturated bitmaps near its root, so the
join builds one tree per block. Blocks are derived by prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006): with shingles ordered from rare to frequent, two similar sets must share a
shingle in their prefixes. That shingle assigns its documents to the block keyed by its *witness*,
the first document containing it. The shingles of a near-duplicate cluster have few distinct
witnesses, so each document lands in few blocks, and a unique document lands in none.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from wayledger.llm.arrays import run_offsets, mix64
from wayledger.llm.batches import (
    Columns,
    to_list_array,
    to_struct_array,
    map_groups,
    map_texts,
)
from wayledger.llm.corpus import store
from wayledger.llm.words import ShingleBags, build_shingle_bags, split_words, hash_words

_SLICE_BYTES = 2**22
# Target number of shingle occurrences per hash bucket. Buckets are counted one at a time.
_BUCKET_SHINGLES = 2**20
# The most frequent shingles would skew their buckets, so they are sent to every task instead.
# These set the maximum number of such shingles and their minimum document frequency.
_MOST_COMMON = 2**19
_COMMON_FROM = 1_000


class _FrequentShingles(NamedTuple):
    """Lookup table of the most frequent shingles, sorted by hash (`name`)."""

    name: np.ndarray
    documents: np.ndarray
    witness: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleBags:
    """Return the distinct `width`-word shingles of each text after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    return build_shingle_bags(hash_words(words), words.bounds, width)


def compute_shingle_stats(texts_df: DataFrame, width: int) -> DataFrame:
    """Materialize each document's `n_shingles` and the `popular` shingles shared in its batch."""
    schema = """doc_id bigint, n_shingles bigint,
        popular array<struct<name: bigint, documents: int, witness: bigint>>"""
    return store(
        map_texts(
            texts_df, partial(_compute_batch_stats, width=width), schema, _SLICE_BYTES
        )
    )


def build_candidate_blocks(
    texts_df: DataFrame, stats_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the members of each `witness` block with `doc_id`, `n_shingles` and `n_shared`."""
    common = _estimate_frequent_shingles(stats_df)
    buckets = (
        stats_df.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _BUCKET_SHINGLES + 1
    postings = map_texts(
        texts_df,
        partial(_build_postings, width=width, buckets=buckets, common=common),
        "bucket bigint, codes array<int>, doc_ids array<bigint>",
        _SLICE_BYTES,
    )
    shared_df = map_groups(
        postings.groupBy("bucket"),
        partial(_count_shared_shingles, common=common),
        "doc_id bigint, commonness int, witness bigint, shingles bigint",
    )
    counts_df = shared_df.groupBy("doc_id", "commonness", "witness").agg(
        F.sum("shingles").alias("n")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("commonness"), "witness"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prefix filter: two sets' entire overlap is at least as frequent as its rarest shingle.
    is_in_prefix = (
        col("as_common") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )
    return (
        counts_df.join(stats_df.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("as_common", F.sum("n").over(frequency_window))
        .withColumn("n_shared", F.sum("n").over(doc_window))
        .filter(is_in_prefix)
        .select("witness", "doc_id", "n_shingles", "n_shared")
        .distinct()
    )


def _compute_batch_stats(docs: pa.RecordBatch, width: int) -> Columns:
    """Count shingles per document and emit each popular shingle once per batch.

    The witness is the smallest `doc_id` containing the shingle. With an arbitrary witness, a
    near-duplicate cluster would have one block per member, and every member would join them all.
    """
    shingles = build_shingle_sets(docs["text"], width)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), np.diff(shingles.bounds))
    order = np.argsort(shingles.names)
    offsets = run_offsets(shingles.names[order])
    doc_freqs = np.zeros(len(order), np.int32)
    witnesses = np.zeros(len(order), np.int64)
    doc_freqs[order[offsets[:-1]]] = np.diff(offsets)
    witnesses[order[offsets[:-1]]] = np.minimum.reduceat(doc_ids[order], offsets[:-1])
    popular_idx = np.flatnonzero(doc_freqs > 2)
    popular = to_struct_array(
        name=shingles.names[popular_idx].view(np.int64),
        documents=doc_freqs[popular_idx],
        witness=witnesses[popular_idx],
    )
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": np.diff(shingles.bounds),
        "popular": to_list_array(popular, popular_idx.searchsorted(shingles.bounds)),
    }


def _estimate_frequent_shingles(stats_df: DataFrame) -> _FrequentShingles:
    """Estimate the most frequent shingles. Correctness only needs a consistent global ordering."""
    frequent_table = (
        stats_df.select(inline("popular"))
        .groupBy("name")
        .agg(F.sum("documents").alias("documents"), F.min("witness").alias("witness"))
        .filter(col("documents") >= _COMMON_FROM)
        .orderBy(desc("documents"), "name")
        .limit(_MOST_COMMON)
        .toArrow()
        .sort_by("name")
    )
    return _FrequentShingles(*(column.to_numpy() for column in frequent_table.columns))


def _build_postings(
    docs: pa.RecordBatch, width: int, buckets: int, common: _FrequentShingles
) -> Columns:
    """Pack shingle occurrences into one row per bucket.

    Within a bucket, a shingle is identified by a 31-bit hash code. Colliding shingles are counted
    together, which can only add candidates. A frequent shingle gets a negative code that encodes
    its index in `common`, and is bucketed by `doc_id` instead.
    """
    shingles = build_shingle_sets(docs["text"], width)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), np.diff(shingles.bounds))
    codes = (shingles.names % 2**31).astype(np.int32)
    bucket_keys = shingles.names >> 31
    common_idx = (
        pc.index_in(shingles.names.view(np.int64), pa.array(common.name))
        .fill_null(-1)
        .to_numpy()
    )
    is_common = common_idx >= 0
    codes[is_common], bucket_keys[is_common] = ~common_idx[is_common], mix64(
        doc_ids[is_common]
    )

    bucket_ids = (bucket_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "codes": to_list_array(codes[order], offsets),
        "doc_ids": to_list_array(doc_ids[order], offsets),
    }


def _count_shared_shingles(
    postings: pa.RecordBatch, common: _FrequentShingles
) -> Columns:
    """Count a bucket's shared shingles by document, frequency bin (`commonness`) and witness."""
    codes, doc_ids = (
        postings[name].flatten().to_numpy() for name in ("codes", "doc_ids")
    )
    order = np.argsort(codes)
    codes, doc_ids = codes[order], doc_ids[order]
    offsets = run_offsets(codes)
    doc_freqs = np.diff(offsets)
    witnesses = np.minimum.reduceat(doc_ids, offsets[:-1])
    common_idx = ~codes[offsets[:-1]]
    is_common = common_idx >= 0
    doc_freqs[is_common] = common.documents[common_idx[is_common]]
    witnesses[is_common] = common.witness[common_idx[is_common]]

    shingle_idx = np.repeat(np.arange(len(doc_freqs)), np.diff(offsets))
    is_shared = doc_freqs[shingle_idx] > 1
    shingle_idx = shingle_idx[is_shared]
    # Bin frequencies on a log scale, in steps of about 10%, to reduce the number of output groups.
    freq_bins = np.rint(8 * np.log2(doc_freqs[shingle_idx])).astype(np.int32)
    group_keys = {
        "doc_id": doc_ids[is_shared],
        "commonness": freq_bins,
        "witness": witnesses[shingle_idx],
    }
    grouped = pa.table(group_keys).group_by(list(group_keys), use_threads=False)
    counts = grouped.aggregate([([], "count_all")])
    return {name: counts[name] for name in group_keys} | {
        "shingles": counts["count_all"]
    }
