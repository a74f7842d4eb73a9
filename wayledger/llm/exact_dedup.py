"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries. Each distinct chunk gets an identifier that is
verified against its bytes, and two texts are equal when their manifests (the ordered identifier
lists in `recipe`) are equal. Chunk bytes are shuffled once, after map-side deduplication; documents
are grouped and joined only on manifests, which are about 1% of their size.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    min_by,
    posexplode_outer,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wayledger.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, sliding_uint64
from wayledger.llm.batches import Columns, map_texts
from wayledger.llm.corpus import prepare_documents, deduplicate_by_id, store
from wayledger.operators.joins import salted_lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROLLING_WINDOW = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and digest settings. These affect performance, never the result.

    After at least `shortest` bytes, a chunk ends where the rolling hash of its last eight bytes
    marks a boundary, on average every `spacing` bytes. Chunks are capped at `longest` bytes.
    """

    shortest: int = 512
    spacing: int = 2048
    longest: int = 16384
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not _ROLLING_WINDOW <= self.shortest <= self.longest:
            raise ValueError(
                f"chunk sizes must satisfy {_ROLLING_WINDOW} <= shortest <= longest"
            )


def find_exact_duplicates(
    docs: DataFrame,
    ignore: str = WHITE_SPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group documents whose texts are identical after removing the ASCII characters in `ignore`.

    Each group keeps the document with the most characters, breaking ties by smallest id. The
    result has one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and the
    `text_sha256` of the normalized text.

    Null text is treated as empty, so it matches any blank text. Texts of any length are compared
    in full. Null ids are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    chunked = map_texts(
        prepare_documents(docs),
        partial(_chunk_texts, ignore=ignore.encode("ascii"), chunking=chunking),
        "doc_id bigint, n_chars bigint, text_sha256 string, chunks array<binary>",
    )
    chunks = chunked.select(
        "doc_id",
        "n_chars",
        "text_sha256",
        posexplode_outer("chunks").alias("place", "chunk"),
    ).withColumn(
        "digest", shiftrightunsigned(xxhash64("chunk"), 64 - chunking.digest_bits)
    )
    manifests = store(
        _build_chunk_manifests(chunks, store(_find_hash_collisions(chunks)))
    )

    groups = manifests.groupBy("recipe").agg(
        min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    joined = salted_lookup(manifests, groups, "recipe", spread_by="doc_id")
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, ignore: str = WHITE_SPACE) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    duplicates = store(
        find_exact_duplicates(docs, ignore).filter(~col("kept")).select("doc_id")
    )
    return deduplicate_by_id(docs).join(duplicates, "doc_id", "left_anti")


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return the digests shared by multiple distinct chunks, compared byte by byte."""
    chunk_counts = chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    return chunk_counts.filter(col("count") > 1).select(
        "digest", lit(True).alias("is_ambiguous")
    )


def _build_chunk_manifests(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """List each document's chunk digests in order, adding the raw bytes where digests collide."""
    colliding_chunk = when(col("is_ambiguous"), col("chunk")).alias("chunk")
    return (
        chunks.join(collisions, "digest", "left")
        .groupBy("doc_id", "n_chars", "text_sha256")
        .agg(
            sort_array(collect_list(struct("place", "digest", colliding_chunk))).alias(
                "recipe"
            )
        )
    )


def _chunk_texts(
    docs: pa.RecordBatch, ignore: bytes, chunking: ChunkingConfig
) -> Columns:
    texts = [
        text.translate(None, ignore)
        for text in docs["text"].cast(pa.binary()).to_pylist()
    ]
    return {
        "doc_id": docs["doc_id"],
        "n_chars": pc.utf8_length(docs["text"]),
        "text_sha256": [sha256(text).hexdigest() for text in texts],
        "chunks": pa.array(
            content_defined_chunks(texts, chunking), pa.list_(pa.binary())
        ),
    }


def content_defined_chunks(
    texts: list[bytes], chunking: ChunkingConfig
) -> list[list[bytes]]:
    """Split each text into chunks whose boundaries depend only on that text."""
    data = b"".join(texts)
    hashes = sliding_uint64(np.frombuffer(data, np.uint8)) * GOLDEN_GAMMA
    candidates = (
        np.flatnonzero(hashes <= (2**64 - 1) // chunking.spacing) + _ROLLING_WINDOW
    )
    boundaries = [*candidates.tolist(), len(data) + chunking.longest]

    def split_range(start: int, stop: int) -> list[bytes]:
        chunks = []
        while start < stop:
            next_boundary = boundaries[
                bisect_left(boundaries, start + chunking.shortest)
            ]
            end = min(next_boundary, start + chunking.longest, stop)
            chunks.append(data[start:end])
            start = end
        return chunks

    offsets = lengths_to_offsets([len(text) for text in texts]).tolist()
    return [split_range(start, stop) for start, stop in pairwise(offsets)]
