"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage, which is materialized as Parquet first,
so losing an executor recomputes at most part of one stage. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wayledger.llm.bpe import encode_texts
from wayledger.llm.corpus import store
from wayledger.llm.exact_dedup import drop_exact_duplicates
from wayledger.llm.jaccard_join import drop_near_duplicates
from wayledger.llm.mixing import mix_documents
from wayledger.llm.quality import drop_low_quality
from wayledger.llm.queries import (
    MIX,
    load_production_vocabulary,
    read_table,
    read_training_labels,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model, including those with null or blank text."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID.

    Null text is treated as empty. Rows with a null ID are dropped, and one row is kept per ID.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of near-duplicates.

    Null and blank texts never match and are kept. IDs are handled as in `remove_exact_copies`.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    A document appears once per epoch in which it is sampled, and the one that crosses a source's
    word budget is truncated. Null and blank texts are dropped. IDs are handled as in
    `remove_exact_copies`.
    """
    mixed_df = mix_documents(docs, MIX)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row; null text yields no tokens."""
    encoded_df = encode_texts(
        docs.select("doc_id", "source", "text"), load_production_vocabulary(spark)
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
