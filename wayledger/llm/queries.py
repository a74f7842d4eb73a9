"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `pages` (page_id, url) and `embeddings` (vec_id, embedding). When an operator's output is
as large as the corpus, the job returns hashes of it so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from wayledger.llm.bpe import Vocabulary, read_vocabulary, round_trip
from wayledger.llm.corpus import SPACE
from wayledger.llm.exact_dedup import find_exact_duplicates
from wayledger.llm.jaccard_join import SimilarityConfig, similarity_components
from wayledger.llm.mixing import MixConfig, plan_mix
from wayledger.llm.neighbours import SearchConfig, nearest_neighbours
from wayledger.llm.pii import find_personal_data
from wayledger.llm.pii_candidates import HIGH_CONFIDENCE_KINDS
from wayledger.llm.quality import score_quality
from wayledger.llm.secret_scan import scan_for_secrets
from wayledger.llm.substring_dedup import remove_repeated_passages
from wayledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    make_glob_rule,
    classify_urls,
    sort_by_specificity,
    make_site_rule,
)

MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    make_site_rule(BLOCK, "net", "/"),
    make_site_rule(ALLOW, "example.net", "/en/"),
    make_site_rule(BLOCK, "example.com", "/de/"),
    make_site_rule(ALLOW, "org", "/fr/"),
)
# Fallback blocklists when no site rule matches: spam hostname keywords and binary file extensions.
SPAM_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
BINARY_SUFFIXES = ("apk", "dmg", "exe", "iso", "mp?", "zip")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the one third of documents held out for evaluating the quality model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labels that are not held out."""
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())


def load_production_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the BPE rank file from a URI or local directory, defaulting to $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_vocabulary(spark, f"{vocab_dir}/{RANK_FILE}")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a data mix at 150% of corpus size, with source weights 3, 1, 2 and at most 2 epochs."""
    return plan_mix(read_table(spark, tables_dir, "documents"), MIX)


def repeated_passages(
    spark: SparkSession, tables_dir: str, window: int = 20
) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, tables_dir, "documents"), window
    )
    single_spaced = trim(
        regexp_replace("kept_text", rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and hash both the token ids and the decoded text."""
    tokenized = round_trip(load_production_vocabulary(spark, tokenizer_dir)).alias(
        "coded"
    )
    docs = read_table(spark, tables_dir, "documents").select("doc_id", tokenized)
    decimal_ids = array_join(col("coded.token_ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        size("coded.token_ids").cast("bigint").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick the document to keep."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, or a fallback `pattern`."""
    patterns = [
        *(f"*{word}*{path}" for word in SPAM_HOST_WORDS for path in ("", "/**")),
        *(f"*/**.{suffix}" for suffix in BINARY_SUFFIXES),
    ]
    rules = [
        *sort_by_specificity(SITE_RULES),
        *(make_glob_rule(BLOCK, glob) for glob in patterns),
    ]
    verdicts = classify_urls(
        read_table(spark, tables_dir, "pages").select("page_id", "url"), rules
    )
    rule = col("rule")
    is_site_rule = rule.isin([site_rule.name for site_rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, rule).alias("rule"),
        "verdict",
        when(~is_site_rule, rule).alias("pattern"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality, training only on the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, read_training_labels(spark, tables_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, col("vec_id") % 100 == 0, k, config)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's PII as kind:start:end, and count and hash the high-confidence spans."""

    def format_spans(column: str) -> Column:
        entries = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("certain", lambda span: span.kind == kind)).cast("bigint")

    pii = find_personal_data(read_table(spark, tables_dir, "documents"))
    return pii.withColumn(
        "certain", F.filter("spans", lambda span: span.is_certain)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_KINDS),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def leaked_secrets(
    spark: SparkSession, tables_dir: str, findings_dir: str
) -> DataFrame:
    """Detect credentials in the documents using a random forest trained on labelled findings."""
    docs = read_table(spark, tables_dir, "documents")
    return scan_for_secrets(docs, spark.read.parquet(findings_dir))


def near_copies(
    spark: SparkSession, tables_dir: str, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return similarity_components(read_table(spark, tables_dir, "documents"), config)
