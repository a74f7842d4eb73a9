"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "naïve 東京 🙂\u00a0x",
    "nul\x00 nul",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row size taken count score features strength quality weight before place digest recipe witness
    component_id kept spans token_ids host rule point positions start value pos _salt _range
""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create documents with sequential IDs from 0, shuffled across `num_partitions` partitions."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return create_documents_df(spark, rows).repartition(num_partitions)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text, source)` tuples."""
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a dotted name and a map column."""
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Sample words uniformly, with replacement, from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(3)
        )
    return words
