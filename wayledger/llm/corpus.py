"""Shared conventions for document ids, text and word boundaries.

Row-wise operators return a result for every row, regardless of its id. Operators that compare
documents refer to them by id, and first pass their input through `deduplicate_by_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_count,
    struct,
    to_json,
)

from wayledger.sources.scratch import materialize

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{NON_SPACE}+")).cast("bigint")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row with the greatest `order_col` is kept; the other columns break ties. Only the ids are
    shuffled unless there are duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    packed = df.select(id_col, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row")))
    return packed.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Return each document's bigint `doc_id` and non-null `text`; see `deduplicate_by_id`."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return deduplicate_by_id(docs.select(doc_id, "text")).withColumn(
        "text", sanitize_text()
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and have Spark delete its shuffle files.

    Shuffle files can be as large as the corpus, and would otherwise fill the executors' disks
    until garbage collection happens to trigger their cleanup.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
