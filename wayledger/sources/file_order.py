"""Sequential record numbers for files that have no row number column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from wayledger.operators.joins import lookup
from wayledger.sources.scratch import materialize


def file_position_columns() -> list[Column]:
    """Return the columns `number_records` requires. Select them directly from a file scan."""
    # The path is a URI, so escape "+" to keep url_decode from turning it into a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    split = struct(path.alias("path"), col("_metadata.file_block_start").alias("start"))
    return [split.alias("_split"), monotonically_increasing_id().alias("_counter")]


def number_records(df: DataFrame, output_column: str) -> DataFrame:
    """Number records from 1 by file name and position, regardless of how the files are split.

    Each task assigns consecutive ids within a split as it reads. Materializing the records makes
    these ids stable, and each split is then offset by the row count of the preceding splits. The
    records themselves are not shuffled.
    """
    materialized_df = materialize(df)
    split_stats_df = materialized_df.groupBy("_split").agg(
        count("*").alias("size"), F.max("_counter").alias("last")
    )
    # This unpartitioned window holds only one row per input split, like the scan plan itself.
    offset = F.sum("size").over(Window.orderBy("_split")) - col("last")
    offsets_df = materialize(split_stats_df.select("_split", offset.alias("_shift")))
    numbered_df = lookup(materialized_df, offsets_df, "_split").withColumn(
        output_column, col("_counter") + col("_shift")
    )
    return numbered_df.drop("_split", "_counter", "_shift")
