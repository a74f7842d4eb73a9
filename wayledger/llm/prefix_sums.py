"""Prefix sums within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from wayledger.llm.corpus import store
from wayledger.operators.joins import lookup


def prefix_sums(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    key_attrs_df: DataFrame | None = None,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per key, ordered by `order_cols`.

    The ordering must have no ties. Rows are range-partitioned to spread a large key over many
    tasks, then materialized so the partitions stay fixed after a failure. Each partition is summed
    independently and offset by the totals of the preceding ones. `key_attrs_df`, which has one row
    per key, is joined to these offsets, so adding its columns also avoids skew. Null is a valid key.
    """
    partitioned_df = df.repartitionByRange(key_col, *order_cols)
    materialized_df = store(partitioned_df.withColumn("_range", spark_partition_id()))
    join_key = struct(key_col, "_range").alias("_section")

    totals_df = materialized_df.groupBy(key_col, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    offsets_df = totals_df.select(
        key_col,
        join_key,
        _exclusive_running_sum("_total", key_col, ["_range"]).alias("before"),
    )
    if key_attrs_df is not None:
        offsets_df = lookup(offsets_df, key_attrs_df, key_col, match_nulls=True)
    joined_df = lookup(
        materialized_df.select(*df.columns, join_key),
        offsets_df.drop(key_col),
        "_section",
    )
    prefix_sum = col("before") + _exclusive_running_sum(
        value_col, "_section", order_cols
    )
    return joined_df.withColumn("before", prefix_sum).drop("_section")


def _exclusive_running_sum(
    value_col: str, partition_col: str, order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)
