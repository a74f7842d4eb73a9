"""Exact row numbering and ranking, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from wayledger.operators.joins import salted_lookup
from wayledger.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
# Slices ending at or before this row use a top-k query, which avoids a shuffle.
_TOP_K_ROWS = 1_000


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_col`. `order_by` must have no ties.

    Rows are range-partitioned, sorted and numbered per partition, then materialized so the numbers
    are stable across retries. Only the partition sizes are collected, to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))
    local_index = col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return indexed.select(
        *df.columns,
        (_partition_offset(indexed) + local_index + start).alias(output_col),
    )


def _partition_offset(indexed: DataFrame) -> Column:
    """Return an expression for the total number of rows in all preceding partitions."""
    if len(indexed.inputFiles()) <= 1:
        return lit(0)
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    return get(lit(list(accumulate(preceding_sizes, initial=0))), partition_id)


def number_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    **aggs: Column,
) -> DataFrame:
    """Number each group's rows from 1, treating null keys as equal.

    Unlike a window function, this spreads a large group across tasks: rows are numbered globally in
    group order, then offset by each group's first row number. `aggs` are group-level aggregates
    added to every row, aliased by keyword.
    """
    numbered = number_rows(df, [*keys, *order_by], "_number")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"),
        *(expr.alias(alias) for alias, expr in aggs.items()),
    )
    row_number = (col("_number") - col("_first") + 1).alias(output_col)
    joined = salted_lookup(
        numbered, group_stats, keys, spread_by="_number", match_nulls=True
    )
    return joined.select(*df.columns, row_number, *aggs)


def first_seen(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return each distinct `key`, including null, with its minimum `order_by` as `first_seen`."""
    return df.groupBy(key).agg(F.min(order_by).alias("first_seen"))


def assign_dense_ids(
    keys_df: DataFrame, key: str, id_col: str, existing: DataFrame | None = None
) -> DataFrame:
    """Add consecutive ids as `id_col` in `first_seen` order. `keys_df` has one row per `key`.

    `existing` holds previously assigned keys and their ids. Those keys are excluded from the result,
    and new ids continue after the current maximum. Null is treated as a regular key.
    """
    max_id_row = (
        None
        if existing is None
        else existing.select(id_col).orderBy(desc(id_col)).first()
    )
    if max_id_row is None:
        return number_rows(keys_df, ["first_seen"], id_col)
    existing_keys = existing.select(col(key).alias("_taken"))
    new_keys = keys_df.join(
        existing_keys, col(key).eqNullSafe(col("_taken")), "left_anti"
    )
    return number_rows(new_keys, ["first_seen"], id_col, start=max_id_row[id_col] + 1)


def slice_rows(
    df: DataFrame, order_by: str, first: int, last: int, output_col: str
) -> DataFrame:
    """Return rows `first` to `last` (1-based, inclusive) by `order_by`, numbered in `output_col`."""
    if not 1 <= first <= last:
        raise ValueError(
            f"positions must satisfy 1 <= first <= last, got {first} and {last}"
        )
    if last <= _TOP_K_ROWS:
        row_number = F.row_number().over(Window.orderBy(order_by)).cast("bigint")
        numbered = df.orderBy(order_by).limit(last).withColumn(output_col, row_number)
    else:
        numbered = number_rows(df, [order_by], output_col)
    return numbered.filter(col(output_col).between(first, last))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Keep the top `limit` rows per group, ranked from 1 as `place`. `order_by` must have no ties.

    Because the filter directly follows `row_number`, Spark pushes the limit below the shuffle, so
    each task shuffles at most `limit` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
