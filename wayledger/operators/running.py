"""Distributed running totals (prefix sums) over groups of any size.

A window is only safe if its partitions are known to be small. Positions are distinct integers, so
dropping their low bits splits a group into blocks of bounded size. Each block is summed
independently, and the block sums are accumulated recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

# An input block has at most 2**14 rows; higher levels have at most 2**25 sums per window partition.
_ROW_BITS = 14
_SUM_BITS = 25


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    amount: str,
    position_bits: int = 64,
) -> DataFrame:
    """Add the exclusive prefix sum of `amount` as `total_before` and its full sum as `grand_total`.

    Both are computed per group of `keys`, treating nulls as equal. `position` must be a non-null
    integer, unique within its group. If it fits in fewer than 64 bits, setting `position_bits` can
    save a level of recursion.
    """
    keyed_df = df.withColumn("_group", struct(*keys))
    totals = _accumulate(
        keyed_df, ["_group"], position, amount, position_bits, _ROW_BITS
    )
    return totals.drop("_group")


def _accumulate(
    df: DataFrame,
    keys: list[str],
    position: str,
    amount: str,
    bits: int,
    block_bits: int,
) -> DataFrame:
    if bits <= block_bits:
        return df.withColumns(
            {
                "total_before": _exclusive_prefix_sum(amount, keys, position),
                "grand_total": F.sum(amount).over(Window.partitionBy(*keys)),
            }
        )
    block_col = f"_block_{bits}"
    keyed_df = df.withColumn(block_col, shiftright(position, block_bits))
    block_sums = keyed_df.groupBy(*keys, block_col).agg(F.sum(amount).alias("_sum"))
    offsets = _accumulate(
        block_sums, keys, block_col, "_sum", bits - block_bits, _SUM_BITS
    ).drop("_sum")
    local_prefix_sum = _exclusive_prefix_sum(amount, [*keys, block_col], position)
    return (
        keyed_df.join(offsets, [*keys, block_col], "left")
        .withColumn("total_before", col("total_before") + local_prefix_sum)
        .drop(block_col)
    )


def _exclusive_prefix_sum(amount: str, keys: Sequence[str], position: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(position)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        amount
    )
