"""Exact sets of integer ids, stored as bitmaps with 64 ids per row.

Each row covers a `block` of 64 consecutive ids, and its `mask` has a bit set for each member. Ids
are mostly sequential, so a bitmap has up to 64 times fewer rows than a list of ids. This lets much
larger sets be broadcast and reduces shuffle cost for those above the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, isnotnull, shiftright

from wayledger.functions.bits import single_bit
from wayledger.operators.joins import salted_lookup
from wayledger.operators.reshape import union_all


def build_id_bitmap(df: DataFrame, id_col: str, **extra_dfs: DataFrame) -> DataFrame:
    """Build a bitmap from the non-null values of an integer column.

    Each keyword adds a named mask from another DataFrame's `id_col`, so one join checks every set.
    """
    dfs_by_mask = {"mask": df, **extra_dfs}
    bits = union_all(
        source_df.filter(isnotnull(id_col))
        .select(*block_and_bit(id_col))
        .toDF("block", name)
        for name, source_df in dfs_by_mask.items()
    )
    return bits.groupBy("block").agg(
        *(bit_or(name).alias(name) for name in dfs_by_mask)
    )


def flag_members(
    df: DataFrame,
    id_col: str,
    bitmap: DataFrame,
    *flags: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add non-null `flags`, one per mask in `bitmap`, indicating whether `id_col` is in that set.

    Rows with a hot or null id are salted by their other ids. When checking several columns in
    sequence, pass the initial DataFrame as `origin`; see `salted_lookup`.
    """
    block, bit = block_and_bit(id_col)
    masks = dict(zip(flags, bitmap.columns[1:]))
    lookup_df = bitmap.select("block", *masks.values()).toDF("_block", *masks)
    salt_cols = [
        name for name, dtype in df.dtypes if dtype == "bigint" or name == id_col
    ]
    keyed_df = df.withColumn("_block", block)
    origin = None if origin is None else origin.withColumn("_block", block)
    joined = salted_lookup(
        keyed_df, lookup_df, "_block", salt_cols, "left", origin=origin
    )
    flag_exprs = (
        (col(flag).bitwiseAND(bit) != 0).eqNullSafe(True).alias(flag) for flag in masks
    )
    return joined.select(*df.columns, *flag_exprs)


def block_and_bit(id_col: str) -> tuple[Column, Column]:
    """Return an id's `block` and its `bit` in that block's mask."""
    bit = single_bit(col(id_col).bitwiseAND(63))
    return shiftright(id_col, 6).alias("block"), bit.alias("bit")
