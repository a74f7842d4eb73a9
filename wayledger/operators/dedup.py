"""Deduplicate to one row per key, using an explicit ordering rather than physical row order.

These use aggregations instead of windows: partial aggregation reduces a hot key to one row per
task before the shuffle, and columns that are unused downstream are pruned from the scan.
Rows with the same key and `order_by` value must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggs: Column
) -> DataFrame:
    """Keep the row with the lowest `order_by` value per key, treating null keys as equal.

    `aggs` are additional aggregates over all of the key's rows, aliased by keyword.
    """
    return _deduplicate(df, keys, order_by, min_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggs: Column
) -> DataFrame:
    """Keep the row with the highest `order_by` value per key; otherwise like `first_per_key`."""
    return _deduplicate(df, keys, order_by, max_by, aggs)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
    aggs: dict[str, Column],
) -> DataFrame:
    value_aggs = {
        name: agg_func(name, order_by) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (value_aggs | aggs).items())
    )
