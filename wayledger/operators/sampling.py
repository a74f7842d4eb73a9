"""Deterministic sampling and random assignment.

Results come from hashing the row's key with a seed. Unlike `rand`, this doesn't depend on input
order or partitioning, so a retried task produces the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pmod, xxhash64


def _hash_key(key: str, seed: int, namespace: str) -> Column:
    """Hash a key; `namespace` keeps samples and assignments with the same seed independent."""
    return xxhash64(lit(namespace), lit(seed).cast("bigint"), key)


def choose(values: Sequence[str | int | float], key: str, seed: int) -> Column:
    """Choose one of `values` for each key with uniform probability."""
    index = pmod(_hash_key(key, seed, "choose"), lit(len(values))).cast("int")
    return get(lit(list(values)), index)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement, or all if there are fewer. `key` must be unique."""
    return df.orderBy(_hash_key(key, seed, "sample"), key).limit(size)
