"""Many-to-one joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_SAMPLE_MODULUS = 127


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Attach to `rows` the other columns of `table`, which has at most one row per key.

    `on` names the key columns, or maps their names in `rows` to those in `table`. With
    `match_nulls`, a null key finds the row with a null key.

    No broadcast is forced: Spark broadcasts `table` if its size allows, and filters on a key reach
    both sides. Where a key is known to be hot, use `salted_lookup`.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in _as_list(on)}
    aliases = {name: f"_theirs_{name}" for name in on.values()}
    equal = equal_null if match_nulls else eq
    conditions = [equal(col(left), col(aliases[right])) for left, right in on.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt(df: DataFrame, *columns: str) -> Column:
    """Hash `columns` into a deterministic salt, with as many buckets as shuffle partitions."""
    return pmod(xxhash64(*columns), lit(_get_shuffle_partitions(df))).cast("int")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Do a `lookup` in which the rows of a hot key are spread over the tasks by other columns.

    Only the heaviest keys are salted, and only their rows of `table` are copied. To find them, the
    keys of `rows` are read a second time. A table that Spark will broadcast needs none of this.

    That search is part of the plan, which therefore triples with each lookup of a chain. A chain
    passes the rows that it starts from as `origin`: their heaviest keys are then fetched at once,
    and the plan holds `rows` a single time. The key must be one column for that.
    """
    if _fits_broadcast(lookup_df):
        return lookup(df, lookup_df, on, how, match_nulls=match_nulls)
    keys = _as_list(on)
    row_hash = xxhash64(*_as_list(spread_by))
    if origin is None:
        hot_keys = broadcast(_find_hot_keys(df, keys, row_hash))
        num_buckets = coalesce("_lots", lit(1))
        df = lookup(df, hot_keys, keys, "left", match_nulls=True)
        lookup_df = lookup(lookup_df, hot_keys, keys, "left", match_nulls=True)
    else:
        num_buckets = _collect_salt_bucket_counts(origin, keys, row_hash)
    salted = df.withColumn("_salt", pmod(row_hash, num_buckets)).drop("_lots")
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    ).drop("_lots")
    return lookup(
        salted, replicated, [*keys, "_salt"], how, match_nulls=match_nulls
    ).drop("_salt")


def _collect_salt_bucket_counts(
    df: DataFrame, keys: Sequence[str], row_hash: Column
) -> Column:
    """Collect the hot keys and inline them in an expression for each key's salt bucket count."""
    (key,) = keys
    hot_keys = _find_hot_keys(df, keys, row_hash).collect()
    is_hot = isnull(key) | col(key).isin([value for value, _ in hot_keys])
    return when(
        is_hot, max((num_buckets for _, num_buckets in hot_keys), default=1)
    ).otherwise(1)


def _find_hot_keys(df: DataFrame, keys: Sequence[str], row_hash: Column) -> DataFrame:
    """Return the most frequent keys in a deterministic sample, with salt bucket counts in `_lots`.

    The result is capped at the number of shuffle partitions, so it can always be broadcast, and any
    other key has at most about one partition's share of the rows.
    """
    sample = (
        df.filter(row_hash % _SAMPLE_MODULUS == 0).select(*keys, row_hash).distinct()
    )
    key_counts = sample.groupBy(*keys).count().orderBy(desc("count"), *keys)
    num_buckets = least("count", lit(_get_shuffle_partitions(df))).alias("_lots")
    return key_counts.limit(_get_shuffle_partitions(df)).select(*keys, num_buckets)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def flag_existing_keys(
    df: DataFrame, columns: Sequence[str], keys_df: DataFrame, flag: str
) -> DataFrame:
    """Add a non-null `flag` column indicating whether the values of `columns` exist in `keys_df`.

    `keys_df` must have the same number of columns, in the same order, and no duplicate rows.
    """
    flagged_keys = keys_df.toDF(*columns).withColumn(flag, lit(True))
    return lookup(df, flagged_keys, columns, "left").withColumn(flag, isnotnull(flag))


def replace_keys(
    df: DataFrame, column: str, mapping: DataFrame, flag: str = "mapped"
) -> DataFrame:
    """Replace the values of `column` using a two-column (old, new) mapping.

    Unmapped values and the column's type are preserved. `flag` marks the rows that were mapped.
    """
    replacement = col("_new").cast(df.schema[column].dataType)
    return (
        lookup(df, mapping.toDF(column, "_new"), column, "left")
        .withColumns(
            {column: coalesce(replacement, column), flag: replacement.isNotNull()}
        )
        .drop("_new")
    )
