"""Union DataFrames and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    struct,
    zeroifnull,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    # Spark 4.1 may plan a union of co-partitioned inputs as preserving their partitioning, then run
    # it as a plain concatenation. That splits groups across partitions, so disable the optimisation.
    combined.sparkSession.conf.set("spark.sql.unionOutputPartitioning", "false")
    return combined


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Explode each input row into one row per record. Non-Column values are treated as literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table in one pass, returning `table_name`, 1-based `position` and `row_count`."""
    spark = next(iter(tables.values())).sparkSession
    names_df = spark.range(1, numPartitions=1).select(
        posexplode(lit(list(tables))).alias("index", "table_name")
    )
    tagged_dfs = (
        df.select(lit(index).alias("index")) for index, df in enumerate(tables.values())
    )
    return names_df.join(
        union_all(tagged_dfs).groupBy("index").count(), "index", "left"
    ).select(
        "table_name",
        (col("index") + 1).alias("position"),
        zeroifnull("count").alias("row_count"),
    )
