"""Exact medians and quantile buckets.

Spark's exact `percentile` and `ntile` process a whole group in one task. These operators count
each value first, then derive ranks from distributed running totals of those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from wayledger.operators.reshape import explode_records
from wayledger.operators.running import running_totals
from wayledger.sources.scratch import materialize


def exact_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `count`, `lowest`, `median` and `highest` of a non-null decimal column per key.

    For an even count the median is the mean of the two middle values.
    """
    decimal_type = df.schema[value_col].dataType
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("_rows")))
    ranked = running_totals(
        counts.withColumn(
            "_units", (col(value_col) * 10**decimal_type.scale).cast("bigint")
        ),
        keys,
        position="_units",
        amount="_rows",
        position_bits=(2 * 10**decimal_type.precision).bit_length(),
    )
    preceding_count = col("total_before")
    total_count = col("grand_total")
    lower_median = F.max(when(preceding_count * 2 < total_count, col(value_col)))
    upper_median = F.max(when(preceding_count * 2 <= total_count, col(value_col)))
    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias("count"),
        F.min(value_col).alias("lowest"),
        ((lower_median + upper_median).cast("double") / 2).alias("median"),
        F.max(value_col).alias("highest"),
    )


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile bucket column for each named, non-null integer measure.

    The bucket is 1 + floor(bands * smaller / total), where `smaller` counts the rows with a strictly
    lower value, so ties share a bucket. Only the bucket lower bounds are collected; `df` is neither
    sorted nor joined. It is scanned more than once, so materialize it first if it is expensive.
    """
    counts = (
        df.select(
            explode_records(
                {"measure": i, "value": m} for i, m in enumerate(measures.values())
            )
        )
        .groupBy("measure", "value")
        .count()
    )
    ranked = running_totals(counts, ["measure"], position="value", amount="count")
    bucket = expr(f"int(1 + total_before * {bands} div grand_total)").alias("band")
    lower_bounds = (
        ranked.groupBy("measure", bucket).agg(F.min("value").alias("value")).collect()
    )

    def assign_bucket(index: int, measure: Column) -> Column:
        bounds_desc = sorted(
            (row for row in lower_bounds if row.measure == index), reverse=True
        )
        cases = (when(measure >= row.value, row.band) for row in bounds_desc)
        return coalesce(*cases, lit(1))

    return df.withColumns(
        {name: assign_bucket(i, measures[name]) for i, name in enumerate(measures)}
    )
