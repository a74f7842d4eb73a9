"""Date and time sequences, and operations on date intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    lag,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from wayledger.functions.bits import bit_range
from wayledger.functions.times import (
    MINUTES_PER_DAY,
    epoch_days,
    month_start,
    months_apart,
)
from wayledger.operators.joins import salted_lookup
from wayledger.operators.reshape import explode_records


def generate_dates(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one row per `date` from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )


def generate_day_minutes(spark: SparkSession) -> DataFrame:
    """Generate one row per `minute` of the day, from 0 to 1,439."""
    return spark.range(MINUTES_PER_DAY, numPartitions=1).select(
        col("id").cast("int").alias("minute")
    )


def explode_month_masks(df: DataFrame, start_col: str, duration_col: str) -> DataFrame:
    """Explode each interval into one row per `month`, with a `day_mask` bitmask of covered days.

    Intervals must last at least one day. The masks let a regular aggregation union overlapping
    intervals and count their days.
    """
    start_date = col(start_col)
    end_date = date_add(start_date, col(duration_col) - 1)
    low_bit = dayofmonth(greatest(start_date, "month"))
    high_bit = dayofmonth(least(end_date, last_day("month")))
    return (
        df.withColumn(
            "month", explode(sequence(lit(0), months_apart(start_date, end_date)))
        )
        .withColumn("month", add_months(month_start(start_date), col("month")))
        .withColumn("day_mask", bit_range(low_bit, high_bit))
    )


def shared_days(
    df: DataFrame,
    resource_col: str,
    holder_col: str,
    start_col: str,
    duration_col: str,
    output_col: str,
) -> DataFrame:
    """Return the intervals that overlap another holder's interval on the same resource.

    `output_col` holds the number of overlapping days. Input rows must be distinct, the four input
    columns must be non-null, and each interval must last at least one day.

    A sweep line over the interval boundaries computes a running total of overlapping days; an
    interval's overlap is the difference between the totals at its end and start. This avoids both
    pairwise comparison and exploding by day, so the cost is independent of interval length.
    """
    start_day = epoch_days(start_col)
    boundaries = [
        {"_day": start_day, "_step": 1},
        {"_day": start_day + col(duration_col), "_step": -1},
    ]
    events = df.select("*", explode_records(boundaries))
    step = col("_step")
    holder_window = Window.partitionBy(resource_col, holder_col).orderBy("_day")
    active_count = F.sum(step).over(holder_window)
    holder_deltas = (
        events.groupBy(resource_col, holder_col, "_day")
        .agg(F.sum(step).alias("_step"))
        .withColumn(
            "_step",
            (active_count > 0).cast("int") - (active_count - step > 0).cast("int"),
        )
        .groupBy(resource_col, "_day")
        .agg(F.sum(step).alias("_step"))
    )
    resource_window = Window.partitionBy(resource_col).orderBy("_day")
    had_overlap = F.sum(step).over(resource_window) - step > 1
    overlap_days = when(had_overlap, col("_day") - lag("_day").over(resource_window))
    cumulative_overlap = (
        holder_deltas.withColumn("_stretch", overlap_days)
        .select(
            resource_col,
            "_day",
            F.sum("_stretch").over(resource_window).alias("_so_far"),
        )
        .filter(col("_so_far") > 0)
    )
    return (
        salted_lookup(
            events, cumulative_overlap, [resource_col, "_day"], spread_by=df.columns
        )
        .groupBy(*df.columns)
        .agg(F.sum(-step * col("_so_far")).cast("int").alias(output_col))
        .filter(col(output_col) > 0)
    )


def merge_spans(
    df: DataFrame, key: str, start: str, end: str, **aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent date intervals for each key.

    `aggregates` are counts or sums over the rows of a merged interval, aliased by their keyword.
    Intervals with the same start date are pre-aggregated, so each window partition has at most one
    row per calendar day.
    """
    by_start = df.groupBy(key, start).agg(
        F.max(end).alias(end), *(expr.alias(name) for name, expr in aggregates.items())
    )
    window = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = when(
        prev_max_end.isNull() | (datediff(start, prev_max_end) > 1), col(start)
    )
    merged_start = F.max("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        by_start.withColumn("_opens", new_start)
        .withColumn(start, merged_start)
        .groupBy(key, start)
        .agg(F.max(end).alias(end), *(F.sum(name).alias(name) for name in aggregates))
    )
