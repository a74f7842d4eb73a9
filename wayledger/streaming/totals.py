"""Running totals per day, guest and hotel.

Any key can be updated at any time, so a watermark could never evict its state. Each micro-batch is
therefore aggregated separately, and the partial aggregates are merged into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    datediff,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from wayledger.functions.measures import mean_of, sum_money, coalesce_zero
from wayledger.operators.reshape import union_all
from wayledger.sources.tables import MergedTable
from wayledger.streaming.runner import run_stream

_DAILY_REVENUE_SCHEMA = """
    stay_date date, stays bigint, revenue decimal(20,2),
    late_stays bigint, late_revenue decimal(20,2)
"""
_GUEST_PROFILES_SCHEMA = """
    guest_id bigint, first_date date, last_date date, stays bigint, rentals bigint,
    monetary decimal(20,2)
"""
_HOTEL_RATING_TOTALS_SCHEMA = """
    hotel_key string, reviews bigint, points decimal(20,2), last_received_at timestamp_ntz
"""


def daily_revenue(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of stay counts and revenue by check-in date."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("stay_date").agg(
            *(F.sum(name).alias(name) for name in ("stays", "late_stays")),
            *(sum_money(name).alias(name) for name in ("revenue", "late_revenue")),
        )

    return MergedTable(
        spark, f"{target}/daily_revenue", _DAILY_REVENUE_SCHEMA, aggregate
    )


def maintain_daily_revenue(
    stays_df: DataFrame, target: str, every: str | None = None, late_after_days: int = 7
) -> DataFrame:
    """Update daily hotel revenue, with subtotals for late-arriving stays."""
    table = daily_revenue(stays_df.sparkSession, target)
    is_late = datediff(col("received_at").cast("date"), "stay_date") > late_after_days
    revenue_df = stays_df.filter(isnotnull("stay_date")).select(
        "stay_date",
        lit(1).alias("stays"),
        col("prices").alias("revenue"),
        is_late.cast("int").alias("late_stays"),
        when(is_late, col("prices")).alias("late_revenue"),
    )
    run_stream(revenue_df, target, table.merge, every)
    return table.read()


def guest_profiles(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of each guest's first and last activity dates, booking counts and spend."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("guest_id").agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in ("stays", "rentals")),
            sum_money("monetary").alias("monetary"),
        )

    return MergedTable(
        spark, f"{target}/guest_profiles", _GUEST_PROFILES_SCHEMA, aggregate
    )


def maintain_guest_profiles(
    stays_df: DataFrame, rentals_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Update each guest's recency, frequency and monetary (RFM) metrics from stays and rentals."""

    def to_metrics(df: DataFrame, date_column: str, count_column: str) -> DataFrame:
        return df.filter(isnotnull("guest_id")).select(
            "guest_id",
            col(date_column).alias("first_date"),
            col(date_column).alias("last_date"),
            lit(1).alias(count_column),
            col("prices").alias("monetary"),
        )

    table = guest_profiles(stays_df.sparkSession, target)
    streams = [
        to_metrics(stays_df, "stay_date", "stays"),
        to_metrics(rentals_df, "rent_date", "rentals"),
    ]
    run_stream(union_all(streams), target, table.merge, every)
    return table.read()


def hotel_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Read each hotel's review count and average rating."""
    avg_rating = mean_of(col("points"), col("reviews")).alias("avg_rating")
    totals_df = _open_hotel_rating_totals(spark, target).read()
    return totals_df.select("hotel_key", "reviews", avg_rating, "last_received_at")


def _open_hotel_rating_totals(spark: SparkSession, target: str) -> MergedTable:
    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("hotel_key").agg(
            F.sum("reviews").alias("reviews"),
            coalesce_zero(F.sum("points"), "decimal(20,2)").alias("points"),
            F.max("last_received_at").alias("last_received_at"),
        )

    return MergedTable(
        spark, f"{target}/hotel_ratings", _HOTEL_RATING_TOTALS_SCHEMA, aggregate
    )


def maintain_hotel_ratings(
    feed_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Update each hotel's average rating, deduplicating redelivered reviews.

    The streaming state holds a digest of each review and the timestamps of the first and last
    batches that contained it; a review is counted in the batch where the two are equal. Unlike
    `dropDuplicates`, this aggregation combines duplicates before the shuffle and still reports
    when they arrived.
    """
    review_json = to_json(struct("guest_id", "review_date", "review_text"))
    is_new = col("first_batch") == col("last_batch")
    rating_updates_df = (
        feed_df.filter(isnotnull("hotel_key") & isnotnull("review_rating"))
        # In a streaming query this is the batch timestamp, which stays the same on replay.
        .withColumn("batch", current_timestamp())
        .groupBy(
            "hotel_key", "review_rating", unhex(sha2(review_json, 256)).alias("digest")
        )
        .agg(
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            "hotel_key",
            is_new.cast("int").alias("reviews"),
            when(is_new, col("review_rating")).alias("points"),
            "last_received_at",
        )
    )
    table = _open_hotel_rating_totals(feed_df.sparkSession, target)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # A batch replayed after a restart must still be executed so its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, label)

    run_stream(rating_updates_df, target, write_batch, every)
    return hotel_ratings(feed_df.sparkSession, target)
