"""Streaming jobs that read new files from the `<source>.parquet` directories of an inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayledger.sources.feeds import Sources, read_stream
from wayledger.streaming.payments import match_payments
from wayledger.streaming.stays import load_stays
from wayledger.streaming.totals import (
    maintain_daily_revenue,
    maintain_guest_profiles,
    maintain_hotel_ratings,
)


def follow_stays(
    spark: SparkSession, inbox_dir: str, target: str, every: str | None = None
) -> DataFrame:
    """Load the stays stream, validating it against the guests and rooms in the inbox at startup."""
    static = Sources(spark, inbox_dir)
    stays_df = read_stream(spark, inbox_dir, "hotel_reservations")
    return load_stays(stays_df, static["guests"], static["rooms"], target, every)


def follow_daily_revenue(
    spark: SparkSession, inbox_dir: str, target: str, every: str | None = None
) -> DataFrame:
    """Update daily hotel revenue from the stays stream."""
    return maintain_daily_revenue(
        read_stream(spark, inbox_dir, "hotel_reservations"), target, every
    )


def follow_guest_profiles(
    spark: SparkSession, inbox_dir: str, target: str, every: str | None = None
) -> DataFrame:
    """Update guest profiles from the stays and rentals streams."""
    stays_df = read_stream(spark, inbox_dir, "hotel_reservations")
    rentals_df = read_stream(spark, inbox_dir, "rent_reservations")
    return maintain_guest_profiles(stays_df, rentals_df, target, every)


def follow_hotel_ratings(
    spark: SparkSession, inbox_dir: str, target: str, every: str | None = None
) -> DataFrame:
    """Update each hotel's average rating from the reviews stream."""
    return maintain_hotel_ratings(
        read_stream(spark, inbox_dir, "hotel_review_feed"), target, every
    )


def follow_payments(
    spark: SparkSession, inbox_dir: str, target: str, every: str | None = None
) -> DataFrame:
    """Match the stays stream with the payments stream."""
    stays_df = read_stream(spark, inbox_dir, "hotel_reservations")
    return match_payments(
        stays_df, read_stream(spark, inbox_dir, "all_reserve"), target, every
    )
