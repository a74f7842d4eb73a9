"""Business rule checks for rows that satisfy every constraint but are still invalid."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    pmod,
    when,
)

from wayledger.functions.measures import sum_money
from wayledger.functions.times import SECONDS_PER_DAY, second_of_day
from wayledger.mart.bookings import get_room_stays
from wayledger.operators.reshape import union_all
from wayledger.operators.spans import shared_days
from wayledger.sources.feeds import SourceData, Sources

_MAX_FLIGHT_HOURS = 1_000


def payment_reconciliation(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find bookings whose latest payment doesn't reconcile with their stays, rentals and tickets.

    `status` is 'no_payment', 'no_lines', 'no_amount', 'overpaid' or 'underpaid'.
    """
    sources = Sources(spark, data)
    payments = sources["all_reserve"].select("reservation_id", "amount", "received_at")
    line_items = (
        sources[name].select("reservation_id", "prices")
        for name in ("hotel_reservations", "rent_reservations", "ticket_prices")
    )
    paid, billed = col("paid"), col("billed")
    status = (
        when(col("payments") == 0, "no_payment")
        .when(col("lines") == 0, "no_lines")
        .when(paid.isNull(), "no_amount")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    return (
        union_all([payments, *line_items])
        .filter(isnotnull("reservation_id"))
        .groupBy("reservation_id")
        .agg(
            max_by("amount", "received_at").alias("paid"),
            sum_money("prices").alias("billed"),
            count("received_at").alias("payments"),
            count_if(isnull("received_at")).alias("lines"),
        )
        .select("reservation_id", paid, billed, "lines", status.alias("status"))
        .filter(isnotnull("status"))
    )


def double_booked_stays(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find stays that overlap another booking of the same room and count the overlapping nights.

    Checking in on another stay's checkout date is not an overlap. Only stays of 1 to 365 nights are
    considered.
    """
    interval_cols = ("room_id", "reservation_id", "stay_date", "nights")
    stays = get_room_stays(Sources(spark, data)).select("id", *interval_cols).dropna()
    return shared_days(stays, *interval_cols, "shared_nights").drop(
        "reservation_id", "nights"
    )


def double_booked_cars(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find rentals that overlap another booking of the same car and count the overlapping days.

    There is no maximum duration, and a car can be rented again on its return date.
    """
    interval_cols = ("car_id", "reservation_id", "rent_date", "duration")
    rentals = (
        Sources(spark, data)["rent_reservations"].select("id", *interval_cols).dropna()
    )
    valid_df = rentals.filter(col("duration") >= 1)
    return shared_days(valid_df, *interval_cols, "shared_days").drop(
        "reservation_id", "duration"
    )


def flight_time_mismatches(
    spark: SparkSession, data: SourceData, tolerance_seconds: int = 300
) -> DataFrame:
    """Find flights whose take-off and landing times don't match their stated duration.

    The times have no date component, so the durations are compared modulo 24 hours.
    """
    elapsed = second_of_day(col("landing")) - second_of_day(col("take_off"))
    offset = pmod(col("clock_seconds") - col("stated_seconds"), SECONDS_PER_DAY)
    return (
        Sources(spark, data)["flight_feed"]
        .filter(col("duration").between(0, _MAX_FLIGHT_HOURS))
        .select(
            "flight_id",
            pmod(elapsed, SECONDS_PER_DAY).alias("clock_seconds"),
            F.round(col("duration") * 3600).try_cast("int").alias("stated_seconds"),
        )
        .withColumn(
            "gap_seconds", SECONDS_PER_DAY // 2 - F.abs(SECONDS_PER_DAY // 2 - offset)
        )
        .filter(col("gap_seconds") > tolerance_seconds)
    )


def rental_price_outliers(
    spark: SparkSession,
    data: SourceData,
    lowest_rate: Decimal = Decimal(20),
    highest_rate: Decimal = Decimal(40),
) -> DataFrame:
    """Find rentals priced outside the daily rate range; `deviation` is negative if underpriced."""
    money_type = "decimal(14,2)"
    price = col("prices")
    days = col("duration").cast("bigint")
    min_price = (days * lowest_rate).cast(money_type)
    max_price = (days * highest_rate).cast(money_type)
    return (
        Sources(spark, data)["rent_reservations"]
        .filter((col("duration") >= 1) & ~price.between(min_price, max_price))
        .select(
            "id",
            price,
            min_price.alias("min_price"),
            max_price.alias("max_price"),
            (price - when(price < min_price, min_price).otherwise(max_price))
            .cast(money_type)
            .alias("deviation"),
        )
    )
