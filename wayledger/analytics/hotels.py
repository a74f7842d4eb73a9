"""Hotel price, ranking, occupancy and review analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    dayofmonth,
    desc,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lit,
    struct,
    when,
)

from wayledger.functions.measures import MONEY_TOTAL, coalesce_zero, percent, ratio
from wayledger.functions.times import days_later, parse_instant
from wayledger.mart.bookings import STAY_NATURAL_KEY, get_guest_stays, get_room_stays
from wayledger.mart.entities import get_hotel_records
from wayledger.mart.views import SourceViews
from wayledger.operators.as_of import as_of_day
from wayledger.operators.dedup import last_per_key
from wayledger.operators.joins import lookup
from wayledger.operators.ranking import top_per_group
from wayledger.operators.spans import explode_month_masks
from wayledger.reports.hotels import (
    get_rooms_with_location,
    get_stays_with_location,
    revenue_per_hotel,
)
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize


def cheapest_stay_by_city_and_date(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find the cheapest stay and the number of candidates for each city and check-in date.

    Null prices sort last, and ties are broken by the lowest id.
    """
    tables = SourceViews(spark, data)
    rooms = materialize(get_rooms_with_location(tables).filter(isnotnull("city")))
    candidate = struct(
        isnull("prices"), "prices", col("id").alias("stay_id"), "nights", "room_id"
    )
    cheapest_stays = (
        get_stays_with_location(tables, rooms.select("room_id", "city"))
        .filter(isnotnull("date"))
        .groupBy(col("date").alias("stay_date"), "city")
        .agg(F.min(candidate).alias("cheapest"), count("*").alias("candidates"))
        .select("stay_date", "cheapest.*", "candidates")
    )
    return lookup(cheapest_stays, rooms, "room_id").select(
        "city",
        "stay_date",
        "stay_id",
        "hotel_name",
        "nights",
        "prices",
        "room_type",
        "candidates",
    )


def top_hotels_per_city(
    spark: SparkSession, data: SourceData, places: int = 3
) -> DataFrame:
    """Return the top hotels by revenue in each city, with their share of the city's revenue.

    Cities are keyed by province and name. Ties are broken by the lowest hotel key.
    """
    tables = SourceViews(spark, data)
    city_keys = ["province", "city"]
    hotels = materialize(
        tables["hotels"]
        .filter(isnotnull("city"))
        .join(revenue_per_hotel(tables), "hotel_id", "left")
        .withColumnsRenamed({"hotel_id": "hotel_key", "state": "province"})
        .select(
            *city_keys,
            "hotel_key",
            "name",
            coalesce_zero("revenue", MONEY_TOTAL).alias("revenue"),
        )
    )
    city_totals = hotels.groupBy(*city_keys).agg(F.sum("revenue").alias("town_revenue"))
    top_hotels = top_per_group(
        hotels, city_keys, [desc("revenue"), asc("hotel_key")], places
    )
    revenue_share = percent(col("revenue"), col("town_revenue")).alias("percentage")
    return lookup(top_hotels, city_totals, city_keys, match_nulls=True).select(
        *city_keys, "place", "hotel_key", "name", "revenue", revenue_share
    )


def hotel_monthly_occupancy(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute each hotel's monthly occupancy rate, omitting months with no occupied rooms.

    Each room night counts once, even when stays overlap.
    """
    sources = Sources(spark, data)
    room_months = (
        explode_month_masks(get_room_stays(sources), "stay_date", "nights")
        .groupBy("room_id", "month")
        .agg(bit_count(bit_or("day_mask")).alias("nights"))
    )
    occupancy_rate = percent(col("room_nights"), col("on_offer")).alias(
        "occupancy_rate"
    )
    hotel_months = _aggregate_by_hotel_month(
        room_months, sources, room_nights=F.sum("nights")
    )
    return hotel_months.select(
        "hotel_key", "month", "room_count", "room_nights", occupancy_rate
    )


def hotel_monthly_rates(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute monthly average daily rate (ADR) and revenue per available room (RevPAR) by hotel.

    Stays are deduplicated to the version with the highest id, then filtered to those with a
    positive price and night count. The price is prorated across months by nights, in whole cents
    that sum to the original price. Stay length is not capped, but a stay whose end date would
    overflow the supported date range is truncated to its first month.

    Each room night counts as sold once. Additional bookings of that night are reported as
    `overbooked_nights`; their revenue counts toward ADR, but they add no sold nights to RevPAR.
    """

    def prorate_cents(nights: Column) -> Column:
        cents = (col("prices") * 100).cast("decimal(10,0)")
        return call_function("div", cents * nights, col("nights"))

    sources = Sources(spark, data)
    check_in = col("stay_date")
    versions = sources["hotel_reservations"].dropna(subset=["room_id", "stay_date"])
    end_overflows = isnull(days_later(check_in, col("nights")))
    nights = when(end_overflows, datediff(last_day(check_in), check_in) + 1).otherwise(
        col("nights")
    )
    stays = (
        last_per_key(versions, STAY_NATURAL_KEY, "id")
        .filter((col("prices") > 0) & (col("nights") > 0))
        .withColumn("nights", nights)
    )

    booked_nights = bit_count("day_mask")
    prior_nights = greatest(datediff("month", check_in), lit(0))
    room_months = (
        explode_month_masks(stays, "stay_date", "nights")
        .groupBy("room_id", "month")
        .agg(
            F.sum(booked_nights).alias("booked"),
            bit_count(bit_or("day_mask")).alias("sold"),
            F.sum(
                prorate_cents(prior_nights + booked_nights)
                - prorate_cents(prior_nights)
            ).alias("cents"),
        )
    )
    revenue = (F.sum("cents").cast(MONEY_TOTAL) / 100).cast(MONEY_TOTAL)
    aggs = {"booked": F.sum("booked"), "nights_sold": F.sum("sold"), "revenue": revenue}
    daily_rate = ratio(col("revenue"), col("booked"))
    return _aggregate_by_hotel_month(room_months, sources, **aggs).select(
        "hotel_key",
        "month",
        "nights_sold",
        (col("booked") - col("nights_sold")).alias("overbooked_nights"),
        "revenue",
        daily_rate.alias("average_daily_rate"),
        (daily_rate * col("nights_sold") / col("on_offer")).alias(
            "revenue_per_available_room"
        ),
    )


def _aggregate_by_hotel_month(
    room_months: DataFrame, sources: Sources, **aggs: Column
) -> DataFrame:
    """Aggregate by hotel and month, adding `room_count` and available room nights (`on_offer`)."""
    rooms = (
        sources["rooms"].filter(isnotnull("hotel_key")).select("room_id", "hotel_key")
    )
    room_counts = rooms.groupBy("hotel_key").agg(count("*").alias("room_count"))
    return (
        room_months.join(rooms, "room_id")
        .groupBy("hotel_key", "month")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .join(room_counts, "hotel_key")
        .withColumn("on_offer", col("room_count") * dayofmonth(last_day("month")))
    )


def verified_hotel_reviews(spark: SparkSession, data: SourceData) -> DataFrame:
    """Join each hotel review to its author's latest stay at that hotel as of the review date.

    `stay_id` and `days_after` are null for reviews with no matching stay.
    """
    sources = Sources(spark, data)
    join_keys = ["guest_id", "hotel_key"]
    reviews = (
        get_hotel_records(sources)
        .select(
            "line_no",
            *join_keys,
            parse_instant(col("review_date")).cast("date").alias("day"),
        )
        .dropna()
    )
    stays = lookup(get_guest_stays(sources), sources["rooms"], "room_id").select(
        *join_keys, col("stay_date").alias("day"), "id"
    )
    return as_of_day(reviews, stays, join_keys, "day", "stay").select(
        "line_no",
        col("day").alias("review_day"),
        col("stay.id").alias("stay_id"),
        datediff("day", "stay.day").alias("days_after"),
    )
