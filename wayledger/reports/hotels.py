"""Reports on hotels and their stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from wayledger.functions.measures import MONEY_TOTAL, exact_mean, coalesce_zero
from wayledger.functions.times import parse_date
from wayledger.mart.views import TravelTables
from wayledger.operators.joins import lookup, salted_lookup
from wayledger.sources.scratch import materialize

# Two reports over `get_stays_with_location`, written in SQL so the table functions can reuse them.
STAYS_IN_CITY_SQL = """
    SELECT s.hotel_name, s.date, s.nights, s.prices AS price, s.room_type
    FROM {stays} s
    WHERE s.city = {city}
"""
CHEAPEST_STAY_SQL = """
    SELECT s.id AS reservation_id, s.hotel_name, s.city, s.date AS reservation_date,
           s.nights, s.prices, s.room_type
    FROM {stays} s
    WHERE s.date = {day} AND s.city = {city}
    ORDER BY s.prices NULLS LAST, s.id
    LIMIT 1
"""


def get_rooms_with_location(tables: TravelTables) -> DataFrame:
    """Return rooms of known hotels: `room_id`, `hotel_name`, `city`, `province`, `room_type`."""
    hotels = tables["hotels"].selectExpr(
        "hotel_id", "name AS hotel_name", "city", "state AS province"
    )
    rooms = salted_lookup(tables["rooms"], hotels, "hotel_id", spread_by="room_id")
    return rooms.select("room_id", "hotel_name", "city", "province", "room_type")


def get_stays_with_location(
    tables: TravelTables, rooms: DataFrame | None = None
) -> DataFrame:
    """Join stays to the output of `get_rooms_with_location`, or to a subset passed as `rooms`.

    When the rooms are materialized (the default), Spark knows their size at planning time. It then
    broadcasts them if they fit, or else prefilters the stays with a Bloom filter.
    """
    if rooms is None:
        rooms = materialize(get_rooms_with_location(tables))
    return lookup(tables["hotel_reservations"], rooms, "room_id")


def stays_in_city(tables: TravelTables, city: str) -> DataFrame:
    """List all hotel stays in `city` (exact match)."""
    return _run_city_query(STAYS_IN_CITY_SQL, tables, city)


def cheapest_stay(tables: TravelTables, day: date | str, city: str) -> DataFrame:
    """Find the cheapest stay starting on `day` in `city`, breaking ties by lowest id.

    The report's `reservation_id` is the stay's own id, not that of its booking.
    """
    return _run_city_query(CHEAPEST_STAY_SQL, tables, city, day=parse_date(day))


def _run_city_query(
    template: str, tables: TravelTables, city: str, **params: object
) -> DataFrame:
    rooms = materialize(get_rooms_with_location(tables).filter(col("city") == city))
    query = template.format(stays="{stays}", city=":city", day=":day")
    stays = get_stays_with_location(tables, rooms)
    return rooms.sparkSession.sql(query, args={"city": city, **params}, stays=stays)


def rating_and_revenue(tables: TravelTables) -> DataFrame:
    """Return each reviewed hotel's average rating and total revenue, highest revenue first."""
    ratings = (
        tables["hotel_reviews"]
        .groupBy("hotel_id")
        .agg(exact_mean("rating_score").alias("avg_rating"))
    )
    revenue = coalesce_zero("revenue", MONEY_TOTAL).alias("total_revenue")
    return (
        ratings.join(tables["hotels"], "hotel_id")
        .join(revenue_per_hotel(tables), "hotel_id", "left")
        .select("hotel_id", "name", "avg_rating", revenue)
        .orderBy(desc("total_revenue"), "hotel_id")
        .withColumnRenamed("hotel_id", tables.hotel_id_label)
    )


def revenue_per_hotel(tables: TravelTables) -> DataFrame:
    """Sum stay prices per hotel, pre-aggregating by room to reduce the join input."""
    return (
        tables["hotel_reservations"]
        .groupBy("room_id")
        .agg(F.sum("prices").alias("revenue"))
        .join(tables["rooms"], "room_id")
        .groupBy("hotel_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
