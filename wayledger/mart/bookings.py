"""Extraction of stays, rentals and flights from the raw sources into a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from wayledger.functions.measures import sum_money
from wayledger.operators.joins import lookup
from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import Sources

# Maps each service to the output column name for its activities.
SERVICES = {"hotel": "stays", "rent": "rentals", "flight": "flights"}
# Maximum plausible duration of a stay or rental, in days.
MAX_DAYS = 365
# Rows that share a natural key are versions of the same stay or rental.
STAY_NATURAL_KEY = ("reservation_id", "guest_id", "room_id", "stay_date")
RENTAL_NATURAL_KEY = ("reservation_id", "guest_id", "car_id", "rent_date")


def activities(sources: Sources) -> DataFrame:
    """Union all stays, rentals and flight legs: `guest_id`, `date`, `days`, `prices` and `service`.

    `days` and `prices` are null for flight legs.
    """
    columns = ("guest_id", "date", "days", "prices")
    service_dfs = {
        "hotel": sources["hotel_reservations"].select(
            "guest_id", "stay_date", "nights", "prices"
        ),
        "rent": sources["rent_reservations"].select(
            "guest_id", "rent_date", "duration", "prices"
        ),
        "flight": sources["flight_feed"].select("passenger_id", "flight_date"),
    }
    return union_all(
        df.toDF(*columns[: len(df.columns)]).withColumn("service", lit(service))
        for service, df in service_dfs.items()
    )


def get_guest_activities(sources: Sources) -> DataFrame:
    """Return the activities that have both a guest and a date."""
    return activities(sources).filter(isnotnull("guest_id") & isnotnull("date"))


def activity_count_exprs() -> dict[str, Column]:
    """Return the per-service count aggregates `stays`, `rentals` and `flights`."""
    return {
        name: count_if(col("service") == service) for service, name in SERVICES.items()
    }


def get_line_items(sources: Sources) -> DataFrame:
    """Return every stay, rental and ticket with `service`, `guest_id` and `prices`.

    A ticket's guest is the passenger of its flight, or null if that flight is unknown.
    """
    passengers_df = sources["flight_feed"].select(
        "flight_id", col("passenger_id").alias("guest_id")
    )
    service_dfs = {
        "hotel": sources["hotel_reservations"],
        "rent": sources["rent_reservations"],
        "flight": lookup(sources["ticket_prices"], passengers_df, "flight_id", "left"),
    }
    return union_all(
        df.select(lit(service).alias("service"), "guest_id", "prices")
        for service, df in service_dfs.items()
    )


def get_guest_stays(sources: Sources) -> DataFrame:
    """Return the stays that have both a guest and a date."""
    return sources["hotel_reservations"].filter(
        isnotnull("guest_id") & isnotnull("stay_date")
    )


def get_room_stays(sources: Sources) -> DataFrame:
    """Return the stays that have a room, a date and between 1 and `MAX_DAYS` nights."""
    return sources["hotel_reservations"].filter(
        isnotnull("room_id")
        & isnotnull("stay_date")
        & col("nights").between(1, MAX_DAYS)
    )


def build_stay_profiles(stays_df: DataFrame) -> DataFrame:
    """Return each guest's `last_stay`, number of stays (`frequency`) and spend (`monetary`)."""
    return stays_df.groupBy("guest_id").agg(
        F.max("stay_date").alias("last_stay"),
        count("*").alias("frequency"),
        sum_money("prices").alias("monetary"),
    )
