"""Reports on car rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from wayledger.functions.measures import coalesce_zero, price_per_unit, ratio
from wayledger.mart.views import TravelTables
from wayledger.operators.joins import salted_lookup
from wayledger.operators.reshape import union_all


def price_per_day(tables: TravelTables) -> DataFrame:
    """Return each rental's price per day with its company and that company's city."""
    cars = tables["cars"].select("car_id", "car_company_id")
    companies = tables["car_rental_companies"].select("car_company_id", "name", "city")
    rentals = salted_lookup(tables["rent_reservations"], cars, "car_id", spread_by="id")
    return (
        salted_lookup(rentals, companies, "car_company_id", spread_by="id", how="left")
        # Also sort by id to avoid skew when one company has many rentals on the same date.
        .orderBy(*map(asc_nulls_last, ("city", "name", "date", "id"))).select(
            col("name").alias("company_name"),
            "date",
            price_per_unit(col("prices"), col("duration")).alias("price_per_day"),
            "city",
        )
    )


def model_ratings(tables: TravelTables) -> DataFrame:
    """Rank rented or reviewed car models by average rating, then by number of rentals.

    Models with no reviews are rated 0.
    """
    events = union_all(
        [
            tables["rent_reservations"].select("car_id", col("id").alias("rental")),
            tables["rental_reviews"].select("car_id", "rating_score"),
        ]
    )
    car_totals = events.groupBy("car_id").agg(
        count("rental").alias("rentals"),
        count("rating_score").alias("ratings"),
        F.sum("rating_score").alias("points"),
    )
    return (
        car_totals.join(tables["cars"], "car_id")
        .groupBy("manufacturer", "model")
        .agg(
            coalesce_zero(ratio(F.sum("points"), F.sum("ratings")), "double").alias(
                "avg_rating"
            ),
            F.sum("rentals").alias("total_rentals"),
        )
        .orderBy(desc("avg_rating"), desc("total_rentals"), "manufacturer", "model")
    )
