"""Views that map the raw sources to the mart schema, so reports can run before any load."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayledger.functions.times import epoch_days, parse_instant
from wayledger.functions.verdicts import flight_score, rental_score
from wayledger.mart import entities
from wayledger.mart.schema import TABLES
from wayledger.operators.dedup import first_per_key
from wayledger.sources.feeds import SourceData, Sources


class TravelTables(Protocol):
    """Tables that use the mart's table and column names: a `MartSnapshot` or `SourceViews`.

    `hotel_id_label` is the label that reports use for `hotel_id`.
    """

    hotel_id_label: str

    def __getitem__(self, name: str) -> DataFrame: ...


class SourceViews:
    """The tables that reports read, as views over the raw sources.

    Constraints aren't enforced, so the views include rows that a load would reject. Natural keys
    are used in place of dense surrogate ids.
    """

    hotel_id_label = "hotel_key"

    def __init__(self, spark: SparkSession, data: SourceData):
        self._sources = Sources(spark, data)

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        df = (
            _VIEWS[name](self._sources)
            if name in _VIEWS
            else self._sources[table.source]
        )
        return df.withColumnsRenamed(table.renames)


def _build_hotels_view(sources: Sources) -> DataFrame:
    return entities.hotels(sources).withColumnRenamed("hotel_key", "hotel_id")


def _build_rooms_view(sources: Sources) -> DataFrame:
    return sources["rooms"].withColumnRenamed("hotel_key", "hotel_id")


def _build_hotel_reviews_view(sources: Sources) -> DataFrame:
    dedup_key = ["hotel_id", "guest_id", "date"]
    reviews_df = sources["hotel_review_feed"].select(
        "line_no",
        col("hotel_key").alias("hotel_id"),
        "guest_id",
        parse_instant(col("review_date")).alias("date"),
        col("review_rating").try_cast("decimal(2,1)").alias("rating_score"),
    )
    return first_per_key(reviews_df.dropna(subset=dedup_key), dedup_key, "line_no")


def _build_flight_reviews_view(sources: Sources) -> DataFrame:
    dedup_key = ["flight_id", "passenger_id", "review_date"]
    reviews_df = sources["flight_reviews"].withColumn(
        "rating_score", flight_score(col("reviews"))
    )
    return first_per_key(reviews_df.dropna(subset=dedup_key), dedup_key, "review_id")


def _build_cars_view(sources: Sources) -> DataFrame:
    renames = {"listing_id": "car_id", "state": "car_company_id"}
    return entities.cars(sources).withColumnsRenamed(renames)


def _build_car_rental_companies_view(sources: Sources) -> DataFrame:
    return entities.get_first_offices(sources, by="state").withColumn(
        "car_company_id", col("state")
    )


def _build_rental_reviews_view(sources: Sources) -> DataFrame:
    dedup_key = ["guest_id", "car_id", "return_day"]
    reviews_df = sources["rent_reservations"].select(
        "id",
        "guest_id",
        "car_id",
        (epoch_days("rent_date") + col("duration")).alias("return_day"),
        rental_score(col("reviews")).alias("rating_score"),
    )
    return first_per_key(reviews_df.dropna(), dedup_key, "id")


_VIEWS = {
    "hotels": _build_hotels_view,
    "rooms": _build_rooms_view,
    "hotel_reviews": _build_hotel_reviews_view,
    "flight_reviews": _build_flight_reviews_view,
    "cars": _build_cars_view,
    "car_rental_companies": _build_car_rental_companies_view,
    "rental_reviews": _build_rental_reviews_view,
}
