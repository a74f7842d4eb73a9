"""Extraction of hotel, car and office entities from the raw sources.

No source lists these directly. They come from denormalized files with duplicate and conflicting
records, where an entity's first record is authoritative. Loads and analyses share these rules.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wayledger.functions.text import digits_to_int, is_missing, upper_case
from wayledger.operators.dedup import first_per_key
from wayledger.sources.feeds import Sources

HOTEL_DETAILS = ("name", "address", "city", "province", "country", "postal_code")
# The vehicle file columns required for a car, followed by the numeric subset.
CAR_COLUMNS = (
    "listing_id",
    "state",
    "model_year",
    "manufacturer",
    "model",
    "car_condition",
    "cylinders",
    "fuel",
    "odometer",
    "paint_color",
    "body_type",
)
CAR_NUMERIC_COLUMNS = ("model_year", "odometer")


def get_hotel_records(sources: Sources) -> DataFrame:
    """Return the review feed records with a non-null `hotel_key`."""
    return sources["hotel_review_feed"].filter(col("hotel_key").isNotNull())


def hotels(sources: Sources) -> DataFrame:
    """Return one row per `hotel_key`, with the details of its first record in the review feed."""
    records_df = get_hotel_records(sources).select(
        "hotel_key", "line_no", *HOTEL_DETAILS, "stars"
    )
    return first_per_key(records_df, ["hotel_key"], "line_no").drop("line_no")


def missing_listing_field_flags() -> dict[str, Column]:
    """Map each required car column to a condition that is true when a listing is missing it."""
    missing_flags = {name: is_missing(col(name)) for name in CAR_COLUMNS}
    missing_flags["listing_id"] = col("listing_id").isNull()
    return missing_flags | {
        name: digits_to_int(col(name)).isNull() for name in CAR_NUMERIC_COLUMNS
    }


def is_complete_listing() -> Column:
    """Return a condition that is true when a vehicle listing has all required fields."""
    return ~reduce(or_, missing_listing_field_flags().values())


def cars(sources: Sources) -> DataFrame:
    """Return each vehicle's first complete listing, with its `state` in upper case."""
    complete_df = sources["vehicle_listings"].filter(is_complete_listing())
    deduplicated_df = first_per_key(
        complete_df.select("line_no", *CAR_COLUMNS), ["listing_id"], "line_no"
    )
    return deduplicated_df.withColumn("state", upper_case(col("state")))


def get_first_offices(sources: Sources, by: str) -> DataFrame:
    """Return the first address record for each company `name` or each `state`."""
    return first_per_key(sources["company_addresses"], [by], "line_no").drop("line_no")
