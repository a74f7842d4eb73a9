"""Standalone loads, for callers that need a single table rather than the whole mart.

Each load creates its table at `target`, validates the constraints, appends the accepted rows, stores
the rejected rows with their reasons, and returns the table. Parent tables aren't loaded, so foreign
keys are validated against the raw sources. `target` defaults to a new scratch directory.

Use a new `delivery` name to append more rows. Rerunning an existing delivery is a no-op if the
input is unchanged, and fails otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayledger.mart.loader import Loader
from wayledger.mart.schema import TABLES
from wayledger.mart.store import Mart
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path

# A dedicated name keeps a standalone load from being mistaken for part of a full, consistent load.
STANDALONE_DELIVERY = "standalone"


def load_table(
    spark: SparkSession,
    data: SourceData,
    table: str,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load a single mart table without its parent tables."""
    mart = Mart(spark, target or new_scratch_path(spark, table))
    Loader(Sources(spark, data), mart, delivery).load_alone(TABLES[table])
    return mart[table]


def load_all_reserve(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load each booking's latest payment from the payment log.

    If that version fails validation, the booking is rejected with no fallback to an older version.
    """
    return load_table(spark, data, "all_reserve", target, delivery)


def load_guests(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load guest accounts unchanged, rejecting those with no phone number or an overlong string."""
    return load_table(spark, data, "guests", target, delivery)


def load_user_loyalty(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load each member's loyalty group and points, rejecting members with no matching guest."""
    return load_table(spark, data, "user_loyalty", target, delivery)


def load_hotels(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load hotels from the review feed, keeping the first record per supplier key.

    Ids are assigned before validation, so a rejected hotel leaves a gap in the sequence. The
    key-to-id mapping is written to the `hotel_id_map` table.
    """
    return load_table(spark, data, "hotels", target, delivery)


def load_hotel_reviews(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load the first review per hotel, guest and timestamp, rounding its rating to one decimal."""
    return load_table(spark, data, "hotel_reviews", target, delivery)


def load_rooms(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load rooms with integer room numbers and dense hotel ids."""
    return load_table(spark, data, "rooms", target, delivery)


def load_hotel_reservations(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load stays with a known booking. Non-null guest and room ids must also exist."""
    return load_table(spark, data, "hotel_reservations", target, delivery)


def load_airline_company(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load the flight feed's airlines, including the unnamed one, with head office addresses."""
    return load_table(spark, data, "airline_company", target, delivery)


def load_planes(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load each plane in the flight feed, taking its attributes and airline from its first leg."""
    return load_table(spark, data, "planes", target, delivery)


def load_flights(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load every record in the flight feed, rejecting invalid times and unknown passengers."""
    return load_table(spark, data, "flights", target, delivery)


def load_ticket_prices(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load tickets with a known booking. Non-null flight ids must also exist."""
    return load_table(spark, data, "ticket_prices", target, delivery)


def load_flight_reviews(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load the first review per flight, passenger and date, with a score derived from its text."""
    return load_table(spark, data, "flight_reviews", target, delivery)


def load_car_rental_companies(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load one rental company per state that has a car, using that state's first office address."""
    return load_table(spark, data, "car_rental_companies", target, delivery)


def load_cars(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load each vehicle's first complete listing, linked to the rental company of its state.

    Incomplete listings are rejected, never imputed. The mapping from listing ids to dense car
    ids is written to the `car_id_map` table.
    """
    return load_table(spark, data, "cars", target, delivery)


def load_rent_reservations(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load rentals with dense car ids, rejecting unknown bookings, guests and cars."""
    return load_table(spark, data, "rent_reservations", target, delivery)


def load_rental_reviews(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = STANDALONE_DELIVERY,
) -> DataFrame:
    """Load the first rental review per guest, car and return date, with its score."""
    return load_table(spark, data, "rental_reviews", target, delivery)
