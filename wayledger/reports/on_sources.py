"""Jobs that run the standard reports directly on the raw sources, without loading the mart.

The three reports exposed as SQL table functions are registered in the session and run through SQL.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wayledger.functions.times import parse_date
from wayledger.mart.views import SourceViews
from wayledger.reports import guests, hotels, loyalty, rentals, sql_functions
from wayledger.reports.parameters import DEFAULTS
from wayledger.sources.feeds import SourceData


def hotel_reservations_by_city(
    spark: SparkSession, data: SourceData, city: str = DEFAULTS.city
) -> DataFrame:
    """List all hotel stays in `city`.

    The city must match exactly, in any province. A hotel's location comes from its first feed row.
    """
    sql_functions.register_stay_reports(SourceViews(spark, data))
    return spark.sql("SELECT * FROM hotel_reservations_by_city(?)", args=[city])


def rental_price_per_day(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return each rental's price per day with its rental company and city.

    The price is rounded to the cent (half away from zero) and is null for zero-day rentals.
    Rentals of unknown cars are excluded. Sorted by city, company and date, nulls last.
    """
    return rentals.price_per_day(SourceViews(spark, data))


def hotel_rating_revenue(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return each reviewed hotel's average rating and total revenue, highest revenue first.

    Reviews require a guest and a valid date, and are deduplicated by guest and timestamp. Ratings
    are rounded to one decimal, and those with an absolute value of 10 or more are treated as null.
    """
    return hotels.rating_and_revenue(SourceViews(spark, data))


def car_model_rating(spark: SparkSession, data: SourceData) -> DataFrame:
    """Rank car models by average rental rating, then by number of rentals.

    Reviews are deduplicated by guest, car and return date. Models with no reviews are rated 0.
    """
    return rentals.model_ratings(SourceViews(spark, data))


def ticket_class_share(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the distribution of tickets by cabin class for each loyalty group.

    A ticket is included if its flight's passenger is a known guest and a loyalty member. Each group
    sums to 100%.
    """
    return loyalty.class_shares(SourceViews(spark, data))


def guest_revenue_and_loyalty(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return each guest's revenue and points, inflated by join fan-out as in the legacy report.

    Retained for comparability with historical figures; see `reports.loyalty` for the calculation.
    For a guest's actual spend, use `guest_total_spend`.
    """
    sql_functions.register_revenue_and_points(SourceViews(spark, data))
    return spark.sql("SELECT * FROM guest_revenue_and_loyalty()")


def loyalty_group_revenue(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return total hotel revenue per loyalty group, highest first.

    Members without a group are reported under null. Stays by non-members are excluded.
    """
    return loyalty.group_revenue(SourceViews(spark, data))


def cohort_retention(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the monthly retention rate of each guest cohort.

    Cohorts are defined by month of first stay. Months without stays are omitted.
    """
    return guests.retention(SourceViews(spark, data))


def guest_rfm(
    spark: SparkSession, data: SourceData, as_of: datetime | str = DEFAULTS.as_of
) -> DataFrame:
    """Return each guest's recency, frequency and monetary value (RFM) from hotel stays.

    Recency is in fractional days up to `as_of`. Stays with a null guest are grouped in a final row.
    """
    return guests.recency_frequency_value(SourceViews(spark, data), as_of)


def activity_mix(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the percentage of guests using each combination of hotel, rental and flight.

    Guests with no activity count in the denominator but have no row, so the seven percentages can
    sum to less than 100%.
    """
    return guests.service_mix(SourceViews(spark, data))


def cheapest_hotel_reservation(
    spark: SparkSession,
    data: SourceData,
    day: date | str = DEFAULTS.cheapest_date,
    city: str = DEFAULTS.cheapest_city,
) -> DataFrame:
    """Find the cheapest stay starting on `day` in `city`.

    Null prices sort last. Ties are broken by lowest id, which is returned as `reservation_id`.
    """
    sql_functions.register_stay_reports(SourceViews(spark, data))
    return spark.sql(
        "SELECT * FROM cheapest_hotel_reservation(?, ?)", args=[parse_date(day), city]
    )
