"""Publish all standard reports as tables from a single snapshot of the data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayledger.mart.store import open_mart
from wayledger.mart.views import SourceViews, TravelTables
from wayledger.operators.reshape import count_table_rows
from wayledger.reports import guests, hotels, loyalty, rentals
from wayledger.reports.parameters import DEFAULTS, ReportParameters
from wayledger.sources.catalog import Database
from wayledger.sources.feeds import SourceData
from wayledger.sources.scratch import new_scratch_path
from wayledger.threads import run_concurrently


def publish_reports(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    database: str | None = None,
    parameters: ReportParameters = DEFAULTS,
) -> DataFrame:
    """Write the eleven report tables from the raw sources to `target` and return their row counts.

    `parameters` holds the cities, the date and `as_of`. Each run overwrites the previous reports.
    """
    return _publish(spark, SourceViews(spark, data), target, database, parameters)


def publish_mart_reports(
    spark: SparkSession,
    mart_dir: str,
    target: str | None = None,
    database: str | None = None,
    parameters: ReportParameters = DEFAULTS,
) -> DataFrame:
    """Write the eleven report tables from a loaded mart to `target` and return their row counts."""
    return _publish(spark, open_mart(spark, mart_dir), target, database, parameters)


def get_standard_reports(
    parameters: ReportParameters,
) -> dict[str, Callable[[TravelTables], DataFrame]]:
    """Return the report builders keyed by table name, in publication order."""
    return {
        "hotel_reservations_by_city": partial(
            hotels.stays_in_city, city=parameters.city
        ),
        "rental_price_per_day": rentals.price_per_day,
        "hotel_rating_revenue": hotels.rating_and_revenue,
        "car_model_rating": rentals.model_ratings,
        "ticket_class_share": loyalty.class_shares,
        "guest_revenue_and_loyalty": loyalty.revenue_and_points,
        "loyalty_group_revenue": loyalty.group_revenue,
        "cohort_retention": guests.retention,
        "guest_rfm": partial(guests.recency_frequency_value, as_of=parameters.as_of),
        "activity_mix": guests.service_mix,
        "cheapest_hotel_reservation": partial(
            hotels.cheapest_stay,
            day=parameters.cheapest_date,
            city=parameters.cheapest_city,
        ),
    }


def write_reports(
    tables: TravelTables,
    database: Database,
    parameters: ReportParameters,
    run: str | None = None,
) -> dict[str, DataFrame]:
    """Write each report as a table and read it back, reusing tables written by the same `run`."""
    report_builders = get_standard_reports(parameters)

    def write_report(name: str) -> DataFrame:
        return database.publish(name, report_builders[name](tables), run)

    return run_concurrently(database.spark, write_report, report_builders)


def _publish(
    spark: SparkSession,
    tables: TravelTables,
    target: str | None,
    database: str | None,
    parameters: ReportParameters,
) -> DataFrame:
    target_db = Database(spark, target or new_scratch_path(spark, "reports"), database)
    reports = write_reports(tables, target_db, parameters)
    return count_table_rows(reports).toDF("report", "report_order", "row_count")
