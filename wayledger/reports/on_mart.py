"""Reports on the loaded mart, which excludes rejected rows and all rows that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayledger.mart.schema import HOTEL_RESERVATIONS, HOTEL_REVIEWS, with_ancestors
from wayledger.mart.store import Mart, open_mart
from wayledger.plans.build import load_mart
from wayledger.reports.hotels import rating_and_revenue
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path

_HOTEL_TABLES = with_ancestors([HOTEL_REVIEWS, HOTEL_RESERVATIONS])


def mart_hotel_rating_revenue(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Load the mart's hotel tables at `target`, parents first, then report rating and revenue."""
    target = target or new_scratch_path(spark, "mart")
    load_mart(Sources(spark, data), Mart(spark, target), tables=_HOTEL_TABLES)
    return stored_hotel_rating_revenue(spark, target)


def stored_hotel_rating_revenue(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Return average rating and revenue per reviewed hotel in a mart, highest revenue first."""
    return rating_and_revenue(open_mart(spark, mart_dir, tables=_HOTEL_TABLES))
