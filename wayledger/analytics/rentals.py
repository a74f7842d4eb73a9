"""Rental fleet utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from wayledger.functions.measures import sum_money, coalesce_zero, percent
from wayledger.mart.entities import cars
from wayledger.sources.feeds import SourceData, Sources


def rental_fleet_use(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute fleet utilization and revenue for each state's rental company."""
    sources = Sources(spark, data)
    car_totals = (
        sources["rent_reservations"]
        .groupBy(col("car_id").alias("listing_id"))
        .agg(
            count("*").alias("rentals"),
            F.sum(greatest("duration", lit(0))).alias("days"),
            F.sum("prices").alias("revenue"),
        )
    )
    return (
        cars(sources)
        .join(car_totals, "listing_id", "left")
        .groupBy("state")
        .agg(
            count("*").alias("cars"),
            count("rentals").alias("rented_cars"),
            coalesce_zero(F.sum("rentals")).alias("rentals"),
            coalesce_zero(F.sum("days")).alias("rental_days"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn(
            "idle_percentage", percent(col("cars") - col("rented_cars"), col("cars"))
        )
    )
