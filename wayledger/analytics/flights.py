"""Flight analytics by airline, route and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    format_string,
    isnotnull,
)

from wayledger.functions.measures import sum_money, coalesce_zero, ratio
from wayledger.functions.times import minute_of_day
from wayledger.mart.views import SourceViews
from wayledger.operators.graph import shortest_path_lengths
from wayledger.operators.joins import lookup
from wayledger.operators.quantiles import exact_summary_stats
from wayledger.operators.reshape import explode_records, union_all
from wayledger.operators.spans import generate_day_minutes
from wayledger.sources.feeds import SourceData, Sources


def airline_scorecard(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compare airlines by flights, planes, ticket revenue and average review score."""
    tables = SourceViews(spark, data)
    events = union_all(
        [
            tables["ticket_prices"].select("flight_id", "ticket_id", "prices"),
            tables["flight_reviews"].select("flight_id", "rating_score"),
        ]
    )
    flight_totals = events.groupBy("flight_id").agg(
        count("ticket_id").alias("tickets"),
        F.sum("prices").alias("revenue"),
        count("rating_score").alias("rated"),
        F.sum("rating_score").alias("points"),
    )
    return (
        tables["flights"]
        .join(flight_totals, "flight_id", "left")
        .groupBy("airline")
        .agg(
            count("*").alias("flights"),
            count_distinct("plane_id").alias("planes"),
            coalesce_zero(F.sum("tickets")).alias("tickets"),
            sum_money("revenue").alias("revenue"),
            coalesce_zero(F.sum("rated")).alias("rated"),
            ratio(F.sum("points"), F.sum("rated")).alias("avg_rating"),
        )
    )


def route_fares(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute the minimum, exact median and maximum positive fare per route and cabin class."""
    sources = Sources(spark, data)
    route_keys = ["departure", "destination_city"]
    legs = sources["flight_feed"].select("flight_id", *route_keys).dropna()
    fares = lookup(
        sources["ticket_prices"].filter(col("prices") > 0), legs, "flight_id"
    )
    return exact_summary_stats(fares, [*route_keys, "classes"], "prices").toDF(
        *route_keys, "classes", "tickets", "min_price", "median_price", "max_price"
    )


def flight_connections(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find the shortest path length, in legs, between each pair of connected cities.

    `first_stop` is the first hop on a shortest path, with ties broken alphabetically.
    """
    routes = (
        Sources(spark, data)["flight_feed"]
        .select("departure", "destination_city")
        .filter((col("departure") != "") & (col("destination_city") != ""))
    )
    return shortest_path_lengths(routes).toDF(
        "origin", "destination", "legs", "first_stop"
    )


def flights_by_minute_of_day(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count take-offs, landings and airborne passengers for each minute of the day.

    To avoid exploding legs into one row per minute, each leg emits +1 at take-off and -1 on
    landing. The airborne count is their running sum, seeded with the legs airborne at midnight.
    """
    take_off, landing = col("up"), col("down")
    delta = (take_off.isNotNull() & landing.isNotNull()).cast("int")
    events = [
        {"minute": take_off, "take_offs": 1, "landings": 0, "change": delta},
        {"minute": landing, "take_offs": 0, "landings": 1, "change": -delta},
        {
            "minute": 0,
            "take_offs": 0,
            "landings": 0,
            "change": (landing < take_off).cast("int"),
        },
    ]
    changes = (
        Sources(spark, data)["flight_feed"]
        .select(minute_of_day(col("take_off")), minute_of_day(col("landing")))
        .toDF("up", "down")
        .select(explode_records(events))
        .filter(isnotnull("minute"))
    )
    minute = col("minute")
    return (
        union_all([changes, generate_day_minutes(spark)])
        .groupBy(minute)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("take_offs", "landings", "change")
            )
        )
        .select(
            format_string("%02d:%02d:00", floor(minute / 60), minute % 60).alias(
                "clock_time"
            ),
            "take_offs",
            "landings",
            # An unpartitioned window is safe here because it always has 1,440 rows.
            F.sum("change").over(Window.orderBy(minute)).alias("airborne"),
        )
    )
