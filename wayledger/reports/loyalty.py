"""Reports on the loyalty programme."""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc_nulls_first,
    greatest,
    lit,
    when,
)

from wayledger.functions.measures import MONEY_TOTAL, percent
from wayledger.mart.views import TravelTables
from wayledger.operators.joins import lookup
from wayledger.operators.reshape import union_all

# Maps each table in the per-guest revenue report to the column used as its guest join key.
_REVENUE_TABLE_KEYS = {
    "hotel_reservations": "guest_id",
    "ticket_prices": "reservation_id",
    "rent_reservations": "guest_id",
}


def class_shares(tables: TravelTables) -> DataFrame:
    """Return the distribution of tickets by cabin class for each loyalty group."""
    members = tables["user_loyalty"].join(tables["guests"], "guest_id", "left_semi")
    flights = lookup(tables["flights"], members, {"passenger_id": "guest_id"})
    # The window runs after aggregation, so each partition has only one row per class.
    group_total = F.sum("total_tickets").over(Window.partitionBy("loyalty_group"))
    return (
        lookup(
            tables["ticket_prices"],
            flights.select("flight_id", "loyalty_group"),
            "flight_id",
        )
        .groupBy("loyalty_group", "classes")
        .agg(count("*").alias("total_tickets"))
        .withColumn("percentage", percent(col("total_tickets"), group_total))
        .orderBy(asc_nulls_last("loyalty_group"), asc_nulls_last("classes"))
    )


def group_revenue(tables: TravelTables) -> DataFrame:
    """Return total hotel revenue per loyalty group, highest first."""
    return (
        tables["hotel_reservations"]
        .groupBy("guest_id")
        .agg(F.sum("prices").alias("revenue"))
        .join(tables["user_loyalty"], "guest_id")
        .groupBy("loyalty_group")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"))
        .orderBy(desc_nulls_first("total_revenue"), "loyalty_group")
    )


def revenue_and_points(tables: TravelTables) -> DataFrame:
    """Return each guest's revenue and loyalty points as defined by the legacy report.

    That report sums over the cross product of a guest's stays, tickets and rentals, so join fan-out
    inflates its totals. Revenue is null unless all three have a price, and tickets are matched on
    `reservation_id = guest_id`. Use `guest_total_spend` for the actual amounts.

    The cross product is never built here. Multiplying each sum by the other two tables' row counts
    produces the same figures in a single pass.
    """
    line_items = union_all(
        tables[name].select(
            col(key).alias("guest_id"), lit(kind).alias("kind"), "prices"
        )
        for kind, (name, key) in enumerate(_REVENUE_TABLE_KEYS.items())
    )
    kinds = range(len(_REVENUE_TABLE_KEYS))
    totals = line_items.groupBy("guest_id").agg(
        *(count_if(col("kind") == k).alias(f"rows_{k}") for k in kinds),
        *(
            F.sum(when(col("kind") == k, col("prices"))).alias(f"sum_{k}")
            for k in kinds
        ),
    )
    # Multiply counts as decimals, since the product can overflow 64 bits for an agency account.
    counts = [greatest(f"rows_{k}", lit(1)).cast("decimal(19,0)") for k in kinds]
    stay_total, ticket_total, rental_total = (
        prod(counts[:k] + counts[k + 1 :], start=col(f"sum_{k}")) for k in kinds
    )
    return (
        tables["guests"]
        .join(totals, "guest_id", "left")
        .join(tables["user_loyalty"], "guest_id", "left")
        .select(
            "guest_id",
            concat("first_name", lit(" "), "last_name").alias("guest_name"),
            (stay_total + ticket_total + rental_total)
            .cast("decimal(38,2)")
            .alias("total_revenue"),
            prod(counts, start=col("activity"))
            .cast("decimal(38,2)")
            .alias("total_loyalty_points"),
        )
        # Most totals are null, so also sort by id to avoid skew in the range partitioning.
        .orderBy(desc_nulls_first("total_revenue"), "guest_id")
    )
