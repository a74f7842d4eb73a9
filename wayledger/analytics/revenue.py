"""Revenue by guest, loyalty group, payment method, location and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    when,
    year,
)

from wayledger.functions.measures import MONEY_TOTAL, sum_money, coalesce_zero, percent
from wayledger.functions.times import parse_date, month_start
from wayledger.mart.bookings import (
    SERVICES,
    activities,
    activity_count_exprs,
    get_line_items,
)
from wayledger.mart.views import SourceViews
from wayledger.operators.dedup import last_per_key
from wayledger.operators.reshape import union_all
from wayledger.operators.spans import generate_dates
from wayledger.reports.hotels import get_stays_with_location
from wayledger.sources.feeds import SourceData, Sources


def guest_total_spend(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return each guest's spend per service, without double counting, and their loyalty points."""
    sources = Sources(spark, data)
    spend = (
        get_line_items(sources)
        .groupBy("guest_id")
        .agg(
            *(
                F.sum(when(col("service") == s, col("prices"))).alias(s)
                for s in SERVICES
            )
        )
    )
    amounts = {
        f"{service}_spend": coalesce_zero(service, MONEY_TOTAL) for service in SERVICES
    }
    return (
        sources["guests"]
        .join(spend, "guest_id", "left")
        .join(sources["user_loyalty"], "guest_id", "left")
        .select(
            "guest_id",
            *(amount.alias(name) for name, amount in amounts.items()),
            sum(amounts.values()).cast("decimal(22,2)").alias("total_spend"),
            "loyalty_group",
            col("activity").alias("loyalty_points"),
        )
    )


def loyalty_revenue_by_service(spark: SparkSession, data: SourceData) -> DataFrame:
    """Aggregate revenue by loyalty group and service, with each service's share of the group.

    Revenue with no matching group falls in the null group, so totals reconcile with the sources.
    """
    sources = Sources(spark, data)
    group_revenue = F.sum("revenue").over(Window.partitionBy("loyalty_group"))
    return (
        get_line_items(sources)
        .groupBy("guest_id", "service")
        .agg(F.count("*").alias("lines"), F.sum("prices").alias("revenue"))
        .join(sources["user_loyalty"], "guest_id", "left")
        .groupBy("loyalty_group", "service")
        .agg(F.sum("lines").alias("lines"), sum_money("revenue").alias("revenue"))
        .withColumn("percentage", percent(col("revenue"), group_revenue))
    )


def payment_method_mix(spark: SparkSession, data: SourceData) -> DataFrame:
    """Aggregate bookings, corrected payments and amounts paid by month and payment method.

    A booking's month comes from its first payment; its method and amount come from the latest.
    `percentage` is the method's share of the month's bookings.
    """
    payment_log = Sources(spark, data)["all_reserve"]
    bookings = last_per_key(
        payment_log, ["reservation_id"], "received_at", first_paid=F.min("received_at")
    )
    # The window runs over aggregated counts, so each partition has one row per method.
    monthly_bookings = F.sum("bookings").over(Window.partitionBy("month"))
    return (
        bookings.groupBy(month_start("first_paid").alias("month"), "pay_method")
        .agg(
            F.count("*").alias("bookings"),
            count_if(col("received_at") > col("first_paid")).alias("corrected"),
            coalesce_zero(F.sum("amount"), "decimal(24,2)").alias("paid"),
        )
        .withColumn("percentage", percent(col("bookings"), monthly_bookings))
    )


def hotel_revenue_rollup(spark: SparkSession, data: SourceData) -> DataFrame:
    """Roll up yearly stays, distinct guests and revenue by city, by province and overall.

    `level` distinguishes subtotal rows from hotels whose province or city is null.
    """
    group_cols = ["stay_year", "province", "city"]
    level = (
        when(grouping("province") == 1, "all")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        get_stays_with_location(SourceViews(spark, data))
        .filter(isnotnull("date"))
        .withColumn("stay_year", year("date"))
        # Pre-aggregate by guest and city, since the grouping sets expand each row into three.
        .groupBy(*group_cols, "guest_id")
        .agg(F.count("*").alias("stays"), F.sum("prices").alias("prices"))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("stays").alias("stays"),
            count_distinct("guest_id").alias("guests"),
            sum_money("prices").alias("revenue"),
        )
        .select("level", *group_cols, "stays", "guests", "revenue")
    )


def daily_booking_calendar(
    spark: SparkSession,
    data: SourceData,
    first_day: date | str = "2017-01-01",
    last_day: date | str = "2022-12-31",
) -> DataFrame:
    """Count stays, rentals and flights per day in a date range, including days with no activity.

    `revenue` covers the day's stays and rentals; `revenue_7d` is its trailing 7-day sum.
    """
    start_date = parse_date(first_day)
    end_date = parse_date(last_day)
    bookings = activities(Sources(spark, data)).filter(
        col("date").between(start_date, end_date)
    )
    # The window is unpartitioned, but runs over daily totals: one row per day in the range.
    rolling_window = Window.orderBy("date").rowsBetween(-6, Window.currentRow)
    return (
        union_all([bookings, generate_dates(spark, start_date, end_date)])
        .groupBy("date")
        .agg(
            *(count.alias(name) for name, count in activity_count_exprs().items()),
            coalesce_zero(F.sum("prices"), "decimal(22,2)").alias("revenue"),
        )
        .withColumn("revenue_7d", F.sum("revenue").over(rolling_window))
    )
