"""Retention and lifetime value of monthly guest cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    sequence,
    when,
)

from wayledger.functions.measures import sum_money, coalesce_zero, percent, ratio
from wayledger.functions.times import month_start, months_apart
from wayledger.mart.bookings import get_guest_activities, get_guest_stays
from wayledger.reports.guests import (
    count_active_guests_by_cohort,
    with_cohort,
    with_cohort_size,
)
from wayledger.sources.feeds import SourceData, Sources


def cohort_retention_all_services(spark: SparkSession, data: SourceData) -> DataFrame:
    """Build the full retention triangle over stays, rentals and flights.

    Every cohort has a row for each month up to the latest activity, including inactive months.
    """
    cohort_months = with_cohort_size(
        count_active_guests_by_cohort(get_guest_activities(Sources(spark, data)))
    )
    # These windows run on the aggregated triangle, whose size is bounded by the date range.
    latest_month = F.max("activity_month").over(Window.partitionBy())
    next_active_month = lead("activity_month").over(
        Window.partitionBy("cohort_month").orderBy("activity_month")
    )
    cohort_age = months_apart(col("cohort_month"), col("activity_month"))
    month_offsets = sequence(
        cohort_age, months_apart(col("cohort_month"), col("quiet_until"))
    )
    active_guests = coalesce_zero(
        when(col("months_since") == cohort_age, col("active_guests"))
    )
    return (
        cohort_months.withColumn(
            "quiet_until", coalesce(add_months(next_active_month, -1), latest_month)
        )
        .withColumn("months_since", explode(month_offsets))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            active_guests.alias("active_guests"),
            percent(active_guests, col("cohort_size")).alias("retention_rate"),
        )
    )


def cohort_lifetime_value(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute each cohort's cumulative hotel revenue per guest, for months with a stay."""
    guest_months = (
        get_guest_stays(Sources(spark, data))
        .groupBy("guest_id", month_start("stay_date").alias("activity_month"))
        .agg(F.sum("prices").alias("revenue"))
    )
    cohort_months = (
        with_cohort(guest_months)
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_guests"), sum_money("revenue").alias("revenue"))
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("activity_month")
    )
    return with_cohort_size(cohort_months).select(
        "cohort_month",
        months_apart(col("cohort_month"), col("activity_month")).alias("months_since"),
        "revenue",
        running_total.alias("cumulative_revenue"),
        ratio(running_total, col("cohort_size")).alias("value_per_guest"),
    )
