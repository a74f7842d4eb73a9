"""Reports on guest cohort retention, RFM metrics and service usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from wayledger.functions.measures import percent
from wayledger.functions.times import parse_datetime, days_until, month_start
from wayledger.mart.views import TravelTables
from wayledger.operators.reshape import explode_records, union_all

_ACCOUNT, _HOTEL, _RENT, _FLIGHT = 1, 2, 4, 8
# Maps each report label to the bitmask of its exact service combination.
_SERVICE_COMBINATIONS = {
    "Hotel Only": _HOTEL,
    "Rent Only": _RENT,
    "Flight Only": _FLIGHT,
    "Hotel & Rent": _HOTEL | _RENT,
    "Hotel & Flight": _HOTEL | _FLIGHT,
    "Rent & Flight": _RENT | _FLIGHT,
    "All Activities": _HOTEL | _RENT | _FLIGHT,
}


def with_cohort(guest_months: DataFrame) -> DataFrame:
    """Add `cohort_month`, the guest's first active month.

    Expects one row per `guest_id` and `activity_month`, so each window partition holds one row per
    month regardless of how many bookings the guest has.
    """
    first_month = F.min("activity_month").over(Window.partitionBy("guest_id"))
    return guest_months.withColumn("cohort_month", first_month)


def with_cohort_size(cohort_counts: DataFrame) -> DataFrame:
    """Add `cohort_size` to the `active_guests` counts per `cohort_month` and `activity_month`.

    Every guest in a cohort is active in its first month, so the maximum count is the cohort size.
    """
    cohort_size = F.max("active_guests").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumn("cohort_size", cohort_size)


def count_active_guests_by_cohort(activities: DataFrame) -> DataFrame:
    """Count `active_guests` per cohort and month from rows with a `guest_id` and a `date`.

    Each guest is shuffled once, as a set of months. The number of calendar months bounds both the
    set size and the output row count, so the result is moved to one partition for downstream steps.
    """
    # Wrap the month in a struct so collect_set keeps the null month of undated activities.
    month = struct(month_start("date").alias("activity_month"))
    return (
        activities.filter(isnotnull("guest_id"))
        .groupBy("guest_id")
        .agg(
            month_start(F.min("date")).alias("cohort_month"),
            collect_set(month).alias("months"),
        )
        .filter(isnotnull("cohort_month"))
        .select("cohort_month", inline("months"))
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_guests"))
        .repartition(1)
    )


def retention(tables: TravelTables) -> DataFrame:
    """Return the monthly retention rate of each cohort, defined by month of first stay.

    Stays with a null date are grouped into the last row of their guest's cohort.
    """
    rate = percent(col("active_guests"), col("cohort_size"))
    return (
        with_cohort_size(count_active_guests_by_cohort(tables["hotel_reservations"]))
        .select("cohort_month", "activity_month", rate.alias("retention_rate"))
        .orderBy("cohort_month", asc_nulls_last("activity_month"))
    )


def recency_frequency_value(tables: TravelTables, as_of: datetime | str) -> DataFrame:
    """Return RFM metrics per guest: days from last stay to `as_of`, stay count, hotel revenue."""
    return (
        tables["hotel_reservations"]
        .groupBy("guest_id")
        .agg(
            days_until(F.max("date"), parse_datetime(as_of)).alias("recency"),
            count("*").alias("frequency"),
            F.sum("prices").alias("monetary"),
        )
        .orderBy(asc_nulls_last("guest_id"))
    )


def service_mix(tables: TravelTables) -> DataFrame:
    """Return the percentage of all guests using each exact combination of hotel, rental and flight.

    Each table sets one bit in a per-guest bitmask, so a single aggregation replaces three joins.
    """
    guest_ids_by_bit = {
        _ACCOUNT: tables["guests"].select("guest_id"),
        _HOTEL: tables["hotel_reservations"].select("guest_id"),
        _RENT: tables["rent_reservations"].select("guest_id"),
        _FLIGHT: tables["flights"].select(col("passenger_id").alias("guest_id")),
    }
    guest_bitmasks = (
        union_all(
            ids.withColumn("bit", lit(bit)) for bit, ids in guest_ids_by_bit.items()
        )
        .groupBy("guest_id")
        .agg(bit_or("bit").alias("bits"))
        .filter(col("bits").bitwiseAND(_ACCOUNT) != 0)
    )
    percentages = guest_bitmasks.agg(
        *(
            percent(count_if(col("bits") == _ACCOUNT | mask), count("*")).alias(label)
            for label, mask in _SERVICE_COMBINATIONS.items()
        )
    )
    records = (
        {"activity_type": name, "percentage": col(name)}
        for name in sorted(_SERVICE_COMBINATIONS)
    )
    return percentages.select(explode_records(records))
