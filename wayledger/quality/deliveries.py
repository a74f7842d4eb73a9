"""Reports on duplicate and late-arriving source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, lit, max_by

from wayledger.functions.measures import MONEY_TOTAL, sum_money, percent
from wayledger.functions.times import month_start, parse_instant
from wayledger.mart.bookings import RENTAL_NATURAL_KEY, STAY_NATURAL_KEY
from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import SourceData, Sources

# Days after the event date at which the late arrival report measures completeness.
_DELAY_THRESHOLDS_DAYS = (2, 7, 30)


def resent_bookings(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report how much duplicate stays and rentals overstate monthly revenue.

    A resent row has a new ID and possibly a new price, so the reports double-count it. This check
    treats the version with the highest ID per natural key as current; all others are counted in
    `resent_rows`, and their prices are summed in `overstated_revenue`.
    """
    sources = Sources(spark, data)
    natural_keys = {
        "hotel_reservations": STAY_NATURAL_KEY,
        "rent_reservations": RENTAL_NATURAL_KEY,
    }
    key_cols = ["table_name", "reservation_id", "guest_id", "item_id", "date"]
    versions = union_all(
        sources[name]
        .select(lit(name), *columns, "id", "prices")
        .toDF(*key_cols, "id", "prices")
        for name, columns in natural_keys.items()
    )
    overstated_revenue = sum_money("all_prices") - sum_money("current_price")
    return (
        versions.groupBy(*key_cols)
        .agg(
            count("*").alias("versions"),
            F.sum("prices").alias("all_prices"),
            max_by("prices", "id").alias("current_price"),
        )
        .groupBy("table_name", month_start("date").alias("month"))
        .agg(
            F.sum("versions").alias("row_count"),
            (F.sum("versions") - count("*")).alias("resent_rows"),
            sum_money("all_prices").alias("revenue"),
            overstated_revenue.cast(MONEY_TOTAL).alias("overstated_revenue"),
        )
    )


def late_arrivals(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report the delay between event date and arrival date by source and month.

    The percentages received within 2, 7 and 30 days indicate how long to wait before a month's
    metrics are reliable. Rows without a valid event date are excluded.
    """
    sources = Sources(spark, data)
    event_dates = {
        "hotel_reservations": col("stay_date"),
        "rent_reservations": col("rent_date"),
        "flight_reviews": col("review_date"),
        "hotel_review_feed": parse_instant(col("review_date")).cast("date"),
    }
    arrivals = union_all(
        sources[name].select(
            lit(name).alias("table_name"), event_date.alias("date"), "received_at"
        )
        for name, event_date in event_dates.items()
    )
    delay = datediff(col("received_at").cast("date"), "date")
    completeness_cols = (
        percent(count_if(delay <= days), count("*")).alias(f"in_after_{days}_days")
        for days in _DELAY_THRESHOLDS_DAYS
    )
    return (
        arrivals.filter(isnotnull("date"))
        .groupBy("table_name", month_start("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *completeness_cols,
            F.max(delay).alias("longest_delay"),
        )
    )
