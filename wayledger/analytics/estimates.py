"""Approximate metrics that trade accuracy for compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from wayledger.functions.measures import ratio
from wayledger.functions.times import month_start
from wayledger.mart.bookings import get_guest_activities
from wayledger.mart.views import SourceViews
from wayledger.operators.reshape import explode_records
from wayledger.reports.hotels import get_stays_with_location
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path
from wayledger.sources.tables import StoredTable

# A sketch of 2**14 registers takes 8 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most about 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_guests(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Estimate the distinct active guests per month and year, for each service and for 'all'.

    One HyperLogLog sketch per service and month is stored at `target`. All estimates come from
    merging these sketches, so other periods can be queried later without rescanning the bookings.
    """
    monthly = (
        get_guest_activities(Sources(spark, data))
        .groupBy("service", month_start("date").alias("month"))
        .agg(
            count("*").alias("activities"),
            hll_sketch_agg("guest_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    sketch_table = StoredTable(
        spark, target or new_scratch_path(spark, "guest_sketches"), monthly.schema
    )
    sketch_table.replace(monthly, "monthly")
    return estimate_active_guests_from_sketches(sketch_table.read())


def estimate_active_guests_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into estimates per `service` and `period`."""
    grouping_keys = explode_records(
        {"service": service, "period": date_format("month", pattern)}
        for service in (col("service"), "all")
        for pattern in ("yyyy-MM", "yyyy")
    )
    return (
        sketches.select(grouping_keys, "activities", "sketch")
        .groupBy("service", "period")
        .agg(
            F.sum("activities").alias("activities"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("guests"),
        )
    )


def approx_nightly_price_quantiles(spark: SparkSession, data: SourceData) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the nightly price in each city."""
    nightly_price = ratio(col("prices"), col("nights"))
    quantiles = percentile_approx(
        nightly_price, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_stays_with_location(SourceViews(spark, data))
        .filter(isnotnull("city") & (col("prices") > 0) & (col("nights") > 0))
        .groupBy("city")
        .agg(
            count("*").alias("stays"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_guests(
    spark: SparkSession, data: SourceData, one_in: int = 1_000
) -> DataFrame:
    """Find heavy-hitter accounts, such as agencies, with at least 1 / `one_in` of all stays.

    An estimate would suffice, but the counts are exact: partial aggregation before the shuffle
    makes counting one column only slightly more expensive than building a sketch.
    """
    stays = Sources(spark, data)["hotel_reservations"].filter(isnotnull("guest_id"))
    return (
        stays.groupBy("guest_id")
        .agg(count("*").alias("stays"))
        .withColumn("total_stays", stays.select(count("*")).scalar())
        .filter(col("stays") * one_in >= col("total_stays"))
    )
