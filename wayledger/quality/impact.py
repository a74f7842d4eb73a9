"""Impact analysis: how invalid rows in one source affect the sources that depend on it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from wayledger.functions.measures import sum_money
from wayledger.operators.joins import flag_existing_keys, lookup
from wayledger.operators.reshape import union_all
from wayledger.quality.violations import SOURCE_FOREIGN_KEYS
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize


def rejected_guest_impact(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report the rows and revenue each source loses when guests without a phone are rejected.

    Rejections cascade along foreign keys, from guests to their flights and on to those flights'
    tickets and reviews.
    """
    sources = Sources(spark, data)
    # Few keys are rejected. Materializing them gives Spark their size, which usually enables a
    # broadcast join.
    guest_ids = materialize(
        sources["guests"].filter(isnull("phone")).select("guest_id")
    )
    rejected_flights = lookup(
        sources["flight_feed"], guest_ids, {"passenger_id": "guest_id"}
    )
    flight_ids = materialize(rejected_flights.select("flight_id"))

    keys_by_source = defaultdict(dict, guests={"guest_id": guest_ids})
    for parent, keys in (
        (("guests", "guest_id"), guest_ids),
        (("flight_feed", "flight_id"), flight_ids),
    ):
        for name, column in SOURCE_FOREIGN_KEYS[parent].items():
            keys_by_source[name][column] = keys
    return union_all(
        _sum_affected_rows(sources[name], rejected_keys).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rejected_keys in keys_by_source.items()
    )


def _sum_affected_rows(
    df: DataFrame, rejected_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the total row count, and the count and revenue of rows with any rejected key."""
    price = col("prices") if "prices" in df.columns else lit(0)
    is_affected = lit(False)
    for column, keys in rejected_keys.items():
        df = flag_existing_keys(df, [column], keys, f"lost_{column}")
        is_affected |= col(f"lost_{column}")
    return df.agg(
        count("*").alias("total_rows"),
        count_if(is_affected).alias("lost_rows"),
        sum_money(when(is_affected, price)).alias("lost_revenue"),
    )
