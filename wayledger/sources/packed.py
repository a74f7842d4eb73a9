"""Incremental deliveries that pack several sources into one table.

A packed table has `row_no` (the row's position), `source`, and the union of its sources' columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayledger.operators.dedup import last_per_key
from wayledger.sources.feeds import FEEDS, SourceData, get_id_column, read_with_schema
from wayledger.sources.scratch import materialize
from wayledger.threads import MAX_CONCURRENT_TABLES, run_concurrently

# Maps each packed table to the sources it contains.
PACKED_TABLES = {
    "next_common_rows": ("guests", "user_loyalty", "all_reserve", "company_addresses"),
    "next_hotel_rows": ("hotel_review_feed", "rooms", "hotel_reservations"),
    "next_rental_rows": ("vehicle_listings", "rent_reservations"),
    "next_flight_rows": ("flight_feed", "ticket_prices", "flight_reviews"),
}


def unpack_delivery(
    spark: SparkSession, data: SourceData, feeds: Collection[str] = tuple(FEEDS)
) -> dict[str, DataFrame]:
    """Split a packed delivery into sources, materialized because a load reads them repeatedly.

    Rows with a null id or a null `received_at` (if the source has that column) are dropped. The
    rest are deduplicated by id, or by id and `received_at` for the payment log, keeping the row
    with the highest `row_no`.
    """

    def unpack_feed(feed: str) -> DataFrame:
        (table_name,) = (
            name for name, sources in PACKED_TABLES.items() if feed in sources
        )
        packed_df = read_with_schema(
            spark,
            data,
            table_name,
            {"row_no": "bigint", "source": "string", **FEEDS[feed]},
        )
        required = [
            name for name in (get_id_column(feed), "received_at") if name in FEEDS[feed]
        ]
        feed_df = (
            packed_df.filter(col("source") == feed)
            .drop("source")
            .dropna(subset=required)
        )
        dedup_key = required if feed == "all_reserve" else required[:1]
        return materialize(
            last_per_key(feed_df, dedup_key, "row_no").select(*FEEDS[feed])
        )

    return run_concurrently(spark, unpack_feed, feeds, MAX_CONCURRENT_TABLES)
