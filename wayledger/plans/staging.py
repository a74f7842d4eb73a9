"""Parse supplier CSV files once into typed staging tables, since the load reads them repeatedly."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayledger.mart.loader import FIRST_DELIVERY
from wayledger.operators.joins import salted_lookup
from wayledger.operators.ranking import assign_dense_ids, first_seen
from wayledger.operators.reshape import union_all
from wayledger.sources.csv_files import read_feed_csv
from wayledger.sources.feeds import FEEDS, to_ddl_schema
from wayledger.sources.fingerprints import file_fingerprint, register_input_fingerprints
from wayledger.sources.tables import StoredTable
from wayledger.threads import run_concurrently

# Feeds whose record order determines the mart's IDs, mapped to (key column, longest text column).
_ORDERED_FEEDS = {
    "vehicle_listings": ("listing_id", "description"),
    "company_addresses": ("state", "address"),
    "hotel_review_feed": ("hotel_key", "review_text"),
}


def stage_files(
    spark: SparkSession,
    csv_dir: str,
    staging_dir: str,
    delivery: str,
    feeds: Collection[str] = tuple(FEEDS),
) -> dict[str, DataFrame]:
    """Stage each `<source>.csv` that isn't staged yet, and fail if a staged file has changed."""

    def stage_feed(feed: str) -> DataFrame:
        path = f"{csv_dir}/{feed}.csv"
        fingerprints = {feed: file_fingerprint(spark, path)}
        table = StoredTable(spark, f"{staging_dir}/{feed}", to_ddl_schema(FEEDS[feed]))
        if not table.has(delivery):
            table.append(read_feed_csv(spark, feed, path), delivery)
        # Register only after parsing succeeds, so a malformed file can be fixed and retried.
        register_input_fingerprints(spark, staging_dir, delivery, fingerprints)
        return table.read(table.labelled(delivery))

    return run_concurrently(spark, stage_feed, feeds)


def stage_in_file_order(
    spark: SparkSession, csv_dir: str, target: str, delivery: str = FIRST_DELIVERY
) -> DataFrame:
    """Stage the vehicle, address and review files and return their records with sequence numbers.

    Files without line numbers are numbered by file name, then record order. That number is returned
    as `record_no` and stored in the staging tables as `line_no`. `key_no` numbers a source's
    vehicles, states or hotels by first occurrence, and `content` is its longest text column.
    """
    staged_tables = stage_files(spark, csv_dir, target, delivery, _ORDERED_FEEDS)

    def get_numbered_records(feed: str) -> DataFrame:
        key_col, content_col = _ORDERED_FEEDS[feed]
        columns = ["table_name", "record_no", "record_key", "content"]
        records = staged_tables[feed].select(
            lit(feed), "line_no", col(key_col).cast("string"), content_col
        )
        records = records.toDF(*columns)
        keys = first_seen(
            records.dropna(subset="record_key"), "record_key", "record_no"
        )
        key_ids = assign_dense_ids(keys, "record_key", "key_no")
        joined_df = salted_lookup(
            records, key_ids, "record_key", spread_by="record_no", how="left"
        )
        return joined_df.select(*columns[:3], "key_no", "content")

    return union_all(
        run_concurrently(spark, get_numbered_records, _ORDERED_FEEDS).values()
    )
