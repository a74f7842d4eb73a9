"""Streaming ingestion of hotel stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wayledger.mart.bookings import STAY_NATURAL_KEY
from wayledger.mart.constraints import Candidates, check
from wayledger.mart.schema import HOTEL_RESERVATIONS
from wayledger.operators.dedup import last_per_key
from wayledger.operators.id_sets import build_id_bitmap
from wayledger.sources.catalog import ValidatedTable, Database
from wayledger.sources.scratch import materialize
from wayledger.sources.tables import MergedTable
from wayledger.streaming.runner import run_stream

_SCHEMA = """
    id bigint, reservation_id bigint, guest_id bigint, room_id bigint, stay_date date, nights int,
    prices decimal(10,2), versions bigint
"""


def open_stay_arrivals(spark: SparkSession, target: str) -> ValidatedTable:
    """Open the table of all valid stay versions, which also stores the rejected rows."""
    return ValidatedTable(
        Database(spark, target), "arrivals", HOTEL_RESERVATIONS.columns
    )


def open_current_stays(spark: SparkSession, target: str) -> MergedTable:
    """Open the table with the latest version (highest id) of each stay."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return last_per_key(df, STAY_NATURAL_KEY, "id", versions=F.sum("versions"))

    return MergedTable(spark, f"{target}/current", _SCHEMA, get_latest_versions)


def load_stays(
    stays_df: DataFrame,
    guests_df: DataFrame,
    rooms_df: DataFrame,
    target: str,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming stays, quarantine invalid rows, and upsert each stay's latest version.

    `guests_df` and `rooms_df` are static tables. A stay must have a booking id, but that foreign
    key isn't checked, since the booking's payment may arrive later.
    """
    table = HOTEL_RESERVATIONS
    arrivals = open_stay_arrivals(stays_df.sparkSession, target)
    current_stays = open_current_stays(stays_df.sparkSession, target)
    parent_bitmaps = {
        "guests": materialize(build_id_bitmap(guests_df, "guest_id")),
        "rooms": materialize(build_id_bitmap(rooms_df, "room_id")),
    }

    def write_batch(batch_df: DataFrame, label: str) -> None:
        candidates = Candidates(
            batch_df.withColumnsRenamed(table.renames), distinct_keys=True
        )
        arrivals.append(check(candidates, table, parent_bitmaps), label)
        valid_df = arrivals.read(label).withColumnRenamed("date", "stay_date")
        current_stays.merge(valid_df.withColumn("versions", lit(1)), label)

    run_stream(stays_df, target, write_batch, every)
    return current_stays.read()
