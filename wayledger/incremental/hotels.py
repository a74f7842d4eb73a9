"""The hotel dimension, updated incrementally from the review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from wayledger.incremental.batches import split_into_yearly_batches
from wayledger.mart.entities import get_hotel_records
from wayledger.operators.dedup import last_per_key
from wayledger.operators.ranking import assign_dense_ids, first_seen
from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path
from wayledger.sources.tables import MergedTable

_SCHEMA = """
    hotel_id bigint, hotel_key string, name string, city string, stars int,
    first_year int, last_year int, line_no bigint
"""
_FEED_COLUMNS = ("hotel_key", "line_no", "name", "city", "stars")


class HotelDimension:
    """Dimension table holding each hotel's latest attributes and a stable surrogate key."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = MergedTable(
            spark, f"{location}/hotels", _SCHEMA, _get_latest_hotels
        )

    def merge(self, batch_df: DataFrame, year: int, label: str | None = None) -> None:
        """Upsert a yearly batch, overwriting each hotel's attributes with its last record.

        New hotels get the next available ids in order of first appearance. Additional batches for
        an already merged year need a unique `label`.
        """
        label = label or str(year)
        if self._table.has(label):
            return
        records = batch_df.filter(isnotnull("hotel_key")).select(*_FEED_COLUMNS)
        existing_ids = self._table.read_uncombined().filter(isnotnull("hotel_id"))
        keys = first_seen(records, "hotel_key", "line_no")
        new_ids = assign_dense_ids(keys, "hotel_key", "hotel_id", existing_ids)
        attributes = last_per_key(records, ["hotel_key"], "line_no").withColumns(
            {"first_year": lit(year), "last_year": lit(year)}
        )
        self._table.merge(union_all([attributes, new_ids]).drop("first_seen"), label)

    def read(self) -> DataFrame:
        """Read the dimension as of the last committed batch."""
        return self._table.read().drop("line_no")


def _get_latest_hotels(rows: DataFrame) -> DataFrame:
    """Return the latest record for each hotel, with its assigned id and earliest `first_year`."""
    with_sort_key = rows.withColumn("place", struct("last_year", "line_no"))
    min_exprs = {name: F.min(name) for name in ("hotel_id", "first_year")}
    return last_per_key(with_sort_key, ["hotel_key"], "place", **min_exprs).drop(
        "place"
    )


def upsert_hotel_dimension(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Upsert the review feed by year into the hotel dimension at `target` and return the table."""
    target = target or new_scratch_path(spark, "hotel_dimension")
    dimension = HotelDimension(spark, target)
    records = get_hotel_records(Sources(spark, data)).select(
        *_FEED_COLUMNS, "received_at"
    )
    for batch in split_into_yearly_batches(records, target):
        dimension.merge(batch.rows, batch.year, batch.label)
    return dimension.read()
