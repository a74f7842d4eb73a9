"""Display labels and dense ids for rooms and hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from wayledger.functions.text import printed, zero_pad
from wayledger.mart.entities import get_hotel_records
from wayledger.operators.joins import replace_keys, salted_lookup
from wayledger.operators.ranking import assign_dense_ids, first_seen
from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import SourceData, Sources, get_id_column


def remap_hotel_ids(spark: SparkSession, data: SourceData) -> DataFrame:
    """Replace the supplier's hotel keys with dense ids in both the review feed and the rooms.

    Keys missing from the feed are left unchanged, so `hotel_ref` is a string. `mapped` flags the
    rows whose key was replaced.
    """
    sources = Sources(spark, data)
    hotel_refs = union_all(
        sources[name]
        .select(lit(name), get_id_column(name), "hotel_key")
        .toDF("table_name", "row_id", "hotel_ref")
        for name in ("hotel_review_feed", "rooms")
    )
    id_mapping = assign_dense_ids(
        first_seen(get_hotel_records(sources), "hotel_key", "line_no"),
        "hotel_key",
        "id",
    )
    return replace_keys(hotel_refs, "hotel_ref", id_mapping.select("hotel_key", "id"))


def room_labels(spark: SparkSession, data: SourceData) -> DataFrame:
    """Label every room like suite-305-04, and count the rooms of its hotel with the same label."""
    parts = (col("room_type"), col("room_no"), zero_pad(col("occupancy"), 2))
    rooms = Sources(spark, data)["rooms"].select(
        "room_id", "hotel_key", concat_ws("-", *map(printed, parts)).alias("label")
    )
    label_counts = rooms.groupBy("hotel_key", "label").agg(
        count("*").alias("same_label")
    )
    rooms_with_counts = salted_lookup(
        rooms, label_counts, ["hotel_key", "label"], "room_id", match_nulls=True
    )
    return rooms_with_counts.drop("hotel_key")
