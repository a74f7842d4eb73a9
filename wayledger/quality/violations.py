"""Pre-load checks that find source values violating the mart's constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from wayledger.functions.measures import overflows_type
from wayledger.functions.text import has_no_value, is_blank, matches
from wayledger.mart.schema import Field, get_target_fields
from wayledger.operators.keys import find_invalid_keys, orphans
from wayledger.operators.reshape import explode_records, union_all
from wayledger.sources.feeds import FEEDS, SourceData, Sources, get_id_column

# A check's failure condition and the detail columns to include in the report.
_Violation = tuple[Column, dict[str, Column | int]]

# Source columns that become primary keys but are not guaranteed to be unique in the raw data.
SOURCE_KEYS = {
    "all_reserve": ("reservation_id",),
    "vehicle_listings": ("listing_id",),
    "hotel_review_feed": ("hotel_key", "guest_id", "review_date"),
    "flight_reviews": ("flight_id", "passenger_id", "review_date"),
}
# Maps each (parent source, key column) to its child sources and their foreign key columns.
SOURCE_FOREIGN_KEYS = {
    ("guests", "guest_id"): {
        "user_loyalty": "guest_id",
        "hotel_reservations": "guest_id",
        "rent_reservations": "guest_id",
        "hotel_review_feed": "guest_id",
        "flight_feed": "passenger_id",
        "flight_reviews": "passenger_id",
    },
    ("all_reserve", "reservation_id"): {
        "hotel_reservations": "reservation_id",
        "rent_reservations": "reservation_id",
        "ticket_prices": "reservation_id",
    },
    ("rooms", "room_id"): {"hotel_reservations": "room_id"},
    ("hotel_review_feed", "hotel_key"): {"rooms": "hotel_key"},
    ("vehicle_listings", "listing_id"): {"rent_reservations": "car_id"},
    ("flight_feed", "flight_id"): {
        "ticket_prices": "flight_id",
        "flight_reviews": "flight_id",
    },
}
# Source columns that are NOT NULL in the mart but nullable in the raw data.
REQUIRED_COLUMNS = {
    "guests": ("phone",),
    "hotel_reservations": ("reservation_id",),
    "rent_reservations": ("reservation_id",),
    "ticket_prices": ("reservation_id",),
    "hotel_review_feed": SOURCE_KEYS["hotel_review_feed"],
    "flight_reviews": SOURCE_KEYS["flight_reviews"],
}


def primary_key_violations(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find source keys that are duplicated or contain nulls. Key columns are cast to strings."""
    sources = Sources(spark, data)
    violations = union_all(
        find_invalid_keys(sources[name], key).select(
            lit(name).alias("table_name"),
            *(
                col(column).cast("string").alias(f"key_{i}")
                for i, column in enumerate(key, 1)
            ),
            "row_count",
            "has_null",
        )
        for name, key in SOURCE_KEYS.items()
    )
    return violations.select(
        "table_name", "key_1", "key_2", "key_3", "row_count", "has_null"
    )


def foreign_key_orphans(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find foreign key values missing from the parent source, with a row count for each."""
    sources = Sources(spark, data)
    return union_all(
        orphans(
            sources[parent].select(key),
            {name: sources[name].select(column) for name, column in children.items()},
        ).withColumn("missing_value", col("missing_value").cast("string"))
        for (parent, key), children in SOURCE_FOREIGN_KEYS.items()
    )


def not_null_violations(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count nulls in each required column, plus blank strings, which NOT NULL doesn't catch."""
    sources = Sources(spark, data)

    def build_null_metrics(name: str, column: str) -> dict[str, Column | str]:
        blank = is_blank(col(column)) if FEEDS[name][column] == "string" else lit(False)
        return {
            "table_name": name,
            "column_name": column,
            "total_rows": count("*"),
            "null_rows": count_if(isnull(column)),
            "blank_rows": count_if(blank),
        }

    return union_all(
        sources[name].agg(
            explode_records(build_null_metrics(name, column) for column in columns)
        )
        for name, columns in REQUIRED_COLUMNS.items()
    )


def text_length_violations(spark: SparkSession, data: SourceData) -> DataFrame:
    """List source strings that exceed the maximum length of their mart column."""

    def check_length(value: Column, field: Field) -> _Violation:
        length, limit = F.length(value), field.max_length
        return length > limit, {"max_length": limit, "actual_length": length}

    fields = {
        source: field
        for source, field in get_target_fields().items()
        if field.max_length
    }
    return _find_invalid_values(Sources(spark, data), fields, check_length)


def numeric_fit_violations(spark: SparkSession, data: SourceData) -> DataFrame:
    """List source values that are 'not_a_number' or 'out_of_range' for their mart column."""

    def check_numeric(value: Column, field: Field) -> _Violation:
        reason = when(overflows_type(value, field.type), "out_of_range")
        if field.type == "int":
            is_integer = matches(trim(value), "[+-]?[0-9]+")
            reason = when(is_integer, reason).when(~has_no_value(value), "not_a_number")
        return isnotnull(reason), {"raw_value": value.cast("string"), "reason": reason}

    fields_to_cast = {
        (name, column): field
        for (name, column), field in get_target_fields().items()
        if not field.max_length and field.type != FEEDS[name][column]
    }
    return _find_invalid_values(Sources(spark, data), fields_to_cast, check_numeric)


def _find_invalid_values(
    sources: Sources,
    fields: Mapping[tuple[str, str], Field],
    check: Callable[[Column, Field], _Violation],
) -> DataFrame:
    """List values in the given source columns that fail `check`, scanning each source once."""
    records = defaultdict(list)
    for (name, column), field in fields.items():
        is_invalid, details = check(col(column), field)
        context = {
            "table_name": name,
            "column_name": column,
            "row_id": col(get_id_column(name)),
        }
        records[name].append({**context, **details, "fails": is_invalid})

    def scan_source(name: str) -> DataFrame:
        invalid_df = sources[name].filter(
            reduce(or_, (record["fails"] for record in records[name]))
        )
        return invalid_df.select(explode_records(records[name]))

    return union_all(map(scan_source, records)).filter("fails").drop("fails")
