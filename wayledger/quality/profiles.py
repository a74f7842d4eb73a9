"""Source column profiling: inferred types, spelling variants, missing values and conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from wayledger.functions.text import (
    ascii_lower_case,
    has_no_value,
    matches,
    concat_matching_names,
)
from wayledger.mart.entities import (
    HOTEL_DETAILS,
    get_hotel_records,
    missing_listing_field_flags,
)
from wayledger.operators.dedup import first_per_key
from wayledger.operators.joins import lookup, salted_lookup
from wayledger.operators.ranking import number_in_groups
from wayledger.operators.reshape import explode_records, union_all
from wayledger.sources.feeds import SourceData, Sources

_VALUE_CLASSES = ("missing", "integers", "decimals", "texts")
# String columns that reports use for grouping, filtering or scoring.
_CATEGORICAL_COLUMNS = {
    "user_loyalty": ("loyalty_group",),
    "all_reserve": ("pay_method",),
    "hotel_review_feed": ("city",),
    "rooms": ("room_type",),
    "vehicle_listings": ("manufacturer", "model"),
    "company_addresses": ("state",),
    "rent_reservations": ("reviews",),
    "flight_feed": ("airline", "departure", "destination_city"),
    "ticket_prices": ("classes",),
    "flight_reviews": ("reviews",),
}


def infer_source_column_types(
    spark: SparkSession,
    data: SourceData,
    tables: Sequence[str] = ("vehicle_listings", "company_addresses", "rooms"),
) -> DataFrame:
    """Infer each string column's type from all of its values, to help define an explicit schema.

    Unlike a reader's schema inference, this also shows how many values don't fit a given type.
    """
    sources = Sources(spark, data)
    inferred_type = (
        when((col("texts") > 0) | (col("integers") + col("decimals") == 0), "string")
        .when(col("decimals") > 0, "double")
        .otherwise("bigint")
    )
    return union_all(
        _count_value_classes(sources[name]).select(lit(name).alias("table_name"), "*")
        for name in tables
    ).withColumn("inferred_type", inferred_type)


def _count_value_classes(df: DataFrame) -> DataFrame:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    classified_df = df.select(
        *(_classify_value(col(name)).alias(name) for name in string_cols)
    )

    def count_by_class(name: str) -> dict[str, Column]:
        return {
            value_class: count_if(col(name) == value_class)
            for value_class in _VALUE_CLASSES
        }

    return classified_df.agg(
        explode_records(
            {"column_name": name, **count_by_class(name)} for name in string_cols
        )
    )


def _classify_value(value: Column) -> Column:
    return (
        when(has_no_value(value), "missing")
        .when(matches(trim(value), "[+-]?[0-9]{1,18}"), "integers")
        .when(matches(trim(value), r"[+-]?[0-9]+\.[0-9]+"), "decimals")
        .otherwise("texts")
    )


def category_spellings(spark: SparkSession, data: SourceData) -> DataFrame:
    """Find category values that differ from a more common one only by case or surrounding spaces.

    Reports compare strings exactly, so 'Gold ' and 'gold' are separate loyalty groups. Each row
    maps a variant `spelling` to its `usual_spelling`, for supplier feedback or data cleaning.
    """
    sources = Sources(spark, data)
    group_cols = ["table_name", "column_name"]
    value_counts = union_all(
        _count_category_values(sources[name], name) for name in _CATEGORICAL_COLUMNS
    )
    spellings = (
        value_counts.groupBy(*group_cols, "spelling")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("plain", ascii_lower_case(trim("spelling")))
    )
    most_common = min_by("spelling", struct(-col("row_count"), "spelling"))
    canonical_df = spellings.groupBy(*group_cols, "plain").agg(
        most_common.alias("usual_spelling")
    )
    return (
        lookup(spellings, canonical_df, [*group_cols, "plain"])
        .filter(col("spelling") != col("usual_spelling"))
        .drop("plain")
    )


def _count_category_values(df: DataFrame, table: str) -> DataFrame:
    """Count each combination of category values first, then unpivot to one row per column."""
    columns = _CATEGORICAL_COLUMNS[table]
    unpivot_expr = explode_records(
        {"table_name": table, "column_name": c, "spelling": col(c)} for c in columns
    )
    return df.groupBy(*columns).count().select(unpivot_expr, "count").dropna()


def incomplete_listing_report(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count vehicle listing rows by their missing required columns (an empty string if none)."""
    return (
        Sources(spark, data)["vehicle_listings"]
        .groupBy(
            concat_matching_names(missing_listing_field_flags()).alias(
                "missing_columns"
            )
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("listing_id").alias("vehicles"),
        )
    )


def hotel_detail_conflicts(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return every version of each hotel that has conflicting details in the review feed.

    The mart loads version 1; `differs_in` lists the columns where each other version differs.
    """
    versions = (
        get_hotel_records(Sources(spark, data))
        .groupBy("hotel_key", *HOTEL_DETAILS)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("row_count"))
    )
    conflicting_hotels = (
        first_per_key(versions, ["hotel_key"], "first_line_no", versions=count("*"))
        .filter(col("versions") > 1)
        .select("hotel_key", struct(*HOTEL_DETAILS).alias("first"))
    )
    differs_in = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("first")[name]) for name in HOTEL_DETAILS}
    )
    report_cols = ["first_line_no", "row_count", "differs_in"]
    conflicts = salted_lookup(
        versions, conflicting_hotels, "hotel_key", spread_by="first_line_no"
    )
    conflicts = conflicts.withColumn("differs_in", differs_in)
    numbered_df = number_in_groups(
        conflicts.select("hotel_key", *report_cols),
        ["hotel_key"],
        ["first_line_no"],
        "version_no",
    )
    return numbered_df.select("hotel_key", col("version_no").cast("int"), *report_cols)
