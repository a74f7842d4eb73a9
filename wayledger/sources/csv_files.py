"""Readers for the suppliers' CSV files.

The files are UTF-8 and comma-delimited, with a header line, quotes doubled inside quoted fields,
and NA for missing values. Files with only numbers and dates, such as the stays, are splittable and
read in parallel. String columns may contain line breaks, so files with them use multiline mode and
are read by one task each. Deliver large sources of that kind as multiple files.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wayledger.functions.text import MISSING, digits_to_int, has_no_value
from wayledger.functions.times import parse_instant
from wayledger.sources.feeds import FEEDS, MissingColumnsError
from wayledger.sources.file_order import number_records, file_position_columns
from wayledger.sources.tables import StoredTable

# Maps column names to the supplier's CSV headers, for columns where the two differ.
SUPPLIER_HEADERS = {
    "hotel_review_feed": {
        "hotel_key": "id",
        "postal_code": "postalCode",
        "review_date": "reviews.date",
        "review_text": "reviews.text",
        "review_rating": "reviews.rating",
    },
}

_LINE_NUMBER_COLUMN = "line_no"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Auto-detecting the line separator would convert CRLF inside quoted fields to LF.
    "lineSep": "\n",
    # Validate every file's header against the first one's, and fail on malformed rows.
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the declared `columns` (name to type) from CSV files, matching them by header.

    `headers` maps column names to headers where they differ. Other columns are skipped. NA is read
    as null, quoted or not. An empty field is an empty string in string columns and null otherwise.
    A value that can't be cast to its declared type fails the job. If `line_no` is requested but
    missing from the files, it is generated by numbering records by file name and position.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    header_line = first_line.value if first_line else ""
    csv_cols = next(csv.reader([header_line]), [])
    col_map = {name: (headers or {}).get(name, name) for name in columns}
    if (
        needs_line_no := _LINE_NUMBER_COLUMN in col_map
        and col_map[_LINE_NUMBER_COLUMN] not in csv_cols
    ):
        del col_map[_LINE_NUMBER_COLUMN]
    if missing := [header for header in col_map.values() if header not in csv_cols]:
        raise MissingColumnsError(f"the header of {path} lacks: {', '.join(missing)}")

    # With CRLF line endings, an unquoted last field keeps the trailing CR.
    has_cr = header_line.endswith("\r")
    raw_cols = (
        [*csv_cols[:-1], csv_cols[-1] + "\r"]
        if has_cr and header_line[-2] != '"'
        else csv_cols
    )
    fields = [coalesce(f"_{index}", lit("")) for index in range(len(csv_cols))]
    if has_cr:
        fields[-1] = regexp_replace(fields[-1], r"\r\z", "")

    # Read all fields as strings, since Spark's own conversion can't tell NA from an empty field.
    raw_schema = StructType([StructField(header, StringType()) for header in raw_cols])
    has_text = bool(
        set(csv_cols) - {col_map[name] for name in col_map if columns[name] != "string"}
    )
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, multiLine=has_text)
        .schema(raw_schema)
        .csv(path)
    )
    position_exprs = file_position_columns() if needs_line_no else []
    indexed_df = raw_df.select("*", *position_exprs)
    position_cols = indexed_df.columns[len(csv_cols) :]
    renamed_df = indexed_df.toDF(
        *(f"_{index}" for index in range(len(csv_cols))), *position_cols
    )
    casts = (
        _cast_field(fields[csv_cols.index(col_map[name])], name, columns[name])
        for name in col_map
    )
    typed_df = renamed_df.select(*casts, *position_cols)
    return (
        number_records(typed_df, _LINE_NUMBER_COLUMN).select(*columns)
        if needs_line_no
        else typed_df
    )


def _cast_field(field: Column, name: str, data_type: str) -> Column:
    if data_type == "string":
        return when(field != MISSING, field).alias(name)
    error_message = concat(
        lit(f"column {name} takes {data_type}, but a file has: "), field
    )
    value = coalesce(field.try_cast(data_type), raise_error(error_message))
    return when(~has_no_value(field), value).alias(name)


def read_feed_csv(
    spark: SparkSession, feed: str, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw source, or a subset of its columns, from CSV files."""
    schema = {name: FEEDS[feed][name] for name in columns or FEEDS[feed]}
    return read_csv(spark, path, schema, SUPPLIER_HEADERS.get(feed))


def read_vehicles(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read all rows of the vehicle files, casting `model_year` and `odometer` to integers.

    Values that aren't plain digits become null; "120,000" and "unknown" both occur in the data.
    """
    columns = [
        name for name in FEEDS["vehicle_listings"] if name not in ("region", "price")
    ]
    listings = read_feed_csv(spark, "vehicle_listings", csv_dir, columns)
    return listings.withColumns(
        {name: digits_to_int(col(name)) for name in ("model_year", "odometer")}
    )


def stage_hotel_reviews(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Load all rows of the hotel review files into a typed staging table at `target`.

    `reviewed_at` is the review timestamp in UTC, or null if the supplier's date is invalid.
    """
    leading = ["line_no", "hotel_key", "name", "postal_code", "guest_id"]
    trailing = ["review_text", "review_rating"]
    feed = read_feed_csv(
        spark, "hotel_review_feed", csv_dir, [*leading, "review_date", *trailing]
    )
    reviewed_at = parse_instant(col("review_date")).alias("reviewed_at")
    typed_df = feed.select(*leading, reviewed_at, *trailing)
    staging_table = StoredTable(spark, target, typed_df.schema)
    return staging_table.read([staging_table.replace(typed_df, "staged")])
