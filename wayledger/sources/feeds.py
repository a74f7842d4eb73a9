"""The twelve raw sources and their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayledger.sources.files import FileSystem
from wayledger.sources.fingerprints import Fingerprint, fingerprints
from wayledger.threads import ComputeOnceCache

# Job input: a directory with `<source>.parquet` for each source, or DataFrames by source name.
SourceData = str | Mapping[str, DataFrame]

# Column names and types of each source. The first column is the row id: it is never null, and is
# unique except in the two logs (all_reserve, flight_reviews), which contain duplicates.
FEEDS: dict[str, dict[str, str]] = {
    "guests": {
        "guest_id": "bigint",
        "username": "string",
        "first_name": "string",
        "last_name": "string",
        "age": "int",
        "gender": "string",
        "nationality": "string",
        "email": "string",
        "phone": "string",
    },
    "user_loyalty": {
        "guest_id": "bigint",
        "loyalty_group": "string",
        "activity": "decimal(10,2)",
    },
    "all_reserve": {
        "reservation_id": "bigint",
        "pay_method": "string",
        "amount": "decimal(14,2)",
        "received_at": "timestamp_ntz",
    },
    "hotel_review_feed": {
        "line_no": "bigint",
        "hotel_key": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "province": "string",
        "country": "string",
        "postal_code": "string",
        "stars": "int",
        "guest_id": "bigint",
        "review_date": "string",
        "review_text": "string",
        "review_rating": "decimal(5,2)",
        "received_at": "timestamp_ntz",
    },
    "rooms": {
        "room_id": "bigint",
        "room_no": "string",
        "hotel_key": "string",
        "room_type": "string",
        "occupancy": "int",
    },
    "hotel_reservations": {
        "id": "bigint",
        "reservation_id": "bigint",
        "guest_id": "bigint",
        "room_id": "bigint",
        "stay_date": "date",
        "nights": "int",
        "prices": "decimal(10,2)",
        "received_at": "timestamp_ntz",
    },
    "vehicle_listings": {
        "line_no": "bigint",
        "listing_id": "bigint",
        "state": "string",
        "model_year": "string",
        "manufacturer": "string",
        "model": "string",
        "car_condition": "string",
        "cylinders": "string",
        "fuel": "string",
        "odometer": "string",
        "paint_color": "string",
        "body_type": "string",
        "region": "string",
        "price": "string",
        "description": "string",
    },
    "company_addresses": {
        "line_no": "bigint",
        "name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "zip": "string",
    },
    "rent_reservations": {
        "id": "bigint",
        "reservation_id": "bigint",
        "guest_id": "bigint",
        "car_id": "bigint",
        "rent_date": "date",
        "duration": "int",
        "prices": "decimal(10,2)",
        "reviews": "string",
        "received_at": "timestamp_ntz",
    },
    "flight_feed": {
        "flight_id": "bigint",
        "airline": "string",
        "flight": "string",
        "departure": "string",
        "destination_city": "string",
        "flight_date": "date",
        "take_off": "string",
        "landing": "string",
        "duration": "double",
        "passenger_id": "bigint",
        "plane_id": "bigint",
        "plane_type": "string",
        "flying_num": "int",
        "passenger_num": "int",
    },
    "ticket_prices": {
        "ticket_id": "bigint",
        "reservation_id": "bigint",
        "flight_id": "bigint",
        "classes": "string",
        "prices": "decimal(10,2)",
    },
    "flight_reviews": {
        "review_id": "bigint",
        "flight_id": "bigint",
        "passenger_id": "bigint",
        "review_date": "date",
        "reviews": "string",
        "received_at": "timestamp_ntz",
    },
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_value_type(declared_type: str) -> str:
    """Return a column's value type. Varchar maps to string, as its length is a table constraint."""
    return "string" if declared_type.startswith("varchar") else declared_type


def get_id_column(feed: str) -> str:
    """Return the name of the source's id column."""
    return next(iter(FEEDS[feed]))


def read_with_schema(
    spark: SparkSession, data: SourceData, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table with exactly the declared schema, raising an error if a column is missing.

    Spark would otherwise read a missing column as all nulls. For a directory, only the first and
    last files are checked.
    """
    if isinstance(data, Mapping):
        df, found_columns = data[name], set(data[name].columns)
    else:
        df = spark.read.schema(to_ddl_schema(columns)).parquet(f"{data}/{name}.parquet")
        files, fs, found_columns = (
            sorted(df.inputFiles()),
            FileSystem(spark, data),
            set(columns),
        )
        for file in {*files[:1], *files[-1:]}:
            found_columns &= fs.parquet_columns(file) | set(
                re.findall(r"/(\w+)=", file)
            )
    if missing := [column for column in columns if column not in found_columns]:
        raise MissingColumnsError(f"the source {name} lacks: {', '.join(missing)}")
    if df.dtypes == list(columns.items()):
        return df
    return df.select(
        *(col(column).cast(data_type) for column, data_type in columns.items())
    )


class Sources:
    """The raw sources by name, each read with its declared schema.

    A source's files are listed once, on first access, so everything built from one `Sources`
    instance sees the same snapshot of the data.
    """

    def __init__(self, spark: SparkSession, data: SourceData):
        self.spark = spark
        self._data = data
        self._tables: ComputeOnceCache[DataFrame] = ComputeOnceCache()
        self._fingerprints: dict[str, Fingerprint] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables.get(
            name, lambda: read_with_schema(self.spark, self._data, name, FEEDS[name])
        )

    def fingerprints(self, names: Collection[str]) -> dict[str, Fingerprint]:
        """Return the fingerprints of the named sources, computing uncached ones in one pass."""
        if uncached := sorted(set(names) - set(self._fingerprints)):
            self._fingerprints |= fingerprints({name: self[name] for name in uncached})
        return {name: self._fingerprints[name] for name in names}


def read_stream(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the files of a source as they arrive in `<base_dir>/<name>.parquet`, oldest first."""
    reader = spark.readStream.schema(to_ddl_schema(FEEDS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{base_dir}/{name}.parquet"
    )
