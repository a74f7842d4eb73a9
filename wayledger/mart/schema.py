"""Mart table definitions: types, keys, constraints and column lineage.

This is the single source of truth for loads, audits, quality reports and the database export.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column of a mart table.

    `parent` is the table that a foreign key column references. `origin` is the source column, given
    as "column" or "source.column"; it defaults to the column of the same name in the table's source.
    A `derived` column is computed during the load. `if_null` overrides the rejection reason for a
    null value when the column name alone isn't informative. A `time_of_day` column is an HH:mm:ss
    string in the mart and has type TIME in a database.
    """

    name: str
    type: str
    required: bool = False
    parent: str | None = None
    origin: str | None = None
    derived: bool = False
    if_null: str | None = None
    time_of_day: bool = False

    @property
    def null_reason(self) -> str:
        """The rejection reason for a NOT NULL violation on this column."""
        return self.if_null or f"{self.name} is missing"

    @property
    def max_length(self) -> int | None:
        """The maximum length of a varchar column, or None for other types."""
        base_type, _, length = self.type.partition("(")
        return int(length.rstrip(")")) if base_type == "varchar" else None


@dataclass(frozen=True)
class Table:
    """A mart table: the raw `source` of its rows, its primary `key` and its columns."""

    name: str
    source: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> dict[str, str]:
        """Column names and declared types, in order."""
        return {field.name: field.type for field in self.fields}

    @property
    def foreign_keys(self) -> dict[str, str]:
        """The parent table of each foreign key column."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def origins(self) -> dict[Field, tuple[str, str]]:
        """The source and source column of each non-derived field."""
        origins = {}
        for field in self.fields:
            if not field.derived:
                source, _, column = (field.origin or field.name).rpartition(".")
                origins[field] = (source or self.source, column)
        return origins

    @property
    def renames(self) -> dict[str, str]:
        """The source-to-mart name mapping for renamed columns."""
        column_mapping = {
            column: field.name for field, (_, column) in self.origins.items()
        }
        return {old: new for old, new in column_mapping.items() if old != new}


ALL_RESERVE = Table(
    "all_reserve",
    source="all_reserve",
    key=("reservation_id",),
    fields=(
        Field("reservation_id", "bigint"),
        Field("pay_method", "varchar(20)"),
        Field("amount", "decimal(10,2)"),
    ),
)
GUESTS = Table(
    "guests",
    source="guests",
    key=("guest_id",),
    fields=(
        Field("guest_id", "bigint"),
        Field("username", "varchar(50)"),
        Field("first_name", "varchar(50)"),
        Field("last_name", "varchar(50)"),
        Field("age", "int"),
        Field("gender", "varchar(10)"),
        Field("nationality", "varchar(50)"),
        Field("email", "varchar(100)"),
        Field("phone", "varchar(20)", required=True),
    ),
)
HOTELS = Table(
    "hotels",
    source="hotel_review_feed",
    key=("hotel_id",),
    fields=(
        Field("hotel_id", "bigint", derived=True),
        Field("name", "varchar(100)"),
        Field("address", "varchar(100)"),
        Field("city", "varchar(50)"),
        Field("state", "varchar(50)", origin="province"),
        Field("country", "varchar(50)"),
        Field("zip_code", "varchar(10)", origin="postal_code"),
        Field("stars", "int"),
    ),
)
ROOMS = Table(
    "rooms",
    source="rooms",
    key=("room_id",),
    fields=(
        Field("room_id", "bigint"),
        Field("room_no", "int"),
        Field("hotel_id", "bigint", parent="hotels", derived=True),
        Field("room_type", "varchar(50)"),
        Field("occupancy", "int"),
    ),
)
HOTEL_RESERVATIONS = Table(
    "hotel_reservations",
    source="hotel_reservations",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("reservation_id", "bigint", required=True, parent="all_reserve"),
        Field("guest_id", "bigint", parent="guests"),
        Field("room_id", "bigint", parent="rooms"),
        Field("date", "date", origin="stay_date"),
        Field("nights", "int"),
        Field("prices", "decimal(10,2)"),
    ),
)
HOTEL_REVIEWS = Table(
    "hotel_reviews",
    source="hotel_review_feed",
    key=("hotel_id", "guest_id", "date"),
    fields=(
        Field(
            "hotel_id",
            "bigint",
            parent="hotels",
            derived=True,
            if_null="hotel_key is missing",
        ),
        Field("guest_id", "bigint", parent="guests"),
        Field(
            "date",
            "timestamp_ntz",
            derived=True,
            if_null="review_date is missing or invalid",
        ),
        Field("reviews", "string", origin="review_text"),
        Field("rating_score", "decimal(2,1)", origin="review_rating"),
    ),
)
AIRLINE_COMPANY = Table(
    "airline_company",
    source="flight_feed",
    key=("airline_company_id",),
    fields=(
        Field("airline_company_id", "bigint", derived=True),
        Field("name", "varchar(100)", origin="airline"),
        Field("address", "varchar(100)", origin="company_addresses.address"),
        Field("city", "varchar(50)", origin="company_addresses.city"),
        Field("state", "varchar(50)", origin="company_addresses.state"),
        Field("country", "varchar(50)", origin="company_addresses.country"),
        Field("zip_code", "varchar(10)", origin="company_addresses.zip"),
    ),
)
PLANES = Table(
    "planes",
    source="flight_feed",
    key=("plane_id",),
    fields=(
        Field("plane_id", "bigint"),
        Field("plane_type", "varchar(50)"),
        Field("flying_num", "int"),
        Field("passenger_num", "int"),
        Field("airline_company_id", "bigint", parent="airline_company", derived=True),
    ),
)
FLIGHTS = Table(
    "flights",
    source="flight_feed",
    key=("flight_id",),
    fields=(
        Field("flight_id", "bigint"),
        Field("flight_no", "varchar(20)", origin="flight"),
        Field("passenger_id", "bigint", parent="guests"),
        Field("plane_id", "bigint", parent="planes"),
        Field("departure", "varchar(100)"),
        Field("destination", "varchar(100)", origin="destination_city"),
        Field("date", "date", origin="flight_date"),
        Field("take_off", "string", time_of_day=True),
        Field("landing", "string", time_of_day=True),
        Field("duration", "double"),
    ),
)
TICKET_PRICES = Table(
    "ticket_prices",
    source="ticket_prices",
    key=("ticket_id",),
    fields=(
        Field("ticket_id", "bigint"),
        Field("reservation_id", "bigint", required=True, parent="all_reserve"),
        Field("flight_id", "bigint", parent="flights"),
        Field("classes", "varchar(50)"),
        Field("prices", "decimal(10,2)"),
    ),
)
FLIGHT_REVIEWS = Table(
    "flight_reviews",
    source="flight_reviews",
    key=("flight_id", "passenger_id", "date"),
    fields=(
        Field("flight_id", "bigint", parent="flights"),
        Field("passenger_id", "bigint", parent="guests"),
        Field("date", "date", origin="review_date"),
        Field("reviews", "string"),
        Field("rating_score", "decimal(2,1)", derived=True),
    ),
)
CAR_RENTAL_COMPANIES = Table(
    "car_rental_companies",
    source="vehicle_listings",
    key=("car_company_id",),
    fields=(
        Field("car_company_id", "bigint", derived=True),
        Field("name", "varchar(100)", origin="company_addresses.name"),
        Field("address", "varchar(100)", origin="company_addresses.address"),
        Field("city", "varchar(50)", origin="company_addresses.city"),
        Field("state", "varchar(50)", derived=True),
        Field("country", "varchar(50)", derived=True),
        Field("zip_code", "varchar(10)", origin="company_addresses.zip"),
    ),
)
CARS = Table(
    "cars",
    source="vehicle_listings",
    key=("car_id",),
    fields=(
        Field("car_id", "bigint", derived=True, if_null="listing is incomplete"),
        Field("car_company_id", "bigint", parent="car_rental_companies", derived=True),
        Field("year", "int", origin="model_year"),
        Field("manufacturer", "varchar(255)"),
        Field("model", "varchar(255)"),
        Field("condition", "varchar(255)", origin="car_condition"),
        Field("cylinders", "varchar(255)"),
        Field("fuel", "varchar(255)"),
        Field("odometer", "int"),
        Field("paint_color", "varchar(255)"),
        Field("type", "varchar(255)", origin="body_type"),
    ),
)
RENT_RESERVATIONS = Table(
    "rent_reservations",
    source="rent_reservations",
    key=("id",),
    fields=(
        Field("id", "bigint"),
        Field("reservation_id", "bigint", required=True, parent="all_reserve"),
        Field("guest_id", "bigint", parent="guests"),
        Field("car_id", "bigint", parent="cars", derived=True),
        Field("date", "date", origin="rent_date"),
        Field("duration", "int"),
        Field("prices", "decimal(10,2)"),
    ),
)
RENTAL_REVIEWS = Table(
    "rental_reviews",
    source="rent_reservations",
    key=("guest_id", "car_id", "date"),
    fields=(
        Field("guest_id", "bigint", parent="guests"),
        Field(
            "car_id", "bigint", derived=True, if_null="car_id has no complete listing"
        ),
        Field(
            "date",
            "date",
            derived=True,
            if_null="day of return is unknown or impossible",
        ),
        Field("reviews", "string"),
        Field("rating_score", "int", derived=True),
    ),
)
USER_LOYALTY = Table(
    "user_loyalty",
    source="user_loyalty",
    key=("guest_id",),
    fields=(
        Field("guest_id", "bigint", parent="guests"),
        Field("loyalty_group", "varchar(50)"),
        Field("activity", "decimal(10,2)"),
    ),
)

# Topological order: every table comes after its parents.
LOAD_ORDER = (
    ALL_RESERVE,
    GUESTS,
    HOTELS,
    ROOMS,
    HOTEL_RESERVATIONS,
    HOTEL_REVIEWS,
    AIRLINE_COMPANY,
    PLANES,
    FLIGHTS,
    TICKET_PRICES,
    FLIGHT_REVIEWS,
    CAR_RENTAL_COMPANIES,
    CARS,
    RENT_RESERVATIONS,
    RENTAL_REVIEWS,
    USER_LOYALTY,
)
TABLES = {table.name: table for table in LOAD_ORDER}

# Tables that map a natural key (first column) to a dense surrogate id (last column). Ids are
# assigned in order of `first_seen`, the line number or flight id where the key first appeared.
ID_MAPS = {
    "hotel_id_map": {
        "hotel_key": "string",
        "first_seen": "bigint",
        "hotel_id": "bigint",
    },
    "airline_id_map": {
        "airline": "string",
        "first_seen": "bigint",
        "airline_company_id": "bigint",
    },
    "car_company_id_map": {
        "state": "string",
        "first_seen": "bigint",
        "car_company_id": "bigint",
    },
    "car_id_map": {
        "listing_id": "bigint",
        "first_seen": "bigint",
        "state": "string",
        "car_id": "bigint",
    },
}


def get_target_fields() -> dict[tuple[str, str], Field]:
    """Map each (source, column) pair to its target field in the mart."""
    return {
        origin: field for table in LOAD_ORDER for field, origin in table.origins.items()
    }


def with_ancestors(tables: Iterable[Table]) -> tuple[Table, ...]:
    """Return the given tables and their transitive dependencies, parents first."""
    required_names = {table.name for table in tables}
    for table in reversed(LOAD_ORDER):
        if table.name in required_names:
            required_names.update(table.foreign_keys.values())
    return tuple(table for table in LOAD_ORDER if table.name in required_names)


def sort_topologically(tables: Iterable[Table]) -> list[Table]:
    """Sort by ancestor count, so parents come first and adjacent tables rarely block each other."""
    return sorted(tables, key=lambda table: len(with_ancestors([table])))
