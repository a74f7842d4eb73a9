"""Row-by-row Python reference implementation of incremental loading, used to verify the jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from tests.support import query_duckdb
from wayledger.mart.entities import CAR_COLUMNS
from wayledger.mart.schema import LOAD_ORDER, Table
from wayledger.sources.feeds import FEEDS, get_id_column
from wayledger.sources.packed import PACKED_TABLES

SCORES = {"Great experience!": 5, "Good service": 4, "Average": 3, "Poor experience": 1}
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DECIMAL_LIMITS = {"decimal(10,2)": 10**8, "decimal(2,1)": 10}

Delivery = dict[str, list[dict]]


def read_delivery(folder: str, packed: bool) -> Delivery:
    """Read the first delivery, or the second if `packed`, with each source sorted by ID."""
    delivery = {}
    for feed, columns in FEEDS.items():
        required_cols = [
            c for c in (get_id_column(feed), "received_at") if c in columns
        ]
        sql = f"FROM {feed}"
        if packed:
            (table,) = (name for name, feeds in PACKED_TABLES.items() if feed in feeds)
            dedup_key = ", ".join(
                required_cols if feed == "all_reserve" else required_cols[:1]
            )
            sql = f"""
                FROM {table} WHERE source = '{feed}' AND COLUMNS({required_cols}) IS NOT NULL
                QUALIFY row_no = max(row_no) OVER (PARTITION BY {dedup_key})
            """
        relation = query_duckdb(
            folder,
            f"SELECT {', '.join(columns)} {sql} ORDER BY {', '.join(required_cols)}",
        )
        delivery[feed] = [dict(zip(columns, row)) for row in relation.fetchall()]
    return delivery


class ReferenceMart:
    """In-memory mart that stores each table as a dict of rows keyed by primary key."""

    def __init__(self) -> None:
        self.tables = defaultdict(dict)
        self._numbers = defaultdict(dict)

    def offer(
        self, delivery: Delivery
    ) -> list[tuple[str, tuple, dict, list[str] | None]]:
        """Load a delivery and return (table, key, row, changed columns) for each valid row.

        Changed columns are relative to the existing row, or None for a newly inserted row.
        """
        results = []
        for table in LOAD_ORDER:
            rows_by_key = {}
            for source_row in self._candidates(table, delivery):
                renamed_row = source_row | {
                    new: source_row.get(old) for old, new in table.renames.items()
                }
                row = {name: renamed_row.get(name) for name in table.columns}
                rows_by_key.setdefault(tuple(row[name] for name in table.key), row)
            for key, row in rows_by_key.items():
                if None not in key and self._is_sound(table, row):
                    stored_row = self.tables[table.name].setdefault(key, row)
                    changed_cols = [
                        name
                        for name in row
                        if repr(row[name]) != repr(stored_row[name])
                    ]
                    results.append(
                        (
                            table.name,
                            key,
                            row,
                            None if stored_row is row else changed_cols,
                        )
                    )
        return results

    def _is_sound(self, table: Table, row: dict) -> bool:
        return all(
            (
                not field.required
                if (value := row[field.name]) is None
                else (not field.max_length or len(value) <= field.max_length)
                and (not field.parent or (value,) in self.tables[field.parent])
                and (not field.time_of_day or re.fullmatch(TIME_PATTERN, value))
                and (
                    field.type not in DECIMAL_LIMITS
                    or abs(value) < DECIMAL_LIMITS[field.type]
                )
            )
            for field in table.fields
        )

    def _number(self, entity: str, natural_key: object) -> int:
        return self._numbers[entity].setdefault(
            natural_key, len(self._numbers[entity]) + 1
        )

    def _candidates(self, table: Table, delivery: Delivery) -> Iterator[dict]:
        rows = delivery[table.source]
        hotel_ids = self._numbers["hotel"]
        car_ids = self._numbers["car"]

        def find_address(column: str, value: str | None) -> dict:
            return next(
                (row for row in delivery["company_addresses"] if row[column] == value),
                {},
            )

        for row in {"all_reserve": reversed, "vehicle_listings": _deduplicate_cars}.get(
            table.source, iter
        )(rows):
            match table.name:
                case "hotels" | "hotel_reviews" if row["hotel_key"] is None:
                    continue
                case "hotels" | "hotel_reviews":
                    rating = row["review_rating"]
                    yield row | {
                        "hotel_id": self._number("hotel", row["hotel_key"]),
                        "date": _parse_timestamp(row["review_date"]),
                        "review_rating": rating
                        and rating.quantize(Decimal("0.1"), ROUND_HALF_UP),
                    }
                case "rooms":
                    room_no = row["room_no"]
                    is_valid_room_no = room_no is None or re.fullmatch(
                        " *[0-9]{1,9} *", room_no
                    )
                    if is_valid_room_no and row["hotel_key"] in (None, *hotel_ids):
                        yield row | {
                            "room_no": room_no and int(room_no),
                            "hotel_id": hotel_ids.get(row["hotel_key"]),
                        }
                case "airline_company" | "planes":
                    airline_key = {
                        "airline_company_id": self._number("airline", row["airline"])
                    }
                    yield row | find_address("name", row["airline"]) | airline_key
                case "flight_reviews":
                    yield row | {"rating_score": SCORES.get(row["reviews"])}
                case "car_rental_companies" | "cars":
                    yield find_address("state", row["state"]) | row | {
                        "country": "United States",
                        "car_company_id": self._number("state", row["state"]),
                        "car_id": self._number("car", row["listing_id"]),
                    }
                case "rent_reservations":
                    if row["car_id"] is None or row["car_id"] in car_ids:
                        yield row | {"car_id": car_ids.get(row["car_id"])}
                case "rental_reviews":
                    if row["reviews"] is not None:
                        score = {"rating_score": SCORES.get(row["reviews"], 1)}
                        yield row | score | {
                            "car_id": car_ids.get(row["car_id"]),
                            "date": _get_rental_return(row),
                        }
                case _:
                    yield row


def _deduplicate_cars(listings: Iterable[dict]) -> Iterable[dict]:
    cars = {}
    for row in listings:
        numeric_fields = {name: row[name] for name in ("model_year", "odometer")}
        is_complete = {None, "NA"}.isdisjoint(itemgetter(*CAR_COLUMNS)(row))
        if is_complete and all(
            re.fullmatch("[0-9]{1,9}", text) for text in numeric_fields.values()
        ):
            parsed_fields = {name: int(text) for name, text in numeric_fields.items()}
            cars.setdefault(
                row["listing_id"], row | parsed_fields | {"state": row["state"].upper()}
            )
    return cars.values()


def _parse_timestamp(text: str | None) -> datetime | None:
    with suppress(ValueError):
        if re.fullmatch(
            rf"\d{{4}}-\d\d-\d\d(T{TIME_PATTERN}(\.\d{{3}})?Z)?", text or ""
        ):
            return datetime.fromisoformat(text.rstrip("Z"))
    return None


def _get_rental_return(rental: dict) -> object:
    with suppress(TypeError, OverflowError):
        return rental["rent_date"] + timedelta(rental["duration"])
    return None
