"""Transformations that derive each mart table's candidate rows from the raw sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, trim

from wayledger.functions.text import digits_to_int, concat_matching_names
from wayledger.functions.times import days_later, parse_instant
from wayledger.functions.verdicts import flight_score, rental_score
from wayledger.mart import entities, schema
from wayledger.mart.constraints import Candidates
from wayledger.mart.id_maps import IdMaps
from wayledger.mart.schema import Table
from wayledger.mart.store import Mart
from wayledger.operators.dedup import first_per_key, last_per_key
from wayledger.operators.joins import lookup, salted_lookup
from wayledger.sources.feeds import Sources, get_id_column

# All states in the vehicle file belong to this country.
RENTAL_COUNTRY = "United States"
# Source column that orders rows for deduplication; the lowest value per key is kept.
_DEDUP_ORDER_COLUMNS = {
    "hotel_reviews": "line_no",
    "flight_reviews": "review_id",
    "rental_reviews": "id",
}
# Extra columns stored with rejected rows for tracing and revalidation.
_DIAGNOSTIC_COLUMNS = {
    "all_reserve": {"received_at": "timestamp_ntz"},
    "hotels": {"hotel_key": "string"},
    "rooms": {"room_no_text": "string", "hotel_key": "string"},
    "hotel_reviews": {
        "line_no": "bigint",
        "hotel_key": "string",
        "review_date": "string",
    },
    "planes": {"flight_id": "bigint"},
    "flight_reviews": {"review_id": "bigint"},
    "cars": {"line_no": "bigint", "listing_id": "bigint", "missing_columns": "string"},
    "rent_reservations": {"listing_id": "bigint"},
    "rental_reviews": {"id": "bigint", "listing_id": "bigint"},
}


def sources_of(table: Table) -> set[str]:
    """Return the names of the sources that a table's rows and surrogate keys are derived from."""
    key_sources = {"hotel_id": "hotel_review_feed", "car_id": "vehicle_listings"}
    row_sources = {table.source, *(source for source, _ in table.origins.values())}
    return row_sources | {
        source for key, source in key_sources.items() if key in table.columns
    }


def build_candidates(table: Table, sources: Sources, ids: IdMaps) -> Candidates:
    """Build a table's candidate rows. Tables without a derivation use their source rows as is."""
    derive = _DERIVATIONS.get(table.name)
    df = derive(sources, ids) if derive else sources[table.source]
    renamed_df = df.withColumnsRenamed(table.renames)
    return _prepare_candidates(
        renamed_df, table, ids, _has_distinct_keys(table, sources)
    )


def build_raw_candidates(table: Table, sources: Sources) -> Candidates:
    """Build candidates from a table's source rows without transforming their values."""
    df = sources[table.source].withColumnsRenamed(table.renames).select(*table.columns)
    return Candidates(df, distinct_keys=_has_distinct_keys(table, sources))


def build_retry_candidates(table: Table, mart: Mart, delivery: str) -> Candidates:
    """Build candidates from a delivery's rejected rows, using the current id mappings."""
    rejected_df = mart.table(table.name).rejected_rows(
        delivery, **_DIAGNOSTIC_COLUMNS.get(table.name, {})
    )
    return _prepare_candidates(rejected_df, table, mart, distinct_keys=False)


def _has_distinct_keys(table: Table, sources: Sources) -> bool:
    """Return whether keys are unique. Duplicates can occur only if the key is the source's id."""
    if table is schema.ALL_RESERVE or table.key != (get_id_column(table.source),):
        return True
    return not sources.fingerprints([table.source])[table.source].repeats_ids


def _prepare_candidates(
    df: DataFrame, table: Table, ids: IdMaps | Mart, distinct_keys: bool
) -> Candidates:
    """Look up hotel or car surrogate keys and attach the table-specific rejection rules."""
    rules = {}
    match table.name:
        case "rooms":
            df = _with_surrogate_key(df, ids["hotel_id_map"], spread_by="room_id")
            rules["room_no is not a number"] = isnotnull("room_no_text") & isnull(
                "room_no"
            )
            rules["hotel_key is not in the feed"] = isnotnull("hotel_key") & isnull(
                "hotel_id"
            )
        case "hotel_reviews":
            df = _with_surrogate_key(df, ids["hotel_id_map"], spread_by="line_no")
        case "rent_reservations":
            df = _with_surrogate_key(df, ids["car_id_map"], spread_by="id")
            is_unmatched = isnotnull("listing_id") & isnull("car_id")
            rules["car_id has no complete listing"] = is_unmatched
        case "rental_reviews":
            df = _with_surrogate_key(df, ids["car_id_map"], spread_by="id")
    output_columns = [
        *table.columns,
        *_DIAGNOSTIC_COLUMNS.get(table.name, {}),
        *({"supersedes"} & set(df.columns)),
    ]
    return Candidates(
        df.select(output_columns),
        rules,
        _DEDUP_ORDER_COLUMNS.get(table.name),
        distinct_keys,
    )


def _with_surrogate_key(
    df: DataFrame, mapping_df: DataFrame, spread_by: str
) -> DataFrame:
    natural_key, *_, surrogate_key = mapping_df.columns
    lookup_df = mapping_df.select(natural_key, surrogate_key)
    return salted_lookup(
        df.drop(surrogate_key), lookup_df, natural_key, spread_by, "left", origin=df
    )


def _derive_payments(sources: Sources, ids: IdMaps) -> DataFrame:
    payment_log_df = sources["all_reserve"]
    return last_per_key(
        payment_log_df, ["reservation_id"], "received_at", supersedes=count("*") - 1
    )


def _derive_hotels(sources: Sources, ids: IdMaps) -> DataFrame:
    return entities.hotels(sources).join(ids["hotel_id_map"], "hotel_key")


def _derive_rooms(sources: Sources, ids: IdMaps) -> DataFrame:
    room_no_columns = {
        "room_no_text": col("room_no"),
        "room_no": digits_to_int(trim("room_no")),
    }
    return sources["rooms"].withColumns(room_no_columns)


def _derive_hotel_reviews(sources: Sources, ids: IdMaps) -> DataFrame:
    return sources["hotel_review_feed"].withColumn(
        "date", parse_instant(col("review_date"))
    )


def _derive_airlines(sources: Sources, ids: IdMaps) -> DataFrame:
    airline_names_df = sources["flight_feed"].select("airline").distinct()
    airlines_df = lookup(
        airline_names_df, ids["airline_id_map"], "airline", match_nulls=True
    )
    offices_df = entities.get_first_offices(sources, by="name")
    return lookup(
        airlines_df, offices_df, {"airline": "name"}, "left", match_nulls=True
    )


def _derive_planes(sources: Sources, ids: IdMaps) -> DataFrame:
    legs_df = sources["flight_feed"].filter(isnotnull("plane_id"))
    planes_df = first_per_key(legs_df, ["plane_id"], "flight_id")
    return salted_lookup(
        planes_df, ids["airline_id_map"], "airline", "plane_id", match_nulls=True
    )


def _derive_flight_reviews(sources: Sources, ids: IdMaps) -> DataFrame:
    return sources["flight_reviews"].withColumn(
        "rating_score", flight_score(col("reviews"))
    )


def _derive_car_companies(sources: Sources, ids: IdMaps) -> DataFrame:
    companies_df = ids["car_company_id_map"].join(
        ids.delivered_cars().select("state").distinct(), "state"
    )
    offices_df = entities.get_first_offices(sources, by="state")
    return lookup(companies_df, offices_df, "state", "left").withColumn(
        "country", lit(RENTAL_COUNTRY)
    )


def _derive_cars(sources: Sources, ids: IdMaps) -> DataFrame:
    """Return each car's source listing, plus incomplete ones, which get no id and are rejected."""
    cars_df = _with_surrogate_key(
        ids.delivered_cars(), ids["car_company_id_map"], spread_by="listing_id"
    )
    car_ids_df = cars_df.join(
        ids["car_id_map"].select("listing_id", "car_id"), "listing_id"
    ).select(col("first_seen").alias("line_no"), "car_id", "car_company_id")
    return (
        sources["vehicle_listings"]
        .join(car_ids_df, "line_no", "left")
        .withColumn(
            "missing_columns",
            concat_matching_names(entities.missing_listing_field_flags()),
        )
        .filter(isnotnull("car_id") | (col("missing_columns") != ""))
        .withColumns(
            {name: digits_to_int(col(name)) for name in entities.CAR_NUMERIC_COLUMNS}
        )
    )


def _derive_rentals(sources: Sources, ids: IdMaps) -> DataFrame:
    return sources["rent_reservations"].withColumnRenamed("car_id", "listing_id")


def _derive_rental_reviews(sources: Sources, ids: IdMaps) -> DataFrame:
    return (
        _derive_rentals(sources, ids)
        .filter(isnotnull("reviews"))
        .withColumn("date", days_later(col("rent_date"), col("duration")))
        .withColumn("rating_score", rental_score(col("reviews")))
    )


_DERIVATIONS: dict[str, Callable[[Sources, IdMaps], DataFrame]] = {
    "all_reserve": _derive_payments,
    "hotels": _derive_hotels,
    "rooms": _derive_rooms,
    "hotel_reviews": _derive_hotel_reviews,
    "airline_company": _derive_airlines,
    "planes": _derive_planes,
    "flight_reviews": _derive_flight_reviews,
    "car_rental_companies": _derive_car_companies,
    "cars": _derive_cars,
    "rent_reservations": _derive_rentals,
    "rental_reviews": _derive_rental_reviews,
}
