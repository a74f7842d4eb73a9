from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from operator import itemgetter

import pytest

from tests.support import (
    assert_same_rows,
    crash_while_writing,
    collect_sorted,
    query_duckdb,
    collect_tuples,
    write_csv,
    write_sources,
)
from wayledger.mart.store import open_mart
from wayledger.mart.views import SourceViews
from wayledger.plain_sql import read_job_sql
from wayledger.plans.end_to_end import run_from_files
from wayledger.plans.publish import (
    publish_mart_reports,
    publish_reports,
    get_standard_reports,
)
from wayledger.reports import hotels, on_sources
from wayledger.reports.parameters import DEFAULTS, ReportParameters
from wayledger.reports.sql_functions import register_sql_functions
from wayledger.sources.feeds import FEEDS

REPORTS = list(get_standard_reports(DEFAULTS))
SORT_COLUMNS = {
    "rental_price_per_day": ["city", "company_name", "date"],
    "hotel_rating_revenue": ["total_revenue"],
    "car_model_rating": ["avg_rating", "total_rentals"],
    "ticket_class_share": ["loyalty_group", "classes"],
    "guest_revenue_and_loyalty": ["total_revenue"],
    "loyalty_group_revenue": ["total_revenue"],
    "cohort_retention": ["cohort_month", "activity_month"],
    "guest_rfm": ["guest_id"],
    "activity_mix": ["activity_type"],
}
MAY = date(2021, 5, 1)
JUNE = date(2021, 6, 1)
TENTH = date(2021, 5, 10)
# Hand-computed report rows for the `tiny` fixture.
EXPECTED_ROWS = {
    "hotel_reservations_by_city": [("Lodge", JUNE, 1, 50, "twin")],
    "rental_price_per_day": [("Wheels", TENTH, Decimal("20.01"), "Topeka")],
    "hotel_rating_revenue": [(1, "Inn", 4.5, 180)],
    "car_model_rating": [("Make", "One", 3.0, 1)],
    "ticket_class_share": [("gold", "Economy", 3, 75.0), ("gold", "First", 1, 25.0)],
    "guest_revenue_and_loyalty": [
        (1, "Kim Lee", 150 * 4 + 40 * 2 + Decimal("40.01") * 2 * 4, 7 * 2 * 4),
        (2, None, None, None),
    ],
    "loyalty_group_revenue": [("gold", 150)],
    "cohort_retention": [(MAY, MAY, 100.0), (MAY, JUNE, 50.0)],
    "guest_rfm": [(1, 579.5, 2, 150), (2, 601.5, 1, 80)],
    "activity_mix": [
        *((mix, 50.0) for mix in ("All Activities", "Hotel Only")),
        *((mix, 0.0) for mix in ("Rent Only", "Flight Only", "Hotel & Rent")),
        *((mix, 0.0) for mix in ("Hotel & Flight", "Rent & Flight")),
    ],
    "cheapest_hotel_reservation": [(2, "Inn", "Paola", TENTH, 1, 80, "suite")],
}


@pytest.fixture
def tiny(tmp_path) -> str:
    """Write CSV files for three synthetic guests. The mart rejects the third, who has no phone."""
    stays = [
        (1, 1, TENTH, "100"),
        (2, 1, TENTH, "80"),
        (1, 2, JUNE, "50"),
        (3, 1, TENTH, "1"),
    ]
    one_night = {"reservation_id": 1, "nights": 1}
    inn = {
        "hotel_key": "x",
        "name": "Inn",
        "city": "Paola",
        "review_date": "2021-05-11",
    }
    car = dict.fromkeys(FEEDS["vehicle_listings"], "1") | {
        "line_no": 1,
        "listing_id": 900,
    }
    rental = {
        "rent_date": TENTH,
        "duration": 2,
        "prices": "40.01",
        "reviews": "Average",
    }
    source_dir = write_sources(
        tmp_path / "sources",
        guests=[
            {"first_name": "Kim", "last_name": "Lee", "phone": "1"},
            {"phone": "2"},
            {},
        ],
        user_loyalty=[{"loyalty_group": "gold", "activity": "7"}],
        all_reserve=[{}],
        hotel_review_feed=[
            *(
                {**inn, "guest_id": g, "review_rating": r}
                for g, r in enumerate("541", start=1)
            ),
            {"hotel_key": "a", "name": "Lodge", "city": "Perry"},
        ],
        rooms=[
            {"hotel_key": "x", "room_type": "suite"},
            {"hotel_key": "a", "room_type": "twin"},
        ],
        hotel_reservations=[
            {
                "guest_id": guest,
                "room_id": room,
                "stay_date": day,
                "prices": price,
                **one_night,
            }
            for guest, room, day, price in stays
        ],
        vehicle_listings=[
            car | {"state": "ks", "manufacturer": "Make", "model": "One"}
        ],
        company_addresses=[
            {"name": "Wheels", "city": "Topeka", "state": "KS"},
            {"state": "KS"},
        ],
        rent_reservations=[
            {"reservation_id": 1, "guest_id": 1, "car_id": 900, **rental}
        ],
        flight_feed=[{"passenger_id": 1}],
        ticket_prices=[
            {"reservation_id": 1, "flight_id": 1, "classes": cabin, "prices": "10"}
            for cabin in ("Economy", "Economy", "Economy", "First")
        ],
    )
    for feed in FEEDS:
        write_csv(source_dir, feed, tmp_path)
    return str(tmp_path)


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_reports_are_sorted(spark, awkward, as_if_large, name):
    job = getattr(on_sources, name)
    expected = query_duckdb(awkward, read_job_sql(job))
    key = itemgetter(*map(expected.columns.index, SORT_COLUMNS[name]))
    assert [*map(key, job(spark, awkward).collect())] == [
        *map(key, expected.fetchall())
    ]


def test_fan_out_totals_equal_sum_over_cross_product_of_bookings(spark, awkward):
    def get_prices_by_key(table, key_column):
        sql = f"SELECT {key_column}, list(prices) FROM {table} GROUP BY 1"
        return dict(query_duckdb(awkward, sql).fetchall())

    price_lookups = [
        get_prices_by_key("hotel_reservations", "guest_id"),
        get_prices_by_key("ticket_prices", "reservation_id"),
        get_prices_by_key("rent_reservations", "guest_id"),
    ]
    report_df = on_sources.guest_revenue_and_loyalty(spark, awkward).dropna(
        subset="total_revenue"
    )
    assert not report_df.isEmpty()
    for row in report_df.collect():
        combinations = product(*(by_guest[row.guest_id] for by_guest in price_lookups))
        assert row.total_revenue == sum(
            price or 0 for prices in combinations for price in prices
        )


def test_reports_are_callable_from_sql(spark, awkward):
    tables = SourceViews(spark, awkward)
    register_sql_functions(tables)
    cheapest = collect_tuples(
        spark.sql("SELECT * FROM cheapest_hotel_reservation('2021-5-10', 'Perry')")
    )
    assert cheapest and cheapest == collect_tuples(
        hotels.cheapest_stay(tables, TENTH, "Perry")
    )
    stays = collect_sorted(
        spark.sql("SELECT * FROM hotel_reservations_by_city('Paola')")
    )
    assert stays and stays == collect_sorted(hotels.stays_in_city(tables, "Paola"))
    assert (
        spark.sql("FROM guest_revenue_and_loyalty()").count()
        == tables["guests"].count()
    )


def test_job_accepts_dataframes_instead_of_source_directory(spark, sample):
    stays_df = spark.read.parquet(f"{sample}/hotel_reservations.parquet")
    string_df = stays_df.select(
        *(stays_df[name].cast("string") for name in reversed(stays_df.columns))
    )
    report_df = on_sources.guest_rfm(spark, {"hotel_reservations": string_df})
    assert collect_tuples(report_df) == collect_tuples(
        on_sources.guest_rfm(spark, sample)
    )


def test_city_parameter_is_safe_from_sql_injection(spark, awkward):
    assert on_sources.hotel_reservations_by_city(
        spark, awkward, "x') OR ('a' = 'a"
    ).isEmpty()


def test_sql_functions_also_run_on_a_mart(spark, awkward_mart):
    mart = open_mart(spark, awkward_mart)
    register_sql_functions(mart)
    stays = collect_sorted(
        spark.sql("SELECT * FROM hotel_reservations_by_city('Paola')")
    )
    assert stays and stays == collect_sorted(hotels.stays_in_city(mart, "Paola"))


def test_republishing_overwrites_every_report(spark, awkward, empty, target):
    counts = collect_sorted(publish_reports(spark, empty, target, "published"))
    assert {name: row_count for name, _, row_count in counts if row_count} == {
        "activity_mix": 7
    }

    counts = collect_sorted(publish_reports(spark, awkward, target, "published"))
    for position, name in enumerate(REPORTS, start=1):
        expected = query_duckdb(
            awkward, read_job_sql(getattr(on_sources, name))
        ).fetchall()
        assert_same_rows(spark.table(f"published.{name}"), expected)
        assert (name, position, len(expected)) in counts


def test_mart_reports_exclude_rejected_rows(spark, awkward_mart, target):
    publish_mart_reports(spark, awkward_mart, target, "from_mart")
    stays = open_mart(spark, awkward_mart)["hotel_reservations"].collect()
    frequencies = spark.sql(
        "SELECT guest_id, frequency FROM from_mart.guest_rfm"
    ).collect()
    assert dict(frequencies) == Counter(stay.guest_id for stay in stays)


def test_end_to_end_run_recovers_from_a_crash_in_every_stage(spark, tiny, target):
    for table in ("staging/rooms", "mart/flights", "reports/guest_rfm"):
        with crash_while_writing(table):
            run_from_files(spark, tiny, target, "tiny")
    summary = run_from_files(spark, tiny, target, "tiny").collect()
    counts = {(row.stage, row.table_name): row.row_count for row in summary}

    assert (
        counts["staging", "hotel_reservations"],
        counts["mart", "hotel_reservations"],
    ) == (4, 3)
    for name in REPORTS:
        assert_same_rows(spark.table(f"tiny_reports.{name}"), EXPECTED_ROWS[name])
        assert counts["reports", name] == len(EXPECTED_ROWS[name])

    custom_params = ReportParameters(
        "Paola", "Perry", "2021-6-1", as_of="2021-06-02 06:00:00"
    )
    run_from_files(spark, tiny, target, "tiny", parameters=custom_params)
    assert spark.table("tiny_reports.hotel_reservations_by_city").count() == 2
    assert (
        spark.table("tiny_reports.cheapest_hotel_reservation").first().hotel_name
        == "Lodge"
    )
    assert collect_sorted(spark.table("tiny_reports.guest_rfm"))[0] == (1, 1.25, 2, 150)
