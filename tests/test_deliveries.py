"""Tests for appending a second delivery, applying its corrections and replaying rejects.

In the hand-computed scenario, guest 2 initially has no phone, so their flight and its ticket are
also rejected. Hotel "far" and vehicle 800 arrive late. All data is synthetic.
"""

from collections import Counter
from datetime import datetime

import pytest

from tests.plain_mart import ReferenceMart, read_delivery
from tests.support import (
    DEFAULT_CAR,
    assert_same_rows,
    crash_while_writing,
    collect_sorted,
    collect_rejections,
    write_packed,
    write_sources,
)
from tests.test_mart import expected_tables
from wayledger.mart.schema import TABLES
from wayledger.mart.store import Mart, open_mart
from wayledger.plans.build import load_mart
from wayledger.plans.deliveries import (
    append_delivery,
    append_mart_delivery,
    apply_corrections,
    apply_mart_corrections,
    replay_rejected_rows,
    replay_rejects,
)
from wayledger.reports.on_mart import mart_hotel_rating_revenue
from wayledger.sources.feeds import Sources

REVIEW = {"guest_id": 1, "review_date": "2021-05-10"}
RENTAL = {"reservation_id": 50, "guest_id": 1, "rent_date": "2021-05-10", "duration": 2}
FIRST_DELIVERY = {
    "guests": [{"phone": "1"}, {}, {"phone": "3"}],
    "all_reserve": [{"reservation_id": 50, "amount": "10"}],
    "hotel_review_feed": [
        {"hotel_key": "inn", "name": "Old", "review_rating": "4.15", **REVIEW},
        {"hotel_key": "long", "name": "x" * 101, **REVIEW},
    ],
    "rooms": [
        {"hotel_key": "inn", "room_no": "7"},
        {"hotel_key": "far"},
        {"hotel_key": "none"},
    ],
    "hotel_reservations": [
        {"reservation_id": 50, "room_id": room_id, "prices": "5"} for room_id in (1, 2)
    ],
    "flight_feed": [{"passenger_id": 2, "duration": float("nan")}],
    "ticket_prices": [
        {"reservation_id": 50, "flight_id": 1, "prices": price} for price in "89"
    ],
    "vehicle_listings": [{"listing_id": 900, "state": "ks", **DEFAULT_CAR}],
    "rent_reservations": [
        {"car_id": 800, "reviews": text, **RENTAL} for text in ("Average", "")
    ],
}
SECOND_DELIVERY = {
    "guests": [{"phone": "1"}, {"phone": "2"}, {"age": 30}],
    "all_reserve": [{"reservation_id": 50, "pay_method": "debit"}],
    "hotel_review_feed": [
        {"hotel_key": "far"},
        {"hotel_key": "long", "name": "Short"},
        {"hotel_key": "inn", "name": "old", "review_rating": "4.2", **REVIEW},
    ],
    "rooms": [{"hotel_key": "inn", "room_no": "007"}],
    "hotel_reservations": [
        {"reservation_id": 50, "room_id": 1, "nights": 1, "prices": "7.5"}
    ],
    "ticket_prices": [{"ticket_id": 2, "reservation_id": 50, "prices": "99"}],
    "vehicle_listings": [
        {"listing_id": listing_id, "state": "ok", **DEFAULT_CAR}
        for listing_id in (900, 800)
    ],
}


@pytest.fixture
def story(tmp_path) -> str:
    write_sources(tmp_path / "sources", **FIRST_DELIVERY)
    return write_packed(tmp_path / "sources", **SECOND_DELIVERY)


def test_append_corrections_and_replay_recover_from_crashes(spark, story, target):
    with crash_while_writing("rooms", "second"):
        append_mart_delivery(spark, story, target)
    report = {
        row[0]: row[1:] for row in append_mart_delivery(spark, story, target).collect()
    }
    assert report == dict.fromkeys(TABLES, (0, 0, 0, 0, 0, 0)) | {
        "all_reserve": (1, 0, 0, 1, 1, 50),
        "guests": (2, 1, 1, 0, 3, 6),
        "hotels": (1, 2, 0, 1, 3, 6),
        "rooms": (1, 0, 1, 0, 1, 2),
        "hotel_reservations": (1, 0, 0, 1, 1, 51),
        "hotel_reviews": (1, 0, 1, 0, 1, 2),
        "airline_company": (1, 0, 0, 0, 1, 1),
        "ticket_prices": (0, 1, 0, 0, 1, 52),
        "car_rental_companies": (1, 1, 0, 0, 2, 3),
        "cars": (1, 1, 0, 1, 2, 6),
    }

    with crash_while_writing("hotels_revisions"):
        apply_corrections(spark, target, "second")
    for _ in range(2):
        assert collect_sorted(apply_corrections(spark, target, "second")) == [
            ("all_reserve", 50, None, None, "pay_method,amount", -10),
            ("cars", 1, None, None, "car_company_id", None),
            ("hotel_reservations", 1, None, None, "nights,prices", 2.5),
            ("hotels", 1, None, None, "name", None),
        ]
    hotels = Mart(spark, target, "corrected").table("hotels")
    assert collect_sorted(hotels.history()["hotel_id", "name", "replaced_by"]) == [
        (1, "Old", "second")
    ]
    for df in (hotels.read(), spark.table("corrected.hotels")):
        assert collect_sorted(df["hotel_id", "name"]) == [
            (1, "old"),
            (2, "Short"),
            (3, None),
        ]

    with crash_while_writing("flights"):
        replay_rejects(spark, target, "initial")
    for _ in range(2):
        assert collect_sorted(replay_rejects(spark, target, "initial")) == [
            ("flights", 1, None, None, None),
            ("hotel_reservations", 2, None, None, 5),
            ("hotel_reviews", 2, 1, datetime(2021, 5, 10), None),
            ("rent_reservations", 1, None, None, None),
            ("rent_reservations", 2, None, None, None),
            ("rental_reviews", 1, 2, datetime(2021, 5, 12), None),
            ("rooms", 2, None, None, None),
            ("ticket_prices", 1, None, None, 8),
        ]
    mart = Mart(spark, target)
    assert collect_sorted(mart["ticket_prices"]["ticket_id", "prices"]) == [
        (1, 8),
        (2, 99),
    ]
    assert mart["rental_reviews"].first().reviews == "Average"
    remaining_rejects_df = mart.table("rooms").rejects("replay-of-initial")
    assert collect_rejections(remaining_rejects_df, "room_id") == [
        (3, "hotel_key is not in the feed")
    ]


def normalize_row_key(table_name: str, key: tuple) -> tuple:
    first_id, second_id, day = (*key, None, None)[:3]
    return table_name, first_id, second_id, day and datetime.fromisoformat(str(day))


def test_append_replay_and_corrections_match_reference_mart(spark, awkward, target):
    first = read_delivery(awkward, False)
    second = read_delivery(awkward, True)
    reference = ReferenceMart()
    initial_counts = Counter(name for name, *_ in reference.offer(first))
    outcomes = reference.offer(second)
    report = []
    corrections = []
    for name in TABLES:
        diffs = [
            changed_columns for table, *_, changed_columns in outcomes if table == name
        ]
        rows = reference.tables[name].values()
        id_sum = sum(
            row[column] or 0 for row in rows for column in row if column.endswith("_id")
        )
        counts = diffs.count(None), diffs.count([]), sum(map(bool, diffs))
        report.append((name, initial_counts[name], *counts, len(rows), id_sum))
    for name, key, row, changed_columns in outcomes:
        existing = reference.tables[name][key]
        deltas = [
            (row[c] or 0) - (existing[c] or 0) for c in row if c in ("prices", "amount")
        ]
        if changed_columns:
            corrections.append(
                (
                    *normalize_row_key(name, key),
                    ",".join(changed_columns),
                    *(deltas or [None]),
                )
            )
    recovered = [
        (*normalize_row_key(name, key), row.get("prices"))
        for name, key, row, changed_columns in reference.offer(first)
        if changed_columns is None
    ]

    assert corrections and recovered
    assert_same_rows(append_mart_delivery(spark, awkward, target), report)
    assert_same_rows(replay_rejected_rows(spark, awkward, target), recovered)
    assert_same_rows(apply_mart_corrections(spark, awkward, target), corrections)
    rerun_df = append_delivery(spark, awkward, target, "initial")
    assert collect_sorted(rerun_df["table_name", "appended"]) == sorted(
        initial_counts.items()
    )


def test_out_of_order_corrections_raise(spark, target):
    table = Mart(spark, target).table("all_reserve")
    df = spark.sql(
        "SELECT 1L AS reservation_id, 'a' AS pay_method, 1::decimal(10,2) AS amount"
    )
    for label, batch_df in {
        "may": df,
        "june": df.limit(0),
        "july": df.limit(0),
    }.items():
        table.append(batch_df, label)
    table.replace_rows(df, ["reservation_id"], "july")
    with pytest.raises(ValueError, match="later corrections of july"):
        table.replace_rows(df, ["reservation_id"], "june")


def test_mart_report_excludes_cascaded_rejects(spark, awkward, target):
    tables, expected = expected_tables(awkward), []
    for hotel_id, name, *_ in tables["hotels"]:
        ratings = [row[-1] for row in tables["hotel_reviews"] if row[0] == hotel_id]
        non_null = [rating for rating in ratings if rating is not None]
        room_ids = {row[0] for row in tables["rooms"] if row[2] == hotel_id}
        revenue = sum(
            row[-1] or 0 for row in tables["hotel_reservations"] if row[3] in room_ids
        )
        if ratings:
            expected.append(
                (
                    hotel_id,
                    name,
                    float(sum(non_null) / len(non_null)) if non_null else None,
                    revenue,
                )
            )
    assert_same_rows(mart_hotel_rating_revenue(spark, awkward, target), expected)

    load_mart(Sources(spark, awkward), Mart(spark, target))
    assert_same_rows(open_mart(spark, target)["cars"], tables["cars"])
