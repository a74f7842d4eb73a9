"""Small source tables in which nearly every value is an edge case.

All data is synthetic, including the emails, phone numbers and malformed text. Values are sampled
from small pools so that key collisions, ties and overlapping intervals are frequent.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from wayledger.functions.verdicts import VERDICT_SCORES
from wayledger.sources.feeds import FEEDS, get_id_column

INT_MAX = 2**31 - 1
NON_BMP_CHAR = "\U00020bb7"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    " NA",
    'say "hi", \\"',
    "a\r\nb\n",
    "tail\r",
    "#\tx ",
    "￮",
    NON_BMP_CHAR,
]
SOURCE_ROW_COUNTS = {
    "guests": 60,
    "user_loyalty": 45,
    "all_reserve": 50,
    "hotel_review_feed": 400,
    "rooms": 50,
    "hotel_reservations": 900,
    "vehicle_listings": 300,
    "company_addresses": 25,
    "rent_reservations": 400,
    "flight_feed": 300,
    "ticket_prices": 400,
    "flight_reviews": 300,
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source, in random order."""
    rng = random.Random(seed)
    ids = {feed: _ids(rng, row_count) for feed, row_count in SOURCE_ROW_COUNTS.items()}
    ids["user_loyalty"] = [*ids["guests"][:40], 7001, 7002, 7003, 7004, 7005]
    ids["all_reserve"] = list(dict.fromkeys([*ids["guests"][:15], *ids["all_reserve"]]))
    value_pools = _column_value_pools(ids)

    def sample_value(feed: str, column: str) -> object:
        typical_values, edge_cases = (
            value_pools.get(f"{feed}.{column}") or value_pools[column]
        )
        if column != "received_at" and rng.random() < 0.04:
            return None
        if rng.random() < (0.04 if feed == "vehicle_listings" else 0.15):
            return rng.choice(edge_cases)
        return typical_values[0] if rng.random() < 0.3 else rng.choice(typical_values)

    def generate_row(feed: str, row_id: int) -> dict:
        return {
            get_id_column(feed): row_id,
            **{c: sample_value(feed, c) for c in list(FEEDS[feed])[1:]},
        }

    tables = {
        feed: [generate_row(feed, row_id) for row_id in ids[feed]] for feed in FEEDS
    }
    updates = [
        generate_row("all_reserve", reservation_id)
        for reservation_id in ids["all_reserve"][:20] * 6
    ]
    change_log = {
        (r["reservation_id"], r["received_at"]): r
        for r in tables["all_reserve"] + updates
    }
    tables["all_reserve"] = list(change_log.values())
    for feed in ("all_reserve", "flight_reviews"):
        tables[feed] += rng.sample(tables[feed], 20)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate distinct IDs, including dense values, negatives and values far beyond 32 bits."""
    ids = [*rng.sample(range(-20, 3 * count), count - 12), -(2**63), 2**63 - 1]
    ids += [2**bits + rng.randrange(100) for bits in range(14, 62, 5)]
    rng.shuffle(ids)
    return ids


def _text_value_pools(max_length: int, *typical_values: str) -> tuple[list, list]:
    return list(typical_values), [
        *EDGE_CASE_TEXTS,
        NON_BMP_CHAR * max_length,
        "x" * max_length + " ",
    ]


def _column_value_pools(ids: dict[str, list[int]]) -> dict[str, tuple[list, list]]:
    """Return each column's typical and edge-case values, keyed by `column` or `source.column`."""
    typical_dates = [
        date(2021, 5, 10) + timedelta(days) for days in (0, *range(-12, 25))
    ]
    edge_case_dates = [
        "2016-12-31",
        "2017-01-01",
        "2020-02-28",
        "2021-12-30",
        "2022-12-31",
        "2023-02-01",
    ]
    date_pools = typical_dates, edge_case_dates
    noon = datetime(2021, 5, 12, 12)
    timestamps = [
        noon + timedelta(d, 0, us) for d in (0, -30, -3, 2, 6, 28) for us in (0, -1, 1)
    ]
    guest_id_pools = ids["guests"][:45], [7001, 99_999]
    listing_ids = [7_000_000_000 + 3 * n for n in range(120)]
    count_pools = [2, 1, 3, 8], [0, -1, 40, 365, 366, INT_MAX, -INT_MAX - 1]
    bad_numbers = [
        "",
        "NA",
        " NA ",
        "12A",
        "4.5",
        "-3",
        "+7",
        "1e5",
        "120,000",
        "12\n",
        "٣",
    ]
    long_numbers = [
        "999999999",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 25,
        "9" * 19,
    ]
    number_pools = ["2015", "0407", "7"], [" 12 ", *bad_numbers, *long_numbers]
    times = ["08:00:00", "00:00:00", "08:00:59", "10:05:00", "10:05:01", "23:59:59"]
    bad_times = ["", "24:00:00", "8:00:00", "08:60:00", "08:00", "08:00:00\n", "noon"]
    iso_timestamps = [
        "2021-05-14",
        "2021-05-14T00:00:00Z",
        "2021-05-14T00:00:00.000Z",
        "2020-02-29",
    ]
    iso_timestamps += [
        "2021-05-14T00:00:00.001Z",
        "2021-05-10T23:59:59Z",
        "2021-03-14T02:30:00Z",
    ]
    bad_timestamps = [
        "",
        "NA",
        "2021-02-29",
        "2021-5-14",
        "2021-05-14T24:00:00Z",
        "2021-05-14\n",
    ]
    bad_timestamps += [
        "2021-05-14T08:15:60Z",
        "2021-05-14T08:15:00",
        "0000-01-01",
        "1582-10-10",
    ]
    city_pools = _text_value_pools(100, *"ABCDEFGHIJKL", "a")
    car_text_pools = _text_value_pools(255, "one", "One", "")
    return {
        "received_at": (
            timestamps,
            ["2019-12-31 23:59:59.999999", "2022-01-01", "2021-03-14 02:30"],
        ),
        "guest_id": guest_id_pools,
        "passenger_id": guest_id_pools,
        "reservation_id": (ids["all_reserve"][:40], [88_888, 88_889]),
        "room_id": (ids["rooms"][:45], [77_777]),
        "flight_id": (ids["flight_feed"][:120], [66_666]),
        "car_id": (listing_ids[:40], [5]),
        "listing_id": (listing_ids, [-1]),
        "plane_id": (list(range(25)), [2**40]),
        "hotel_key": (
            [f"h{n}" for n in range(14)],
            ["H1", "h1 ", "", "NA", "1", NON_BMP_CHAR, "￮"],
        ),
        "rooms.hotel_key": ([f"h{n}" for n in range(12)], ["H1", "", "2", "nowhere"]),
        "stay_date": date_pools,
        "rent_date": date_pools,
        "flight_date": date_pools,
        "flight_reviews.review_date": (typical_dates[:3], edge_case_dates),
        "hotel_review_feed.review_date": (iso_timestamps, bad_timestamps),
        "nights": count_pools,
        "rent_reservations.duration": count_pools,
        "flight_feed.duration": (
            [2.0, 0.0, 2.0834, 15.99, 26.0],
            [-1.0, 1000.0, 1000.01, 1e300, float("nan"), float("inf")],
        ),
        "take_off": (times, bad_times),
        "landing": (times[::-1], bad_times),
        "prices": (
            ["40.01", "40", "80", "80.01", "39.99"],
            ["0", "-40.01", "0.01", "99999999.99"],
        ),
        "amount": (
            ["80", "120.02", "0"],
            ["-5", "99999999.99", "100000000", "-100000000"],
        ),
        "activity": (["10", "0.25"], ["0", "-3", "99999999.99"]),
        "review_rating": (
            ["4", "1", "5", "4.15"],
            ["0", "9.94", "9.95", "-9.95", "-4.15", "80"],
        ),
        "reviews": (list(VERDICT_SCORES), ["", "average", "Good service ", "NA"]),
        "review_text": (
            ["The bed was lovely.", "The bed was awful."],
            [*EDGE_CASE_TEXTS, "so " * 9_000],
        ),
        "description": (["Runs well."], [*EDGE_CASE_TEXTS, '"\r\n,' * 6_000]),
        "email": (
            [f"guest{n}@example.com" for n in range(70)],
            [
                " GUEST1@example.com ",
                "Ä@example.com",
                "ä@example.com",
                "",
                " ",
                "5550101",
            ],
        ),
        "phone": (
            ["000-000", *(f"555-01{n:02d}" for n in range(40))],
            ["(555) 0101", "", "n/a", NON_BMP_CHAR * 20, "5" * 21],
        ),
        "name": _text_value_pools(100, "Inn", "Air One", "Air Two"),
        "airline": _text_value_pools(100, "Air One", "Air Two", "AIR ONE"),
        "city": _text_value_pools(50, "Paola", "Perry", "perry"),
        "province": _text_value_pools(50, "KS", "OK"),
        "vehicle_listings.state": _text_value_pools(
            50, "ks", "KS", "ok", "tx", "ks ", "é"
        ),
        "company_addresses.state": _text_value_pools(50, "KS", "OK", "tx", "É"),
        "departure": city_pools,
        "destination_city": city_pools,
        "address": _text_value_pools(100, "1 Main St"),
        "flight": _text_value_pools(20, "A-1"),
        "pay_method": _text_value_pools(20, "credit", "debit"),
        "loyalty_group": _text_value_pools(50, "gold", "silver", "gold ", "Gold"),
        "classes": _text_value_pools(50, "Economy", "First"),
        "room_type": _text_value_pools(50, "suite", "twin"),
        **dict.fromkeys(("room_no", "model_year", "odometer", "price"), number_pools),
        **dict.fromkeys(
            ("age", "stars", "occupancy", "flying_num", "passenger_num"), count_pools
        ),
        **dict.fromkeys(
            ("gender", "postal_code", "zip"), _text_value_pools(10, "00417")
        ),
        **dict.fromkeys(
            ("username", "first_name", "last_name"), _text_value_pools(50, "Kim", "Lee")
        ),
        **dict.fromkeys(
            ("nationality", "country", "plane_type", "region"),
            _text_value_pools(50, "Some"),
        ),
        **dict.fromkeys(
            ("manufacturer", "model", "car_condition", "cylinders"), car_text_pools
        ),
        **dict.fromkeys(("fuel", "paint_color", "body_type"), car_text_pools),
    }
