"""Test the data quality reports against hand-computed examples. All guest data is synthetic."""

from datetime import date

from tests.support import DEFAULT_CAR
from wayledger.quality import business_rules, deliveries, impact, profiles, violations


def test_reports_duplicate_and_partially_null_primary_keys(run):
    review = {"flight_id": 4, "passenger_id": 5, "review_date": "2021-05-10"}
    dates = ("2021-05-10", "2021-05-10T00:00:00Z", None)
    assert run(
        violations.primary_key_violations,
        all_reserve=[
            {"reservation_id": reservation_id} for reservation_id in (1, 1, 2)
        ],
        vehicle_listings=[{}, {}, {"listing_id": 3}],
        hotel_review_feed=[
            {"hotel_key": "h", "guest_id": 1, "review_date": day} for day in dates
        ],
        flight_reviews=[review, review],
    ) == [
        ("all_reserve", "1", None, None, 2, False),
        ("flight_reviews", "4", "5", "2021-05-10", 2, False),
        ("hotel_review_feed", "h", "1", None, 1, True),
        ("vehicle_listings", None, None, None, 2, True),
    ]


def test_foreign_keys_require_exact_match_and_allow_nulls(run):
    assert run(
        violations.foreign_key_orphans,
        guests=[{}],
        hotel_review_feed=[{"hotel_key": "h"}, {"hotel_key": "h", "guest_id": 1}, {}],
        rooms=[{"hotel_key": key} for key in ("h", "H", "H", None)],
        flight_reviews=[{"passenger_id": 2, "flight_id": 7}],
    ) == [
        ("flight_reviews", "flight_id", "7", 1),
        ("flight_reviews", "passenger_id", "2", 1),
        ("rooms", "hotel_key", "H", 2),
    ]


def test_blank_strings_are_counted_separately_from_nulls(run):
    guests = [{"phone": phone} for phone in (None, "", "  ", "NA", "\t")]
    counts = run(violations.not_null_violations, guests=guests, ticket_prices=[{}])
    assert len(counts) == 10
    assert [row for row in counts if row[2]] == [
        ("guests", "phone", 5, 1, 2),
        ("ticket_prices", "reservation_id", 1, 1, 0),
    ]


def test_lengths_count_code_points_and_spaces(run):
    guests = [{"gender": "🙂" * 10}, {"gender": "x" * 10 + " ", "phone": "5" * 21}]
    assert run(violations.text_length_violations, guests=guests) == [
        ("guests", "gender", 2, 10, 11),
        ("guests", "phone", 2, 20, 21),
    ]


def test_numeric_values_at_column_type_boundaries(run):
    room_numbers = (" -2147483648 ", "2147483648", "4.5", " NA", "", "+7")
    assert run(
        violations.numeric_fit_violations,
        all_reserve=[{"amount": "99999999.99"}, {"amount": "100000000"}],
        hotel_review_feed=[
            {"review_rating": rating} for rating in ("9.94", "9.95", "-9.95")
        ],
        rooms=[{"room_no": number} for number in room_numbers],
    ) == [
        ("all_reserve", "amount", 2, "100000000.00", "out_of_range"),
        ("hotel_review_feed", "review_rating", 2, "9.95", "out_of_range"),
        ("hotel_review_feed", "review_rating", 3, "-9.95", "out_of_range"),
        ("rooms", "room_no", 2, "2147483648", "out_of_range"),
        ("rooms", "room_no", 3, "4.5", "not_a_number"),
    ]


def test_single_value_widens_inferred_column_type(run):
    listings = [
        {"model_year": " +007 ", "price": "1", "odometer": "9" * 18, "fuel": "NA"},
        {"model_year": "", "price": "-0.5", "odometer": "9" * 19},
    ]
    rows = run(profiles.infer_source_column_types, vehicle_listings=listings)
    assert [row[1:] for row in rows if row[1] in listings[0]] == [
        ("fuel", 2, 0, 0, 0, "string"),
        ("model_year", 1, 1, 0, 0, "bigint"),
        ("odometer", 0, 1, 0, 1, "string"),
        ("price", 0, 1, 1, 0, "double"),
    ]


def test_listings_are_counted_by_missing_columns(run):
    car = {"listing_id": 1, "state": "", **DEFAULT_CAR}
    invalid = {"odometer": "120,000", "model": "NA"}
    listings = [
        car,
        car,
        car | invalid,
        car | invalid | {"listing_id": 2},
        car | {"listing_id": None},
    ]
    assert run(profiles.incomplete_listing_report, vehicle_listings=listings) == [
        ("", 2, 1),
        ("listing_id", 1, 0),
        ("model,odometer", 2, 2),
    ]


def test_hotel_versions_are_compared_with_first_version(run):
    inn = {"hotel_key": "h", "name": "Inn"}
    rows = [
        inn,
        inn | {"city": ""},
        inn,
        inn | {"name": "inn", "city": ""},
        {"hotel_key": "H"},
        {},
    ]
    assert run(profiles.hotel_detail_conflicts, hotel_review_feed=rows) == [
        ("h", 1, 1, 2, ""),
        ("h", 2, 2, 1, "city"),
        ("h", 3, 4, 1, "name,city"),
    ]


def test_row_rejected_through_two_foreign_keys_is_counted_once(run):
    assert run(
        impact.rejected_guest_impact,
        guests=[{}, {"phone": ""}],
        hotel_reservations=[
            {"guest_id": guest, "prices": "10"} for guest in (1, 2, 9, None)
        ],
        flight_feed=[{"passenger_id": 1}, {"passenger_id": 2}],
        ticket_prices=[
            {"flight_id": 1, "prices": "7"},
            {"flight_id": 1},
            {"flight_id": 2},
        ],
        flight_reviews=[
            {"flight_id": flight, "passenger_id": guest}
            for flight in (1, 2)
            for guest in (1, 2)
        ],
    ) == [
        ("flight_feed", 2, 1, 0),
        ("flight_reviews", 4, 3, 0),
        ("guests", 2, 1, 0),
        ("hotel_reservations", 4, 1, 10),
        ("hotel_review_feed", 0, 0, 0),
        ("rent_reservations", 0, 0, 0),
        ("ticket_prices", 3, 2, 7),
        ("user_loyalty", 0, 0, 0),
    ]


def test_payment_reconciliation_reports_all_five_mismatch_types(run):
    amounts = {2: "5", 3: None, 4: "10.01", 5: "9.99", 6: "1"}
    payments = [
        {"reservation_id": key, "amount": amount} for key, amount in amounts.items()
    ]
    correction = {"reservation_id": 6, "amount": "12", "received_at": "2021-01-01"}
    mismatches = run(
        business_rules.payment_reconciliation,
        all_reserve=[*payments, correction, correction],
        hotel_reservations=[
            {"reservation_id": n, "prices": "10"} for n in (1, 3, 4, 5, 6, None)
        ],
        ticket_prices=[{"reservation_id": 6, "prices": "2"}, {"reservation_id": 1}],
    )
    assert [(row[0], *row[2:]) for row in mismatches] == [
        (1, 10, 2, "no_payment"),
        (2, 0, 0, "no_lines"),
        (3, 10, 1, "no_amount"),
        (4, 10, 1, "overpaid"),
        (5, 10, 1, "underpaid"),
    ]


def test_late_arrivals_at_delay_threshold_boundaries(run):
    arrivals = ("2021-05-03 23:59:59", "2021-05-04", "2021-05-31", "2021-06-01")
    stays = [*({"stay_date": "2021-05-01", "received_at": ts} for ts in arrivals), {}]
    assert run(deliveries.late_arrivals, hotel_reservations=stays) == [
        ("hotel_reservations", date(2021, 5, 1), 4, 25, 50, 75, 31)
    ]


def test_detects_overlapping_rentals_of_any_length_excluding_return_day(run):
    spans = [
        (1, 1, "2021-01-01", 366),
        (1, 2, "2021-12-31", 5),
        (1, 3, "2022-01-05", 2),
        (2, 4, "2021-01-01", 2**31 - 1),
        (2, 4, "2021-01-01", 3),
        (2, 5, "2021-01-04", 2**31 - 1),
    ]
    rentals = [
        dict(zip(("car_id", "reservation_id", "rent_date", "duration"), s))
        for s in spans
    ]
    overlaps = run(business_rules.double_booked_cars, rent_reservations=rentals)
    assert [(row[0], row[-1]) for row in overlaps] == [
        (1, 2),
        (2, 2),
        (4, 2**31 - 4),
        (6, 2**31 - 4),
    ]
