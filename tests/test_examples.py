"""Hand-computed test cases covering boundary conditions and non-default parameters.

Email addresses and phone numbers are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest

from wayledger.analytics import estimates, flights, guests, hotels, revenue
from wayledger.extracts.labels import room_labels
from wayledger.quality import business_rules, deliveries, profiles


def may(day: int) -> date:
    return date(2021, 5, day)


def stay(day: int, nights: int, **overrides) -> dict:
    return {
        "guest_id": 1,
        "room_id": 1,
        "stay_date": may(day),
        "nights": nights,
    } | overrides


def test_identity_clusters_link_transitively_and_ignore_placeholders(run):
    accounts = [
        {"email": "a@example.com", "phone": "000"},
        {"email": "b@example.com", "phone": "555 0101"},
        {"email": " A@Example.com", "phone": "(555)-0101"},
        {"email": "", "phone": "000"},
        {"email": " "},
    ]
    clusters = run(guests.guest_identity_clusters, guests=accounts)
    assert clusters == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_one_day_gap_starts_new_trip(run):
    legs = [{"passenger_id": 1, "flight_date": may(day)} for day in (9, 13, 15)]
    trips = run(guests.guest_trips, hotel_reservations=[stay(10, 2)], flight_feed=legs)
    assert trips == [(1, may(9), may(13), 1, 0, 2), (1, may(15), may(15), 0, 0, 1)]


def test_attach_rates_include_prior_day_flight_and_checkout_day_rental(run):
    rates = run(
        guests.stay_attach_rates,
        hotel_reservations=[stay(10, 2), stay(10, 1), stay(11, 1), stay(13, 1)],
        flight_feed=[{"passenger_id": 1, "flight_date": may(9)}],
        rent_reservations=[{"guest_id": 1, "rent_date": may(12)}],
    )
    assert rates == [(may(1), 4, 2, 2, 1, 75.0)]


def test_sole_repeat_guest_gets_top_frequency_score(run):
    stays = [stay(10, 1, guest_id=guest_id) for guest_id in [1, *range(1, 11)]]
    assert [row[-2] for row in run(guests.rfm_scores, hotel_reservations=stays)] == [
        5
    ] + [1] * 9


def test_overnight_flight_is_airborne_across_midnight(run):
    leg = {"take_off": "23:59:30", "landing": "00:01:00"}
    minutes = run(flights.flights_by_minute_of_day, flight_feed=[leg])
    assert len(minutes) == 1_440
    active_minutes = [row for row in minutes if any(row[1:])]
    assert active_minutes == [
        ("00:00:00", 0, 0, 1),
        ("00:01:00", 0, 1, 0),
        ("23:59:00", 1, 0, 1),
    ]


def test_price_is_prorated_across_months_without_rounding_loss(run):
    stays = [stay(31, 3, prices="100")]
    rooms = [{"hotel_key": "h"}] * 2
    months = run(hotels.hotel_monthly_rates, hotel_reservations=stays, rooms=rooms)
    assert [row[2:5] for row in months] == [
        (1, 0, Decimal("33.33")),
        (2, 0, Decimal("66.67")),
    ]
    assert months[1][5:] == pytest.approx((66.67 / 2, 66.67 / 60))


def test_occupancy_counts_double_booked_night_once(run):
    stays = [stay(10, 3), stay(12, 2)]
    rooms = [{"hotel_key": "h"}]
    months = run(hotels.hotel_monthly_occupancy, hotel_reservations=stays, rooms=rooms)
    assert months == [("h", may(1), 1, 4, 400 / 31)]


def test_top_hotel_revenue_share_uses_city_total(run):
    top_hotels = run(
        hotels.top_hotels_per_city,
        1,
        hotel_review_feed=[{"hotel_key": key, "city": "Paola"} for key in "ba"],
        rooms=[{"hotel_key": key} for key in "ba"],
        hotel_reservations=[
            stay(10, 1, room_id=room_id, prices="5") for room_id in (1, 2)
        ],
    )
    assert top_hotels == [(None, "Paola", 1, "a", None, 5, 50.0)]


def test_rolling_sum_covers_seven_days_within_date_range(run):
    stays = [stay(9, 1, prices="99"), stay(10, 1, prices="5")]
    days = run(
        revenue.daily_booking_calendar, "2021-5-10", may(17), hotel_reservations=stays
    )
    assert [row[-1] for row in days] == [5] * 7 + [0]


def test_frequent_guest_threshold_is_inclusive(run):
    stays = [{"guest_id": guest_id} for guest_id in (1, 1, 2, 3, None)]
    assert run(estimates.approx_frequent_guests, 2, hotel_reservations=stays) == [
        (1, 2, 4)
    ]


def test_double_booking_requires_different_reservations_on_same_night(run):
    stays = [
        stay(10, 3, reservation_id=1),
        stay(10, 1, reservation_id=1),
        stay(11, 2, reservation_id=2),
        stay(13, 1, reservation_id=3),
    ]
    conflicts = run(business_rules.double_booked_stays, hotel_reservations=stays)
    assert conflicts == [(1, 1, may(10), 2), (3, 1, may(11), 2)]


def test_rental_price_bounds_are_inclusive(run):
    rentals = [
        {"duration": 2, "prices": price} for price in ("20.99", "21", "30", "30.01")
    ]
    rate_bounds = Decimal("10.50"), Decimal(15)
    outliers = run(
        business_rules.rental_price_outliers, *rate_bounds, rent_reservations=rentals
    )
    assert [(row[0], row[-1]) for row in outliers] == [
        (1, Decimal("-0.01")),
        (4, Decimal("0.01")),
    ]


def test_flight_durations_are_compared_modulo_24_hours(run):
    times = {"take_off": "23:00:00", "landing": "01:00:00"}
    legs = [times | {"duration": hours} for hours in (2.0, 26.0, 2.05)]
    mismatches = run(business_rules.flight_time_mismatches, 60, flight_feed=legs)
    assert mismatches == [(3, 7_200, 7_380, 180)]


def test_resent_booking_reports_superseded_price_as_overstated(run):
    stays = [
        stay(10, 1, prices="80"),
        stay(10, 1, prices="90"),
        stay(11, 1, prices="5"),
    ]
    months = run(deliveries.resent_bookings, hotel_reservations=stays)
    assert months == [("hotel_reservations", may(1), 3, 1, 175, 80)]


def test_category_variants_map_to_most_frequent_spelling(run):
    members = [
        {"loyalty_group": group} for group in ("gold", "gold", "Gold ", "silver", None)
    ]
    spellings = run(profiles.category_spellings, user_loyalty=members)
    assert spellings == [("user_loyalty", "loyalty_group", "Gold ", 1, "gold")]


def test_room_labels_zero_pad_occupancy_and_format_nulls_as_na(run):
    rooms = [{"room_type": "suite", "room_no": "305", "occupancy": 4}, {}, {}]
    labels = run(room_labels, rooms=rooms)
    assert labels == [(1, "suite-305-04", 1), (2, "NA-NA-NA", 2), (3, "NA-NA-NA", 2)]
