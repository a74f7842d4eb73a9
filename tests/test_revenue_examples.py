"""Test the revenue and cohort analyses against hand-calculated examples."""

from datetime import date

from tests.support import DEFAULT_CAR
from wayledger.analytics import cohorts, flights, hotels, rentals, revenue

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
SPENDING_SOURCES = {
    "guests": [{}, {}],
    "user_loyalty": [{"loyalty_group": "gold", "activity": "3"}],
    "hotel_reservations": [
        {"guest_id": 1, "prices": price} for price in ("40", "-10", None)
    ],
    "rent_reservations": [{"guest_id": 1, "prices": "20"}, {"guest_id": 9}],
    "flight_feed": [{"passenger_id": 1}],
    "ticket_prices": [{"flight_id": 1, "prices": "25"}] * 2
    + [{"flight_id": 9, "prices": "0"}],
}
LOCATION_SOURCES = {
    "hotel_review_feed": [
        {"hotel_key": "a", "name": "A", "city": "Perry", "province": "KS"},
        {"hotel_key": "b", "name": "B", "city": "Perry", "province": "OK"},
        {"hotel_key": "c", "name": "C", "province": "OK"},
        {"hotel_key": "a", "name": "Moved", "city": "Paola"},
    ],
    "rooms": [{"hotel_key": key, "room_type": "twin"} for key in "abcz"],
}


def stays(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("guest_id", "room_id", "stay_date", "prices", "nights"), row))
        for row in rows
    ]


def test_guest_total_spend_counts_each_price_once(run):
    assert run(revenue.guest_total_spend, **SPENDING_SOURCES) == [
        (1, 30, 20, 50, 100, "gold", 3),
        (2, 0, 0, 0, 0, None, None),
    ]


def test_loyalty_revenue_groups_non_members_under_null(run):
    assert run(revenue.loyalty_revenue_by_service, **SPENDING_SOURCES) == [
        (None, "flight", 1, 0, None),
        (None, "rent", 1, 0, None),
        ("gold", "flight", 2, 50, 50),
        ("gold", "hotel", 3, 30, 30),
        ("gold", "rent", 1, 20, 20),
    ]


def test_cohort_retention_includes_inactive_months(run):
    assert run(
        cohorts.cohort_retention_all_services,
        hotel_reservations=stays(
            (1, 1, "2021-01-31"), (3, 1, FEBRUARY), (None, 1, "2022-01-01")
        ),
        rent_reservations=[{"guest_id": 2, "rent_date": JANUARY}, {"guest_id": 4}],
        flight_feed=[{"passenger_id": 1, "flight_date": MARCH}] * 2,
    ) == [
        (JANUARY, 0, 2, 2, 100),
        (JANUARY, 1, 2, 0, 0),
        (JANUARY, 2, 2, 1, 50),
        (FEBRUARY, 0, 1, 1, 100),
        (FEBRUARY, 1, 1, 0, 0),
    ]


def test_lifetime_value_divides_cumulative_revenue_by_cohort_size(run):
    rows = stays(
        (1, 1, "2021-01-31", "10"), (2, 1, JANUARY), (1, 1, MARCH, "-4"), (3, 1, MARCH)
    )
    assert run(cohorts.cohort_lifetime_value, hotel_reservations=rows) == [
        (JANUARY, 0, 10, 10, 5),
        (JANUARY, 2, -4, 6, 3),
        (MARCH, 0, 0, 0, 0),
    ]


def test_cheapest_stay_ignores_province_and_breaks_ties_by_lowest_id(run):
    offers = [
        (1, MARCH),
        (2, MARCH, "-1"),
        (1, MARCH, "-1"),
        (3, MARCH, "-9"),
        (1, JANUARY),
    ]
    rows = stays(*((1, *offer) for offer in offers))
    assert run(
        hotels.cheapest_stay_by_city_and_date,
        hotel_reservations=rows,
        **LOCATION_SOURCES
    ) == [
        ("Perry", JANUARY, 5, "A", None, None, "twin", 1),
        ("Perry", MARCH, 2, "B", None, -1, "twin", 3),
    ]


def test_rollup_counts_distinct_guests_and_separates_null_city_from_subtotal(run):
    rows = stays(
        *((1, room, MARCH, "10") for room in (1, 1, 2, 4)),
        (None, 3, MARCH),
        (2, 1, None)
    )
    assert run(
        revenue.hotel_revenue_rollup, hotel_reservations=rows, **LOCATION_SOURCES
    ) == [
        ("all", 2021, None, None, 4, 1, 30),
        ("city", 2021, "KS", "Perry", 2, 1, 20),
        ("city", 2021, "OK", None, 1, 0, 0),
        ("city", 2021, "OK", "Perry", 1, 1, 10),
        ("province", 2021, "KS", None, 2, 1, 20),
        ("province", 2021, "OK", None, 2, 1, 10),
    ]


def test_car_state_comes_from_first_complete_listing(run):
    cars = [(1, "NA"), (1, "ks"), (1, "ok"), (2, "KS"), (3, "")]
    reservations = [(1, 3, "60"), (1, -2, None), (9, 1, "5")]
    assert run(
        rentals.rental_fleet_use,
        vehicle_listings=[
            {"listing_id": car, "state": state, **DEFAULT_CAR} for car, state in cars
        ],
        rent_reservations=[
            dict(zip(("car_id", "duration", "prices"), row)) for row in reservations
        ],
    ) == [("", 1, 0, 0, 0, 0, 100), ("KS", 2, 1, 2, 3, 60, 50)]


def test_airline_scorecard_avoids_join_fan_out(run):
    reviews = [
        (1, "Good service"),
        (1, "Average"),
        (2, "Poor experience"),
        (3, "average"),
    ]
    assert run(
        flights.airline_scorecard,
        flight_feed=[{"airline": "Air", "plane_id": 5}] * 2 + [{}],
        ticket_prices=[
            {"flight_id": flight_id, "prices": "10"} for flight_id in (1, 1, 9)
        ],
        flight_reviews=[
            {
                "flight_id": 1,
                "passenger_id": guest_id,
                "review_date": MARCH,
                "reviews": text,
            }
            for guest_id, text in reviews
        ],
    ) == [(None, 1, 0, 0, 0, 0, None), ("Air", 2, 1, 2, 20, 2, 2.5)]


def test_corrected_payment_keeps_original_month(run):
    log = [
        (1, "debit", "5", JANUARY),
        (1, "credit", "6", MARCH),
        *[(2, "debit", "1", JANUARY)] * 2,
    ]
    columns = ("reservation_id", "pay_method", "amount", "received_at")
    rows = [dict(zip(columns, (*row[:3], str(row[3])))) for row in log]
    assert run(revenue.payment_method_mix, all_reserve=rows) == [
        (JANUARY, "credit", 1, 1, 6, 50),
        (JANUARY, "debit", 1, 0, 1, 50),
    ]


def monthly_rates(run, *rows: tuple) -> list[tuple]:
    result = run(
        hotels.hotel_monthly_rates,
        hotel_reservations=stays(*rows),
        rooms=LOCATION_SOURCES["rooms"],
    )
    return [row[1:] for row in result]


def test_monthly_rates_deduplicate_resent_stays(run):
    stay = (1, 1, FEBRUARY, "140", 7)
    assert monthly_rates(run, (1, 1, FEBRUARY, "999", 7), stay, stay) == [
        (FEBRUARY, 7, 0, 140, 20, 5)
    ]


def test_overlapping_room_nights_count_as_sold_once(run):
    overlapping = [(1, 1, FEBRUARY, "280", 28), (2, 1, "2021-02-22", "70", 7)]
    assert monthly_rates(run, *overlapping) == [(FEBRUARY, 28, 7, 350, 10, 10)]


def test_monthly_rates_include_stays_of_any_length(run):
    months = monthly_rates(run, (1, 1, JANUARY, "36600", 366))
    assert len(months) == 13 and months[-1] == (
        date(2022, 1, 1),
        1,
        0,
        100,
        100,
        100 / 31,
    )
    assert monthly_rates(run, (1, 1, FEBRUARY, "28", 2**31 - 1)) == [
        (FEBRUARY, 28, 0, 28, 1, 1)
    ]
