from math import ceil, floor

import pytest

from tests.support import query_duckdb, get_sample_data_dir
from wayledger.analytics.estimates import (
    approx_active_guests,
    approx_nightly_price_quantiles,
)
from wayledger.sources.tables import StoredTable

EXACT_ACTIVITY_SQL = """
    WITH activity(kind, guest, day) AS (
        SELECT 'hotel', guest_id, stay_date FROM hotel_reservations
        UNION ALL SELECT 'rent', guest_id, rent_date FROM rent_reservations
        UNION ALL SELECT 'flight', passenger_id, flight_date FROM flight_feed
    )
    SELECT coalesce(kind, 'all'), coalesce(month, year), count(*), count(DISTINCT guest)
    FROM (SELECT *, strftime(day, '%Y') AS year, strftime(day, '%Y-%m') AS month FROM activity)
    WHERE guest IS NOT NULL AND day IS NOT NULL
    GROUP BY year, CUBE (kind, month)
"""
NIGHTLY_PRICES_SQL = """
    WITH hotel AS (SELECT DISTINCT ON (hotel_key) * FROM hotel_review_feed ORDER BY line_no)
    SELECT city, list(prices::DOUBLE / nights ORDER BY prices::DOUBLE / nights)
    FROM hotel_reservations JOIN rooms USING (room_id) JOIN hotel USING (hotel_key)
    WHERE prices > 0 AND nights > 0 AND city IS NOT NULL
    GROUP BY city
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    """Return a source directory. Only "large" has groups big enough for approximation error."""
    if request.param == "large":
        return get_sample_data_dir("sf0.1")
    return request.getfixturevalue(request.param)


def test_active_guest_estimates_are_within_five_percent(spark, folder, target):
    exact = {
        row[:2]: row[2:] for row in query_duckdb(folder, EXACT_ACTIVITY_SQL).fetchall()
    }
    estimates = approx_active_guests(spark, folder, target).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        activity_count, guest_count = exact[row.service, row.period]
        assert row.activities == activity_count
        assert row.guests >= 1 and abs(row.guests - guest_count) <= 0.05 * guest_count
    months = [period for service, period in exact if service != "all" and "-" in period]
    assert StoredTable(spark, target).read().count() == len(months)


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    exact = dict(query_duckdb(folder, NIGHTLY_PRICES_SQL).fetchall())
    estimates = approx_nightly_price_quantiles(spark, folder).collect()
    assert sorted(row.city for row in estimates) == sorted(exact)
    for row in estimates:
        prices = exact[row.city]
        assert row.stays == len(prices) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = prices[max(floor((quantile - 0.01) * len(prices)) - 1, 0)]
            high = prices[min(ceil((quantile + 0.01) * len(prices)), len(prices) - 1)]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)
