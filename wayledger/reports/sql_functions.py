"""The parameterised reports as Spark SQL table functions.

    SELECT * FROM hotel_reservations_by_city('Perry')
    SELECT * FROM cheapest_hotel_reservation('2021-5-10', 'Paola')
    SELECT * FROM guest_revenue_and_loyalty()

Registration is lazy. Spark inlines the report's plan at each call, so the date predicate is pushed
down to the scan of the stays, and hotels are filtered by city before they are joined to rooms.
The functions are temporary: they are session-scoped and read the most recently registered tables.
"""

from __future__ import annotations

from wayledger.mart.views import TravelTables
from wayledger.reports import hotels, loyalty

_CREATE_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {}({}) RETURNS TABLE RETURN {}"
)


def register_sql_functions(tables: TravelTables) -> None:
    """Register all three reports as SQL table functions over `tables`."""
    register_stay_reports(tables)
    register_revenue_and_points(tables)


def register_stay_reports(tables: TravelTables) -> None:
    """Define `hotel_reservations_by_city(city)` and `cheapest_hotel_reservation(day, city)`."""
    stays = hotels.get_stays_with_location(
        tables, hotels.get_rooms_with_location(tables)
    )
    stays.createOrReplaceTempView("wayledger_stays")
    for name, parameters, template in (
        ("hotel_reservations_by_city", "city STRING", hotels.STAYS_IN_CITY_SQL),
        (
            "cheapest_hotel_reservation",
            "day DATE, city STRING",
            hotels.CHEAPEST_STAY_SQL,
        ),
    ):
        body = template.format(
            stays="wayledger_stays", day=f"{name}.day", city=f"{name}.city"
        )
        stays.sparkSession.sql(_CREATE_FUNCTION_SQL.format(name, parameters, body))


def register_revenue_and_points(tables: TravelTables) -> None:
    """Define `guest_revenue_and_loyalty()`."""
    report = loyalty.revenue_and_points(tables)
    report.createOrReplaceTempView("wayledger_guest_revenue")
    body = "SELECT * FROM wayledger_guest_revenue"
    report.sparkSession.sql(
        _CREATE_FUNCTION_SQL.format("guest_revenue_and_loyalty", "", body)
    )
