from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from wayledger.functions import bits, measures, text, times, verdicts


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, schema: str, cases: dict) -> None:
        """Assert that `column_fn` maps each input key in `cases` to its expected value."""
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        df = spark.createDataFrame(rows, schema)
        results = df.select(column_fn(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return assert_cases


def test_digits_to_int_accepts_only_ascii_digits(check):
    invalid = ["", " 12", "12\n", "-3", "4.5", "120,000", "1234567890", "٣", None]
    cases = {"0407": 407, "999999999": 999_999_999} | dict.fromkeys(invalid)
    check(text.digits_to_int, "value string", cases)


def test_blank_string_is_not_missing_but_has_no_value(check):
    check(
        text.is_missing,
        "value string",
        {None: True, "NA": True, "": False, " NA": False},
    )
    check(
        text.has_no_value,
        "value string",
        {None: True, " NA ": True, "  ": True, "na": False},
    )


def test_zero_pad_never_truncates_and_null_formats_as_na(check):
    def format_label(number):
        return text.printed(text.zero_pad(number, 2))

    check(
        format_label, "value int", {4: "04", 0: "00", 123: "123", -1: "-1", None: "NA"}
    )


def test_case_conversion(check):
    check(
        text.upper_case,
        "value string",
        {"ks ": "KS ", "é1a": "É1A", "": "", None: None},
    )
    check(text.ascii_lower_case, "value string", {"AbÄ": "abÄ", None: None})


def test_parse_instant_accepts_only_supported_formats(check):
    valid = {
        "2019-04-03": datetime(2019, 4, 3),
        "2019-04-03T08:15:00Z": datetime(2019, 4, 3, 8, 15),
        "2019-04-03T08:15:00.250Z": datetime(2019, 4, 3, 8, 15, 0, 250_000),
        # This time falls in a DST gap in the test session's time zone.
        "2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30),
    }
    invalid = [
        "2019-02-29",
        "2019-4-3",
        "2019-04-03T24:00:00Z",
        "2019-04-03T08:15:00",
        "",
        None,
    ]
    check(times.parse_instant, "value string", valid | dict.fromkeys(invalid))


def test_time_of_day_parsing(check):
    cases = {
        "00:00:00": 0,
        "23:59:59": 86_399,
        "24:00:00": None,
        "8:00:00": None,
        "": None,
    }
    check(times.second_of_day, "value string", cases)
    check(times.minute_of_day, "value string", {"01:02:59": 62, "01:60:00": None})


def test_days_later_returns_null_on_date_overflow(check):
    cases = {
        (date(2020, 2, 28), 2): date(2020, 3, 1),
        (date(2020, 3, 1), -1): date(2020, 2, 29),
        (date(9999, 12, 30), 1): date(9999, 12, 31),
        (date(9999, 12, 30), 2): None,
        (date(2020, 1, 1), 2**31 - 1): None,
        (date(2020, 1, 1), None): None,
    }
    check(times.days_later, "day date, days int", cases)


def test_days_until_returns_fractional_days(check):
    cases = {date(2022, 12, 31): 1.25, date(2023, 1, 2): -0.75, None: None}
    check(lambda day: times.days_until(day, datetime(2023, 1, 1, 6)), "day date", cases)


def test_date_and_datetime_parameter_parsing():
    assert (
        times.parse_date("2021-5-10")
        == times.parse_date(date(2021, 5, 10))
        == date(2021, 5, 10)
    )
    paris_time = datetime(2023, 1, 1, 13, tzinfo=timezone(timedelta(hours=1)))
    assert times.parse_datetime(paris_time) == times.parse_datetime(
        "2023-01-01 12:00:00"
    )


def test_half_cents_round_away_from_zero(check):
    cases = {
        (Decimal("40.01"), 2): Decimal("20.01"),
        (Decimal("-40.01"), 2): Decimal("-20.01"),
        (Decimal("0.10"), 3): Decimal("0.03"),
        (Decimal("5.00"), 0): None,
    }
    check(measures.price_per_unit, "price decimal(10,2), days int", cases)


def test_decimal_overflow_is_checked_after_rounding(check):
    cases = {
        Decimal("9.94"): False,
        Decimal("9.95"): True,
        Decimal("-9.95"): True,
        None: False,
    }
    check(
        lambda value: measures.overflows_type(value, "decimal(2,1)"),
        "value decimal(5,2)",
        cases,
    )


def test_percent_returns_null_for_zero_denominator(check):
    check(measures.percent, "part int, whole int", {(1, 8): 12.5, (1, 0): None})


def test_mean_preserves_precision(spark, check):
    check(
        measures.mean_of,
        "total decimal(20,2), count bigint",
        {(Decimal("16.8"), 5): 3.36},
    )
    ratings = [(Decimal(1),), (Decimal(1),), (Decimal(2),), (None,)]
    df = spark.createDataFrame(ratings, "rating decimal(2,1)")
    assert df.agg(measures.exact_mean("rating")).first()[0] == 4 / 3


def test_flight_and_rental_scores_differ_for_unknown_review_text(check):
    known = {
        "Great experience!": 5,
        "Good service": 4,
        "Average": 3,
        "Poor experience": 1,
    }
    check(verdicts.flight_score, "value string", known | {"average": None, None: None})
    check(verdicts.rental_score, "value string", known | {"average": 1, None: None})


def test_bitmasks(check):
    check(bits.single_bit, "position int", {0: 1, 5: 32, 63: -(2**63)})
    check(
        bits.bit_range,
        "first int, last int",
        {(0, 0): 1, (2, 4): 0b11100, (1, 31): 2**32 - 2},
    )
