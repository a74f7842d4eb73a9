"""Date, timestamp and time-of-day helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    replace,
    substring,
    timestamp_diff,
    trunc,
    unix_date,
    when,
    year,
)

from wayledger.functions.text import matches

SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440

_EPOCH = date(1970, 1, 1)
_CLOCK_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_TIMESTAMP_PATTERN = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:T{_CLOCK_TIME_PATTERN}(?:\.[0-9]{{3}})?Z)?"


def parse_date(value: date | str) -> date:
    """Parse a date parameter; month and day may omit leading zeros, as in '2021-5-10'."""
    return (
        datetime.strptime(value, "%Y-%m-%d").date() if isinstance(value, str) else value
    )


def parse_datetime(value: datetime | str) -> datetime:
    """Parse an ISO timestamp parameter into a naive UTC datetime."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_instant(text: Column) -> Column:
    """Read 2019-04-03, 2019-04-03T08:15:00Z or 2019-04-03T08:15:00.000Z as a time in UTC.

    Other spellings and days that don't exist give null.
    """
    without_zone = replace(text, lit("Z"), lit(""))
    return when(
        matches(text, _UTC_TIMESTAMP_PATTERN), without_zone.try_cast("timestamp_ntz")
    )


def epoch_minutes(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole minutes since the Unix epoch."""
    return timestamp_diff("MINUTE", lit(_EPOCH).cast("timestamp_ntz"), timestamp)


def is_clock_time(text: Column) -> Column:
    """Check whether a string is exactly HH:mm:ss, from 00:00:00 to 23:59:59."""
    return matches(text, _CLOCK_TIME_PATTERN)


def second_of_day(text: Column) -> Column:
    """Convert HH:mm:ss to seconds since midnight, or null if the time is invalid."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return when(is_clock_time(text), hours * 3600 + minutes * 60 + seconds)


def minute_of_day(text: Column) -> Column:
    """Convert HH:mm:ss to whole minutes since midnight, or null if the time is invalid."""
    return floor(second_of_day(text) / 60).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def epoch_days(day: Column | str) -> Column:
    """Return days since the Unix epoch as a bigint, so adding a 32-bit duration can't overflow."""
    return unix_date(day).cast("bigint")


def days_later(day: Column, days: Column) -> Column:
    """Add a signed number of days to a date; return null outside the years 1 to 9999."""
    shifted = epoch_days(day) + days
    in_range = shifted.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(shifted.try_cast("int")))


def days_until(day: Column, timestamp: datetime) -> Column:
    """Return the fractional days from the start of `day` to `timestamp`."""
    seconds_since_midnight = (
        timestamp - datetime.combine(timestamp.date(), time())
    ).total_seconds()
    whole_days = (timestamp.date() - _EPOCH).days - epoch_days(day)
    return (whole_days * SECONDS_PER_DAY + seconds_since_midnight) / SECONDS_PER_DAY
