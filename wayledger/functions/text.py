"""Parsing and formatting of string columns."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    translate,
    trim,
    upper,
    when,
)

# Missing-value marker used in the source files.
MISSING = "NA"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`; unlike `$`, reject a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digits_to_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer; return null for anything else."""
    return when(matches(text, "[0-9]{1,9}"), text.try_cast("int"))


def is_missing(text: Column) -> Column:
    """Check whether a string is null or the missing-value marker. Empty strings aren't missing."""
    return text.isNull() | (text == MISSING)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def has_no_value(text: Column) -> Column:
    """Check whether a string is null, empty or the missing-value marker after trimming."""
    return text.isNull() | trim(text).isin("", MISSING)


def printed(value: Column) -> Column:
    """Cast a value to a string, replacing null with the missing-value marker."""
    return coalesce(value.cast("string"), lit(MISSING))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to `width` characters, without truncating longer values."""
    return when(number.isNotNull(), format_string(f"%0{width}d", number))


def upper_case(text: Column) -> Column:
    """Convert a string to uppercase, including non-ASCII characters.

    ASCII strings bypass `upper`, whose first call in each JVM takes seconds to load Unicode tables.
    """
    is_ascii = octet_length(text) == length(text)
    ascii_result = translate(text, ascii_lowercase, ascii_uppercase)
    return when(is_ascii, ascii_result).otherwise(upper(text))


def ascii_lower_case(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
