"""Sums, means and ratios. Money stays decimal until the last step, so row order never matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide

MONEY_TOTAL = "decimal(20,2)"


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to `data_type`."""
    return coalesce(value, lit(0)).cast(data_type)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount), MONEY_TOTAL)


def ratio(part: Column, whole: Column) -> Column:
    """Return `part / whole` in double precision, or null if `whole` is 0."""
    return try_divide(part.cast("double"), whole.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return ratio(part * 100, whole)


def clamp(value: Column | str, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the range [`lower_bound`, `upper_bound`]."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def mean_of(total: Column, count: Column) -> Column:
    """Divide a two-decimal total by `count`, scaling to whole numbers so 16.8 / 5 equals 3.36."""
    return ratio(total * 100, count * 100)


def exact_mean(value: Column | str) -> Column:
    """Compute a group's mean from its exact sum; `avg` keeps only a few digits for decimals."""
    return mean_of(F.sum(value), F.count(value))


def price_per_unit(price: Column, units: Column) -> Column:
    """Return the unit price rounded to cents (half away from zero), or null if `units` is 0."""
    return F.round(try_divide(price, units), 2).cast("decimal(10,2)")


def overflows_type(value: Column, data_type: str) -> Column:
    """Check whether a non-null value can't be cast to `data_type`. Rounding is allowed."""
    return value.isNotNull() & value.try_cast(data_type).isNull()
