"""Small integer sets encoded as 64-bit bitmasks.

Masks can be unioned with `bit_or` and counted with `bit_count` in a regular aggregation, which
avoids storing a set as an array or as one row per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit(position: Column) -> Column:
    """Return a bitmask with only the bit at `position` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def bit_range(first: Column, last: Column) -> Column:
    """Return a bitmask with bits `first` to `last` set, inclusive. Both must be at most 61."""
    return single_bit(last + 1) - single_bit(first)
