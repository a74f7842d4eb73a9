"""As-of joins: match each row to its key's latest event at or before its time, without a range join.

Both joins take `rows` and `events` with the columns `keys` and `time`, and add a struct column
`name` holding the event's time and its single value column. The highest value breaks ties. The
struct is null if no event matches, and null keys or times never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wayledger.functions.times import epoch_minutes
from wayledger.operators.joins import salted_lookup
from wayledger.operators.reshape import union_all
from wayledger.sources.scratch import materialize

# Maximum combined number of rows and events per key to process in a single task.
_LIGHT_KEY_ROWS = 10_000


def as_of_day(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Join as of a date. Each key's timeline has at most one entry per day, regardless of skew."""
    timeline = _build_timeline(rows, events, keys, time, name)
    return _join_timeline(
        rows,
        timeline.withColumn(name, _forward_fill(name, keys, [time])),
        keys,
        time,
        name,
    )


def as_of_instant(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Join as of a timezone-naive timestamp, where a key's timeline can be arbitrarily large.

    Rows are first counted per key to detect skew. Regular keys need a single sort by key. Hot keys
    are split into one-minute buckets, which are sorted in separate tasks.
    """
    key_counts = (
        union_all(df.select(*keys) for df in (rows, events))
        .dropna()
        .groupBy(*keys)
        .count()
    )
    hot_keys = key_counts.filter(col("count") > _LIGHT_KEY_ROWS).select(*keys)
    if hot_keys.isEmpty():
        return _as_of_join_by_key(rows, events, keys, time, name)
    hot_key_flags = materialize(hot_keys.withColumn("_heavy", lit(True)))
    flagged_dfs = [
        salted_lookup(df, hot_key_flags, keys, df.columns, "left")
        for df in (rows, events)
    ]
    regular = (df.filter(isnull("_heavy")).drop("_heavy") for df in flagged_dfs)
    skewed = (df.filter(col("_heavy")).drop("_heavy") for df in flagged_dfs)
    return union_all(
        [
            _as_of_join_by_key(*regular, keys, time, name),
            _as_of_join_by_minute(*skewed, keys, time, name),
        ]
    )


def _as_of_join_by_key(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    join_keys = [*keys, time]
    event = struct(time, _get_value_column(events, join_keys)).alias(name)
    combined = union_all(
        [
            rows.withColumn("_asked", lit(True)),
            events.dropna(subset=join_keys).select(*join_keys, event),
        ]
    )
    # Rows with a null key or time can't match. Skew detection skips null keys, so salt these rows.
    null_salt = when(reduce(or_, map(isnull, join_keys)), xxhash64(*rows.columns))
    latest_event = _forward_fill(
        name, [*keys, null_salt], [time, asc_nulls_first("_asked")]
    )
    return (
        combined.withColumn(name, latest_event)
        .filter("_asked")
        .select(*rows.columns, name)
    )


def _as_of_join_by_minute(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Join by forward-filling within each minute, seeded with the latest event of earlier minutes."""
    bucket_keys = [*keys, "_minute"]
    timeline = _build_timeline(rows, events, keys, time, name)
    timeline = timeline.withColumn("_minute", epoch_minutes(col(time)))
    prior_events = (
        timeline.groupBy(*bucket_keys)
        .agg(F.max(name).alias(name))
        .select(
            *bucket_keys, _forward_fill(name, keys, ["_minute"], until=-1).alias(name)
        )
    )
    # Prior events have a null `time` column, so they sort first within each minute.
    filled = union_all([timeline, prior_events]).withColumn(
        name, _forward_fill(name, bucket_keys, [time])
    )
    return _join_timeline(rows, filled, keys, time, name)


def _build_timeline(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Aggregate both sides to one entry per key and time, with `_asked` marking those in `rows`."""
    join_keys = [*keys, time]
    value_col = _get_value_column(events, join_keys)
    combined = union_all(
        [
            rows.select(*join_keys, lit(True).alias("_asked")),
            events.withColumn("_happened", lit(True)),
        ]
    )
    event = when(col("_happened"), struct(time, value_col))
    return (
        combined.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("_asked", "_happened", value_col)
            )
        )
        .select(*join_keys, "_asked", event.alias(name))
    )


def _join_timeline(
    rows: DataFrame, timeline: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    join_keys = [*keys, time]
    lookup_df = timeline.filter("_asked").select(*join_keys, name)
    return salted_lookup(rows, lookup_df, join_keys, rows.columns, "left")


def _forward_fill(
    event_col: str,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    until: int = 0,
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, until)
    )
    return F.max(event_col).over(window)


def _get_value_column(events: DataFrame, point: Sequence[str]) -> str:
    value_cols = [column for column in events.columns if column not in point]
    if len(value_cols) != 1:
        raise ValueError(
            f"events need one column beside their keys and time, got {value_cols}"
        )
    return value_cols[0]
