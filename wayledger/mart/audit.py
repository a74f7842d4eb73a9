"""Post-load reconciliation, computed independently from the sources and the written tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, isnotnull, isnull, lit

from wayledger.functions.measures import coalesce_zero
from wayledger.functions.text import upper_case
from wayledger.mart import entities
from wayledger.mart.schema import CARS, Table
from wayledger.mart.store import Mart
from wayledger.operators.id_sets import flag_members
from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import Sources


class AuditResult(NamedTuple):
    """A delivery's input (`offered`), `loaded` and `dropped` counts, plus integrity violations.

    The three counts are independent, so a lost row shows up as a mismatch. `dropped` covers
    candidates that were rejected, deduplicated by key, or had no complete source record.

    Over the whole table, `bad_keys` counts the rows with a null or duplicate primary key,
    and `orphans` the foreign keys without a parent row. Both are 0 in a valid mart.
    """

    offered: int
    loaded: int
    dropped: int
    bad_keys: int
    orphans: int


def audit_table(
    table: Table, sources: Sources, mart: Mart, delivery: str
) -> AuditResult:
    """Audit a table after a delivery has been loaded into it and its parent tables."""
    counts_df = union_all(
        [
            _count_input_rows(table, sources),
            _count_written_rows(table, mart, delivery),
            _with_orphan_count(table, mart).select(lit(1).alias("stored"), "orphans"),
            _count_valid_keys(table, mart),
        ]
    )
    totals = counts_df.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in counts_df.columns)
    ).first()
    bad_keys = totals.stored - totals.sound_keys
    return AuditResult(
        totals.offered, totals.loaded, totals.dropped, bad_keys, totals.orphans
    )


def _count_input_rows(table: Table, sources: Sources) -> DataFrame:
    """Count the table's potential input rows, and those with no complete source record."""
    df = sources[table.source]
    input_count = lit(1).alias("offered")
    match table.name:
        case "hotels":
            entity_key = col("hotel_key")
            is_complete = isnotnull("hotel_key")
        case "airline_company":
            entity_key = col("airline")
            is_complete = lit(True)
        case "planes":
            entity_key = col("plane_id")
            is_complete = isnotnull("plane_id")
        case "cars":
            entity_key = col("listing_id")
            is_complete = entities.is_complete_listing()
        case "car_rental_companies":
            cars_df = entities.cars(sources).select("state", lit(True).alias("is_car"))
            df = union_all(
                [df.select(upper_case(col("state")).alias("state")), cars_df]
            )
            entity_key = col("state")
            is_complete = isnotnull("is_car")
        case "rental_reviews":
            return df.filter(isnotnull("reviews")).select(input_count)
        case _:
            return df.select(input_count)
    dropped_count = (~bool_or(is_complete)).cast("int").alias("dropped")
    return df.groupBy(entity_key).agg(dropped_count).select(input_count, "dropped")


def _count_written_rows(table: Table, mart: Mart, delivery: str) -> DataFrame:
    is_rejected = isnotnull("reason")
    if table is CARS:
        # These rejects are file lines; vehicles with only such lines are already counted as dropped.
        is_rejected &= ~col("reason").contains(CARS.fields[0].null_reason)
    return (
        mart.table(table.name)
        .outcomes(delivery)
        .select(
            isnull("reason").cast("int").alias("loaded"),
            (is_rejected.cast("int") + coalesce_zero("supersedes")).alias("dropped"),
        )
    )


def _with_orphan_count(table: Table, mart: Mart) -> DataFrame:
    """Add `orphans`, the number of foreign keys in each stored row that have no parent row."""
    df, orphan_count = mart[table.name], lit(0)
    for column, parent in table.foreign_keys.items():
        df = flag_members(df, column, mart.key_set(parent), f"in_{parent}")
        orphan_count += (isnotnull(column) & ~col(f"in_{parent}")).cast("int")
    return df.withColumn("orphans", orphan_count)


def _count_valid_keys(table: Table, mart: Mart) -> DataFrame:
    """Return rows whose `sound_keys` sum to the number of distinct non-null primary keys."""
    if len(table.key) == 1:
        return mart.key_set(table.name).select(bit_count("mask").alias("sound_keys"))
    keys_df = mart[table.name].select(*table.key).dropna().distinct()
    return keys_df.select(lit(1).alias("sound_keys"))
