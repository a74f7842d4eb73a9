"""Deterministic slices, samples and experiment group assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayledger.operators.ranking import slice_rows
from wayledger.operators.reshape import union_all
from wayledger.operators.sampling import choose, sample_rows
from wayledger.sources.feeds import SourceData, Sources

# The groups of the loyalty programme.
LOYALTY_GROUPS = ("gold", "diamond", "platinum", "silver")


def source_row_slices(
    spark: SparkSession,
    data: SourceData,
    flights: tuple[int, int] = (1, 50),
    rentals: tuple[int, int] = (49, 100),
) -> DataFrame:
    """Select a range of flights and a range of rentals by row number, ordered by id."""
    sources = Sources(spark, data)
    slice_specs = {
        "flight_feed": (("flight_id", "passenger_id", "flight_date"), flights),
        "rent_reservations": (("id", "guest_id", "rent_date"), rentals),
    }
    output_cols = ("row_id", "guest_id", "date")
    slices = []
    for name, (columns, (first, last)) in slice_specs.items():
        source_df = sources[name].select(*columns).toDF(*output_cols)
        slice_df = slice_rows(source_df, "row_id", first, last, "row_position")
        slices.append(
            slice_df.select(lit(name).alias("table_name"), "row_position", *output_cols)
        )
    return union_all(slices)


def sample_guests(
    spark: SparkSession, data: SourceData, size: int = 50, seed: int = 42
) -> DataFrame:
    """Sample guests uniformly without replacement; deterministic for a given seed."""
    guests = Sources(spark, data)["guests"].select(
        "guest_id", "username", "nationality"
    )
    return sample_rows(guests, "guest_id", size, seed)


def assign_loyalty_groups(
    spark: SparkSession, data: SourceData, seed: int = 42
) -> DataFrame:
    """Assign non-member guests uniformly to loyalty groups, e.g. for an experiment.

    The assignment depends only on the guest id and seed, so it is stable when other guests are
    added or removed.
    """
    sources = Sources(spark, data)
    return (
        sources["guests"]
        .join(sources["user_loyalty"], "guest_id", "left_anti")
        .select(
            "guest_id", choose(LOYALTY_GROUPS, "guest_id", seed).alias("loyalty_group")
        )
    )
