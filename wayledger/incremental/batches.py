"""Split a source's history into batches by arrival time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from wayledger.operators.reshape import union_all
from wayledger.sources.fingerprints import ChangedInputError, row_hash
from wayledger.sources.tables import StoredTable


class Batch(NamedTuple):
    """Rows received in one `year`. `label` is the year, with a suffix for its later batches."""

    year: int
    label: str
    rows: DataFrame


def split_into_yearly_batches(df: DataFrame, target: str) -> list[Batch]:
    """Return all batches so far in processing order: by call, then by `received_at` year.

    Each batch is written once to its own partition under `target`, so reading one doesn't scan the
    others and a resumed job gets the same batches. Later calls add batches for new years and for
    new rows in existing years. Deleted or modified rows can't be rolled back and raise
    `ChangedInputError`; a year that is missing entirely is treated as archived.
    """
    table = StoredTable(df.sparkSession, f"{target}/batches", df.schema)
    if existing_batches := _batches(table):
        df = _find_new_rows(df, existing_batches)
    table.append(
        df.withColumn("year", F.year("received_at")), "years", partition_by="year"
    )
    return _batches(table)


def _batches(table: StoredTable) -> list[Batch]:
    batches: list[Batch] = []
    for commit in table.current():
        for year in sorted(map(int, table.partition_values([commit], "year"))):
            prior_count = sum(batch.year == year for batch in batches)
            label = f"{year}_{prior_count + 1}" if prior_count else str(year)
            batches.append(
                Batch(year, label, table.read_partition([commit], "year", str(year)))
            )
    return batches


def _find_new_rows(source_df: DataFrame, existing_batches: list[Batch]) -> DataFrame:
    """Return rows not yet in a batch, diffing row by row only for years whose checksums differ."""
    year = F.year("received_at")
    stored_df = union_all(batch.rows for batch in existing_batches)
    checksum = struct(count("*"), F.sum(row_hash(source_df).cast("decimal(20,0)")))
    source_checksums, stored_checksums = (
        dict(df.groupBy(year).agg(checksum).collect()) for df in (source_df, stored_df)
    )
    has_changed = year.isin(
        [
            y
            for y in source_checksums.keys() & stored_checksums.keys()
            if source_checksums[y] != stored_checksums[y]
        ]
    )
    source_subset = source_df.filter(has_changed)
    stored_subset = stored_df.filter(has_changed)
    if (
        conflict_year := stored_subset.exceptAll(source_subset)
        .agg(F.min(year))
        .first()[0]
    ):
        raise ChangedInputError(
            f"rows of {conflict_year} that were merged before are altered or gone"
        )
    return source_df.filter(~year.isin(list(stored_checksums))).union(
        source_subset.exceptAll(stored_subset)
    )
