"""Stay and rental tables with auto-incrementing ids, like a database's serial column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from wayledger.mart.constraints import Candidates, check
from wayledger.mart.schema import Field, Table
from wayledger.operators.ranking import number_rows
from wayledger.operators.reshape import union_all
from wayledger.sources.catalog import ValidatedTable, Database
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.fingerprints import fingerprints, register_input_fingerprints
from wayledger.sources.packed import unpack_delivery
from wayledger.sources.scratch import materialize, new_scratch_path

_BOOKING_FIELDS = (
    Field("source_id", "bigint", origin="id"),
    Field("reservation_id", "bigint", required=True),
    Field("guest_id", "bigint"),
)
STAYS = Table(
    "stay_journal",
    source="hotel_reservations",
    key=("source_id",),
    fields=(
        *_BOOKING_FIELDS,
        Field("room_id", "bigint"),
        Field("stay_date", "date"),
        Field("nights", "int"),
        Field("prices", "decimal(10,2)"),
    ),
)
RENTALS = Table(
    "rental_journal",
    source="rent_reservations",
    key=("source_id",),
    fields=(
        *_BOOKING_FIELDS,
        Field("car_id", "bigint"),
        Field("date", "date", origin="rent_date"),
        Field("duration", "int"),
        Field("prices", "decimal(10,2)"),
    ),
)


class AppendOnlyTable:
    """An append-only `table` whose `serial_id` starts at 1 and has no gaps across batches."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        location: str,
        database: str | None = None,
    ):
        columns = {"serial_id": "bigint", "batch": "int", **table.columns}
        self._location, self._declared = location, table
        self._table = ValidatedTable(
            Database(spark, location, database), table.name, columns
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch, matching columns by name and assigning serial ids in `id` order.

        Rows with a null `reservation_id` or an already loaded id are rejected and consume no serial
        id. Replaying a batch is a no-op; reusing its number for different rows raises an error.
        """
        table, label = self._declared, str(batch)
        df = df.withColumnsRenamed(table.renames).select(*table.columns)
        input_fingerprints = fingerprints({table.name: df})
        register_input_fingerprints(
            df.sparkSession, self._location, label, input_fingerprints
        )
        if self._table.has(label):
            return
        (max_id,) = self.read().agg(F.max("serial_id")).first()
        candidates = Candidates(
            df, distinct_keys=not input_fingerprints[table.name].repeats_ids
        )
        validated_df = check(
            candidates, table, parents={}, loaded=self.read() if max_id else None
        )
        if max_id:
            # Numbering scans its input more than once, so materialize to avoid repeating the join.
            validated_df = materialize(validated_df)
        is_valid = isnull("reason")
        next_id = (max_id or 0) + 1
        numbered_df = number_rows(
            validated_df.filter(is_valid), ["source_id"], "serial_id", next_id
        )
        output_df = union_all([numbered_df, validated_df.filter(~is_valid)])
        self._table.append(output_df.withColumn("batch", lit(batch)), label)

    def read(self) -> DataFrame:
        """Read the accepted rows of all batches."""
        return self._table.read()

    def rejects(self) -> DataFrame:
        """Read the rejected rows with their reasons."""
        return self._table.rejects()


def append_rentals_with_serial_ids(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Append rentals from the initial batch and the packed second batch, and return the table."""
    journal = AppendOnlyTable(
        spark, RENTALS, target or new_scratch_path(spark, RENTALS.name)
    )
    journal.append(Sources(spark, data)[RENTALS.source], batch=1)
    journal.append(
        unpack_delivery(spark, data, [RENTALS.source])[RENTALS.source], batch=2
    )
    return journal.read()
