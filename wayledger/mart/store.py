"""Storage access for the mart and its snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from wayledger.mart.schema import ID_MAPS, LOAD_ORDER, TABLES, Table
from wayledger.operators.id_sets import build_id_bitmap
from wayledger.operators.reshape import union_all
from wayledger.sources.catalog import ValidatedTable, Database
from wayledger.sources.files import FileSystem
from wayledger.sources.scratch import materialize
from wayledger.threads import ComputeOnceCache, run_concurrently


class Mart:
    """The mart at `location`. Read a table with `mart["guests"]`, or with SQL in `database`."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.database = Database(spark, location, database)
        self._tables: ComputeOnceCache[ValidatedTable] = ComputeOnceCache()
        self._key_sets: ComputeOnceCache[DataFrame] = ComputeOnceCache()

    def create_tables(self, tables: Sequence[Table] = LOAD_ORDER) -> None:
        """Register the tables and id mappings in the catalog, preserving any existing rows."""
        run_concurrently(
            self.database.spark,
            self.table,
            [*(table.name for table in tables), *ID_MAPS],
        )

    def table(self, name: str) -> ValidatedTable:
        """Open a table, creating it with its declared schema if it doesn't exist."""
        columns = ID_MAPS.get(name) or TABLES[name].columns
        return self._tables.get(
            name, lambda: ValidatedTable(self.database, name, columns)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def key_set(self, name: str) -> DataFrame:
        """Return the id bitmap of a table's single-column primary key, alongside its `rejected` keys.

        The result is built once and shared by all child tables.
        """
        table, (key_column,) = self.table(name), TABLES[name].key

        def build_key_set() -> DataFrame:
            rejected_key = (
                get_json_object("record", f"$.{key_column}")
                .cast("bigint")
                .alias(key_column)
            )
            return materialize(
                build_id_bitmap(
                    table.read(),
                    key_column,
                    rejected=table.rejects().select(rejected_key),
                )
            )

        return self._key_sets.get((name, *table.batches()), build_key_set)

    def rejects(self, *deliveries: str) -> DataFrame:
        """Read all tables' rejects: `delivery`, `table_name`, `reason` and the JSON `record`."""
        return union_all(self.table(name).rejects(*deliveries) for name in TABLES)

    def deliveries(self, tables: Sequence[Table] = LOAD_ORDER) -> set[str]:
        """Return the names of the deliveries loaded into all of `tables`."""
        return set.intersection(*self._batches(tables))

    def require_finished(self, delivery: str) -> None:
        """Raise ValueError unless `delivery` has been loaded into every table."""
        if delivery not in self.deliveries():
            raise ValueError(f"the mart has no finished delivery {delivery}")

    def require_open_for(
        self, delivery: str, tables: Sequence[Table] = LOAD_ORDER
    ) -> None:
        """Raise ValueError if `delivery` is pending while another delivery is partially loaded.

        Its rows would otherwise be rejected just because their parent rows aren't loaded yet.
        """
        batches = self._batches(tables)
        completed = set.intersection(*batches)
        if delivery not in completed and (
            incomplete := set.union(*batches) - completed - {delivery}
        ):
            raise ValueError(
                f"delivery {', '.join(sorted(incomplete))} must be finished first"
            )

    def _batches(self, tables: Sequence[Table]) -> list[set[str]]:
        return [set(self.table(table.name).batches()) for table in tables]


class MartSnapshot:
    """A snapshot of a mart's completed deliveries, isolated from concurrent loads.

    A delivery is complete once it has been loaded into all of `tables`.
    """

    hotel_id_label = "hotel_id"

    def __init__(self, mart: Mart, tables: Sequence[Table] = LOAD_ORDER):
        self._mart = mart
        self.deliveries = sorted(mart.deliveries(tables))
        if not self.deliveries:
            raise ValueError(
                f"the load of the mart at {mart.database.location} isn't finished"
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self._mart.table(name).read(*self.deliveries)

    def rejects(self) -> DataFrame:
        """Read all tables' rejects: `delivery`, `table_name`, `reason` and the JSON `record`."""
        return self._mart.rejects(*self.deliveries)


def get_existing_mart(
    spark: SparkSession, location: str, database: str | None = None
) -> Mart:
    """Return the mart at `location`, raising FileNotFoundError if it doesn't exist."""
    if not FileSystem(spark, location).exists(f"{location}/{LOAD_ORDER[0].name}"):
        raise FileNotFoundError(f"there is no mart at {location}")
    return Mart(spark, location, database)


def open_mart(
    spark: SparkSession,
    location: str,
    database: str | None = None,
    tables: Sequence[Table] = LOAD_ORDER,
) -> MartSnapshot:
    """Open a loaded mart for reading, and register its tables in the session's catalog."""
    mart = get_existing_mart(spark, location, database)
    mart.create_tables(tables)
    return MartSnapshot(mart, tables)
