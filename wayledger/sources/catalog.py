"""Tables registered in the Spark catalog so they can be queried by name from SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from wayledger.operators.reshape import union_all
from wayledger.sources.feeds import to_ddl_schema, get_value_type
from wayledger.sources.files import FileSystem
from wayledger.sources.tables import StoredTable, TableWrite

_METADATA_COLUMNS = {
    "delivery": "string",
    "supersedes": "bigint",
    "reason": "string",
    "record": "string",
}
# The revision partition that holds replaced rows. Batch labels have no dots, so it can't collide.
_HISTORY_DIR = "replaced.rows"


class Database:
    """A catalog database whose tables are stored under the directory `location`.

    The directory is the source of truth. A new session, or one with a different catalog,
    re-registers the tables from it. If `name` is omitted, it is derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = FileSystem(spark, location).qualified(location)
        self.name = (
            name or f"wayledger_{sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a valid database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_literal(self.location)}"
        )
        registered_location = unquote(spark.catalog.getDatabase(self.name).locationUri)
        if registered_location != self.location:
            raise ValueError(
                f"database {self.name} already exists at {registered_location}"
            )

    def stored(self, table: str, columns: Mapping[str, str]) -> StoredTable:
        """Return the `StoredTable` that backs `table`."""
        return StoredTable(
            self.spark, f"{self.location}/{table}", to_ddl_schema(columns)
        )

    def publish(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a table with `df` and read it back. Readers see the old rows until it finishes.

        The write is skipped if the current version was already published with the given `label`.
        """
        name = f"{self.name}.{table}"
        columns = dict(df.dtypes)
        exists = self.spark.catalog.tableExists(name)
        if exists and self.spark.table(name).dtypes != df.dtypes:
            raise ValueError(
                f"table {name} exists with other columns than {to_ddl_schema(columns)}"
            )
        stored_table = self.stored(table, columns)
        existing_writes = [
            write for write in stored_table.latest() if write.label == label
        ]
        (write,) = existing_writes or [stored_table.replace(df, label or uuid4().hex)]
        location = f"LOCATION {_quote_sql_literal(write.path)}"
        if exists:
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl_schema(columns)}) USING parquet {location}"
            )
        return stored_table.read([write])


class ValidatedTable:
    """A typed table that stores batches of validated rows and quarantines the rejected ones.

    The constructor creates the table. A batch's accepted and rejected rows are written in one pass
    and committed atomically; the accepted rows are then registered as a `load_batch` partition.

    Accepted rows change only through `replace_rows`, which is copy-on-write: it rewrites affected
    batches into a *revision* that also holds the replaced rows and is committed atomically.
    """

    def __init__(self, database: Database, name: str, columns: Mapping[str, str]):
        self.name = name
        self._spark = database.spark
        self._columns = {
            column: get_value_type(dtype) for column, dtype in columns.items()
        }
        self._stored = database.stored(name, self._columns | _METADATA_COLUMNS)
        self._revisions = database.stored(
            f"{name}_revisions", self._columns | {"replaced_by": "string"}
        )
        self._catalog_name = f"{database.name}.{name}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({to_ddl_schema(columns)}) USING parquet "
            f"PARTITIONED BY (load_batch string) LOCATION {_quote_sql_literal(self._stored.location)}"
        )
        self._register(self._first_editions())
        self._register_revised()

    def has(self, batch: str) -> bool:
        """Return whether the batch with this label has been appended."""
        return self._stored.has(batch)

    def batches(self) -> list[str]:
        """List the labels of the appended batches, oldest first."""
        return [write.label for write in self._stored.current()]

    def corrections(self) -> list[str]:
        """List the batches that updated existing rows, oldest first."""
        return [write.label for write in self._revisions.current()]

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch, matching columns by name. Idempotent per batch label.

        `df` has the table's columns in any order. If it also has a `reason` column, rows with a
        non-null reason are rejected and stored in full as JSON, including any extra columns.
        An optional `supersedes` column counts the rows that were dropped in favour of each row.
        """
        if self.has(batch):
            return
        reason = col("reason") if "reason" in df.columns else lit(None).cast("string")
        supersedes = col("supersedes") if "supersedes" in df.columns else lit(0)
        is_valid = isnull(reason)
        record = to_json(
            struct(*(name for name in df.columns if name not in _METADATA_COLUMNS))
        )
        output_df = df.select(
            *(
                when(is_valid, col(c).cast(dtype)).alias(c)
                for c, dtype in self._columns.items()
            ),
            lit(batch).alias("delivery"),
            supersedes.cast("bigint").alias("supersedes"),
            reason.alias("reason"),
            when(~is_valid, record).alias("record"),
            when(is_valid, "accepted").otherwise("rejected").alias("outcome"),
        )
        write = self._stored.append(output_df, batch, partition_by="outcome")
        self._register({batch: f"{write.path}/outcome=accepted"})

    def replace_rows(self, df: DataFrame, key: Sequence[str], batch: str) -> None:
        """Replace accepted rows with the rows of `df` that match on `key`. Idempotent per batch."""
        batches = self.batches()
        applied_batches = self.corrections()
        if batch in applied_batches:
            return
        if applied_batches and batches.index(applied_batches[-1]) > batches.index(
            batch
        ):
            raise ValueError(
                f"{self.name} already has the later corrections of {applied_batches[-1]}"
            )
        matched_df = (
            self.read_with_batch().join(df, list(key), "left_semi").select("load_batch")
        )
        if not (
            affected_batches := [label for (label,) in matched_df.distinct().collect()]
        ):
            return
        row = struct(*self._columns)
        updates = df.select(*key, row.alias("new"))
        row_versions = array(
            struct(coalesce("new", row).alias("row"), col("load_batch").alias("part")),
            when(
                isnotnull("new"),
                struct(row.alias("row"), lit(_HISTORY_DIR).alias("part")),
            ),
        )
        joined_df = self.read_with_batch(*affected_batches).join(
            updates, list(key), "left"
        )
        revision = joined_df.select(inline(array_compact(row_versions))).select(
            "row.*",
            when(col("part") == _HISTORY_DIR, batch).alias("replaced_by"),
            "part",
        )
        self._revisions.append(revision, batch, partition_by="part")
        self._register_revised()

    def read(self, *batches: str) -> DataFrame:
        """Read the accepted rows of the given batches, or of all batches by default.

        Reads the files directly, because the catalog wouldn't give Spark their size statistics.
        """
        revised_paths = self._revised_editions()
        paths = (
            revised_paths.get(label, path)
            for label, path in self._first_editions(batches).items()
        )
        return self._stored.read_folders(paths).select(*self._columns)

    def read_with_batch(self, *batches: str) -> DataFrame:
        """Read like `read`, adding each row's batch label as `load_batch`."""
        labels = batches or self.batches()
        return union_all(
            self.read(label).withColumn("load_batch", lit(label)) for label in labels
        )

    def rejects(self, *batches: str) -> DataFrame:
        """Read the rejected rows: `delivery`, `table_name`, `reason` and the JSON `record`."""
        df = self._stored.read_partition(self._writes(batches), "outcome", "rejected")
        return df.select(
            "delivery", lit(self.name).alias("table_name"), "reason", "record"
        )

    def rejected_rows(self, batch: str, **extra_columns: str) -> DataFrame:
        """Read a batch's rejected rows with their original values and rejection `reason`.

        The schema is the table's columns, with decimals widened, plus `extra_columns` (name=type).
        """
        widened = {
            c: "decimal(38,10)"
            for c, dtype in self._columns.items()
            if "decimal" in dtype
        }
        parsed = from_json(
            "record", to_ddl_schema(extra_columns | self._columns | widened)
        )
        return self.rejects(batch).select(inline(array(parsed)), "reason")

    def outcomes(self, batch: str) -> DataFrame:
        """Read `reason` (null if accepted) and `supersedes` for each row of a batch."""
        df = self._stored.read_partition(
            self._writes([batch]), "outcome", "accepted", "rejected"
        )
        return df.select("reason", "supersedes")

    def history(self) -> DataFrame:
        """Read previous row versions; `replaced_by` is the batch that replaced each one."""
        return self._revisions.read_partition(
            self._revisions.current(), "part", _HISTORY_DIR
        )

    def _writes(self, batches: Sequence[str]) -> list[TableWrite]:
        if not batches:
            return self._stored.current()
        return [write for batch in batches for write in self._stored.labelled(batch)]

    def _first_editions(self, batches: Sequence[str] = ()) -> dict[str, str]:
        return {
            write.label: f"{write.path}/outcome=accepted"
            for write in self._writes(batches)
        }

    def _revised_editions(self) -> dict[str, str]:
        return {
            label: f"{write.path}/part={label}"
            for write in self._revisions.current()
            for label in self._revisions.partition_values([write], "part")
            - {_HISTORY_DIR}
        }

    def _register(self, partition_paths: Mapping[str, str]) -> None:
        partitions = " ".join(
            f"PARTITION (load_batch = {_quote_sql_literal(label)}) LOCATION {_quote_sql_literal(path)}"
            for label, path in partition_paths.items()
        )
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self._catalog_name} ADD IF NOT EXISTS {partitions}"
            )

    def _register_revised(self) -> None:
        for label, path in self._revised_editions().items():
            self._spark.sql(
                f"ALTER TABLE {self._catalog_name} PARTITION (load_batch = {_quote_sql_literal(label)}) "
                f"SET LOCATION {_quote_sql_literal(path)}"
            )


def _quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as an SQL literal, for DDL clauses that don't support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
