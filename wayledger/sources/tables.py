"""Parquet tables whose writes can be retried safely after an interruption.

Each write goes to a new `<number>-<label>` directory and is committed only once Spark creates its
_SUCCESS file. Readers therefore never see a partial write, and a job can tell from the labels which
batches it has processed. Nothing is overwritten or deleted, which also suits object stores. A table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayledger.sources.files import FileSystem

_LABEL_PATTERN = r"[\w-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<number>[0-9]+)-(?P<label>{_LABEL_PATTERN})(?P<whole>\.whole)?"
)


@dataclass(frozen=True)
class TableWrite:
    """One write directory of a table. A `whole` write replaces all earlier ones; others append."""

    number: int
    label: str
    whole: bool
    path: str


class StoredTable:
    """A table at `location` that is appended to or replaced, one labelled write at a time.

    If `schema` is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str | None = None
    ):
        self.location = location
        self._spark = spark
        self._schema = schema
        self._files = FileSystem(spark, location)

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever committed."""
        return bool(self.labelled(label))

    def labelled(self, label: str) -> list[TableWrite]:
        """List the committed writes with this label, including superseded ones."""
        candidates = self._writes(f"*-{_validate_label(label)}*")
        return [
            write
            for write in candidates
            if write.label == label and self._is_finished(write)
        ]

    def current(self) -> list[TableWrite]:
        """List the writes in the table's current snapshot, oldest first."""
        writes = []
        for write in filter(self._is_finished, self._writes()):
            writes.append(write)
            if write.whole:
                break
        return writes[::-1]

    def latest(self) -> list[TableWrite]:
        """Return a list with the latest committed write, if any, without checking older ones."""
        latest_write = next(filter(self._is_finished, self._writes()), None)
        return [latest_write] if latest_write else []

    def obsolete(self) -> list[TableWrite]:
        """List the superseded and abandoned writes, whose data files are no longer read."""
        current = {write.number for write in self.current()}
        latest_number = max(current, default=0)
        return [
            w
            for w in self._writes()
            if w.number < latest_number and w.number not in current
        ]

    def read(self, writes: Sequence[TableWrite] | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the given writes."""
        writes = self.current() if writes is None else writes
        return self._scan([write.path for write in writes])

    def read_partition(
        self, writes: Sequence[TableWrite], column: str, *values: str
    ) -> DataFrame:
        """Read the partitions of `writes` where the partition column has one of `values`."""
        return self.read_folders(
            f"{w.path}/{column}={value}" for w in writes for value in values
        )

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read partition directories, skipping missing ones: empty partitions aren't written."""
        return self._scan([path for path in paths if self._files.exists(path)])

    def partition_values(self, writes: Sequence[TableWrite], column: str) -> set[str]:
        """Return the distinct values of the partition column across `writes`."""
        listings = (
            self._files.names_descending(f"{write.path}/{column}=*") for write in writes
        )
        return {name.removeprefix(f"{column}=") for names in listings for name in names}

    def append(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> TableWrite:
        """Append `df` to the table."""
        return self._write(df, label, whole=False, partition_by=partition_by)

    def replace(self, df: DataFrame, label: str) -> TableWrite:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        return self._write(df, label, whole=True, partition_by=None)

    def size(self, write: TableWrite) -> int:
        """Return the size of a write in bytes."""
        return self._files.size(write.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if self._schema:
            return self._spark.read.schema(self._schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        return self._spark.read.parquet(*paths)

    def _write(
        self, df: DataFrame, label: str, whole: bool, partition_by: str | None
    ) -> TableWrite:
        number = next((write.number for write in self._writes()), 0) + 1
        path = f"{self.location}/{number:08d}-{_validate_label(label)}{'.whole' if whole else ''}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, partitionBy=partition_by)
        return TableWrite(number, label, whole, path)

    def _writes(self, pattern: str = "*") -> Iterator[TableWrite]:
        """Yield the writes that match `pattern`, committed or not, newest first."""
        for name in self._files.names_descending(f"{self.location}/{pattern}"):
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                path = f"{self.location}/{name}"
                yield TableWrite(
                    int(match["number"]), match["label"], bool(match["whole"]), path
                )

    def _is_finished(self, write: TableWrite) -> bool:
        return self._files.exists(f"{write.path}/_SUCCESS")


def _validate_label(label: str) -> str:
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"a label has only letters, digits, '_' and '-', got {label!r}"
        )
    return label


class MergedTable:
    """A merge-on-read table with one row per key, updated in batches.

    `combine` reduces rows to one per key. It must accept its own output and give the same result
    however the rows are batched, as sum, min, max and latest-per-key aggregations do.

    Rewriting a large table for every small batch would dominate the cost of a job. Instead, each
    batch is reduced and appended as a delta, which readers merge with the base table. The table is
    compacted only when the deltas total at least the base size or their count hits `max_pending`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 200,
    ):
        self._stored = StoredTable(spark, location, schema)
        self._combine = combine
        self._max_pending = max_pending

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been merged."""
        return self._stored.has(label)

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge a batch into the table, skipping it if its label is already committed."""
        if self.has(label):
            return
        writes = self._stored.current()
        if not writes:
            self._stored.replace(self._combine(df), label)
        elif self._is_due(writes[0], writes[1:]):
            self._stored.replace(
                self._combine(df.unionByName(self._stored.read(writes))), label
            )
        else:
            self._stored.append(self._combine(df), label)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        writes = self._stored.current()
        df = self._stored.read(writes)
        return self._combine(df).select(*df.columns) if len(writes) > 1 else df

    def read_uncombined(self) -> DataFrame:
        """Read the base and deltas unmerged, which avoids a shuffle but may repeat keys."""
        return self._stored.read()

    def _is_due(self, base: TableWrite, deltas: Sequence[TableWrite]) -> bool:
        get_size = self._stored.size
        return len(deltas) >= self._max_pending or sum(
            map(get_size, deltas)
        ) >= get_size(base)
