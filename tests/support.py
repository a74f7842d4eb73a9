"""Test helpers for building small source datasets and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wayledger.plain_sql import read_job_sql
from wayledger.sources.csv_files import SUPPLIER_HEADERS
from wayledger.sources.feeds import FEEDS, get_id_column, to_ddl_schema
from wayledger.sources.packed import PACKED_TABLES
from wayledger.sources.tables import StoredTable

# Make Spark plan small tables like large ones: no broadcast joins, and many tasks per stage.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Defaults for the fields a complete listing requires besides its ID and state.
DEFAULT_CAR = {"model_year": "2015", "odometer": "9"} | dict.fromkeys(
    (
        "manufacturer",
        "model",
        "car_condition",
        "cylinders",
        "fuel",
        "paint_color",
        "body_type",
    ),
    "",
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_data_dir(size: str) -> str:
    """Return the sample data directory for the given size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def make_arrow_table(feed: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table for a feed from partially specified rows.

    IDs default to a sequence starting at 1, `received_at` to a fixed date, and other columns to
    null. Dates, timestamps and decimals may be passed as strings.
    """
    defaults = {"received_at": "2020-01-01"}
    records = [
        {get_id_column(feed): row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    assert all(
        set(row) <= {*FEEDS[feed], *defaults} for row in records
    ), "unknown column"
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in records], dtype)
            for name, dtype in FEEDS[feed].items()
        }
    )


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        decimals = [None if value is None else Decimal(value) for value in values]
        return pa.array(
            decimals, pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
        )
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, str
    )
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
    )


def write_sources(
    folder: Path, files: int = 1, **rows_by_feed: Iterable[Mapping]
) -> str:
    """Write all twelve sources, each split round-robin into `files` files; omitted ones are empty."""
    for feed in FEEDS:
        table = make_arrow_table(feed, rows_by_feed.pop(feed, []))
        (folder / f"{feed}.parquet").mkdir(parents=True)
        for part in range(files):
            partition = table.take(
                pa.array(range(part, table.num_rows, files), pa.int64())
            )
            pq.write_table(
                partition, folder / f"{feed}.parquet" / f"part-{part}.parquet"
            )
    assert not rows_by_feed, "unknown source"
    return write_packed(folder)


def write_packed(folder: Path, **rows_by_feed: Iterable[Mapping]) -> str:
    """Write or overwrite the packed second delivery alongside the sources in `folder`."""
    for name, feeds in PACKED_TABLES.items():
        feed_tables = {
            feed: make_arrow_table(feed, rows_by_feed.get(feed, [])) for feed in feeds
        }
        table = pa.concat_tables(feed_tables.values(), promote_options="default")
        source_col = pa.array(
            [feed for feed in feeds for _ in range(len(feed_tables[feed]))], pa.string()
        )
        numbered_table = table.append_column(
            "row_no", pa.array(range(len(table)), pa.int64())
        )
        pq.write_table(
            numbered_table.append_column("source", source_col),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv(source_dir: str, feed: str, folder: Path) -> str:
    """Write a feed in its supplier's CSV format, quoting all strings, and return the file path."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else str(value)

    header = [SUPPLIER_HEADERS.get(feed, {}).get(name, name) for name in FEEDS[feed]]
    rows = [header, *query_duckdb(source_dir, f"FROM {feed}").fetchall()]
    path = folder / f"{feed}.csv"
    path.write_bytes(
        "".join(",".join(map(format_field, row)) + "\n" for row in rows).encode()
    )
    return str(path)


def create_source_df(
    spark: SparkSession, feed: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame for a feed, using the defaults of `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(feed, rows), to_ddl_schema(FEEDS[feed])
    )


def query_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the Parquet sources in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.sql(sql)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first, so that two results can be compared."""

    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            [(not_null, type(value).__name__, value) for not_null, value in non_floats],
            repr(row),
        ]

    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two results are equal, ignoring row order, with a small tolerance for floats."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12) or repr(left) == repr(right)
        return left == right

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark: SparkSession, job: Callable, folder: str) -> None:
    """Assert that a job's column names, types and rows match its reference SQL."""
    result_df = job(spark, folder)
    expected = query_duckdb(folder, read_job_sql(job))
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert result_df.dtypes == list(
        zip(expected.columns, (_DUCKDB_TYPES.get(t, t) for t in dtypes))
    )
    assert_same_rows(result_df, expected.fetchall())


def collect_rejections(rejected_df: DataFrame, column: str) -> list[tuple]:
    """Return sorted (column value, rejection reason) pairs for the rejected rows."""
    return collect_sorted(
        (json.loads(row.record).get(column), row.reason)
        for row in rejected_df.collect()
    )


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash_while_writing(
    table: str, label: str | None = None, finished: bool = False
) -> Iterator:
    """Simulate a crash after a table's data files are written, and expect the block to raise.

    Unless `finished` is set, remove the `_SUCCESS` marker so the write appears uncommitted.
    """
    original_write = StoredTable._write

    def write_and_crash(self, df, write_label, **options):
        result = original_write(self, df, write_label, **options)
        if self.location.endswith(table) and label in (None, write_label):
            if not finished:
                Path(result.path.removeprefix("file:"), "_SUCCESS").unlink()
            raise RuntimeError("simulated crash")
        return result

    with mock.patch.object(StoredTable, "_write", write_and_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
