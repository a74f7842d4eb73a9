"""Load all sources into the sixteen mart tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, size, split

from wayledger.mart.audit import AuditResult, audit_table
from wayledger.mart.candidates import sources_of
from wayledger.mart.constraints import REASON_SEPARATOR
from wayledger.mart.loader import FIRST_DELIVERY, Loader
from wayledger.mart.schema import LOAD_ORDER, Table, sort_topologically, with_ancestors
from wayledger.mart.store import Mart
from wayledger.operators.reshape import explode_records
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path
from wayledger.threads import MAX_CONCURRENT_TABLES, run_concurrently

_log = logging.getLogger(__name__)


def build_travel_mart(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    database: str | None = None,
    delivery: str = FIRST_DELIVERY,
) -> DataFrame:
    """Load the sources into the mart at `target` in dependency order and return an audit report.

    Rejections cascade from parent to child rows, which preserves referential integrity. To resume
    an interrupted load, rerun with the same arguments; completed tables are not reloaded.

    Use a new `delivery` name for each incremental load. Existing IDs stay stable, new rows may
    reference existing ones, and rows whose key is already in the mart are rejected. Reusing a
    delivery name with different data is an error.

    The report is also written to the `load_report` table; see `AuditResult` for its metrics.
    """
    sources = Sources(spark, data)
    mart = Mart(spark, target or new_scratch_path(spark, "mart"), database)
    loader = _create_validated_loader(sources, mart, delivery, LOAD_ORDER)

    def load_and_audit(table: Table) -> AuditResult:
        loader.load_with_parents(table)
        result = audit_table(table, sources, mart, delivery)
        _log.info("%s: %s", table.name, result)
        if result.loaded + result.dropped != result.offered:
            raise RuntimeError(f"the rows of {table.name} don't add up: {result}")
        return result

    audit_results = run_concurrently(spark, load_and_audit, LOAD_ORDER)
    report_rows = explode_records(
        {"table_name": table.name, "load_order": position, **result._asdict()}
        for position, (table, result) in enumerate(audit_results.items(), start=1)
    )
    count_cols = {name: col(name).cast("bigint") for name in AuditResult._fields}
    report = spark.range(1, numPartitions=1).select(report_rows).withColumns(count_cols)
    return mart.database.publish("load_report", report)


def mart_reject_reasons(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    delivery: str = FIRST_DELIVERY,
) -> DataFrame:
    """Count rejected rows by mart table and reason, to help prioritize fixes.

    The delivery is loaded first unless it is already in the mart at `target`. A row with several
    reasons counts toward each; `only_reason` counts the rows rejected for that reason alone.
    References to rejected parents and to missing parents have separate reasons.
    """
    mart = Mart(spark, target or new_scratch_path(spark, "mart"))
    load_mart(Sources(spark, data), mart, delivery)
    reasons = split("reason", REASON_SEPARATOR)
    has_single_reason = (size(reasons) == 1).alias("alone")
    return (
        mart.rejects(delivery)
        .select("table_name", explode(reasons).alias("reason"), has_single_reason)
        .groupBy("table_name", "reason")
        .agg(count("*").alias("row_count"), count_if("alone").alias("only_reason"))
    )


def load_mart(
    sources: Sources,
    mart: Mart,
    delivery: str = FIRST_DELIVERY,
    tables: Sequence[Table] = LOAD_ORDER,
) -> None:
    """Load a delivery into the tables missing it, in dependency order with bounded concurrency."""
    tables = with_ancestors(tables)
    load_table = _create_validated_loader(
        sources, mart, delivery, tables
    ).load_with_parents
    run_concurrently(
        sources.spark, load_table, sort_topologically(tables), MAX_CONCURRENT_TABLES
    )


def _create_validated_loader(
    sources: Sources, mart: Mart, delivery: str, tables: Sequence[Table]
) -> Loader:
    """Create a loader and validate the delivery up front, since appends can't be rolled back."""
    mart.create_tables(tables)
    mart.require_open_for(delivery, tables)
    loader = Loader(sources, mart, delivery)
    loader.pin(set().union(*map(sources_of, tables)))
    return loader
