"""Incremental mart updates: append deliveries, apply corrections and replay rejected rows.

`append_delivery`, `apply_corrections` and `replay_rejects` take the path of an existing mart. The
other jobs run the same steps on a directory containing a first delivery and a packed second one.
All jobs are idempotent: rerun with the same arguments to resume after an interruption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from wayledger.functions.measures import coalesce_zero
from wayledger.functions.text import concat_matching_names
from wayledger.mart.candidates import build_retry_candidates
from wayledger.mart.constraints import (
    CONFLICT_REASON,
    DUPLICATE_REASON,
    cast_to_table_schema,
    check,
)
from wayledger.mart.loader import FIRST_DELIVERY
from wayledger.mart.schema import LOAD_ORDER, TABLES, Table, sort_topologically
from wayledger.mart.store import Mart, get_existing_mart
from wayledger.memory import release_freed_memory
from wayledger.operators.reshape import explode_records, union_all
from wayledger.plans.build import load_mart
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.packed import unpack_delivery
from wayledger.sources.scratch import new_scratch_path
from wayledger.threads import MAX_CONCURRENT_TABLES, ComputeOnceCache, run_concurrently

SECOND_DELIVERY = "second"


def append_mart_delivery(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Load the first delivery and append the packed second one; see `append_delivery`."""
    return _build_delivery_report(
        _load_both_deliveries(spark, data, target), SECOND_DELIVERY
    )


def apply_mart_corrections(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Load both deliveries and apply the second one's corrections; see `apply_corrections`."""
    return _apply_corrections(
        _load_both_deliveries(spark, data, target), SECOND_DELIVERY
    )


def replay_rejected_rows(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Load both deliveries and retry the first one's rejected rows; see `replay_rejects`."""
    return _replay_rejects(
        _load_both_deliveries(spark, data, target), FIRST_DELIVERY, "replay"
    )


def append_delivery(
    spark: SparkSession, data: SourceData, target: str, delivery: str
) -> DataFrame:
    """Append the twelve sources to the mart at `target` and return load metrics for each table.

    Existing IDs stay stable, including those of rejected rows, and new rows may reference existing
    ones. A valid row is `appended` if its key is new. Otherwise it is rejected as `repeated` if it
    is an exact duplicate of the existing row, or as `conflicting` if it differs. `id_sum` is a
    checksum of the whole table: the sum of all columns ending in _id.
    """
    mart = get_existing_mart(spark, target)
    load_mart(Sources(spark, data), mart, delivery)
    return _build_delivery_report(mart, delivery)


def apply_corrections(spark: SparkSession, mart_dir: str, delivery: str) -> DataFrame:
    """Replace existing rows with a delivery's conflicting rows and return a change log.

    Conflicting rows have passed validation, so key constraints still hold. Replaced versions are
    archived in each table's history. The change log contains each row's key, its `changed_columns`
    and the change in its price or amount. Corrections are applied in delivery order.
    """
    return _apply_corrections(get_existing_mart(spark, mart_dir), delivery)


def replay_rejects(
    spark: SparkSession, mart_dir: str, delivery: str, label: str = "replay"
) -> DataFrame:
    """Retry a delivery's rejected rows in dependency order and return those now accepted.

    Recovery cascades from a parent that has since been loaded or corrected to its descendants. The
    replay is stored as the delivery `<label>-of-<delivery>`; rows that still fail are its rejects.
    """
    return _replay_rejects(get_existing_mart(spark, mart_dir), delivery, label)


def _load_both_deliveries(
    spark: SparkSession, data: SourceData, target: str | None
) -> Mart:
    mart = Mart(spark, target or new_scratch_path(spark, "mart"))
    load_mart(Sources(spark, data), mart, FIRST_DELIVERY)
    load_mart(Sources(spark, unpack_delivery(spark, data)), mart, SECOND_DELIVERY)
    return mart


def _build_delivery_report(mart: Mart, delivery: str) -> DataFrame:
    metrics = {
        "rows_before": count_if("is_earlier"),
        "appended": count_if(~col("is_earlier")),
        "repeated": count_if(col("reason") == DUPLICATE_REASON),
        "conflicting": count_if(col("reason") == CONFLICT_REASON),
        "rows_after": count("is_earlier"),
        "id_sum": coalesce_zero(F.sum("ids"), "decimal(38,0)"),
    }

    def compute_metrics(table: Table) -> dict[str, object]:
        stored_table = mart.table(table.name)
        batches = stored_table.batches()
        id_cols = (
            coalesce_zero(name, "decimal(20,0)")
            for name in table.columns
            if name.endswith("_id")
        )
        accepted_df = stored_table.read_with_batch(
            *batches[: batches.index(delivery) + 1]
        ).select(
            (col("load_batch") != delivery).alias("is_earlier"),
            sum(id_cols).alias("ids"),
        )
        df = union_all([accepted_df, stored_table.rejects(delivery).select("reason")])
        return {
            "table_name": table.name,
            **dict(zip(metrics, df.agg(*metrics.values()).first())),
        }

    spark = mart.database.spark
    report_rows = explode_records(
        run_concurrently(
            spark, compute_metrics, LOAD_ORDER, MAX_CONCURRENT_TABLES
        ).values()
    )
    metric_types = dict.fromkeys(metrics, "bigint") | {"id_sum": "decimal(38,0)"}
    metric_cols = {
        name: col(name).cast(data_type) for name, data_type in metric_types.items()
    }
    return spark.range(1, numPartitions=1).select(report_rows).withColumns(metric_cols)


def _apply_corrections(mart: Mart, delivery: str) -> DataFrame:
    mart.require_finished(delivery)

    def correct_table(table: Table) -> DataFrame:
        stored_table = mart.table(table.name)
        conflicts = stored_table.rejected_rows(delivery).filter(
            col("reason") == CONFLICT_REASON
        )
        corrections = conflicts.select(cast_to_table_schema(table).alias("row")).select(
            "row.*"
        )
        stored_table.replace_rows(corrections, table.key, delivery)
        replaced_df = stored_table.history().filter(col("replaced_by") == delivery)
        old = col("old")
        changed_cols = concat_matching_names(
            {name: ~col(name).eqNullSafe(old[name]) for name in table.columns}
        )
        money_cols = [name for name in table.columns if name in ("prices", "amount")]
        delta = (
            zeroifnull(*money_cols) - zeroifnull(old[money_cols[0]])
            if money_cols
            else lit(None)
        )
        old_versions = replaced_df.select(
            *table.key, struct(*table.columns).alias("old")
        )
        return corrections.join(old_versions, list(table.key)).select(
            *_generic_key_columns(table),
            changed_cols.alias("changed_columns"),
            delta.cast("decimal(12,2)").alias("amount_change"),
        )

    return union_all(
        run_concurrently(mart.database.spark, correct_table, LOAD_ORDER).values()
    )


def _replay_rejects(mart: Mart, delivery: str, label: str) -> DataFrame:
    spark = mart.database.spark
    replay_batch = f"{label}-of-{delivery}"
    cache = ComputeOnceCache[DataFrame]()
    mart.require_finished(delivery)
    mart.require_open_for(replay_batch)

    def replay_once(table: Table) -> DataFrame:
        return cache.get(table, lambda: replay_table(table))

    def replay_table(table: Table) -> DataFrame:
        stored_table = mart.table(table.name)
        parent_keys = {}
        if not stored_table.has(replay_batch):
            for parent in table.foreign_keys.values():
                replay_once(TABLES[parent])
                parent_keys[parent] = mart.key_set(parent)
            candidates = build_retry_candidates(table, mart, delivery)
            stored_table.append(
                check(candidates, table, parent_keys, stored_table.read()), replay_batch
            )
            release_freed_memory(spark)
        prices = col("prices") if "prices" in table.columns else lit(None)
        return stored_table.read(replay_batch).select(
            *_generic_key_columns(table), prices.cast("decimal(10,2)").alias("prices")
        )

    results = run_concurrently(
        spark, replay_once, sort_topologically(LOAD_ORDER), MAX_CONCURRENT_TABLES
    )
    return union_all(results[table] for table in LOAD_ORDER)


def _generic_key_columns(table: Table) -> list[Column]:
    """Map any table's key to a common schema: the table name, up to two IDs and a date."""
    key_cols = [*map(col, table.key), lit(None), lit(None)]
    return [
        lit(table.name).alias("table_name"),
        key_cols[0].alias("key_1"),
        key_cols[1].cast("bigint").alias("key_2"),
        key_cols[2].cast("timestamp_ntz").alias("key_date"),
    ]
