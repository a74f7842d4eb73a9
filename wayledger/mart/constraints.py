"""Validation of rows against a table's constraints before they are written.

Parquet tables enforce no constraints, so the checks that a relational database runs on insert are
implemented as joins and filters. Invalid rows are rejected with reasons instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from wayledger.functions.measures import overflows_type
from wayledger.functions.times import is_clock_time
from wayledger.mart.schema import Table
from wayledger.operators.dedup import first_per_key
from wayledger.operators.id_sets import flag_members
from wayledger.operators.joins import flag_existing_keys, lookup
from wayledger.operators.keys import find_invalid_keys
from wayledger.sources.feeds import get_value_type

RejectionRules = dict[str, Column]
# Separates multiple rejection reasons on one row.
REASON_SEPARATOR = "; "
# Rejection reasons for an otherwise valid row whose key already exists in the table.
DUPLICATE_REASON = "repeats a loaded row"
CONFLICT_REASON = "conflicts with a loaded row"


@dataclass(frozen=True)
class Candidates:
    """Rows staged for a table, with its column names but not yet cast to its types.

    `faults` maps table-specific rejection reasons to their conditions. Rows that share a primary
    key are all rejected, unless `first_by` names an ordering column, in which case the first is kept.
    `distinct_keys` marks the keys as known to be unique, which skips the duplicate check.
    """

    rows: DataFrame
    faults: RejectionRules = field(default_factory=dict)
    first_by: str | None = None
    distinct_keys: bool = False


def check(
    candidates: Candidates,
    table: Table,
    parents: Mapping[str, DataFrame],
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Add a `reason` column listing each candidate's violations, or null if the row is valid.

    `parents` holds the id set of each parent table used for foreign key checks, optionally with
    that table's rejected keys as a second mask. `loaded` holds the table's existing rows, if any;
    their keys cannot be reused. When rows are deduplicated by key, the result also has a
    `supersedes` column counting the duplicates dropped for each row.
    """
    df, key_rules = _check_foreign_keys(candidates.rows, table, parents)
    if not (candidates.distinct_keys or candidates.first_by):
        duplicate_keys_df = find_invalid_keys(candidates.rows, table.key).select(
            *table.key
        )
        df = flag_existing_keys(df, table.key, duplicate_keys_df, "_repeated")
        key_rules["key is repeated"] = col("_repeated")
    df = df.select(*candidates.rows.columns, _build_rejection_reason(key_rules))
    if candidates.first_by:
        df = _deduplicate_by_key(df, table, candidates.first_by)
    # Validate values after deduplication, so a later row cannot replace an invalid first row.
    reason = _build_rejection_reason(
        candidates.faults | _build_value_rules(table), col("reason")
    )
    df = df.withColumn("reason", reason)
    return df if loaded is None else _reject_existing_keys(df, table, loaded)


def cast_to_table_schema(table: Table) -> Column:
    """Return a struct of a row's values cast to the table's types; failed casts become null."""
    cast_columns = (
        col(name).try_cast(get_value_type(data_type)).alias(name)
        for name, data_type in table.columns.items()
    )
    return struct(*cast_columns)


def _build_rejection_reason(rules: RejectionRules, *prior_reasons: Column) -> Column:
    violations = (when(condition, reason) for reason, condition in rules.items())
    return nullif(
        concat_ws(REASON_SEPARATOR, *violations, *prior_reasons), lit("")
    ).alias("reason")


def _check_foreign_keys(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, RejectionRules]:
    rules = {
        key.null_reason: isnull(key.name)
        for key in table.fields
        if key.name in table.key
    }
    input_df = df
    for name, parent in table.foreign_keys.items():
        if parent in parents:
            known_col = f"_known_{name}"
            rejected_col = f"_rejected_{name}"
            df = flag_members(
                df, name, parents[parent], known_col, rejected_col, origin=input_df
            )
            is_orphan = isnotnull(name) & ~col(known_col)
            was_rejected = (
                col(rejected_col) if rejected_col in df.columns else lit(False)
            )
            rules[f"{name} is not in {parent}"] = is_orphan & ~was_rejected
            rules[f"{name} was rejected from {parent}"] = is_orphan & was_rejected
    return df, rules


def _reject_existing_keys(df: DataFrame, table: Table, loaded: DataFrame) -> DataFrame:
    """Reject valid rows whose key exists. Invalid rows may share keys, so salt them to avoid skew."""
    salt = when(isnull("reason"), 0).otherwise(F.hash(*df.columns).bitwiseOR(1))
    existing_df = loaded.select(
        *table.key, lit(0).alias("_apart"), cast_to_table_schema(table).alias("_loaded")
    )
    joined_df = lookup(
        df.withColumn("_apart", salt), existing_df, [*table.key, "_apart"], "left"
    )
    existing_key_reason = when(
        col("_loaded") == cast_to_table_schema(table), DUPLICATE_REASON
    ).otherwise(CONFLICT_REASON)
    reason = when(isnotnull("_loaded"), existing_key_reason).otherwise(col("reason"))
    return joined_df.withColumn("reason", reason).select(*df.columns)


def _build_value_rules(table: Table) -> RejectionRules:
    rules = {}
    for column in table.fields:
        value = col(column.name)
        limit = column.max_length
        if column.required:
            rules[column.null_reason] = value.isNull()
        if limit:
            rules[f"{column.name} is longer than {limit}"] = length(value) > limit
        if column.time_of_day:
            rules[f"{column.name} is not a time of day"] = ~is_clock_time(value)
        if column.type.startswith("decimal"):
            rules[f"{column.name} does not fit {column.type}"] = overflows_type(
                value, column.type
            )
    return rules


def _deduplicate_by_key(df: DataFrame, table: Table, order_col: str) -> DataFrame:
    """Keep the first row per valid key. Rows with key violations are kept and rejected one by one."""
    salted_df = df.withColumn("_apart", when(col("reason").isNotNull(), col(order_col)))
    deduplicated_df = first_per_key(
        salted_df, [*table.key, "_apart"], order_col, supersedes=count("*") - 1
    )
    return deduplicated_df.select(*df.columns, "supersedes")
