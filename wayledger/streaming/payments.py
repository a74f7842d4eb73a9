"""Incremental matching of the stays stream with the payments stream.

A stream-stream join would pair every stay with every payment of the same booking in a single task,
withhold the stays at the end of the stream, and drop late rows. Instead, each row is stored once,
partitioned by the period in which it was received. A micro-batch reads only the partitions within
the payment window of its rows, filters them to its bookings, and matches them with an as-of join.
A match is only ever replaced by a later payment, so the result doesn't depend on arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, isnull, max_by, when

from wayledger.functions.times import epoch_days
from wayledger.operators.as_of import as_of_instant
from wayledger.operators.joins import salted_lookup
from wayledger.operators.reshape import union_all
from wayledger.sources.tables import MergedTable, StoredTable, TableWrite
from wayledger.streaming.runner import run_stream

# Rows with a non-null `id` are stays; the rest are payments.
_ARRIVALS_SCHEMA = (
    "id bigint, reservation_id bigint, received_at timestamp_ntz, amount decimal(14,2)"
)
_MATCHES_SCHEMA = (
    "id bigint, reservation_id bigint, paid_at timestamp_ntz, amount decimal(14,2)"
)
_PERIOD = timedelta(days=64)


@dataclass(frozen=True)
class PaymentWindow:
    """How long `before` or `after` a stay's `received_at` a payment can arrive and still match."""

    before: timedelta = timedelta(days=30)
    after: timedelta = timedelta(days=2)


def open_matched_stays(spark: SparkSession, target: str) -> MergedTable:
    """Open the table of all stays with their latest payment in the window, or a null `paid_at`."""

    def get_latest_matches(matches_df: DataFrame) -> DataFrame:
        return matches_df.groupBy("id", "reservation_id").agg(
            F.max("paid_at").alias("paid_at"),
            max_by("amount", "paid_at").alias("amount"),
        )

    return MergedTable(spark, f"{target}/matches", _MATCHES_SCHEMA, get_latest_matches)


def match_payments(
    stays_df: DataFrame,
    payments_df: DataFrame,
    target: str,
    every: str | None = None,
    window: PaymentWindow = PaymentWindow(),
) -> DataFrame:
    """Match the stays stream with the payments stream and return the `open_matched_stays` rows."""
    arrivals = StoredTable(
        stays_df.sparkSession, f"{target}/arrivals", _ARRIVALS_SCHEMA
    )
    matches = open_matched_stays(stays_df.sparkSession, target)
    period = floor(epoch_days(col("received_at").cast("date")) / _PERIOD.days)
    events_df = union_all(
        [
            stays_df.select("id", "reservation_id", "received_at"),
            payments_df.select("reservation_id", "received_at", "amount"),
        ]
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if not matches.has(label):
            (write,) = arrivals.labelled(label) or [
                arrivals.append(batch_df, label, "period")
            ]
            matches.merge(
                _join_stays_to_payments(
                    _get_match_candidates(arrivals, write, window), window
                ),
                label,
            )

    run_stream(events_df.withColumn("period", period), target, write_batch, every)
    return matches.read()


def _get_match_candidates(
    arrivals: StoredTable, write: TableWrite, window: PaymentWindow
) -> DataFrame:
    """Return a batch's rows plus the earlier rows from the other stream that could match them."""
    periods = arrivals.partition_values([write], "period")
    radius = -(-max(window.before, window.after) // _PERIOD)
    scan_periods = {
        str(int(p) + offset) for p in periods for offset in range(-radius, radius + 1)
    }
    prior_writes = [
        other for other in arrivals.current() if other.number < write.number
    ]
    is_payment = isnull("id").alias("is_payment")

    batch_df = arrivals.read_partition([write], "period", *periods)
    prior_df = arrivals.read_partition(prior_writes, "period", *scan_periods).select(
        "*", is_payment
    )
    keys_df = batch_df.select(
        "reservation_id", (~is_payment).alias("is_payment")
    ).distinct()
    candidates_df = salted_lookup(
        prior_df, keys_df, keys_df.columns, spread_by=["id", "received_at"]
    )
    return union_all([batch_df, candidates_df.drop("is_payment")])


def _join_stays_to_payments(df: DataFrame, window: PaymentWindow) -> DataFrame:
    received_at = col("received_at")
    is_stay = isnotnull("id")
    stays_df = (
        df.filter(is_stay).drop("amount").withColumn("time", received_at + window.after)
    )
    payments_df = df.filter(~is_stay).select(
        "reservation_id", received_at.alias("time"), "amount"
    )
    payment = when(col("payment.time") >= received_at - window.before, col("payment"))
    return as_of_instant(
        stays_df, payments_df, ["reservation_id"], "time", "payment"
    ).select(
        "id",
        "reservation_id",
        payment["time"].alias("paid_at"),
        payment["amount"].alias("amount"),
    )
