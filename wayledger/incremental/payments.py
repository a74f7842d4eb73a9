"""The latest payment for each booking, updated incrementally from the payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wayledger.incremental.batches import split_into_yearly_batches
from wayledger.operators.dedup import last_per_key
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path
from wayledger.sources.tables import MergedTable

_SCHEMA = """
    reservation_id bigint, pay_method string, amount decimal(14,2),
    first_received_at timestamp_ntz, updated_at timestamp_ntz
"""


class PaymentTable:
    """Table of each booking's latest payment. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = MergedTable(
            spark, f"{location}/payments", _SCHEMA, _get_latest_payments
        )

    def merge(self, payment_log: DataFrame, label: str) -> None:
        """Upsert payment log records; a later version fully replaces an earlier one."""
        versions = payment_log.select(
            "reservation_id",
            "pay_method",
            "amount",
            col("received_at").alias("first_received_at"),
            col("received_at").alias("updated_at"),
        )
        self._table.merge(versions, label)

    def read(self) -> DataFrame:
        """Read the payments as of the last committed merge."""
        return self._table.read()


def _get_latest_payments(versions: DataFrame) -> DataFrame:
    first_received_at = F.min("first_received_at")
    return last_per_key(
        versions, ["reservation_id"], "updated_at", first_received_at=first_received_at
    )


def upsert_payments(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Upsert the payment log by year into the payments table at `target` and return the table."""
    target = target or new_scratch_path(spark, "payments")
    payments = PaymentTable(spark, target)
    for batch in split_into_yearly_batches(Sources(spark, data)["all_reserve"], target):
        payments.merge(batch.rows, batch.label)
    return payments.read()
