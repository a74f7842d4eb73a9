"""The cohort retention report, refreshed incrementally without rereading earlier stays."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from wayledger.functions.times import month_start
from wayledger.incremental.batches import split_into_yearly_batches
from wayledger.mart.bookings import get_guest_stays
from wayledger.operators.reshape import explode_records, union_all
from wayledger.reports.guests import with_cohort, with_cohort_size
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import new_scratch_path
from wayledger.sources.tables import StoredTable

_STATE_SCHEMA = "guest_id bigint, activity_month date"
_REPORT_SCHEMA = """
    batch_year int, cohort_month date, activity_month date, active_guests bigint, cohort_size bigint
"""
_CELL_KEYS = ("cohort_month", "activity_month")


class RetentionHistory:
    """Snapshots of the retention report after each batch.

    The state table holds each guest's active months. A refresh processes only the guests in its
    batch, subtracting them from their old (cohort month, activity month) cells and adding them to
    their new ones. This also handles late-arriving stays that move a guest to an earlier cohort.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._state = StoredTable(spark, f"{location}/guest_months", _STATE_SCHEMA)
        self._reports = StoredTable(spark, f"{location}/reports", _REPORT_SCHEMA)

    def refresh(self, stays: DataFrame, year: int, part: str | None = None) -> None:
        """Ingest the stays received in `year` and write an updated report snapshot.

        Additional batches need a unique `part` name and supersede that year's previous snapshot.
        """
        label = f"{year}_{part}" if part else str(year)
        if self._reports.has(label):
            return
        report_commits = self._reports.current()
        pending_labels = [
            commit.label for commit in self._state.current()[len(report_commits) :]
        ]
        if not pending_labels:
            guest_months = stays.select(
                "guest_id", month_start("stay_date").alias("activity_month")
            )
            self._state.append(guest_months.dropna().distinct(), label)
        elif pending_labels != [label]:
            raise ValueError(
                f"batch {pending_labels[0]} was begun and must be finished first"
            )

        *prior_commits, latest_commit = self._state.current()
        deltas = _compute_cell_deltas(
            self._state.read(prior_commits), self._state.read([latest_commit])
        )
        cells = (
            union_all([self._reports.read(report_commits[-1:]), deltas])
            .groupBy(*_CELL_KEYS)
            .agg(F.sum("active_guests").alias("active_guests"))
            .filter(col("active_guests") > 0)
        )
        self._reports.append(
            with_cohort_size(cells).withColumn("batch_year", lit(year)), label
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot for each year."""
        latest_by_year = {
            commit.label.partition("_")[0]: commit for commit in self._reports.current()
        }
        return self._reports.read(list(latest_by_year.values()))


def _compute_cell_deltas(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """For each guest in the batch, emit +1 per current cell and -1 per previous cell."""
    prior_months = state_df.join(batch_df, "guest_id", "left_semi").withColumn(
        "known", col("activity_month")
    )
    guest_months = (
        union_all([prior_months, batch_df])
        # At most one row per guest, month and batch. The aggregation and windows share one shuffle.
        .repartition("guest_id")
        .groupBy("guest_id", "activity_month")
        .agg(F.max("known").alias("known"))
    )
    old_cohort = F.min("known").over(Window.partitionBy("guest_id"))
    deltas = [
        {"cohort_month": col("cohort_month"), "active_guests": 1},
        {
            "cohort_month": when(isnotnull("known"), col("old_cohort")),
            "active_guests": -1,
        },
    ]
    return (
        with_cohort(guest_months)
        .withColumn("old_cohort", old_cohort)
        .select("activity_month", explode_records(deltas))
        .filter(isnotnull("cohort_month"))
    )


def refresh_cohort_retention(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Refresh the retention report at `target` year by year and return all yearly snapshots."""
    target = target or new_scratch_path(spark, "retention")
    history = RetentionHistory(spark, target)
    stays = get_guest_stays(Sources(spark, data)).select(
        "guest_id", "stay_date", "received_at"
    )
    batches = split_into_yearly_batches(stays, target)
    # Late-arriving stays for a past year affect only the current and later snapshots.
    for batch, year in zip(
        batches, accumulate((b.year for b in batches), max), strict=True
    ):
        history.refresh(
            batch.rows,
            year,
            part=None if batch.label == str(year) else f"of_{batch.label}",
        )
    return history.read()
