"""End-to-end pipeline: stage supplier CSV files, load the mart and publish the reports."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayledger.mart.loader import FIRST_DELIVERY
from wayledger.mart.schema import TABLES
from wayledger.mart.store import Mart, MartSnapshot
from wayledger.operators.reshape import count_table_rows, union_all
from wayledger.plans.build import load_mart
from wayledger.plans.publish import write_reports
from wayledger.plans.staging import stage_files
from wayledger.reports.parameters import DEFAULTS, ReportParameters
from wayledger.sources.catalog import Database
from wayledger.sources.feeds import Sources


def run_from_files(
    spark: SparkSession,
    csv_dir: str,
    target: str,
    database: str | None = None,
    delivery: str = FIRST_DELIVERY,
    parameters: ReportParameters = DEFAULTS,
) -> DataFrame:
    """Stage the CSV files, validate and load them into the mart, and write the reports from it.

    `csv_dir` contains a `<source>.csv` file or directory for each source. The three stages write to
    `staging`, `mart` and `reports` under `target`; the last two are registered in the catalog as
    `database` and `<database>_reports`. Use a new `delivery` name to append later files.

    Rerunning with the same arguments skips completed work; changing `parameters` rewrites only the
    reports. Returns the `row_count` of each table in each `stage`.
    """
    staged_tables = stage_files(spark, csv_dir, f"{target}/staging", delivery)
    mart = Mart(spark, f"{target}/mart", database)
    load_mart(Sources(spark, staged_tables), mart, delivery)
    snapshot = MartSnapshot(mart)
    run_state = (
        parameters,
        snapshot.deliveries,
        [mart.table(name).corrections() for name in TABLES],
    )
    reports = write_reports(
        snapshot,
        Database(spark, f"{target}/reports", database and f"{database}_reports"),
        parameters,
        run=sha256(repr(run_state).encode()).hexdigest()[:16],
    )
    stages = {
        "staging": staged_tables,
        "mart": {t: snapshot[t] for t in TABLES},
        "reports": reports,
    }
    return union_all(
        count_table_rows(tables).select(lit(stage).alias("stage"), "*")
        for stage, tables in stages.items()
    )
