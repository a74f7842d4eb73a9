"""Test that corpus jobs match their reference SQL and are discoverable by the CLI."""

import duckdb
import pytest

from tests.support import assert_same_rows
from wayledger.cli import find_jobs
from wayledger.plain_sql import has_sql, read_job_sql

JOBS = find_jobs(["llm"])


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if has_sql(job)])
def test_job_matches_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
    result_df = JOBS[name](spark, sample)
    expected = connection.sql(read_job_sql(JOBS[name]))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_cli_discovers_corpus_jobs():
    assert {"source_mix", "near_copies", "personal_data"} <= set(JOBS)
    assert not set(JOBS) & set(find_jobs())
