"""Tests that an executor's Python workers release memory between batches."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from tests.support import settings
from wayledger.llm.batches import SLICE_BYTES, map_groups, map_texts, make_text_udf

WORKING_MEMORY_MB = 256


def over_pieces(rows, work):
    return map_texts(rows, lambda _: {"mb": [work()]}, "mb bigint")


def over_groups(rows, work):
    return map_groups(rows.groupBy("id"), lambda _: {"mb": [work()]}, "mb bigint")


def over_a_column(rows, work):
    return rows.select(make_text_udf(lambda _: pa.array([work()]), "bigint")("text"))


@pytest.mark.parametrize("apply", [over_pieces, over_groups, over_a_column])
def test_worker_releases_memory_between_batches(spark, apply):
    rss_samples_mb, retained_arrays = [], []

    def record_rss():
        status = Path("/proc/self/status").read_text()
        rss_samples_mb.append(int(status.partition("RssAnon:")[2].split()[0]) // 1024)

    def allocate_and_measure():
        """Allocate many arrays, retain two, and return the drop in RSS between calls in MB."""
        record_rss()
        numpy_arrays = [np.ones(2**16, np.uint8) for _ in range(8 * WORKING_MEMORY_MB)]
        arrow_arrays = [pa.repeat(1, 2**17) for _ in range(WORKING_MEMORY_MB // 2)]
        retained_arrays.append((numpy_arrays[-1], arrow_arrays[-1]))
        record_rss()
        return rss_samples_mb[1] - rss_samples_mb[2] if len(rss_samples_mb) > 2 else 0

    df = spark.range(2).coalesce(1).withColumn("text", repeat(lit("x"), SLICE_BYTES))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        _, (released_mb,) = apply(df, allocate_and_measure).collect()
    assert released_mb > 0.75 * WORKING_MEMORY_MB
