"""SparkSession configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and operational settings only; exact results don't depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a filter on a large dimension, such as one city's rooms, prune fact rows before a shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    # A load writes accepted and rejected rows in one pass; concurrent writers avoid a task sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A load runs hundreds of small stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With per-session class loaders, codegen queries the driver for every class lookup, and every
    # stream recompiles all its code. No job adds jars or files to a session.
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the data, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "wayledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`.

    Leave `master` unset under spark-submit, which supplies it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
