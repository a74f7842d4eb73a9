import time

import pytest

from wayledger.threads import ComputeOnceCache, run_concurrently


def test_cache_computes_once_across_threads(spark):
    cache, calls = ComputeOnceCache(), []

    def compute_slowly():
        calls.append(1)
        time.sleep(0.1)
        return "done"

    results = run_concurrently(spark, lambda _: cache.get("key", compute_slowly), "abc")
    assert results == dict.fromkeys("abc", "done") and len(calls) == 1


def test_cache_propagates_failure_without_retrying(spark):
    cache, calls = ComputeOnceCache(), []

    def fail():
        calls.append(1)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, lambda _: cache.get("key", fail), "abc")
    assert len(calls) == 1


def test_threads_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("wayledger.test", "nightly")
    properties = run_concurrently(spark, sc.getLocalProperty, ["wayledger.test"])
    assert properties == {"wayledger.test": "nightly"}
