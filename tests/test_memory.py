"""Tests for the safeguards that limit driver memory usage during a mart load."""

import time

from tests.support import collect_sorted, create_source_df
from wayledger.mart.candidates import build_raw_candidates
from wayledger.mart.constraints import check
from wayledger.mart.loader import Loader
from wayledger.mart.schema import HOTEL_RESERVATIONS, LOAD_ORDER
from wayledger.mart.store import Mart
from wayledger.memory import release_freed_memory
from wayledger.operators.id_sets import build_id_bitmap
from wayledger.plans.build import load_mart
from wayledger.plans.deliveries import replay_rejects
from wayledger.sources.catalog import ValidatedTable
from wayledger.sources.feeds import Sources


class ConcurrencyTracker:
    """Stub for a slow step that records the number of concurrent calls as each call starts."""

    def __init__(self, result=None):
        self.counts = []
        self._running = []
        self._result = result

    def __call__(self, *args):
        self._running.append(args)
        self.counts.append(len(self._running))
        time.sleep(0.3)
        self._running.pop()
        return self._result


def test_foreign_key_checks_include_source_once_in_query_plan(spark, as_if_large):
    stays = [
        {"reservation_id": 1, "guest_id": guest_id, "room_id": 1}
        for guest_id in (1, 7, None)
    ]
    stays_df = create_source_df(spark, "hotel_reservations", stays).alias("stays")
    candidates = build_raw_candidates(
        HOTEL_RESERVATIONS, Sources(spark, {"hotel_reservations": stays_df})
    )
    parent_ids = dict.fromkeys(
        HOTEL_RESERVATIONS.foreign_keys.values(), build_id_bitmap(spark.range(3), "id")
    )
    validated_df = check(candidates, HOTEL_RESERVATIONS, parent_ids)
    assert (
        validated_df._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("SubqueryAlias stays")
        == 1
    )
    expected = [(1, None), (2, "guest_id is not in guests"), (3, None)]
    assert collect_sorted(validated_df["id", "reason"]) == expected


def test_mart_load_limits_table_concurrency(spark, empty, target, monkeypatch):
    monkeypatch.setattr(Loader, "load_with_parents", tracker := ConcurrencyTracker())
    load_mart(Sources(spark, empty), Mart(spark, target))
    assert len(tracker.counts) == len(LOAD_ORDER) and 1 < max(tracker.counts) <= 4


def test_reject_replay_limits_table_concurrency(spark, awkward_mart, monkeypatch):
    monkeypatch.setattr(
        ValidatedTable, "has", tracker := ConcurrencyTracker(result=True)
    )
    replay_rejects(spark, awkward_mart, "initial")
    assert len(tracker.counts) == len(LOAD_ORDER) and 1 < max(tracker.counts) <= 4


def test_jvm_accepts_memory_release_request(spark):
    assert release_freed_memory(spark)
