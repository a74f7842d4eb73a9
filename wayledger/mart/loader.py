"""Load a delivery of source data into the mart, table by table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from wayledger.mart.candidates import build_candidates, sources_of
from wayledger.mart.constraints import check
from wayledger.mart.id_maps import IdMaps
from wayledger.mart.schema import TABLES, Table
from wayledger.mart.store import Mart
from wayledger.memory import release_freed_memory
from wayledger.operators.id_sets import build_id_bitmap
from wayledger.sources.feeds import Sources, get_id_column
from wayledger.sources.fingerprints import register_input_fingerprints
from wayledger.sources.scratch import materialize
from wayledger.threads import ComputeOnceCache, run_concurrently

FIRST_DELIVERY = "initial"

_log = logging.getLogger(__name__)


class Loader:
    """Appends one delivery to a mart, skipping tables that already contain it.

    Instances are thread-safe: each table is loaded once, and child table loads wait for it.
    """

    def __init__(self, sources: Sources, mart: Mart, delivery: str = FIRST_DELIVERY):
        self._sources = sources
        self._mart = mart
        self._delivery = delivery
        self._ids = IdMaps(sources, mart, delivery)
        self._loads: ComputeOnceCache[None] = ComputeOnceCache()

    def pin(self, feeds: Collection[str]) -> None:
        """Register the feeds' fingerprints, raising if any changed since the delivery started."""
        fingerprints = self._sources.fingerprints(feeds)
        register_input_fingerprints(
            self._sources.spark,
            self._mart.database.location,
            self._delivery,
            fingerprints,
        )

    def load_with_parents(self, table: Table) -> None:
        """Load a table after its parents, validating foreign keys against their accepted rows."""
        self._loads.get(table, lambda: self._append(table, self._loaded_parents))

    def load_alone(self, table: Table) -> None:
        """Load a table without its parents, validating foreign keys against their raw sources."""
        self.pin(
            sources_of(table)
            | {parent.source for parent in _get_non_derived_parents(table)}
        )
        self._loads.get(table, lambda: self._append(table, self._raw_parents))

    def _append(
        self, table: Table, parents: Callable[[Table], Mapping[str, DataFrame]]
    ) -> None:
        target_table = self._mart.table(table.name)
        loaded_batches = target_table.batches()
        if self._delivery in loaded_batches:
            _log.info("%s already has the delivery %s", table.name, self._delivery)
            return
        candidates_df = build_candidates(table, self._sources, self._ids)
        existing_df = target_table.read() if loaded_batches else None
        target_table.append(
            check(candidates_df, table, parents(table), existing_df), self._delivery
        )
        release_freed_memory(self._sources.spark)

    def _loaded_parents(self, table: Table) -> dict[str, DataFrame]:
        def load_parent_keys(parent_name: str) -> DataFrame:
            self.load_with_parents(TABLES[parent_name])
            return self._mart.key_set(parent_name)

        return run_concurrently(
            self._sources.spark, load_parent_keys, table.foreign_keys.values()
        )

    def _raw_parents(self, table: Table) -> dict[str, DataFrame]:
        def build_parent_keys(parent_name: str) -> DataFrame:
            return materialize(
                build_id_bitmap(
                    self._sources[TABLES[parent_name].source], *TABLES[parent_name].key
                )
            )

        parent_names = [parent.name for parent in _get_non_derived_parents(table)]
        return run_concurrently(self._sources.spark, build_parent_keys, parent_names)


def _get_non_derived_parents(table: Table) -> list[Table]:
    """Return the parent tables whose primary key comes directly from their source.

    Derived parents are excluded because the child table derives their ids the same way.
    """
    parents = (TABLES[name] for name in table.foreign_keys.values())
    return [
        parent for parent in parents if parent.key == (get_id_column(parent.source),)
    ]
