"""Mappings from the sources' natural keys to the mart's dense surrogate ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wayledger.mart import entities
from wayledger.mart.schema import ID_MAPS
from wayledger.mart.store import Mart
from wayledger.operators.ranking import assign_dense_ids, first_seen
from wayledger.sources.feeds import Sources
from wayledger.sources.scratch import materialize
from wayledger.threads import ComputeOnceCache


class IdMaps:
    """The mart's id mapping tables by name. A delivery's new keys are appended on first access.

    Persisting the mappings keeps ids stable, consistent between parent and child tables (even in
    a resumed load), and traceable to the supplier's key. Instances are thread-safe.
    """

    def __init__(self, sources: Sources, mart: Mart, delivery: str):
        self._sources = sources
        self._mart = mart
        self._delivery = delivery
        self._done: ComputeOnceCache[DataFrame] = ComputeOnceCache()

    def __getitem__(self, name: str) -> DataFrame:
        return self._done.get(name, lambda: self._extended(name))

    def delivered_cars(self) -> DataFrame:
        """Return `listing_id`, line number (`first_seen`) and `state` for this delivery's cars."""

        def build_cars() -> DataFrame:
            cars_df = entities.cars(self._sources).withColumnRenamed(
                "line_no", "first_seen"
            )
            return materialize(cars_df.select("listing_id", "first_seen", "state"))

        return self._done.get("cars", build_cars)

    def _extended(self, name: str) -> DataFrame:
        natural_key, *_, id_column = ID_MAPS[name]
        key_builders: dict[str, Callable[[], DataFrame]] = {
            "hotel_id_map": lambda: first_seen(
                entities.get_hotel_records(self._sources), natural_key, "line_no"
            ),
            "airline_id_map": lambda: first_seen(
                self._sources["flight_feed"], natural_key, "flight_id"
            ),
            "car_company_id_map": lambda: first_seen(
                self.delivered_cars(), natural_key, "first_seen"
            ),
            "car_id_map": self.delivered_cars,
        }
        table = self._mart.table(name)
        if not table.has(self._delivery):
            existing_df = table.read() if table.batches() else None
            table.append(
                assign_dense_ids(
                    key_builders[name](), natural_key, id_column, existing_df
                ),
                self._delivery,
            )
        return table.read()
