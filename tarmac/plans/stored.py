"""The warehouse as a load stored it: reports read its gold tables instead of the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.jobs import last_applied
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feeds import LAST_DROP


class StoredWarehouse(Warehouse):
    """Gold tables under ``root``, as they stand after the last drop applied there.

    Asking for another day fails, as gold tables are kept for the last one only.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, as_of: date | None = None):
        self.store = TableStore(spark, root)
        last = last_applied(self.store)
        if last is None or (as_of or last) != last:
            raise ValueError(f"the gold tables under {root} stand at drop {last}, not {as_of}")
        super().__init__(spark, source_dir, last)

    def dim_airport(self) -> DataFrame:
        return self.store.read("dim_airport")

    def dim_flight(self) -> DataFrame:
        return self.store.read("dim_flight")

    def dim_passenger(self) -> DataFrame:
        return self.store.read("dim_passenger")

    def fact_booking(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return super().fact_booking(extra) if extra else self.store.read("fact_booking")

    # each dimension holds all columns of its silver table
    silver_airports, silver_flights, silver_passengers = dim_airport, dim_flight, dim_passenger


def open_warehouse(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> Warehouse:
    """The warehouse stored under ``root``, or without one, the warehouse that the feeds give up to ``as_of``."""
    return StoredWarehouse(spark, source_dir, root, as_of) if root else Warehouse(spark, source_dir, as_of or LAST_DROP)
