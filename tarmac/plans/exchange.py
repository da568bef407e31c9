"""The flight schedule as files for partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.storage import TableStore
from tarmac.sources.feeds import FLIGHT_FEED, read_feed
from tarmac.sources.fixed_width import read_fixed_width, write_fixed_width

FILES = "schedule_files"


def deliver_schedule(spark: SparkSession, source_dir: str, store: TableStore) -> str:
    """Write every listing of the flight feed, one fixed-width file per drop, and return the folder of this delivery."""
    folder = store.new_version(FILES)
    write_fixed_width(read_feed(spark, source_dir, FLIGHT_FEED), folder, "drop_date")
    return folder


def received_schedule(spark: SparkSession, store: TableStore) -> DataFrame:
    """The newest complete delivery, read from its files alone."""
    return read_fixed_width(spark, f"{store.table_dir(FILES)}/{store.versions(FILES)[-1]}")


def schedule_file_exchange(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The flight feed after it went out as fixed-width files and came back; a new delivery replaces the last one."""
    store = TableStore(spark, root)
    deliver_schedule(spark, source_dir, store)
    return received_schedule(spark, store)
