"""Take back a faulty drop after later drops were loaded, as if it had never been delivered.

The drop's files leave bronze first, so that corrected files can land under the
same names.  In the snapshot tables, only keys that the drop listed first or last,
or was the first to miss, are then built again from the drops that remain; all
others stay as stored.  Of the bookings, only those that the drop was the first to
hold are read and written.  Gold follows from the corrected silver.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date, null_safe_differs, run_timestamp
from tarmac.operators.events import BOOKING_VALUE_COLUMNS, first_receipt, with_load_audit
from tarmac.operators.snapshot import current_state
from tarmac.plans.jobs import (
    BOOKING_LOAD, ENTITY_OF_TABLE, SNAPSHOT_TABLES, LandedWarehouse, last_applied, read_silver, refresh_gold, write_silver_backfill,
)
from tarmac.plans.storage import TableStore
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import FEEDS, INITIAL_DROP, LAST_DROP, read_feed


def _corrected_state(rows: DataFrame, table: str, faulty: date, drop: date) -> DataFrame:
    """The state after ``drop`` from ``rows``, which lack the drop ``faulty``: it is no drop date any more."""
    key, attributes = SNAPSHOT_TABLES[table]
    as_of = drop - timedelta(days=1) if drop == faulty else drop
    state = current_state(rows, key, attributes, as_of)
    # a key last listed the day before is missed on the next day that has a drop
    missed = F.when(F.col("deleted_date") == lit_date(faulty), F.date_add("deleted_date", 1)).otherwise(F.col("deleted_date"))
    return state.withColumn("deleted_date", missed).withColumns(
        {"update_timestamp": run_timestamp(F.coalesce("deleted_date", lit_date(as_of))), "change": F.lit(None).cast("string")}
    )


def _depends_on(faulty: date) -> Column:
    """Whether a row of a state after a later drop would differ without ``faulty``.

    It does if its key was first listed by that drop, last listed by it (and missed on the next day), or missed by it first.
    """
    missed = F.col("deleted_date").between(lit_date(faulty), lit_date(faulty + timedelta(days=1)))
    return (F.col("insert_timestamp") == run_timestamp(lit_date(faulty))) | F.coalesce(missed, F.lit(False))


def _without_drop(stored: DataFrame, keys: DataFrame, rows: DataFrame, table: str, faulty: date, drop: date) -> DataFrame:
    """The ``stored`` state after the later ``drop``, with the rows of ``keys``, which depend on ``faulty``, built again from ``rows``."""
    again = _corrected_state(rows.join(keys, SNAPSHOT_TABLES[table][0], "left_semi"), table, faulty, drop)
    kept = stored.where(~_depends_on(faulty)).withColumn("change", F.lit(None).cast("string"))
    return kept.select(*again.columns).unionByName(again)


def _received_later(taken: DataFrame, rows: DataFrame, faulty: date, last: date) -> DataFrame:
    """The ``taken`` bookings as first received after ``faulty``; without those that never came again."""
    later = rows.where((F.col("drop_date") > lit_date(faulty)) & (F.col("drop_date") <= lit_date(last)))
    again = first_receipt(later.join(taken, "booking_id", "left_semi"), "booking_id", BOOKING_VALUE_COLUMNS)
    return with_load_audit(again).withColumn("drop", F.col("first_drop")).select(*taken.columns)


def _changes(before: DataFrame, after: DataFrame, entity: str, key: str) -> DataFrame:
    values = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*values).alias("old"))
    new = after.select(F.col(key), F.struct(*values).alias("new"))
    differs = null_safe_differs([F.col(f"new.{c}") for c in values], [F.col(f"old.{c}") for c in values])
    change = F.when(F.col("new").isNull(), "removed").when(differs, "changed")
    compared = old.join(new, key, "left").select(F.lit(entity).alias("entity"), F.col(key).alias("key"), change.alias("change"))
    return compared.where("change is not null")


def take_back_drop(store: TableStore, bronze: Bronze, source_dir: str, faulty: date) -> DataFrame:
    """Take ``faulty`` out of every layer; return each silver key that changed, with ``changed`` or ``removed``.

    The first and the last drop applied cannot be taken back.  Bronze must hold all drops.  A run that stopped
    halfway is finished by running it again; it then returns only what was left to correct.
    """
    last = last_applied(store)
    if last is None or not INITIAL_DROP < faulty < last:
        raise ValueError(f"only drops between the first and the last one applied ({last}) can be taken back, not {faulty}")
    bronze.take_back(faulty)
    landed = LandedWarehouse(bronze, source_dir, last)
    snapshots = {
        "silver_airports": landed.airport_snapshots(), "silver_flights": landed.flight_snapshots(), "silver_passengers": landed.passenger_snapshots(),
    }
    changes = []
    for table, (key, _) in SNAPSHOT_TABLES.items():
        before = read_silver(store, table, last)
        # states of earlier days too: a drop that is run again starts from the day before
        for drop in (d for d in store.completed_drops(table) if d >= faulty):
            if drop == faulty:
                state = _corrected_state(snapshots[table], table, faulty, drop)
            else:
                stored = store.read_drop(table, drop)
                # stored, so that Spark knows how few they are before it joins them
                keys = store.write(stored.where(_depends_on(faulty)).select(key), f"corrected_keys/{table}")
                state = _without_drop(stored, keys, snapshots[table], table, faulty, drop)
            store.write_drop(state, table, drop)
        after = read_silver(store, table, last).join(keys, key, "left_semi")
        changes.append(_changes(before.where(_depends_on(faulty)), after, ENTITY_OF_TABLE[table], key))
    taken = store.read_loads("silver_bookings", BOOKING_LOAD).where(F.col("drop") == lit_date(faulty))
    again = store.write(_received_later(taken, landed.typed_bookings(), faulty, last), "silver_bookings", ["drop"], last, without=faulty)
    changes.append(_changes(taken, again, "bookings", "booking_id"))
    refresh_gold(store, last)
    return reduce(DataFrame.unionByName, changes)


def faulty_drop_rollback(spark: SparkSession, source_dir: str, faulty: date | str = date(2025, 9, 15), root: str | None = None) -> DataFrame:
    """Load every drop, then take ``faulty`` back: one row per airport, flight, passenger or booking that this changed."""
    store = TableStore(spark, root)
    bronze = Bronze(spark, f"{store.root}/bronze")
    bronze.land({f: read_feed(spark, source_dir, f) for f in FEEDS})
    write_silver_backfill(LandedWarehouse(bronze, source_dir, LAST_DROP), store)
    return take_back_drop(store, bronze, source_dir, faulty if isinstance(faulty, date) else date.fromisoformat(faulty))
