"""Life-cycle and history of the snapshot dimensions.

Airports, flights and passengers are full snapshots: a key is live after a
drop exactly when that drop lists it (passengers: in either passenger feed).
These jobs answer when keys were deactivated, came back, were first and last
touched, how each drop changed the picture, and which versions each key went
through.  All of them work per key with windows over that key's listings,
which are bounded by the number of drops, never by the data volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    lit_date,
    null_safe_differs,
    normalize_time,
    run_timestamp,
    seconds_of_day,
)
from tarmac.operators.conform import airports_conform
from tarmac.operators.snapshot import (
    change_flags,
    count_true,
    current_state,
    deactivations,
    listing_history,
    merge_snapshot,
    reactivations,
    version_history,
)
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import (
    AIRPORT_ATTRIBUTES,
    FLIGHT_ATTRIBUTES,
    PASSENGER_ATTRIBUTES,
    Warehouse,
)
from tarmac.sources.feeds import (
    AIRPORT_FEED,
    BOOKING_FEED,
    FLIGHT_FEED,
    PASSENGER_EN_FEED,
    PASSENGER_FR_FEED,
)

ENTITIES = ("airports", "flights", "passengers")


def entity_listings(w: Warehouse) -> DataFrame:
    """``(entity, entity_key, drop_date)`` for every listing of every snapshot key."""
    airports = w.feed(AIRPORT_FEED).select(F.lit("airports").alias("entity"), F.col("airport_id").alias("entity_key"), "drop_date")
    flights = w.feed(FLIGHT_FEED).select(F.lit("flights").alias("entity"), F.col("flight_id").alias("entity_key"), "drop_date")
    en = w.feed(PASSENGER_EN_FEED).select(F.lit("passengers").alias("entity"), F.col("passenger_id").alias("entity_key"), "drop_date")
    fr = w.feed(PASSENGER_FR_FEED).select(F.lit("passengers").alias("entity"), F.col("id_passager").alias("entity_key"), "drop_date")
    return airports.unionByName(flights).unionByName(en).unionByName(fr)


def entity_grid(spark: SparkSession, first: date, last: date, entities=ENTITIES) -> DataFrame:
    """``(entity, drop_date)`` for every entity and calendar drop in ``[first, last]``.

    Generated from the calendar, so an empty drop still has its row.
    """
    days = (last - first).days + 1
    return spark.range(max(days, 0)).select(
        F.explode(F.array(*[F.lit(e) for e in entities])).alias("entity"),
        F.date_add(lit_date(first), F.col("id").cast("int")).alias("drop_date"),
    )


def soft_delete_events(w: Warehouse) -> DataFrame:
    """Every deactivation of an airport, flight or passenger."""
    return deactivations(entity_listings(w), ["entity", "entity_key"], w.as_of)


def reactivation_events(w: Warehouse) -> DataFrame:
    """Every return of a deactivated airport, flight or passenger."""
    return reactivations(entity_listings(w), ["entity", "entity_key"])


def audit_times(w: Warehouse) -> DataFrame:
    """First-seen and last-touched run times of every key ever delivered."""
    g = entity_listings(w).groupBy("entity", "entity_key").agg(
        F.min("drop_date").alias("_first"), F.max("drop_date").alias("_last")
    )
    touched = F.when(F.col("_last") < lit_date(w.as_of), F.date_add("_last", 1)).otherwise(lit_date(w.as_of))
    return g.select(
        "entity", "entity_key",
        run_timestamp("_first").alias("insert_timestamp"),
        run_timestamp(touched).alias("update_timestamp"),
    )


def key_lifecycle(w: Warehouse) -> DataFrame:
    """Final life-cycle of every key: active flag, deletion date and audit times."""
    g = entity_listings(w).groupBy("entity", "entity_key").agg(
        F.min("drop_date").alias("_first"), F.max("drop_date").alias("_last")
    )
    active = F.col("_last") == lit_date(w.as_of)
    deleted = F.when(~active, F.date_add("_last", 1))
    return g.select(
        "entity", "entity_key", active.alias("is_active"), deleted.alias("deleted_date"),
        run_timestamp("_first").alias("insert_timestamp"),
        run_timestamp(F.coalesce(deleted, lit_date(w.as_of))).alias("update_timestamp"),
    )


def warehouse_sizes(w: Warehouse) -> DataFrame:
    """Keys ever delivered per entity, split into active and inactive."""
    life = key_lifecycle(w)
    snap = life.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        count_true("is_active").alias("active_rows"),
    )
    bookings = (
        w.feed(BOOKING_FEED)
        .groupBy("booking_id").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
        .select(F.lit("bookings").alias("entity"), "total_rows", F.col("total_rows").alias("active_rows"))
    )
    out = snap.unionByName(bookings)
    return out.select(
        "entity", "total_rows", "active_rows", (F.col("total_rows") - F.col("active_rows")).alias("inactive_rows")
    ).orderBy("entity")


def conformed_entity_rows(w: Warehouse) -> list[tuple[str, str, DataFrame, list[str]]]:
    """Per entity: name, key, listing rows with attributes, attribute names.

    Airports and flights keep their values as delivered; passengers are
    conformed (English names and labels, parsed dates, source system).
    """
    flights_raw = w.feed(FLIGHT_FEED).select("drop_date", "flight_id", *FLIGHT_ATTRIBUTES)
    return [
        ("airports", "airport_id", airports_conform(w.feed(AIRPORT_FEED)), AIRPORT_ATTRIBUTES),
        ("flights", "flight_id", flights_raw, FLIGHT_ATTRIBUTES),
        ("passengers", "passenger_id", w.passenger_snapshots(), PASSENGER_ATTRIBUTES),
    ]


def snapshot_changes(w: Warehouse, first: date | None = None) -> DataFrame:
    """Per entity and daily drop: keys listed, new, returned, changed, unchanged, vanished."""
    first = first or (w.first_drop + timedelta(days=1))
    parts = []
    for entity, key, rows, attrs in conformed_entity_rows(w):
        flags = change_flags(rows.select(key, "drop_date", *attrs), [key], attrs)
        listed = flags.groupBy("drop_date").agg(
            F.count(F.lit(1)).alias("listed"),
            count_true("new").alias("new_keys"),
            count_true("returned").alias("returned_keys"),
            count_true("changed").alias("changed_keys"),
            count_true("unchanged").alias("unchanged_keys"),
            F.lit(0).cast("bigint").alias("vanished_keys"),
        )
        vanished = flags.filter(F.col("vanish_on").isNotNull()).groupBy(F.col("vanish_on").alias("drop_date")).agg(
            *[F.lit(0).cast("bigint").alias(c) for c in ("listed", "new_keys", "returned_keys", "changed_keys", "unchanged_keys")],
            F.count(F.lit(1)).cast("bigint").alias("vanished_keys"),
        )
        parts.append(listed.unionByName(vanished).withColumn("entity", F.lit(entity)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    counts = allp.groupBy("entity", "drop_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("listed", "new_keys", "returned_keys", "changed_keys", "unchanged_keys", "vanished_keys")]
    )
    grid = entity_grid(w.spark, first, w.as_of)
    j = grid.join(counts, ["entity", "drop_date"], "left")
    cols = ("listed", "new_keys", "returned_keys", "changed_keys", "unchanged_keys", "vanished_keys")
    return j.select(
        "entity", "drop_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    ).orderBy("entity", "drop_date")


def short_snapshots(w: Warehouse, threshold: float = 0.9, first: date | None = None) -> DataFrame:
    """Flag drops that list far fewer keys than the drop before."""
    first = first or (w.first_drop + timedelta(days=1))
    counts = entity_listings(w).groupBy("entity", "drop_date").agg(
        F.count_distinct("entity_key").cast("bigint").alias("listed")
    )
    grid = entity_grid(w.spark, first - timedelta(days=1), w.as_of)
    full = grid.join(counts, ["entity", "drop_date"], "left").select(
        "entity", "drop_date", F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed")
    )
    prev = full.select("entity", F.date_add("drop_date", 1).alias("drop_date"), F.col("listed").alias("previous_listed"))
    j = full.filter(F.col("drop_date") >= lit_date(first)).join(prev, ["entity", "drop_date"], "left")
    ratio = F.when(F.col("previous_listed") != 0, F.col("listed") / F.col("previous_listed")).cast("double")
    return j.select(
        "entity", "drop_date", "listed",
        F.coalesce("previous_listed", F.lit(0)).cast("bigint").alias("previous_listed"),
        ratio.alias("ratio"),
        F.when(ratio.isNotNull(), ratio < F.lit(threshold)).alias("alert"),
    ).orderBy("entity", "drop_date")


def schedule_changes(w: Warehouse) -> DataFrame:
    """Every reschedule: departure or arrival differs from the previous listing."""
    rows = w.feed(FLIGHT_FEED).select(
        "flight_id", "drop_date",
        normalize_time("departure_time", "departure_time").alias("dep"),
        normalize_time("arrival_time", "arrival_time").alias("arr"),
    )
    h = listing_history(rows, ["flight_id"], ["dep", "arr"])
    moved = F.col("prev_drop").isNotNull() & null_safe_differs(
        [F.col("dep"), F.col("arr")], [F.col("prev_values.dep"), F.col("prev_values.arr")]
    )
    return h.filter(moved).select(
        "flight_id", "drop_date", F.col("prev_drop").alias("previous_drop_date"),
        F.col("prev_values.dep").alias("old_departure_time"), F.col("dep").alias("new_departure_time"),
        F.col("prev_values.arr").alias("old_arrival_time"), F.col("arr").alias("new_arrival_time"),
    )


def overnight_by_drop(w: Warehouse) -> DataFrame:
    """Per drop: flights listed, overnight flights and flights with an unknown time."""
    rows = w.feed(FLIGHT_FEED)
    dep, arr = seconds_of_day("departure_time"), seconds_of_day("arrival_time")
    g = rows.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(arr < dep, 1)).alias("overnight"),
        F.count(F.when(F.col("departure_time").isNull() | F.col("arrival_time").isNull(), 1)).alias("unknown_time"),
    )
    grid = entity_grid(w.spark, w.first_drop, w.as_of, ("flights",)).select("drop_date")
    j = grid.join(g, "drop_date", "left")
    return j.select(
        "drop_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flights", "overnight", "unknown_time")]
    ).orderBy("drop_date")


def flight_versions(w: Warehouse) -> DataFrame:
    rows = w.feed(FLIGHT_FEED).select("flight_id", "drop_date", *FLIGHT_ATTRIBUTES)
    return version_history(rows, "flight_id", FLIGHT_ATTRIBUTES, w.as_of)


def passenger_versions(w: Warehouse) -> DataFrame:
    return version_history(w.passenger_snapshots(), "passenger_id", PASSENGER_ATTRIBUTES, w.as_of)


def _raw_flights(w: Warehouse) -> DataFrame:
    return w.feed(FLIGHT_FEED).select("drop_date", "flight_id", *FLIGHT_ATTRIBUTES)


def flight_upsert(w: Warehouse, drop: date) -> DataFrame:
    """Apply drop ``drop`` to the flight table as it stood after the day before.

    Returns the upserted rows (keys listed in the drop) with ``was_known``.
    """
    before = Warehouse(w.spark, w.source_dir, drop - timedelta(days=1), w.first_drop)
    state = current_state(_raw_flights(before), "flight_id", FLIGHT_ATTRIBUTES, before.as_of, w.first_drop)
    snapshot = _raw_flights(w).filter(F.col("drop_date") == lit_date(drop)).drop("drop_date")
    merged = merge_snapshot(state, snapshot, "flight_id", FLIGHT_ATTRIBUTES, drop)
    listed = merged.filter(F.col("change").isin("new", "touched", "reactivated"))
    return listed.select(
        "flight_id", *FLIGHT_ATTRIBUTES, (F.col("change") != "new").alias("was_known"),
        "is_active", "deleted_date", "insert_timestamp", "update_timestamp",
    )


# --------------------------------------------------------------------------
# jobs over landed feeds


def soft_delete_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return soft_delete_events(Warehouse(spark, source_dir))


def reactivate_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return reactivation_events(Warehouse(spark, source_dir))


def audit_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_times(Warehouse(spark, source_dir))


def warehouse_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_sizes(Warehouse(spark, source_dir))


def snapshot_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_changes(Warehouse(spark, source_dir))


def short_snapshot_alert(spark: SparkSession, source_dir: str, threshold: float = 0.9) -> DataFrame:
    return short_snapshots(Warehouse(spark, source_dir), threshold)


def flight_schedule_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule_changes(Warehouse(spark, source_dir))


def overnight_flights_by_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    return overnight_by_drop(Warehouse(spark, source_dir))


def scd2_flight_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the flight history table and return it as stored."""
    return TableStore(spark, root).write(flight_versions(Warehouse(spark, source_dir)), "flight_history")


def scd2_passenger_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the passenger history table and return it as stored."""
    return TableStore(spark, root).write(passenger_versions(Warehouse(spark, source_dir)), "passenger_history")


def snapshot_upsert(spark: SparkSession, source_dir: str, drop: date | str = date(2025, 9, 15)) -> DataFrame:
    d = drop if isinstance(drop, date) else date.fromisoformat(drop)
    return flight_upsert(Warehouse(spark, source_dir, d), d)

