"""Warehouse jobs that write tables: landing, silver loads, gold refresh, backfill.

Two ways to reach the same warehouse:

* ``backfill`` rebuilds everything from all drops in one pass per entity
  (one aggregation per key), then derives gold once;
* ``run_daily_drop`` applies one day's drop to the stored state of the day
  before (one full outer join per entity, an anti-join for bookings), then
  rebuilds gold.

Silver states are stored per drop (``<table>/drop=<date>``) so that a day can
be rerun, a stopped replay resumes after the last complete drop, and a drop
older than the last one applied is refused before anything is written.
Bookings are only ever added, one load at a time.  Every write is a new version
with one commit marker, so readers never see a half-written table.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date, run_timestamp
from tarmac.operators.conform import typed_bookings
from tarmac.operators.events import BOOKING_VALUE_COLUMNS, insert_if_absent
from tarmac.operators.snapshot import STATE_COLUMNS, merge_snapshot
from tarmac.plans.lifecycle import entity_listings
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import (
    AIRPORT_ATTRIBUTES,
    FLIGHT_ATTRIBUTES,
    PASSENGER_ATTRIBUTES,
    Warehouse,
    agg_revenue_daily_airline,
    currency_rates,
    dim_airport,
    dim_flight,
    dim_passenger,
    fact_booking,
)
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import (
    AIRPORT_FEED,
    BOOKING_FEED,
    FEEDS,
    FLIGHT_FEED,
    INITIAL_DROP,
    LAST_DROP,
    PASSENGER_EN_FEED,
    PASSENGER_FR_FEED,
    Feed,
    read_csv_drops,
    read_feed,
)

SNAPSHOT_TABLES = {
    "silver_airports": ("airport_id", AIRPORT_ATTRIBUTES),
    "silver_flights": ("flight_id", FLIGHT_ATTRIBUTES),
    "silver_passengers": ("passenger_id", PASSENGER_ATTRIBUTES),
}
ENTITY_OF_TABLE = {"silver_airports": "airports", "silver_flights": "flights", "silver_passengers": "passengers"}
BOOKING_LOAD = (
    "booking_id string, passenger_id string, flight_id string, airport_id string, seat_class string, amount double, "
    "currency string, booking_date date, booking_channel string, insert_timestamp timestamp_ntz, "
    "update_timestamp timestamp_ntz, drop date"
)
GOLD_ORDER = ("dim_airport", "dim_flight", "dim_passenger", "dim_currency", "fact_booking",
              "agg_revenue_daily_airline")


def _date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


# --------------------------------------------------------------------------
# silver


def silver_columns(table: str) -> list[str]:
    if table == "silver_bookings":
        return ["booking_id", *BOOKING_VALUE_COLUMNS, "insert_timestamp", "update_timestamp"]
    key, attrs = SNAPSHOT_TABLES[table]
    return [key, *attrs, *STATE_COLUMNS]


def read_silver(store: TableStore, table: str, drop: date) -> DataFrame:
    """Silver table as it stood after ``drop``."""
    if table == "silver_bookings":
        loads = store.read_loads(table, BOOKING_LOAD)
        return loads.filter(F.col("drop") <= lit_date(drop)).select(*silver_columns(table))
    return store.read_drop(table, drop).select(*silver_columns(table))


def append_bookings(store: TableStore, rows: DataFrame, through: date) -> None:
    """Add the bookings of ``rows`` whose id the stored table lacks; ``drop`` is the drop that first held each.

    ``rows`` hold all drops up to ``through``.  Each load is one write with one commit marker: it counts as a whole
    or not at all.
    """
    known = store.read_loads("silver_bookings", BOOKING_LOAD).select("booking_id")
    new = rows.select(*silver_columns("silver_bookings"), "drop").join(known, "booking_id", "left_anti")
    store.write(new, "silver_bookings", ["drop"], through)


def lacks_bookings_before(store: TableStore, drop: date) -> bool:
    """Whether the stored bookings end before the day before ``drop``.

    The table holds every drop up to the last one loaded, drops without a booking included.  A later drop loaded over
    a gap would take bookings sent again for new ones, and keep their later values for good.
    """
    last = store.loaded_through("silver_bookings")
    return drop > INITIAL_DROP and (last is None or last < drop - timedelta(days=1))


def append_drop(store: TableStore, typed: DataFrame, drop: date) -> None:
    """Add the bookings of one drop whose id the stored table lacks; refuse it if earlier drops are missing."""
    _refuse_booking_gap(store, drop)
    known = store.read_loads("silver_bookings", BOOKING_LOAD)
    new = insert_if_absent(known, typed, "booking_id", BOOKING_VALUE_COLUMNS, drop)
    store.write(new.withColumn("drop", lit_date(drop)), "silver_bookings", ["drop"], drop)


def write_silver_backfill(w: Warehouse, store: TableStore) -> None:
    """Write every silver table as it stands after ``w.as_of``, in one pass each.

    Bookings already stored stay as they are.
    """
    for table in SNAPSHOT_TABLES:
        state = getattr(w, table)()
        store.write_drop(state.withColumn("change", F.lit(None).cast("string")), table, w.as_of)
    write_silver_backfill_bookings(w, store)


def load_silver(spark: SparkSession, source_dir: str, table: str, as_of: date | str = LAST_DROP,
                root: str | None = None) -> DataFrame:
    """Load ``table`` with every drop up to ``as_of`` and return it as stored."""
    w = Warehouse(spark, source_dir, _date(as_of))
    store = TableStore(spark, root)
    if table == "silver_bookings":
        write_silver_backfill_bookings(w, store)
        return read_silver(store, table, w.as_of)
    state = getattr(w, table)()
    return store.write_drop(state.withColumn("change", F.lit(None).cast("string")), table, w.as_of).select(
        *silver_columns(table)
    )


def write_silver_backfill_bookings(w: Warehouse, store: TableStore) -> None:
    """Add every booking of the drops up to ``w.as_of``, as first received, that the table lacks."""
    append_bookings(store, w.first_bookings().withColumn("drop", F.col("first_drop")), w.as_of)


# --------------------------------------------------------------------------
# gold


def refresh_gold(store: TableStore, as_of: date) -> DataFrame:
    """Replace every gold table from silver after ``as_of``; report their sizes.

    Dimensions are written before the fact and the fact before the
    aggregate, each read back from storage by the next step.  The sizes are
    counted on the stored tables.
    """
    spark = store.spark
    airports = read_silver(store, "silver_airports", as_of)
    flights = read_silver(store, "silver_flights", as_of)
    passengers = read_silver(store, "silver_passengers", as_of)
    bookings = read_silver(store, "silver_bookings", as_of)
    stored = {
        "dim_airport": store.write(dim_airport(airports), "dim_airport"),
        "dim_flight": store.write(dim_flight(flights), "dim_flight"),
        "dim_passenger": store.write(dim_passenger(passengers), "dim_passenger"),
        "dim_currency": store.write(currency_rates(spark), "dim_currency"),
    }
    stored["fact_booking"] = store.write(fact_booking(bookings, stored["dim_currency"]), "fact_booking")
    stored["agg_revenue_daily_airline"] = store.write(
        agg_revenue_daily_airline(stored["fact_booking"], stored["dim_flight"], as_of), "agg_revenue_daily_airline"
    )
    sizes = [stored[t].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in GOLD_ORDER]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out


def backfill(spark: SparkSession, source_dir: str, root: str | None = None,
             as_of: date | str = LAST_DROP) -> tuple[TableStore, DataFrame]:
    """Rebuild silver and gold from every drop up to ``as_of``."""
    w = Warehouse(spark, source_dir, _date(as_of))
    store = TableStore(spark, root)
    write_silver_backfill(w, store)
    sizes = refresh_gold(store, w.as_of)
    return store, sizes


# --------------------------------------------------------------------------
# one day at a time


def _snapshot_of_drop(w: Warehouse, table: str, drop: date) -> DataFrame:
    snaps = {
        "silver_airports": w.airport_snapshots,
        "silver_flights": w.flight_snapshots,
        "silver_passengers": w.passenger_snapshots,
    }[table]()
    return snaps.filter(F.col("drop_date") == lit_date(drop)).drop("drop_date")


def last_applied(store: TableStore) -> date | None:
    """The last drop that the stored dimensions hold."""
    drops = [d for t in SNAPSHOT_TABLES for d in store.completed_drops(t)]
    return max(drops) if drops else None


def _refuse_older(store: TableStore, drop: date) -> None:
    last = last_applied(store)
    if last is not None and drop < last:
        raise ValueError(f"drop {drop} is older than the last drop applied ({last})")


def _refuse_booking_gap(store: TableStore, drop: date) -> None:
    if lacks_bookings_before(store, drop):
        raise ValueError(f"silver_bookings ends at {store.loaded_through('silver_bookings')}; load the drops before {drop} first")


class LandedWarehouse(Warehouse):
    """The warehouse over the rows that bronze holds, whatever the source offers under the same file names by now."""

    def __init__(self, bronze: Bronze, source_dir: str, drop: date):
        super().__init__(bronze.spark, source_dir, drop)
        self.bronze = bronze

    def feed(self, feed: Feed) -> DataFrame:
        return self.bronze.rows(feed)


def run_daily_drop(spark: SparkSession, source_dir: str, store: TableStore, drop: date,
                   bronze: Bronze | None = None) -> DataFrame:
    """Apply one drop end to end and report what changed per entity.

    Lands the drop's five files in bronze (files already landed are skipped) and
    goes on with what landed, merges the three snapshots into their silver states, appends new
    bookings, rebuilds gold, and returns per entity the rows received, keys
    new, touched, deactivated and reactivated, and the active and total keys
    after the drop.  A drop older than the last one applied is refused; the
    same drop again recomputes its own states from the day before, so it
    changes nothing.
    """
    _refuse_older(store, drop)
    _refuse_booking_gap(store, drop)
    previous = drop - timedelta(days=1)
    w = Warehouse(spark, source_dir, drop)

    if bronze is not None:
        bronze.land({f: read_feed(spark, source_dir, f).filter(F.col("drop_date") == lit_date(drop)) for f in FEEDS})
        w = LandedWarehouse(bronze, source_dir, drop)

    reports = []
    for table, (key, attrs) in SNAPSHOT_TABLES.items():
        if drop == INITIAL_DROP or previous not in store.completed_drops(table):
            if drop != INITIAL_DROP:
                raise ValueError(f"{table} has no state for {previous}; load the earlier drops first")
            state = spark.createDataFrame([], getattr(w, table)().schema)
        else:
            state = read_silver(store, table, previous)
        merged = merge_snapshot(state, _snapshot_of_drop(w, table, drop), key, attrs, drop)
        stored = store.write_drop(merged, table, drop)
        reports.append(
            stored.agg(
                F.count(F.when(F.col("change") == "new", 1)).alias("keys_new"),
                F.count(F.when(F.col("change").isin("touched", "reactivated"), 1)).alias("keys_touched"),
                F.count(F.when(F.col("change") == "deactivated", 1)).alias("keys_deactivated"),
                F.count(F.when(F.col("change") == "reactivated", 1)).alias("keys_reactivated"),
                F.count(F.when(F.col("is_active"), 1)).alias("active_after"),
                F.count(F.lit(1)).alias("total_after"),
            ).select(F.lit(ENTITY_OF_TABLE[table]).alias("entity"), "*")
        )

    append_drop(store, typed_bookings(w.feed(BOOKING_FEED).filter(F.col("drop_date") == lit_date(drop))), drop)
    bookings_now = read_silver(store, "silver_bookings", drop)
    zero = F.lit(0).cast("bigint")
    reports.append(
        bookings_now.agg(
            F.count(F.when(F.col("insert_timestamp") == run_timestamp(lit_date(drop)), 1)).alias("keys_new"),
            F.count(F.lit(1)).alias("total_after"),
        ).select(
            F.lit("bookings").alias("entity"), "keys_new", zero.alias("keys_touched"), zero.alias("keys_deactivated"),
            zero.alias("keys_reactivated"), F.col("total_after").alias("active_after"), "total_after",
        )
    )

    refresh_gold(store, drop)

    received = _rows_received(w, drop)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    counts = ("keys_new", "keys_touched", "keys_deactivated", "keys_reactivated", "active_after", "total_after")
    return out.join(received, "entity", "left").select(
        "entity", lit_date(drop).alias("drop_date"),
        F.coalesce("rows_received", F.lit(0)).cast("bigint").alias("rows_received"),
        *[F.col(c).cast("bigint").alias(c) for c in counts],
    )


def _rows_received(w: Warehouse, drop: date) -> DataFrame:
    entity = {
        AIRPORT_FEED.table: "airports", FLIGHT_FEED.table: "flights", PASSENGER_EN_FEED.table: "passengers",
        PASSENGER_FR_FEED.table: "passengers", BOOKING_FEED.table: "bookings",
    }
    parts = [
        w.feed(f).filter(F.col("drop_date") == lit_date(drop))
        .select(F.lit(entity[f.table]).alias("entity")) for f in FEEDS
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("entity").agg(F.count(F.lit(1)).alias("rows_received"))


def replay_lifecycle(spark: SparkSession, source_dir: str, store: TableStore,
                     first: date = INITIAL_DROP, last: date = LAST_DROP) -> DataFrame:
    """Apply the snapshot drops one day at a time to a key life-cycle state.

    The state (``entity, entity_key`` with active flag, deletion date and
    audit times) is stored after each drop; a stopped replay resumes after
    the last complete drop.  Returns the state after ``last``.
    """
    table = "replay_state"
    done = [d for d in store.completed_drops(table) if first <= d <= last]
    start = (max(done) + timedelta(days=1)) if done else first
    w = Warehouse(spark, source_dir, last, first)
    # The key listings of every drop are computed once and stored
    # partitioned by drop date, so each day reads only its own partition
    # instead of scanning every feed again.
    # A table stored for an earlier last day lacks the later drops.
    listings_table = f"replay_listings/last={last.isoformat()}"
    if not store.exists(listings_table):
        store.write(entity_listings(w).distinct(), listings_table, ["drop_date"])
    listings = store.read(listings_table)
    empty = spark.createDataFrame(
        [], "entity string, entity_key string, is_active boolean, deleted_date date, "
            "insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
    d = start
    while d <= last:
        state = store.read_drop(table, d - timedelta(days=1)) if d > first else empty
        snapshot = listings.filter(F.col("drop_date") == lit_date(d)).select("entity", "entity_key")
        merged = merge_snapshot(state.select("entity", "entity_key", *STATE_COLUMNS), snapshot,
                                ["entity", "entity_key"], [], d)
        store.write_drop(merged.drop("change"), table, d)
        d += timedelta(days=1)
    return store.read_drop(table, last)


# --------------------------------------------------------------------------
# jobs over landed feeds


def silver_airports(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP,
                    root: str | None = None) -> DataFrame:
    return load_silver(spark, source_dir, "silver_airports", as_of, root)


def silver_flights(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP,
                   root: str | None = None) -> DataFrame:
    return load_silver(spark, source_dir, "silver_flights", as_of, root)


def silver_passengers(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP,
                      root: str | None = None) -> DataFrame:
    return load_silver(spark, source_dir, "silver_passengers", as_of, root)


def silver_bookings(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP,
                    root: str | None = None) -> DataFrame:
    return load_silver(spark, source_dir, "silver_bookings", as_of, root)


def warehouse_backfill(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse; return the stored daily airline aggregate."""
    store, _ = backfill(spark, source_dir, root)
    return store.read("agg_revenue_daily_airline")


def gold_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load silver after every drop, then replace every gold table; report sizes."""
    w = Warehouse(spark, source_dir)
    store = TableStore(spark, root)
    write_silver_backfill(w, store)
    return refresh_gold(store, w.as_of)


def daily_drop_run(spark: SparkSession, source_dir: str, drop: date | str = date(2025, 9, 15),
                   root: str | None = None) -> DataFrame:
    """Load every drop before ``drop``, then run ``drop`` end to end."""
    d = _date(drop)
    store = TableStore(spark, root)
    _refuse_older(store, d)
    bronze = Bronze(spark, f"{store.root}/bronze")
    previous = d - timedelta(days=1)
    if d > INITIAL_DROP and any(previous not in store.completed_drops(t) for t in SNAPSHOT_TABLES):
        write_silver_backfill(Warehouse(spark, source_dir, previous), store)
    elif lacks_bookings_before(store, d):
        write_silver_backfill_bookings(Warehouse(spark, source_dir, previous), store)
    return run_daily_drop(spark, source_dir, store, d, bronze)


def daily_replay(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replay all snapshot drops one day at a time; final life-cycle of every key."""
    return replay_lifecycle(spark, source_dir, TableStore(spark, root))


def bronze_land(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land every feed file into an empty bronze store; one row per landed file."""
    store = TableStore(spark, root)
    bronze = Bronze(spark, f"{store.root}/bronze")
    return bronze.land({f: read_feed(spark, source_dir, f) for f in FEEDS})


def land_csv_drops(spark: SparkSession, inbox: str, root: str | None = None) -> DataFrame:
    """Land the CSV files under ``inbox`` that are new, and report the size of every landed file.

    Per file: rows, empty fields and characters of all its fields, to compare with what the sender reports.
    """
    store = TableStore(spark, root)
    bronze = Bronze(spark, f"{store.root}/bronze")
    bronze.land({f: read_csv_drops(spark, inbox, f) for f in FEEDS})
    total = lambda columns, measure: F.sum(reduce(add, map(measure, columns))).cast("bigint")
    sizes = [
        bronze.rows(f).groupBy("file_name", F.lit(f.file_base).alias("feed"), "drop_date").agg(
            F.count(F.lit(1)).alias("row_count"),
            total(f.columns, lambda c: F.col(c).isNull().cast("bigint")).alias("empty_fields"),
            total(f.columns, lambda c: F.coalesce(F.char_length(c), F.lit(0)).cast("bigint")).alias("char_count"),
        )
        for f in FEEDS
    ]
    return reduce(DataFrame.unionByName, sizes)
