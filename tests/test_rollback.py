"""A drop taken back leaves the warehouse as if it had never come."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

from pyspark.sql import functions as F

from tarmac.operators.snapshot import current_state
from tarmac.plans import jobs, rollback
from tarmac.plans.rollback import faulty_drop_rollback, take_back_drop
from tarmac.plans.storage import TableStore, default_root
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import BOOKING_FEED, FEEDS, read_feed

from .helpers import as_bag

FAULTY, LAST = date(2025, 9, 15), date(2025, 9, 30)


def test_every_layer_forgets_the_drop_and_takes_corrected_files(spark, sf001, scratch_dir):
    root = default_root(spark)
    assert faulty_drop_rollback(spark, sf001, FAULTY, root).count() > 0
    store, bronze = TableStore(spark, root), Bronze(spark, f"{root}/bronze")
    for f in FEEDS:
        read_feed(spark, sf001, f).where(F.col("drop_date") != F.lit(FAULTY)).write.parquet(f"{scratch_dir}/{f.table}.parquet")
    never = jobs.silver_bookings(spark, scratch_dir)
    bookings = jobs.read_silver(store, "silver_bookings", LAST)
    assert as_bag(bookings.collect()) == as_bag(never.collect())
    assert as_bag(store.read("fact_booking").select("booking_id", "amount").collect()) == as_bag(never.select("booking_id", "amount").collect())
    flights = jobs.read_silver(store, "silver_flights", LAST)
    assert flights.where(F.col("deleted_date") == F.lit(FAULTY)).count() == 0
    assert as_bag(flights.drop("deleted_date", "update_timestamp").collect()) == as_bag(
        jobs.silver_flights(spark, scratch_dir).drop("deleted_date", "update_timestamp").collect())
    # again: nothing is left to correct
    assert take_back_drop(store, bronze, sf001, FAULTY).count() == 0
    assert bronze.rows(BOOKING_FEED).where(F.col("drop_date") == F.lit(FAULTY)).count() == 0
    corrected = read_feed(spark, sf001, BOOKING_FEED).where(F.col("drop_date") == F.lit(FAULTY)).limit(3)
    assert bronze.land({BOOKING_FEED: corrected}).count() == 1
    assert bronze.rows(BOOKING_FEED).where(F.col("drop_date") == F.lit(FAULTY)).count() == 3


def test_keys_that_do_not_depend_on_the_drop_stay_as_stored(spark):
    """Airports listed in every combination of six drops, of which the fourth is taken back."""
    drops = [date(2025, 8, 31) + timedelta(days=k) for k in range(6)]
    faulty, last = drops[3], drops[-1]
    rows = [(d, "".join(map(str, listed)), f"X{d.day}", "name", "city", "country")
            for listed in product((0, 1), repeat=6) for d, here in zip(drops, listed) if here]
    listings = spark.createDataFrame(rows, "drop_date date, airport_id string, iata_code string, airport_name string, city string, country string")
    remaining = listings.where(F.col("drop_date") != F.lit(faulty))
    stored = current_state(listings, "airport_id", ["iata_code", "airport_name", "city", "country"], last)
    keys = stored.where(rollback._depends_on(faulty)).select("airport_id")
    assert 0 < keys.count() < stored.count() / 2
    got = rollback._without_drop(stored, keys, remaining, "silver_airports", faulty, last)
    assert as_bag(got.collect()) == as_bag(rollback._corrected_state(remaining, "silver_airports", faulty, last).collect())
