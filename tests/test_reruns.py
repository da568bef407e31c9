"""Jobs that write tables survive reruns: nothing lands twice, nothing duplicates."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tarmac.plans import jobs, publish
from tarmac.plans.storage import TableStore, default_root
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import BOOKING_FEED, FEEDS, read_feed
from tarmac.streaming import jobs as streams
from tarmac.streaming.drops import BookingStream, OverbookingStream
from tarmac.streaming.flights import RescheduleStream, StalledFlightStream

from .helpers import as_bag


def _root(spark) -> str:
    """A fresh table root under the session's checkpoint folder, reused across reruns."""
    return default_root(spark)


def test_bronze_lands_each_file_once(spark, sf001):
    root = _root(spark)
    first = jobs.bronze_land(spark, sf001, root).collect()
    delivered = sum(read_feed(spark, sf001, f).select("file_name").distinct().count() for f in FEEDS)
    assert len(first) == delivered
    bronze = Bronze(spark, f"{TableStore(spark, root).root}/bronze")
    again = bronze.land({f: read_feed(spark, sf001, f) for f in FEEDS}).collect()
    assert again == []
    for f in FEEDS:
        assert bronze.rows(f).count() == read_feed(spark, sf001, f).count()


@pytest.mark.parametrize("job", ["booking_stream_intake", "flight_snapshot_stream_merge"])
def test_stream_restart_adds_nothing(spark, sf001, job):
    root = _root(spark)
    run = getattr(streams, job)
    first = as_bag(run(spark, sf001, root).collect())
    second = as_bag(run(spark, sf001, root).collect())
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_daily_drop_rerun_changes_nothing_and_older_drop_is_refused(spark, sf001):
    root = _root(spark)
    d = date(2025, 9, 3)
    first = as_bag(jobs.daily_drop_run(spark, sf001, d, root).collect())
    store = TableStore(spark, root)
    before = {t: as_bag(jobs.read_silver(store, t, d).collect()) for t in jobs.SNAPSHOT_TABLES}
    again = as_bag(jobs.run_daily_drop(spark, sf001, store, d).collect())
    after = {t: as_bag(jobs.read_silver(store, t, d).collect()) for t in jobs.SNAPSHOT_TABLES}
    assert after == before
    # The rerun recomputes the drop from the state of the day before.
    assert again == first
    with pytest.raises(ValueError):
        jobs.run_daily_drop(spark, sf001, store, date(2025, 9, 2))


def test_refused_older_drop_changes_no_table(spark, sf001):
    root = _root(spark)
    jobs.daily_drop_run(spark, sf001, date(2025, 9, 3), root)
    store = TableStore(spark, root)
    before = {t: store.versions(t) for t in ("silver_bookings", "fact_booking")}
    with pytest.raises(ValueError):
        jobs.daily_drop_run(spark, sf001, date(2025, 9, 1), root)
    assert {t: store.versions(t) for t in before} == before


def test_later_loads_add_bookings_and_reruns_add_none(spark, sf001):
    root = _root(spark)
    part = jobs.silver_bookings(spark, sf001, date(2025, 9, 10), root).count()
    whole = as_bag(jobs.silver_bookings(spark, sf001, root=root).collect())
    assert part < len(whole) == len({r[0] for r in whole})
    assert whole == as_bag(jobs.silver_bookings(spark, sf001, root=_root(spark)).collect())
    appended = as_bag(publish.insert_if_absent(spark, sf001, date(2025, 9, 15), root).collect())
    assert appended == as_bag(publish.insert_if_absent(spark, sf001, date(2025, 9, 15)).collect())
    assert jobs.silver_bookings(spark, sf001, root=root).count() == len(whole)


def test_interrupted_load_does_not_count(spark, sf001):
    root = _root(spark)
    whole = jobs.silver_bookings(spark, sf001, date(2025, 9, 1), root).count()
    store = TableStore(spark, root)
    rows = store.read_loads("silver_bookings", jobs.BOOKING_LOAD).withColumn("booking_id", F.concat("booking_id", F.lit("x")))
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.table_dir('silver_bookings')}/v=9")
    assert jobs.read_silver(store, "silver_bookings", date(2025, 9, 1)).count() == whole


def test_continued_replay_equals_a_fresh_one(spark, sf001):
    first, second, last = date(2025, 8, 31), date(2025, 9, 1), date(2025, 9, 2)
    store = TableStore(spark, _root(spark))
    jobs.replay_lifecycle(spark, sf001, store, first, second)
    continued = jobs.replay_lifecycle(spark, sf001, store, first, last)
    fresh = jobs.replay_lifecycle(spark, sf001, TableStore(spark, _root(spark)), first, last)
    assert as_bag(continued.collect()) == as_bag(fresh.collect())


def test_drops_streamed_in_two_batches_equal_one_pass(spark, sf001):
    root, feed = _root(spark), BOOKING_FEED
    store, bronze = TableStore(spark, root), Bronze(spark, f"{root}/bronze")
    rows = read_feed(spark, sf001, feed)
    stream = BookingStream(spark, bronze, store)
    for part in (rows.filter("drop_date < '2025-09-10'"), rows):
        bronze.land({feed: part})
        stream.run(f"{root}/_checkpoints/bookings")
    assert len(stream.applied()) == 2
    whole = streams.booking_stream_intake(spark, sf001)
    assert as_bag(stream.bookings().collect()) == as_bag(whole.collect())


@pytest.mark.parametrize("make, result, job", [
    (OverbookingStream, "alerts", streams.overbooking_alerts),
    (StalledFlightStream, "raised", streams.stalled_flight_alerts),
    (RescheduleStream, "raised", streams.reschedule_notices),
])
def test_alerts_do_not_depend_on_batches(spark, sf001, make, result, job):
    root = _root(spark)
    bronze = Bronze(spark, f"{root}/bronze")
    for until in ("2025-09-04", "2025-09-20", "2025-09-21", "2025-09-30"):
        stream = make(spark, bronze, TableStore(spark, root))  # a new one each time, as after a restart
        bronze.land({f: read_feed(spark, sf001, f).filter(F.col("drop_date") <= until) for f in (make.feed, *make.other_feeds)})
        stream.run(f"{root}/_checkpoints/{make.name}")
    assert len(stream.applied()) == 4
    got = as_bag(getattr(stream, result)().collect())
    assert got and got == as_bag(job(spark, sf001).collect())


def test_bookings_stored_up_to_an_earlier_drop_are_filled_up(spark, sf001):
    early, d = date(2025, 9, 5), date(2025, 9, 15)
    root = _root(spark)
    jobs.silver_bookings(spark, sf001, early, root)
    appended = as_bag(publish.insert_if_absent(spark, sf001, d, root).collect())
    assert appended == as_bag(publish.insert_if_absent(spark, sf001, d).collect())
    assert as_bag(jobs.silver_bookings(spark, sf001, root=root).collect()) == as_bag(jobs.silver_bookings(spark, sf001).collect())


def test_daily_drop_over_a_gap_in_the_bookings(spark, sf001):
    root, d = _root(spark), date(2025, 9, 4)
    for load in (jobs.silver_airports, jobs.silver_flights, jobs.silver_passengers):
        load(spark, sf001, date(2025, 9, 3), root)
    store = TableStore(spark, root)
    with pytest.raises(ValueError, match="silver_bookings ends at None"):
        jobs.run_daily_drop(spark, sf001, store, d)
    assert not store.exists("fact_booking")
    assert as_bag(jobs.daily_drop_run(spark, sf001, d, root).collect()) == as_bag(jobs.daily_drop_run(spark, sf001, d).collect())


def test_landed_file_offered_with_other_content_changes_no_layer(spark, sf001, scratch_dir):
    root, d = _root(spark), date(2025, 9, 3)
    first = as_bag(jobs.daily_drop_run(spark, sf001, d, root).collect())
    for f in FEEDS:  # the same files, with one row in three left out
        kept = read_feed(spark, sf001, f).filter(f"drop_date < '2025-09-03' or xxhash64({f.key}) % 3 != 0")
        kept.write.parquet(f"{scratch_dir}/{f.table}.parquet")
    assert as_bag(jobs.daily_drop_run(spark, scratch_dir, d, root).collect()) == first
