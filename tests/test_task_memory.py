"""Steps that read whole feeds keep no input split in a task's memory, however large it is."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tarmac.operators import events
from tarmac.operators.events import first_receipt
from tarmac.operators.snapshot import current_state
from tarmac.plans.journeys import journey_demand
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import BOOKING_FEED, FLIGHT_FEED, SEAT_FEED, read_feed
from tarmac.streaming.drops import BookingStream, OverbookingStream
from tarmac.streaming.flights import RescheduleStream, StalledFlightStream

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture()
def open_files(spark, monkeypatch):
    """The folders written, each with the number of files that a task may keep open instead of sorting its rows."""
    seen, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        seen[path.rsplit("/", 1)[-1]] = int(spark.conf.get(SETTING))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return seen


def test_landing_does_not_sort_the_delivered_rows(spark, scratch_dir, open_files):
    drops = [date(2025, 9, 1 + k % 3) for k in range(9)]
    rows = [(d, f"seats_{d}.csv", f"FL{k}", "Economy", "10") for k, d in enumerate(drops)]
    feed = spark.createDataFrame(rows, "drop_date date, file_name string, flight_id string, seat_class string, seats string")
    bronze = Bronze(spark, scratch_dir)
    assert sorted(r["row_count"] for r in bronze.land({SEAT_FEED: feed}).collect()) == [3, 3, 3]
    assert open_files["seats"] >= 3
    assert spark.conf.get(SETTING) == "0"
    assert sorted(tuple(r) for r in bronze.rows(SEAT_FEED).collect()) == sorted(rows)
    assert not bronze.land({SEAT_FEED: feed}).collect()


@pytest.mark.parametrize("make", [
    BookingStream,
    OverbookingStream,
    StalledFlightStream,
    RescheduleStream,
])
def test_bookings_taken_in_are_not_sorted_by_drop(spark, scratch_dir, open_files, make):
    columns = ", ".join(["drop_date date", "file_name string", *[f"{c} string" for c in BOOKING_FEED.columns]])
    drops = [date(2025, 9, 1 + k) for k in range(3)]
    rows = [(d, f"bookings_{d}.csv", f"B{k}", "P1", "F1", "A1", "Economy", "10.5", "EUR", "2025-09-01", "web") for k, d in enumerate(drops)]
    bronze = Bronze(spark, f"{scratch_dir}/bronze")
    bronze.land({BOOKING_FEED: spark.createDataFrame(rows, columns)})
    stream = make(spark, bronze, TableStore(spark, scratch_dir))
    stream.run(f"{scratch_dir}/checkpoint")
    assert open_files["bookings"] >= 3
    assert open_files[make.table] >= 3
    assert sorted(r["booking_id"] for r in stream.bookings().collect()) == ["B0", "B1", "B2"]
    if make is BookingStream:
        assert [tuple(r) for r in stream.daily_revenue().collect()] == [(date(2025, 9, 1), "EUR", 3, 31.5, 31.5)]
        assert [tuple(r) for r in stream.late_counts().collect()] == [(date(2025, 9, 1), 3, 0)]


def assert_dealt_out_before_sorting(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning", 1)
    assert "Sort" in after
    assert "Sort" not in before


def test_first_receipt_sorts_only_what_is_dealt_out_by_key(spark):
    rows = spark.createDataFrame([(date(2025, 9, 1), "b1", "v")], "drop_date date, booking_id string, v string")
    assert_dealt_out_before_sorting(first_receipt(rows, "booking_id", ["v"]))


def test_booked_journeys_sort_only_what_is_dealt_out_by_key(spark, sf001):
    assert_dealt_out_before_sorting(Warehouse(spark, sf001).silver_bookings())


def shares(rows):
    """The numbers of tasks that share what is dealt out by key."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [(key, int(n)) for key, n in re.findall(r"hashpartitioning\((\w+)#\d+, (\d+)\), REPARTITION", plan)]


def test_more_bookings_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 10)
    for n in (195, 950):
        rows = spark.createDataFrame([(date(2025, 9, 1), f"b{k}", "v") for k in range(n)], "drop_date date, booking_id string, v string")
        assert shares(first_receipt(rows, "booking_id", ["v"])) == [("booking_id", 1 + n // 10)]


def test_more_listings_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 10)
    for n in (195, 950):
        rows = spark.createDataFrame([(date(2025, 8, 31), f"k{k}", "v") for k in range(n)], "drop_date date, k string, v string")
        state = current_state(rows, "k", ["v"], date(2025, 8, 31))
        assert shares(state) == [("k", 1 + n // 10)]
        assert state.count() == n


def test_more_journeys_are_shared_by_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(events, "TASK_ROWS", 50)
    tasks = 1 + read_feed(spark, sf001, BOOKING_FEED).count() // 50
    assert {(key, tasks) for key in ("booking_id", "flight_id", "passenger_id")} <= set(shares(journey_demand(spark, sf001)))


@pytest.mark.parametrize("make, result", [
    (BookingStream, "daily_revenue"),
    (BookingStream, "late_counts"),
    (RescheduleStream, "raised"),
    (StalledFlightStream, "raised"),
    (OverbookingStream, "alerts"),
])
def test_more_streamed_bookings_are_shared_by_more_tasks(spark, scratch_dir, monkeypatch, make, result):
    monkeypatch.setattr(events, "TASK_ROWS", 1)
    seen, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        seen[path.rsplit("/", 1)[-1]] = shares(self._df)
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    columns = ", ".join(["drop_date date", "file_name string", *[f"{c} string" for c in BOOKING_FEED.columns]])
    rows = [(date(2025, 9, 1), "bookings_2025-09-01.csv", f"B{k}", "P1", "F1", "A1", "Economy", "10.5", "EUR", "2025-09-01", "web") for k in range(40)]
    bronze = Bronze(spark, f"{scratch_dir}/bronze")
    bronze.land({BOOKING_FEED: spark.createDataFrame(rows, columns)})
    stream = make(spark, bronze, TableStore(spark, scratch_dir))
    stream.run(f"{scratch_dir}/checkpoint")
    assert seen[make.table] == [("booking_id", 41)]
    assert len(getattr(stream, result)().collect()) == (make is BookingStream)


@pytest.mark.parametrize("make, table, keys, tasks, result, found", [
    (RescheduleStream, "compared", "flight_id", 81, "raised", 40),
    (RescheduleStream, "reschedule_notices", "flight_id", 41, "raised", 40),
    (StalledFlightStream, "watched", "flight_id", 121, "raised", 40),
    (OverbookingStream, "cabins", "flight_id, seat_class", 81, "alerts", 40),
])
def test_more_watched_flights_are_shared_by_more_tasks(spark, scratch_dir, monkeypatch, make, table, keys, tasks, result, found):
    monkeypatch.setattr(events, "TASK_ROWS", 1)
    seen, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        shuffles = re.findall(r"hashpartitioning\(([^()]+), (\d+)\)", plan)
        seen[path.rsplit("/", 2)[-2]] = {(re.sub(r"#\d+", "", key), int(n)) for key, n in shuffles}
        return write(self, path, *args, **options)

    def feed(kind, rows):
        columns = ", ".join(["drop_date date", "file_name string", *[f"{c} string" for c in kind.columns]])
        return spark.createDataFrame([(d, f"{kind.file_base}_{d}.csv", *values) for d, *values in rows], columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    first, later = date(2025, 9, 1), date(2025, 9, 8)
    delivered = {
        BOOKING_FEED: [(first, f"B{k}", "P1", f"F{k}", "A1", "Economy", "10.5", "EUR", "2025-09-01", "web") for k in range(40)],
        FLIGHT_FEED: [(d, f"F{k}", "N1", "Air", "A1", "A2", "2025-10-01", at, "12:00", "Jet")
                      for k in range(40) for d, at in ((first, "10:00"), (later, "11:00"))],
        SEAT_FEED: [(first, f"F{k}", "Economy", "0") for k in range(40)],
    }
    bronze = Bronze(spark, f"{scratch_dir}/bronze")
    bronze.land({f: feed(f, delivered[f]) for f in (BOOKING_FEED, *make.other_feeds)})
    stream = make(spark, bronze, TableStore(spark, scratch_dir))
    stream.run(f"{scratch_dir}/checkpoint")
    assert seen[table] == {(keys, tasks)}
    assert getattr(stream, result)().count() == found
