"""Streaming jobs: land the delivered drops, then let the stream apply them.

Each job lands every file of its feeds in a bronze store (one landing run,
whose log entry is what the stream sees), runs the stream until everything
landed is applied, and returns the table the stream maintains.  Running the
same job again on the same ``root`` lands nothing new and the stream, which
resumes from its checkpoint, has nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.storage import TableStore
from tarmac.sources.bronze import Bronze
from tarmac.sources.feeds import read_feed
from tarmac.streaming.drops import BookingStream, DropStream, FlightSnapshotStream, OverbookingStream
from tarmac.streaming.flights import RescheduleStream, StalledFlightStream
from tarmac.streaming.visits import VisitStream


def _run(spark: SparkSession, source_dir: str, root: str | None, make: type[DropStream]) -> DropStream:
    store = TableStore(spark, root)
    bronze = Bronze(spark, f"{store.root}/bronze")
    bronze.land({f: read_feed(spark, source_dir, f) for f in (make.feed, *make.other_feeds)})
    stream = make(spark, bronze, store)
    stream.run(f"{store.root}/_checkpoints/{make.name}")
    return stream


def booking_stream_intake(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every booking once, as first received, after streaming all booking drops."""
    return _run(spark, source_dir, root, BookingStream).bookings()


def booking_stream_daily_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily bookings and revenue per currency, kept up to date by the booking stream."""
    return _run(spark, source_dir, root, BookingStream).daily_revenue()


def late_tolerant_daily_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bookings accepted and rejected as too late, per booking date."""
    return _run(spark, source_dir, root, BookingStream).late_counts()


def flight_snapshot_stream_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The flight table after streaming every flight snapshot drop."""
    return _run(spark, source_dir, root, FlightSnapshotStream).flights()


def overbooking_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every cabin that ever held more bookings than seats, with the first drop after which it did."""
    return _run(spark, source_dir, root, OverbookingStream).alerts()


def stalled_flight_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Flights yet to depart that got no booking for five days, each wait with the drop that raised the alert."""
    return _run(spark, source_dir, root, StalledFlightStream).raised()


def reschedule_notices(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every passenger whose flight moved after they booked, with the drop on which they are told."""
    return _run(spark, source_dir, root, RescheduleStream).raised()


def user_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every user's visits, with how long they last and what they bought, after streaming all events."""
    stream = VisitStream(spark, TableStore(spark, root))
    stream.run(f"{source_dir}/events.parquet*")  # a pattern: Spark streams folders or patterns, and this may be one file
    return stream.visits()
