"""Streams that watch flights: those that stopped selling, and those that moved after they were booked.

Both read bookings and flight snapshots together, as whole drops.  What a drop causes depends on that
drop and all before it, never on the other drops of its batch, so alerts and notices are the same
however many drops a batch holds.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date, null_safe_differs
from tarmac.operators.conform import flights_conform
from tarmac.operators.events import deal_out
from tarmac.sources.feeds import FLIGHT_FEED, Feed
from tarmac.streaming.drops import BookingStream

#: A flight without a new booking for so many days has stopped selling.
QUIET_DAYS = 5
SCHEDULE = ("flight_date", "departure_time", "arrival_time")


class FlightWatch(BookingStream):
    """Bookings and flight snapshots of a batch, and what earlier batches left in ``state`` and ``output``."""

    other_feeds = (FLIGHT_FEED,)
    state: str
    output: str
    output_schema: str

    def _files(self, files: list[tuple], feed: Feed) -> list[tuple]:
        return [f for f in files if f[1].rsplit("/", 1)[-1].startswith(feed.file_base)]

    def _listings(self, files: list[tuple]) -> DataFrame | None:
        own = self._files(files, FLIGHT_FEED)
        return flights_conform(self.bronze.file_rows(FLIGHT_FEED, own)).withColumnRenamed("drop_date", "drop") if own else None

    def _new_bookings(self, files: list[tuple], previous: date | None) -> DataFrame | None:
        own = self._files(files, self.feed)
        return self.take_in(own, previous) if own else None

    def _earlier(self, table: str, batch_id: int) -> DataFrame | None:
        """``table`` as the last batch before ``batch_id`` left it."""
        done = [b for b, _, _ in self.applied() if b < batch_id]
        return self.spark.read.parquet(self._totals_dir(table, max(done))) if done else None

    def _keep(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(self._totals_dir(table, batch_id))
        return self.spark.read.schema(rows.schema).parquet(self._totals_dir(table, batch_id))

    def raised(self) -> DataFrame:
        """Everything that finished batches have put out."""
        done = [self._totals_dir(self.output, b) for b, _, _ in self.applied()]
        if not done:
            return self.spark.createDataFrame([], self.output_schema)
        return self.spark.read.schema(self.output_schema).parquet(*done)


class StalledFlightStream(FlightWatch):
    """One alert for each wait of ``quiet_days`` without a booking, while the flight is listed and has yet to depart.

    The state has a row per flight: the drop that first listed it, its latest booking date, and the last wait that
    has raised an alert.  Bookings and listings are dealt out by flight to as many tasks as their number asks for; a
    task keeps one row per flight and drop, so popular flights are no larger.
    """

    name = "stalled_flights"
    table = "watched_bookings"
    state, output = "waits", "stalled_alerts"
    output_schema = "flight_id string, quiet_since date, alert_date date"
    quiet_days = QUIET_DAYS

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        no_date = F.lit(None).cast("date")
        columns = lambda listed, flies, booked, alerted: [
            c.alias(n) for c, n in zip((listed, flies, booked, alerted), ("listed_on", "flight_date", "booked_on", "alerted"))]
        events = []
        if (waits := self._earlier(self.state, batch_id)) is not None:
            events.append(waits.select("flight_id", lit_date(previous).alias("drop"), *columns(F.col("listed_on"), no_date, F.col("booked_on"), F.col("alerted"))))
        if (listings := self._listings(files)) is not None:
            events.append(listings.select("flight_id", "drop", *columns(F.col("drop"), F.col("flight_date"), no_date, no_date)))
        if (booked := self._new_bookings(files, previous)) is not None:
            events.append(booked.filter("flight_id is not null").select("flight_id", "drop", *columns(no_date, no_date, F.col("booking_date"), no_date)))
        per_drop = deal_out(reduce(DataFrame.unionByName, events), "flight_id").groupBy("flight_id", "drop").agg(
            F.min("listed_on").alias("listed_on"), *[F.max(c).alias(c) for c in ("flight_date", "booked_on", "alerted")])
        by_drop = Window.partitionBy("flight_id").orderBy("drop")
        so_far = by_drop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = per_drop.select(
            "flight_id", "drop", "flight_date", F.min("listed_on").over(so_far).alias("listed_on"),
            *[F.max(c).over(so_far).alias(c) for c in ("booked_on", "alerted")], F.lead("drop").over(by_drop).isNull().alias("last"),
        ).withColumn("quiet_since", F.greatest("listed_on", "booked_on"))
        # only a listing of this batch has a flight date
        stalled = (F.col("flight_date") > F.col("drop")) & (F.datediff("drop", "quiet_since") >= self.quiet_days)
        fresh = stalled & ~F.coalesce(F.col("quiet_since") <= F.col("alerted"), F.lit(False))
        judged = reached.withColumn("fresh", F.when(fresh, F.col("quiet_since")))
        # waits only get later, so the first drop to find one is the first to exceed those before it
        before = F.max("fresh").over(by_drop.rowsBetween(Window.unboundedPreceding, -1))
        found = judged.withColumn("before", before).withColumn("raised", F.col("fresh").isNotNull() & F.coalesce(F.col("fresh") > F.col("before"), F.lit(True)))
        found = self._keep(found.filter("last or raised"), "watched", batch_id)
        self._keep(found.filter("last").select(
            "flight_id", "listed_on", "booked_on", F.greatest("alerted", "before", "fresh").alias("alerted")), self.state, batch_id)
        self._keep(found.filter("raised").select("flight_id", "quiet_since", F.col("drop").alias("alert_date")), self.output, batch_id)


class RescheduleStream(FlightWatch):
    """One notice for each passenger and reschedule of a flight that they booked before it moved.

    The state has each flight's latest listing, and ``moves`` the reschedules whose new date has not passed; an older one
    can cause no notice any more.  A notice belongs to the first drop by which both the move and a booking have
    arrived, so each batch puts out exactly those of its own drops.
    """

    name = "reschedules"
    table = "passenger_bookings"
    state, output = "schedules", "reschedule_notices"
    output_schema = ("passenger_id string, flight_id string, changed_on date, notified_on date, old_flight_date date, new_flight_date date, "
                     "old_departure_time string, new_departure_time string, old_arrival_time string, new_arrival_time string")

    def apply_batch(self, batch_id: int, files: list[tuple], previous: date | None) -> None:
        first, last = files[0][0], files[-1][0]
        self._new_bookings(files, previous)
        known = [self._earlier(self.state, batch_id), self._listings(files)]
        listed = [k.select("flight_id", "drop", *SCHEDULE) for k in known if k is not None]
        moves = self._earlier("moves", batch_id)
        if listed:
            by_drop = Window.partitionBy("flight_id").orderBy("drop")
            rows = deal_out(reduce(DataFrame.unionByName, listed), "flight_id").select(
                "*", F.lag(F.struct(*SCHEDULE)).over(by_drop).alias("before"), F.lead("drop").over(by_drop).isNull().alias("last"))
            differs = null_safe_differs([F.col(c) for c in SCHEDULE], [F.col(f"before.{c}") for c in SCHEDULE])
            rows = rows.withColumn("moved", F.col("before").isNotNull() & differs)
            rows = self._keep(rows.filter("last or moved"), "compared", batch_id)
            self._keep(rows.filter("last").select("flight_id", "drop", *SCHEDULE), self.state, batch_id)
            moved = rows.filter("moved").select(
                "flight_id", F.col("drop").alias("changed_on"),
                *[F.col(source).alias(f"{age}_{c}") for c in SCHEDULE for age, source in (("old", f"before.{c}"), ("new", c))],
            )
            moves = moved if moves is None else moves.unionByName(moved)
        if moves is None:
            self._keep(self.spark.createDataFrame([], self.output_schema), self.output, batch_id)
            return
        moves = self._keep(moves.filter(F.col("new_flight_date") >= lit_date(first)), "moves", batch_id)
        booked = self.committed_bookings(last)
        if booked is None:
            self._keep(self.spark.createDataFrame([], self.output_schema), self.output, batch_id)
            return
        named = booked.filter("passenger_id is not null and flight_id is not null").select("passenger_id", "flight_id", "booking_date", "drop")
        affected = deal_out(named, "flight_id", counted=booked).join(moves, "flight_id")
        arrived = affected.filter("booking_date < changed_on").groupBy("passenger_id", *moves.columns).agg(F.min("drop").alias("drop"))
        notices = arrived.withColumn("notified_on", F.greatest("changed_on", "drop")).filter(
            F.col("notified_on").between(lit_date(first), lit_date(last)) & (F.col("new_flight_date") >= F.col("notified_on")))
        self._keep(notices.select(*[c.split()[0] for c in self.output_schema.split(", ")]), self.output, batch_id)
