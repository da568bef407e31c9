"""Ways through the flight network: connections from the hub, and other seats for passengers of withdrawn flights."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import is_overnight, lit_date
from tarmac.operators.connections import earliest_arrivals
from tarmac.operators.matching import deferred_acceptance
from tarmac.plans.operations import load_factors
from tarmac.plans.analytics import HUB_AIRPORT
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse

TRANSFER = timedelta(minutes=45)


def itineraries(w: Warehouse, store: TableStore, source: str = HUB_AIRPORT, start: datetime | None = None, transfer: timedelta = TRANSFER) -> DataFrame:
    """Earliest arrival at every airport from the day after ``w.as_of`` on, for each number of flights that pays.

    Only flights that the last drop lists with both airports, a date and both times can be taken.
    """
    start = start or datetime.combine(w.as_of + timedelta(days=1), datetime.min.time())
    at = lambda day, time: F.to_timestamp_ntz(F.concat_ws(" ", day, time), F.lit("yyyy-MM-dd HH:mm:ss"))
    lands = F.date_add("flight_date", is_overnight("departure_time", "arrival_time").cast("int"))
    listed = w.flight_snapshots().filter(F.col("drop_date") == lit_date(w.as_of)).dropna(
        subset=["origin_airport_id", "destination_airport_id", "flight_date", "departure_time", "arrival_time"])
    rides = listed.select(
        F.col("flight_id").alias("ride"), F.col("origin_airport_id").alias("src"), F.col("destination_airport_id").alias("dst"),
        at(F.col("flight_date"), F.col("departure_time")).alias("departure"), at(lands, F.col("arrival_time")).alias("arrival"),
    )
    found = earliest_arrivals(rides, source, start, transfer, store)
    return found.select(F.col("place").alias("airport_id"), "legs", "arrival", F.col("rides").alias("flight_ids"))


def rebookings(w: Warehouse, store: TableStore) -> DataFrame:
    """Every booking on a withdrawn flight yet to depart, with the flight of the same route that has a seat for it, or null.

    Passengers want the date nearest to theirs, then the earlier one; seats go to those who booked first.
    A booking keeps its cabin class, and without one it gets no seat.
    """
    route = ["origin_airport_id", "destination_airport_id"]
    ahead = store.write(w.silver_flights().filter(F.col("flight_date") > lit_date(w.as_of)).select("flight_id", *route, "flight_date", "is_active"), "flights_ahead")
    withdrawn = ahead.filter("not is_active")
    seats = F.coalesce("seats", F.lit(0)) - F.col("booked")
    cabins = load_factors(w).filter(seats > 0).select("flight_id", "seat_class", seats.cast("int").alias("hold"))
    free = store.write(cabins.join(ahead.filter("is_active"), "flight_id"), "free_seats")
    booked = w.silver_bookings().select("booking_id", "passenger_id", "flight_id", "seat_class", "booking_date")
    bookings = store.write(booked.join(withdrawn.select("flight_id"), "flight_id"), "withdrawn_bookings")

    cabin = F.struct("flight_id", "seat_class")
    other = free.select(*route, "seat_class", cabin.alias("place"), F.col("flight_date").alias("new_date"), F.col("flight_id").alias("new_id"))
    choices = withdrawn.join(other, route).select(
        F.struct("flight_id", "seat_class").alias("list"), "place",
        F.struct(F.abs(F.datediff("new_date", "flight_date")).alias("days"), "new_date", "new_id").alias("rank"),
    )
    applicants = bookings.filter("seat_class is not null").select(
        F.col("booking_id").alias("applicant"), cabin.alias("list"),
        F.struct(F.col("booking_date").isNull().alias("undated"), "booking_date", "booking_id").alias("priority"),
    )
    match = deferred_acceptance(applicants, store.write(choices, "choices"), free.select(cabin.alias("place"), "hold"), store)
    given = match.select(F.col("applicant").alias("booking_id"), F.col("place.flight_id").alias("new_flight_id"))
    return bookings.join(given, "booking_id", "left").select("booking_id", "passenger_id", "flight_id", "seat_class", "new_flight_id")


def earliest_arrival_itineraries(spark: SparkSession, source_dir: str) -> DataFrame:
    return itineraries(Warehouse(spark, source_dir), TableStore(spark))


def rebooking_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebookings(Warehouse(spark, source_dir), TableStore(spark))
