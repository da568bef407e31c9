"""Itineraries and rebookings against plain Python versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.operators.connections import earliest_arrivals
from tarmac.operators.matching import deferred_acceptance
from tarmac.plans.reference_sql import over_warehouse_tables
from tarmac.plans.rerouting import earliest_arrival_itineraries, rebooking_plan
from tarmac.plans.storage import TableStore

from .helpers import duck

START, TRANSFER = datetime(2025, 10, 1), timedelta(minutes=45)


def by_hand(rides, source):
    """``(place, legs) -> arrival``: the best with each exact number of rides, unless fewer are as good."""
    exact, best, kept, legs = {source: START}, {source: START}, {(source, 0): START}, 0
    while exact:
        legs += 1
        after = {}
        for _, src, dst, leaves, lands in rides:
            if src in exact and leaves >= exact[src] + (TRANSFER if legs > 1 else timedelta()):
                after[dst] = min(after.get(dst, lands), lands)
        exact = after
        for place, lands in exact.items():
            if place not in best or lands < best[place]:
                best[place] = kept[place, legs] = lands
    return kept


def check(rows, rides, source):
    of = {r[0]: r for r in rides}
    assert {(r[0], r[1]): r[2] for r in rows} == by_hand(rides, source)
    for place, legs, arrival, taken in rows:
        here, ready = source, START
        assert len(taken) == legs
        for _, src, dst, leaves, lands in (of[t] for t in taken):
            assert src == here and leaves >= ready
            here, ready = dst, lands + TRANSFER
        assert here == place and (not taken or of[taken[-1]][4] == arrival)


@pytest.mark.parametrize("tables", ["sf001", "sf01", "odd"])
def test_itineraries(spark, request, tables):
    source = request.getfixturevalue(tables)
    flights = duck(source).execute(over_warehouse_tables("""
        SELECT flight_id, origin_airport_id, destination_airport_id, flight_date + CAST(departure_time AS TIME),
               flight_date + CAST(arrival_time AS TIME) + to_days(CAST(CAST(arrival_time AS TIME) < CAST(departure_time AS TIME) AS INTEGER))
        FROM flights WHERE is_active""")).fetchall()
    rides = [f for f in flights if None not in f]
    check([tuple(r) for r in earliest_arrival_itineraries(spark, source).collect()], rides, "AP0001")


def test_more_flights_that_arrive_earlier(spark):
    at = lambda hour, minute=0: START + timedelta(hours=hour, minutes=minute)
    rides = [("1", "A", "D", at(0), at(20)), ("2", "A", "B", at(1), at(2)), ("3", "B", "D", at(2, 44), at(3)), ("4", "B", "D", at(2, 45), at(9)),
             ("5", "B", "C", at(3), at(4)), ("6", "C", "D", at(5), at(6)), ("7", "D", "A", at(7), at(8)), ("8", "C", "D", at(5), at(6)), ("9", "X", "Y", at(1), at(2))]
    frame = spark.createDataFrame(rides, "ride string, src string, dst string, departure timestamp_ntz, arrival timestamp_ntz")
    rows = [tuple(r) for r in earliest_arrivals(frame, "A", START, TRANSFER, TableStore(spark)).collect()]
    check(rows, rides, "A")
    assert {r[1] for r in rows if r[0] == "D"} == {1, 2, 3}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_rebookings(spark, request, tables):
    source = request.getfixturevalue(tables)
    con = duck(source)
    sql = lambda body: con.execute(over_warehouse_tables(body)).fetchall()
    ahead = sql("SELECT flight_id, origin_airport_id, destination_airport_id, flight_date, is_active FROM flights WHERE flight_date > DATE '2025-09-30'")
    seats = {(f, c): int(n or 0) for f, c, n in con.execute(
        "SELECT flight_id, seat_class, seats FROM seat_capacity_feed QUALIFY row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY drop_date DESC) = 1").fetchall()}
    bookings = sql("SELECT booking_id, passenger_id, flight_id, seat_class, booking_date FROM silver_bookings")
    for b in bookings:
        seats[b[2], b[3]] = seats.get((b[2], b[3]), 0) - 1
    route, withdrawn = defaultdict(list), {}
    for f, src, dst, day, active in ahead:
        if active and src and dst:
            route[src, dst].append((f, day))
        elif not active:
            withdrawn[f] = (src, dst, day)
    want = {}
    # all seats prefer the same bookings, so serving these in order gives the one stable plan
    for b, _, f, cabin, booked in sorted(bookings, key=lambda b: (b[4] is None, str(b[4]), b[0])):
        if f in withdrawn:
            src, dst, day = withdrawn[f]
            free = [(abs((d - day).days), d, g) for g, d in route[src, dst] if cabin and seats.get((g, cabin), 0) > 0]
            want[b] = min(free)[2] if free else None
            if free:
                seats[want[b], cabin] -= 1
    rows = rebooking_plan(spark, source).collect()
    assert len(rows) == len(want) and {r.booking_id: r.new_flight_id for r in rows} == want
    assert want


def test_match_with_few_places(spark):
    """All want the same place first; those it turns away fill the next ones in order of priority."""
    applicants = spark.createDataFrame([(f"p{i:03}", "l" if i % 2 else "m", i) for i in range(60)], "applicant string, list string, priority int")
    choices = spark.createDataFrame([(lst, place, rank) for lst, order in (("l", "abcd"), ("m", "acb")) for rank, place in enumerate(order)], "list string, place string, rank int")
    places = spark.createDataFrame([("a", 10), ("b", 7), ("c", 0), ("d", 30)], "place string, hold int")
    got = {r.applicant: r.place for r in deferred_acceptance(applicants, choices, places, TableStore(spark)).collect()}
    left, want = {"a": 10, "b": 7, "c": 0, "d": 30}, {}
    for i in range(60):
        place = next((p for p in ("abcd" if i % 2 else "acb") if left[p]), None)
        if place:
            left[place] -= 1
            want[f"p{i:03}"] = place
    assert got == want
    assert deferred_acceptance(applicants, choices, places.limit(0), TableStore(spark)).count() == 0
