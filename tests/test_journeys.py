"""Journeys and route sequences against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.plans.journeys import booked_flights, continuations, frequent_sequences, journey_demand, journeys
from tarmac.plans.reference_sql import over_warehouse_tables
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse

from .helpers import duck

SCHEMA = "passenger_id string, flight_id string, src string, dst string, departure timestamp_ntz, arrival timestamp_ntz"
BOOKED = """
    SELECT DISTINCT b.passenger_id, flight_id, origin_airport_id, destination_airport_id, flight_date + CAST(departure_time AS TIME),
           flight_date + CAST(arrival_time AS TIME) + to_days(CAST(CAST(arrival_time AS TIME) < CAST(departure_time AS TIME) AS INTEGER))
    FROM silver_bookings b JOIN flights f USING (flight_id) WHERE b.passenger_id IS NOT NULL"""


def journeys_by_hand(rows):
    of, found = defaultdict(list), []
    for passenger, flight, src, dst, leaves, lands in rows:
        of[passenger].append((leaves, flight, src, dst, lands))
    for passenger, flights in of.items():
        touched, landed = [], None
        for leaves, _, src, dst, lands in sorted(flights):
            if touched and touched[-1] == src and dst not in touched and timedelta() <= leaves - landed <= timedelta(days=1):
                touched.append(dst)
            else:
                touched = [src, dst]
                found.append((passenger, touched))
            landed = lands
    return Counter((p, t[0], t[-1], len(t) - 1) for p, t in found)


def sequences_by_hand(rows, least):
    """All frequent sequences, grown by one route at a time."""
    of = defaultdict(list)
    for passenger, _, src, dst, leaves, _ in rows:
        of[passenger].append((leaves, f"{src}>{dst}"))
    grown, found = {(): {p: datetime.min for p in of}}, set()
    while grown:
        longer = defaultdict(dict)
        for sequence, ends in grown.items():
            for passenger, end in ends.items():
                for leaves, route in of[passenger]:
                    if leaves > end:
                        known = longer[*sequence, route]
                        known[passenger] = min(leaves, known.get(passenger, leaves))
        grown = {s: ends for s, ends in longer.items() if len(ends) >= least}
        found |= {(",".join(s), len(s), len(ends)) for s, ends in grown.items()}
    return found


def made_up(seed):
    """Few passengers, airports and times, so that flights connect, return, repeat and depart together."""
    draw = random.Random(seed)
    rows = []
    for k in range(700):
        src, dst = draw.sample("ABCD", 2)
        leaves = datetime(2025, 9, 1) + timedelta(hours=6 * draw.randrange(200))
        rows.append((f"P{draw.choice([0, draw.randrange(12)])}", f"F{k}", src, dst, leaves, leaves + timedelta(hours=draw.choice([2, 6, 12]))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_journeys_of_made_up_flights(spark, seed):
    rows = made_up(seed)
    got = Counter(tuple(r) for r in journeys(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == journeys_by_hand(rows)
    assert max(r[3] for r in got) > 2


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_demand_of_whole_tables(spark, request, tables):
    source = request.getfixturevalue(tables)
    rows = [r for r in duck(source).execute(over_warehouse_tables(BOOKED)).fetchall() if None not in r]
    expected = defaultdict(list)
    for (passenger, src, dst, flights), n in journeys_by_hand(rows).items():
        expected[src, dst] += [(passenger, flights)] * n
    got = {(r[0], r[1]): tuple(r)[2:] for r in journey_demand(spark, source).collect()}
    assert got == {k: (len(v), sum(f > 1 for _, f in v), sum(f for _, f in v), len({p for p, _ in v})) for k, v in expected.items()}
    assert sum(v[2] for v in got.values()) == len(rows)


def test_sequences_of_made_up_flights(spark, scratch_dir):
    rows = made_up(3)
    got = {tuple(r) for r in frequent_sequences(spark.createDataFrame(rows, SCHEMA), TableStore(spark, scratch_dir), 5).collect()}
    assert got == sequences_by_hand(rows, 5)
    assert max(legs for _, legs, _ in got) > 2
    assert not frequent_sequences(spark.createDataFrame(rows, SCHEMA), TableStore(spark, scratch_dir), 500).collect()


def test_sequences_of_whole_tables(spark, sf001, scratch_dir):
    rows = [r for r in duck(sf001).execute(over_warehouse_tables(BOOKED)).fetchall() if None not in r[:5]]
    got = {tuple(r) for r in frequent_sequences(booked_flights(Warehouse(spark, sf001)), TableStore(spark, scratch_dir), 20).collect()}
    assert got == sequences_by_hand(rows, 20)


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_continuations_of_a_popular_route_are_counted_in_parts(spark, group_rows):
    rows = [(s, 40, f"P{p}", [7, 8] if p % 2 else [8]) for s in (1, 2) for p in range(40)] + [(3, 4, f"P{p}", [9]) for p in range(4)]
    reached = spark.createDataFrame(rows, "sequence int, passengers long, passenger_id string, later array<int>")
    got = {tuple(r) for r in continuations(reached, len(rows), 5, group_rows).collect()}
    assert got == {(1, 7, 20), (1, 8, 40), (2, 7, 20), (2, 8, 40)}
