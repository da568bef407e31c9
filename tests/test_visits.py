"""Visits read from a stream equal those of a plain Python version, however the events arrive."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.plans.storage import TableStore
from tarmac.streaming.jobs import user_sessions
from tarmac.streaming.visits import VisitStream

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
PAUSE = timedelta(minutes=30)


def by_hand(events):
    of_user, found = defaultdict(list), set()
    for event, ts, user, kind in events:
        if ts is not None and user is not None:
            of_user[user].append((ts, event, kind))
    for user, rows in of_user.items():
        rows.sort(key=lambda r: r[0])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] < PAUSE:
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            found.add((user, run[0][0], run[-1][0], len({r[1] for r in run}), len({r[1] for r in run if r[2] == "purchase"})))
    return found


def rows_of(df):
    rows = [tuple(r) for r in df.select("user_id", "session_start", "session_end", "events", "purchases").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_late_events_in_many_batches_and_a_restart(spark, scratch_dir):
    draw = random.Random(3)
    start = datetime(2024, 1, 1)
    # made-up events: user 1 has most of them, times repeat, some rows lack a user or a time
    events = [
        (draw.randrange(900), None if draw.random() < 0.02 else start + timedelta(minutes=draw.choice([5, 10, 30]) * draw.randrange(400)),
         draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice(["purchase", "view", "Purchase", None]))
        for _ in range(1500)
    ]
    events += events[:50]
    source, store = f"{scratch_dir}/events", TableStore(spark, f"{scratch_dir}/visits")
    for part in (events[:400], events[400:800]):
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(source)
    VisitStream(spark, store).run(source, files_per_batch=1)
    assert rows_of(VisitStream(spark, store).visits()) == by_hand(events[:800])
    spark.createDataFrame(events[800:], SCHEMA).write.mode("append").parquet(source)
    VisitStream(spark, store).run(source)
    assert rows_of(VisitStream(spark, store).visits()) == by_hand(events)


def test_a_pause_of_exactly_half_an_hour_ends_a_visit(spark, scratch_dir):
    at = lambda minutes: datetime(2024, 1, 1, 12, 10) + timedelta(minutes=minutes)
    events = [(1, at(0), 7, "view"), (2, at(30), 7, "purchase"), (3, at(59), 7, "view"), (3, at(100), 7, "view")]
    spark.createDataFrame(events, SCHEMA).write.parquet(f"{scratch_dir}/events")
    stream = VisitStream(spark, TableStore(spark, f"{scratch_dir}/visits"))
    stream.run(f"{scratch_dir}/events")
    assert rows_of(stream.visits()) == {(7, at(0), at(0), 1, 0), (7, at(30), at(59), 2, 1), (7, at(100), at(100), 1, 0)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_table(spark, request, tables):
    source = request.getfixturevalue(tables)
    events = spark.read.parquet(f"{source}/events.parquet").select("event_id", "ts", "user_id", "event_type").collect()
    assert rows_of(user_sessions(spark, source)) == by_hand([tuple(e) for e in events])
