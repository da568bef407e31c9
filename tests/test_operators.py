"""Core operators on small hand-built rows, odd cases included."""

from __future__ import annotations

from datetime import date, timedelta, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    age_bracket,
    completed_years,
    flight_duration_min,
    is_overnight,
    normalize_time,
    strict_date,
)
from tarmac.operators.forecast import weekday_profile_forecast
from tarmac.operators.graph import bfs_hops
from tarmac.operators.events import first_receipt, insert_if_absent
from tarmac.operators.snapshot import current_state, merge_snapshot

SNAP = "drop_date date, k string, a string, b string"
STATE = ("k string, a string, b string, is_active boolean, deleted_date date, "
         "insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
D0, D1, D2, D3 = date(2025, 8, 31), date(2025, 9, 1), date(2025, 9, 2), date(2025, 9, 3)


def _run(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, 6, 0, 0)


def _state_rows(df):
    return sorted(tuple(r) for r in df.select("k", "a", "b", "is_active", "deleted_date",
                                              "insert_timestamp", "update_timestamp").collect())


SNAPSHOTS = [
    # k1 stays, and its b is set to null on D2 (a null overwrites).
    (D0, "k1", "x", "1"), (D1, "k1", "x", "1"), (D2, "k1", "x", None), (D3, "k1", "y", None),
    # k2 vanishes on D1 and returns on D3 with new values.
    (D0, "k2", "p", "2"), (D3, "k2", "q", "3"),
    # k3 appears late and vanishes for good.
    (D1, "k3", "m", "4"), (D2, "k3", "m", "4"),
    # k4 is only in the initial drop.
    (D0, "k4", "z", None),
]


def test_merge_snapshot_cases(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP)
    state = spark.createDataFrame([], STATE)
    for d in (D0, D1, D2, D3):
        snap = snaps.filter(F.col("drop_date") == F.lit(d)).drop("drop_date")
        state = merge_snapshot(state, snap, "k", ["a", "b"], d).drop("change").cache()
    got = _state_rows(state)
    assert got == [
        ("k1", "y", None, True, None, _run(D0), _run(D3)),
        ("k2", "q", "3", True, None, _run(D0), _run(D3)),
        ("k3", "m", "4", False, D3, _run(D1), _run(D3)),
        ("k4", "z", None, False, D1, _run(D0), _run(D1)),
    ]


def test_current_state_equals_drop_by_drop_merges(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SNAP)
    for last in (D0, D1, D2, D3):
        state = spark.createDataFrame([], STATE)
        for d in (D0, D1, D2, D3):
            if d > last:
                break
            snap = snaps.filter(F.col("drop_date") == F.lit(d)).drop("drop_date")
            state = merge_snapshot(state, snap, "k", ["a", "b"], d).drop("change").cache()
        assert _state_rows(current_state(snaps, "k", ["a", "b"], last)) == _state_rows(state), last


def test_current_state_fails_on_a_repeated_key(spark):
    snaps = spark.createDataFrame([(D0, "A", "1", "1"), (D0, "A", "2", "1")], SNAP)
    with pytest.raises(PySparkException):
        current_state(snaps, "k", ["a", "b"], D0, D0).collect()


def test_merge_change_labels(spark):
    state = spark.createDataFrame(
        [("k1", "x", "1", True, None, _run(D0), _run(D0)), ("k2", "p", "2", False, D1, _run(D0), _run(D1)),
         ("k3", "m", "3", True, None, _run(D0), _run(D0))], STATE)
    snap = spark.createDataFrame([("k1", "x", "1"), ("k2", "p", "2"), ("k5", "n", None)], "k string, a string, b string")
    got = {r["k"]: r["change"] for r in merge_snapshot(state, snap, "k", ["a", "b"], D2).collect()}
    assert got == {"k1": "touched", "k2": "reactivated", "k3": "deactivated", "k5": "new"}


@pytest.mark.parametrize("rows", [
    [("k1", "x", "1"), ("k1", "x", "1")],
    [(None, "x", "1")],
])
def test_merge_fails_on_repeated_or_null_key(spark, rows):
    state = spark.createDataFrame([], STATE)
    snap = spark.createDataFrame(rows, "k string, a string, b string")
    with pytest.raises(PySparkException):
        merge_snapshot(state, snap, "k", ["a", "b"], D0).collect()


def test_first_receipt_keeps_earliest_drop_then_least_row(spark):
    rows = spark.createDataFrame(
        [
            (D2, "b1", "late copy"), (D1, "b1", "zz first"), (D1, "b1", "aa first"),
            (D1, "b2", None), (D1, "b2", "v"),
            (D3, "b3", "only"), (D3, "b3", "only"),
        ],
        "drop_date date, booking_id string, v string",
    )
    got = sorted(tuple(r) for r in first_receipt(rows, "booking_id", ["v"]).collect())
    assert got == [("b1", "aa first", D1), ("b2", None, D1), ("b3", "only", D3)]


def test_insert_if_absent_first_write_wins(spark):
    target = spark.createDataFrame([("b1",)], "booking_id string")
    incoming = spark.createDataFrame(
        [(D2, "b1", "changed"), (D2, "b2", "new"), (D2, "b2", "new"), (D1, "b3", "other drop")],
        "drop_date date, booking_id string, v string",
    )
    got = [tuple(r) for r in insert_if_absent(target, incoming, "booking_id", ["v"], D2).collect()]
    assert got == [("b2", "new", _run(D2), _run(D2))]


def test_strict_dates_accept_missing_zeros_and_fail_on_garbage(spark):
    df = spark.createDataFrame([("3/4/1990",), ("29/02/2000",), (None,)], "t string")
    got = [r[0] for r in df.select(strict_date("t", "d/M/yyyy", "birth_date")).collect()]
    assert got == [date(1990, 4, 3), date(2000, 2, 29), None]
    bad = spark.createDataFrame([("31/02/1990",)], "t string")
    with pytest.raises(PySparkException):
        bad.select(strict_date("t", "d/M/yyyy", "birth_date")).collect()


def test_times_durations_and_overnight(spark):
    df = spark.createDataFrame(
        [("08:15", "10:45"), ("23:30", "01:10"), ("10:00:50", "10:01:10"), ("07:00", "07:00"), (None, "09:00")],
        "dep string, arr string",
    )
    got = [tuple(r) for r in df.select(
        normalize_time("dep"), flight_duration_min("dep", "arr"), is_overnight("dep", "arr")).collect()]
    assert got == [
        ("08:15:00", 150, False), ("23:30:00", 100, True), ("10:00:50", 1, False), ("07:00:00", 0, False),
        (None, None, None),
    ]


def test_completed_years_and_brackets(spark):
    ref = date(2025, 9, 30)
    df = spark.createDataFrame(
        [(date(2007, 9, 30),), (date(2007, 10, 1),), (date(2000, 2, 29),), (None,), (date(1960, 1, 1),)],
        "b date",
    )
    got = [tuple(r) for r in df.select(completed_years("b", ref).alias("age"))
           .select("age", age_bracket("age")).collect()]
    assert got == [(18, "18-24"), (17, "<18"), (25, "25-34"), (None, "65+"), (65, "65+")]


def test_forecast_follows_the_weekdays_of_a_null_series(spark):
    last = date(2025, 9, 28)  # a Sunday
    rows = [(None, last - timedelta(days=7 * k), 4) for k in range(4)] + [("a", last - timedelta(days=6), 8)]
    counts = spark.createDataFrame(rows, "airline string, day date, n long")
    got = {(r.airline, r.weekday): r.forecast for r in weekday_profile_forecast(counts, "airline", "day", "n", last).collect()}
    assert got[(None, "Sunday")] == 4.0 and got[("a", "Monday")] == 2.0
    assert sum(got.values()) == 6.0


def test_hops_follow_a_path_to_its_end(spark):
    edges = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(12)], "src string, dst string")
    assert {r.node: r.hops for r in bfs_hops(edges, "n0").collect()} == {f"n{k}": k for k in range(13)}
