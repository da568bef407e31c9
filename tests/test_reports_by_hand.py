"""Reports over a few made-up feed rows, against rows worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tarmac.plans import jobs, publish, reports
from tarmac.sources.feeds import AIRPORT_FEED, BOOKING_FEED, FLIGHT_FEED, INITIAL_DROP, LAST_DROP, PASSENGER_EN_FEED, PASSENGER_FR_FEED

DAY = date(2025, 9, 1)
FLIGHT_1 = ("F1", "X1", "X", "A", "B", "2025-09-20", "23:30", "01:15", "jet")
FLIGHT_2 = ("F2", "X2", "X", "B", "A", "2025-09-20", "08:00", "10:30", "jet")
#: F2 vanishes after the first drop, F9 is in no drop, and B1 comes again with another amount.
ROWS = {
    AIRPORT_FEED: [(d, "A", "AAA", "North", "Town", "Land") for d in (INITIAL_DROP, LAST_DROP)],
    FLIGHT_FEED: [(INITIAL_DROP, *FLIGHT_1), (INITIAL_DROP, *FLIGHT_2), (LAST_DROP, *FLIGHT_1)],
    PASSENGER_EN_FEED: [(LAST_DROP, "P1", "Jo", "Doe", "Male", "NL", "jo@example.org", "2000-09-30", "2025-01-01")],
    PASSENGER_FR_FEED: [(LAST_DROP, "P2", "Al", "Roe", "Femme", "FR", "al@example.org", "1/10/2007", "01/02/2025")],
    BOOKING_FEED: [
        (DAY, "B1", "P1", "F1", "A", "Economy", "100.00", "EUR", "2025-09-01", "Web"),
        (DAY, "B2", "P1", "F2", "B", "Economy", "10.01", "USD", "2025-09-01", "Web"),
        (DAY, "B3", "P2", "F1", "A", "First", "50.00", "CHF", "2025-09-01", "App"),
        (DAY, "B4", None, "F9", None, None, "25.00", "GBP", "2025-09-01", "App"),
        (LAST_DROP, "B1", "P1", "F1", "A", "Economy", "999.00", "EUR", "2025-09-01", "Web"),
    ],
}
EXPECTED = {
    "revenue_by_month_currency": [("2025-09", "CHF", 1, 50.0), ("2025-09", "EUR", 1, 100.0), ("2025-09", "GBP", 1, 25.0), ("2025-09", "USD", 1, 10.01)],
    "top_airlines_by_revenue": [("X", 3, 109.21)],
    "seat_class_share": [("Economy", 2, 50.0), ("First", 1, 25.0), (None, 1, 25.0)],
    "bookings_by_weekday": [(1, "Monday", 4)],
    "daily_bookings": [(DAY, 4)],
    "avg_flight_duration": [("X", 1, 105.0, 1.8)],
    "revenue_by_age_bracket": [("25-34", 2, 109.21, 54.61), ("<18", 1, None, None)],
}


@pytest.fixture()
def source(spark, scratch_dir):
    for feed, rows in ROWS.items():
        schema = ", ".join(["drop_date date", *[f"{c} string" for c in feed.columns], "file_name string"])
        spark.createDataFrame([(*r, f"{feed.file_base}_{r[0]}.csv") for r in rows], schema).write.parquet(f"{scratch_dir}/{feed.table}.parquet")
    return scratch_dir


def test_reports_from_feeds_and_from_stored_tables(spark, source):
    root = f"{source}/warehouse"
    jobs.warehouse_backfill(spark, source, root=root)
    for name, expected in EXPECTED.items():
        report = getattr(reports, name)
        assert [tuple(r) for r in report(spark, source).collect()] == expected
        stored = report(spark, source, root=root)
        assert [tuple(r) for r in stored.collect()] == expected
        assert not [f for f in stored.inputFiles() if "_feed.parquet" in f]
    with pytest.raises(ValueError):
        reports.daily_bookings(spark, source, as_of=DAY, root=root)


def test_daily_revenue_rounds_a_tie_up(spark, source):
    got = {tuple(r)[:5] for r in publish.agg_revenue_daily_airline(spark, source).collect()}
    assert got == {(DAY, None, 1, 29.0, 29.0), (DAY, "X", 3, 109.21, 54.61)}
