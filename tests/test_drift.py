"""Drift of booking amounts against exact distributions."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tarmac.plans.drift import CRITICAL, AmountWatch, amount_drift_by_drop
from tarmac.plans.storage import TableStore

SCHEMA = "drop_date date, currency string, amount string"
START = date(2025, 8, 31)


def exact(rows):
    """``(drop, currency) -> (rows, rows before, distance)`` of rows whose amount is a number."""
    of, found = defaultdict(lambda: defaultdict(list)), {}
    for drop, currency, amount in rows:
        of[currency][drop].append(float(amount))
    for currency, drops in of.items():
        before = []
        for drop in sorted(drops):
            now, before = sorted(drops[drop]), sorted(before)
            gaps = [abs(bisect_right(now, x) / len(now) - bisect_right(before, x) / len(before)) for x in {*now, *before}] if before else [None]
            found[drop, currency] = (len(now), len(before), max(gaps))
            before = before + now
    return found


def check(got, expected):
    assert len(got) == len(expected)
    for drop, currency, rows, before, distance, shifted in got:
        n, earlier, gap = expected[drop, currency]
        assert (rows, before) == (n, earlier)
        if gap is None:
            assert distance is None and shifted is None
        else:
            assert abs(distance - gap) <= 0.02
            assert shifted == (distance > CRITICAL * (1 / n + 1 / earlier) ** 0.5)


@pytest.mark.parametrize("tables", ["sf001", "sf01", "odd"])
def test_whole_feed(spark, request, tables):
    source = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{source}/booking_feed.parquet").filter("try_cast(amount as double) is not null").select("drop_date", "currency", "amount")
    check([tuple(r) for r in amount_drift_by_drop(spark, source).collect()], exact([tuple(r) for r in rows.collect()]))


def test_amounts_in_cents_are_flagged_without_the_older_drops(spark, scratch_dir):
    draw = random.Random(5)
    # made-up amounts: the drop of day 6 comes in cents, GBP pauses for days, a few amounts are no numbers
    rows = [
        (START + timedelta(days=day), currency, f"{draw.lognormvariate(5, 1) * (100 if day == 6 else 1):.2f}")
        for day in range(9) for currency in ("EUR", None, "GBP") if currency != "GBP" or day in (0, 8) for _ in range(3000)
    ]
    feed = spark.createDataFrame(rows + [(START, "EUR", bad) for bad in ("", "n/a", "NaN", "12d", None)], SCHEMA)
    for day in (3, 5, 6, 6, 8):
        # what was judged before is not there to be read again
        last = TableStore(spark, scratch_dir).loaded_through(AmountWatch.table)
        left = feed if last is None else feed.filter(feed.drop_date > last)
        AmountWatch(TableStore(spark, scratch_dir)).judge(left, START + timedelta(days=day))
    got = [tuple(r) for r in AmountWatch(TableStore(spark, scratch_dir)).verdicts().collect()]
    check(got, exact(rows))
    flagged = {(r[0], r[1]) for r in got if r[5] and r[4] > 0.5}
    assert flagged == {(START + timedelta(days=6), "EUR"), (START + timedelta(days=6), None)}
