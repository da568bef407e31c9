"""The anonymous booking extract against the fact and the rule on rare traits."""

from __future__ import annotations

import re

import pytest

from tarmac.plans.operations import anonymous_booking_extract
from tarmac.plans.reference_sql import over_warehouse_tables

from .helpers import assert_same_rows, duck

#: Each booking with its passenger's id in place of the token.
EXTRACT = """
, known AS (
  SELECT passenger_id, nationality, age_bracket,
         count(*) OVER (PARTITION BY nationality, age_bracket) AS alike
  FROM dim_passenger WHERE passenger_id IN (SELECT passenger_id FROM fact)
)
SELECT strftime(f.booking_date, '%Y-%m'), f.seat_class, f.booking_channel, f.currency, CAST(f.eur AS DOUBLE),
       k.nationality, k.age_bracket, f.passenger_id
FROM fact AS f LEFT JOIN known AS k ON f.passenger_id = k.passenger_id AND k.alike >= 5
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_extract_hides_passengers(spark, request, scratch_dir, tables):
    source = request.getfixturevalue(tables)
    got = [tuple(r) for r in anonymous_booking_extract(spark, source, root=scratch_dir).collect()]
    expected = duck(source).execute(over_warehouse_tables(EXTRACT)).fetchall()
    assert_same_rows([r[:-1] for r in got], [r[:-1] for r in expected])
    bookings = lambda rows: sorted(str(sorted(map(str, group))) for group in by_last(rows).values())
    assert bookings(got) == bookings(expected)  # one token for each passenger
    assert all(t is None or re.fullmatch("[0-9a-f]{64}", t) for *_, t in got)


def by_last(rows):
    groups = {}
    for *values, who in rows:
        groups.setdefault(who, []).append(values)
    return groups
