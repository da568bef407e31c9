"""Identity links against all pairs, and on made-up people."""

from __future__ import annotations

import unicodedata
from datetime import date
from itertools import combinations

import pytest

from tarmac.plans.passengers import identity_links, passenger_identity_links
from tarmac.plans.reference_sql import over_warehouse_tables
from tarmac.plans.storage import TableStore

from .helpers import duck


def plain(name):
    return None if name is None else "".join(c for c in unicodedata.normalize("NFD", name.strip().lower()) if not unicodedata.combining(c))


def alike(a, b):
    if a is None or b is None:
        return False
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def must_and_may(people):
    """Pairs that have to be linked, and those that may be."""
    must, may = set(), set()
    rows = sorted((p[0], plain(p[1]), plain(p[2]), p[3], p[4] and p[4].lower(), p[5]) for p in people)
    for a, b in combinations(rows, 2):
        birth, mail, nation = (a[i] is not None and a[i] == b[i] for i in (3, 4, 5))
        if birth or mail:
            names = alike(a[1], b[1]) and alike(a[2], b[2])
            if names and birth and (nation or mail):
                must.add((a[0], b[0]))
            if names + birth + mail >= 2:
                may.add((a[0], b[0]))
    return must, may


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_links_of_given_passengers(spark, request, tables):
    source = request.getfixturevalue(tables)
    people = duck(source).execute(over_warehouse_tables(
        "SELECT passenger_id, first_name, last_name, birth_date, email, nationality FROM passengers")).fetchall()
    must, may = must_and_may(people)
    rows = passenger_identity_links(spark, source).collect()
    got = {(r[0], r[1]) for r in rows}
    assert len(got) == len(rows) and must <= got <= may
    assert all(0.5 <= r.match_score <= 1 for r in rows)


def test_planted_pairs(spark):
    """Made-up people: one in ten has a second account with a slip in it; others share names or birth dates."""
    firsts, lasts = ["Anna", "Bruno", "Chloé", "Dmitri", "Élodie", "Farid"], ["Martin", "Keller", "Dubois", "Rossi", "Novak", "Lindqvist", "Okafor"]
    born = lambda i: date(1950 + i % 50, 1 + i % 12, 1 + i % 28)
    people = [(f"p{i:04}", firsts[i % 6], lasts[i % 7], born(i % 97), f"m{i}@x.example", ["FR", "DE", None][i % 3]) for i in range(600)]
    planted = {(f"p{i:04}", f"q{i:04}") for i in range(0, 600, 10)}
    people += [(f"q{i:04}", f" {plain(firsts[i % 6]).upper()}", lasts[i % 7][:-1], born(i % 97), f"M{i}@x.example" if i % 20 else None, ["FR", "DE", None][i % 3])
               for i in range(0, 600, 10)]
    people += [("r1", None, None, None, None, None), ("r2", None, None, None, None, None), ("r3", "", "", born(1), None, "FR")]
    frame = spark.createDataFrame(people, "passenger_id string, first_name string, last_name string, birth_date date, email string, nationality string")
    must, may = must_and_may(people)
    got = {(r[0], r[1]): r[2] for r in identity_links(frame, TableStore(spark)).collect()}
    assert must <= set(got) <= may
    assert all(got.get(p, 0) > 0.9 for p in planted if int(p[0][1:]) % 20)
    assert identity_links(frame.limit(0), TableStore(spark)).count() == 0
