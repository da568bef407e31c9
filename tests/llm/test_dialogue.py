"""Repaired conversations against a search through all edits."""

from __future__ import annotations

from itertools import product
from random import Random

from tarmac.llm.dialogue import lightest_repair, repair_report, repaired


def every_repair(roles, faults, limit):
    """All edits that give a sound conversation, as (cost, edits), with at most ``limit`` turns inserted."""
    sound = {"", "ua", "sua", "uaua", "suaua", "uauaua", "suauaua"}
    found, rows = [], list(zip(roles, faults))

    def go(i, out, cost, audit, left):
        if not any(s.startswith(out) for s in sound):
            return
        if i == len(rows) and out in sound:
            found.append((cost, audit))
        if left:
            for r in "ua":
                go(i, out + r, cost + 3, audit + "I", left - 1)
        if i < len(rows):
            role, fault = rows[i]
            go(i + 1, out, cost + 4, audit + "D", left)
            if fault not in "bd":
                more = 3 * (fault == "t")
                go(i + 1, out + role, cost + more, audit + "K", left)
                for r in "ua":
                    go(i + 1, out + r, cost + more + 3, audit + "R", left)

    go(0, "", 0, "", limit)
    return min(found)


def test_lightest_repair_is_the_least_of_all():
    random = Random(3)
    cases = [("".join(r), "-" * n) for n in range(4) for r in product("sua", repeat=n)]
    cases += [("".join(random.choices("suax", k=n)), "".join(random.choices("--bdt", k=n))) for n in (3, 4, 4, 4) * 40]
    for roles, faults in cases:
        assert lightest_repair(roles, faults)[:2] == every_repair(roles, faults, 3), (roles, faults)


def test_long_conversation():
    cost, audit, turns = lightest_repair("ua" * 20000 + "u", "-" * 40001)
    assert (cost, audit, len(turns)) == (3, "K" * 40001 + "I", 40002)


def test_odd_turns(spark):
    # made-up turns
    rows = [
        (1, None, "user", "Hi.", 0), (1, 1, "assistant", "Yes?", 0), (1, 1, "assistant", "Yes?", 0), (1, 5, "user", None, 0),
        (2, 0, None, "Who?", 0), (2, 1, "assistant", "Me. \n", 0), (3, 0, "", "  ", 0), (None, 0, "user", "A", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows int")
    others = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    lines = {r.conv_id: r.lines for r in repaired(turns, others).collect()}
    assert lines == {1: ["user:Hi.", "assistant:Yes?"], 2: ["user:Who?", "assistant:Me. \n"], 3: [], 4: [], None: []}
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(turns, others).collect()}
    assert got[1] == (3, 1, 1, 0, 1, 8, "KKDD") and got[2] == (0, 0, 0, 0, 1, 3, "RK")
    assert got[3] == (0, 1, 0, 0, 0, 4, "D") and got[4] == (0, 0, 0, 0, 0, 0, "") and got[None] == (0, 0, 0, 1, 0, 4, "D")
    assert repair_report(turns.limit(0)).count() == 0
