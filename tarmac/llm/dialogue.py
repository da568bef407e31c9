"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation.  Every repair is a derivation: from the end of
a conversation to its start, each step keeps, re-labels or deletes one turn, or
inserts one.  The lightest derivation is found with Knuth's agenda: derived
items wait in order of their weight, and the first that leaves it is final.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: By what has been said so far: whose turn may come next, and what has been said then.
NEXT = {"nothing": {"s": "briefing", "u": "question"}, "briefing": {"u": "question"}, "question": {"a": "answer"}, "answer": {"u": "question"}}
SOUND_ENDS = ("nothing", "answer")
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\f\r"

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
STEPS = "struct<cost:bigint,audit:string,turns:array<struct<row:int,role:string>>>"


def lightest_repair(roles: str, faults: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and turns of the cheapest repair; of equally cheap ones, that whose edits come first as text.

    ``roles`` has the first letter of each turn's role, ``faults`` a letter for its fault: ``b`` (blank) and ``d``
    (duplicate) must be deleted, ``t`` (truncated) costs more if kept.  Edits are K(eep), R(elabel), D(elete) and I(nsert).
    A turn of the result is the row it comes from, or None, and its new role, or None.

    An item ``(n, said)`` stands for the last ``n`` turns, repaired so that they may follow ``said``.
    Items leave the agenda by cost, then by ``n``, then by their first edit.  All that an item can be derived from leaves
    before it, as every edit adds cost or a turn; and as ``said`` and the first edit settle what follows,
    that edit alone decides between equal costs.
    """
    agenda = [(0, 0, "", end, None, None) for end in SOUND_ENDS]
    final = {}
    goal = (len(roles), "nothing")
    while goal not in final:
        cost, n, edit, said, after, role = heappop(agenda)
        if (n, said) in final:
            continue
        final[n, said] = (cost, edit, after, role)
        row = len(roles) - n - 1
        before = [(said_before, r) for said_before, follows in NEXT.items() for r, then in follows.items() if then == said]
        for said_before, r in before:
            if r in ROLES:
                heappush(agenda, (cost + INSERT, n, "I", said_before, (n, said), ROLES[r]))
        if row < 0:
            continue
        heappush(agenda, (cost + DELETE, n + 1, "D", said, (n, said), None))
        if faults[row] in "bd":
            continue
        kept = cost + (UNFINISHED if faults[row] == "t" else 0)
        for said_before, r in before:
            if r == roles[row]:
                heappush(agenda, (kept, n + 1, "K", said_before, (n, said), None))
            elif r in ROLES:
                heappush(agenda, (kept + RELABEL, n + 1, "R", said_before, (n, said), ROLES[r]))

    audit, turns, item = [], [], goal
    while final[item][2] is not None:
        _, edit, after, role = final[item]
        audit.append(edit)
        if edit != "D":
            turns.append((None if edit == "I" else len(roles) - item[0], role))
        item = after
    return final[goal][0], "".join(audit), turns


def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    asked = list(zip(roles, faults))
    found = {pair: lightest_repair(*pair) for pair in set(asked)}  # few patterns make up most conversations
    out = pd.DataFrame([found[pair] for pair in asked], columns=["cost", "audit", "turns"])
    out["turns"] = [[{"row": row, "role": role} for row, role in turns] for turns in out["turns"]]
    return out


def _fault(text: Column, again: Column) -> Column:
    said = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    ended = F.right(said, F.lit(1)).isin(".", "!", "?")
    return F.when(said == "", "b").when(again, "d").when(~ended, "t").otherwise("-")


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text), and each ``conv_id`` of ``conversations``, as repaired.

    Turns are taken in order of ``turn``, nulls first, then of role and text.  Returns per ``conv_id`` the given ``rows``
    with their ``roles`` and ``faults`` as letters, and ``repair``: cost, audit and the ``turns`` that remain, as lines
    ``role:text`` in ``lines``.  A null text is blank and a null role is no speaker's.  A repeated row is a duplicate.
    A conversation without turns stays empty.  Other columns are not looked at.  A conversation is gathered in one row and
    must fit into it (2 GB).
    """
    dealt = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    first = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    numbered = dealt.select("conv_id", F.struct("turn", "role", "text", (first > 1).alias("again")).alias("row"))
    if conversations is not None:
        numbered = numbered.unionByName(conversations.select("conv_id", F.lit(None).cast(numbered.schema["row"].dataType).alias("row")))
    gathered = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    initial = lambda r: F.rpad(F.left(F.coalesce(r["role"], F.lit("")), F.lit(1)), 1, " ")
    coded = gathered.select(
        "*", F.array_join(F.transform("rows", initial), "").alias("roles"),
        F.array_join(F.transform("rows", lambda r: _fault(r["text"], r["again"])), "").alias("faults"),
    )
    mended = coded.withColumn("repair", F.pandas_udf(_repairs, STEPS)("roles", "faults"))
    row = lambda t: F.get("rows", t["row"])
    line = lambda t: F.concat(F.coalesce(t["role"], row(t)["role"]), F.lit(":"), F.coalesce(row(t)["text"], F.lit("")))
    return mended.withColumn("lines", F.transform("repair.turns", line))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and cost, edits and digest of its repair.

    ``gaps`` counts turn numbers missing between the first and the last; ``illegal`` pairs of turns that may not follow each other.
    """
    numbers = F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull())
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    faults = lambda letter: (F.char_length("faults") - F.char_length(F.replace("faults", F.lit(letter), F.lit("")))).cast("long")
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("roles")), lambda i: F.substring(F.col("roles"), i, F.lit(2)))
    wrong = F.filter(F.slice(pairs, 1, F.greatest(F.char_length("roles") - 1, F.lit(0))), lambda p: ~p.isin("su", "ua", "au"))
    return repaired(turns, conversations).select(
        "conv_id", F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        faults("b").alias("blank"), faults("d").alias("duplicate"), faults("t").alias("truncated"),
        F.size(wrong).cast("long").alias("illegal"), "repair.cost", "repair.audit",
        F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256"),
    )
