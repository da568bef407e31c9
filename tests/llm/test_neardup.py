"""Near-duplicate components against all pairs compared by hand."""

from __future__ import annotations

import random
import re

from tarmac.llm import neardup
from tarmac.llm.components import connected_components
from tarmac.llm.neardup import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(size, len(words))
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def made_up_rows():
    """Texts made up for the test: a large family of edited copies, exact copies and odd rows."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(9999)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(5, "One two"), (6, "one\ttwo "), (7, "one"), (8, "ONE"), (9, None), (10, ""), (11, " \n"), (12, "É one"), (13, "é one")]
    return rows + [(20 + k, " ".join(f"y{draw.randrange(9999)}" for _ in range(30))) for k in range(20)]


def test_components_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, signature string, bucket int")
    for size, percent in ((2, 80), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
        assert got == plain_components(rows, size, percent)


def test_members_of_a_large_bucket_meet_once_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 50)
    members = spark.sql("select id doc_id, 7L bucket, id component, 0L main, 12 pieces, 12 turns from range(600)")
    asking, answering = neardup.asking_and_answering(members)
    for side in (asking, answering):
        assert max(r["count"] for r in side.groupBy("group").count().collect()) < 12 * 50
    met = asking.select("group", "turn", "piece", "doc_id").join(answering.select("group", "turn", "piece", "component"), ["group", "turn", "piece"])
    assert met.count() == met.select("doc_id", "component").distinct().count() == 599 * 600


def test_components_with_small_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 10)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 5, 80).collect()}
    assert got == plain_components(rows, 5, 80)


def test_kept_rows_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (2, "a b c", 8), (2, "a b c", 8), (None, "a b c", 9), (3, None, None)], "doc_id long, text string, kept int")
    assert sorted(r.kept or 0 for r in drop_near_duplicates(docs).collect()) == [0, 7, 9]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "left long, right long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
