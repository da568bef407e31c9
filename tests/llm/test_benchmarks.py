"""Benchmark passages against a plain search, on made-up and odd rows."""

from __future__ import annotations

import re
from hashlib import sha256

from tarmac.llm import benchmarks
from tarmac.llm.benchmarks import benchmark_report

from ..helpers import as_bag

PASSAGE = "On the far side of the hill there stood a small white house with a red door"
ITEMS = [(1, PASSAGE), (2, "of the"), (3, "Zebra"), (4, None), (5, "..."), (6, PASSAGE), (7, "red door on the far side"), (None, "white house"),
         (10, "a b a b a b a b a b a b"), (11, "never seen anywhere in these texts at all by anyone so far")]
TEXTS = [
    None, "", "-", "zebra", "ZEBRA zébra zebra.", PASSAGE.upper(), f"Well, {PASSAGE}; {PASSAGE}!",
    " ".join(PASSAGE.split()[:9]), " ".join(PASSAGE.split()[3:13]) + " and more", "a b " * 40, "b a b a b a b a b a b",
    "kK of the of the", ("filler words here " * 4000) + PASSAGE, "red door\non the  far side of",
]


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows_of(items):
    """Every window with the ids of its items."""
    found = {}
    for item_id, item in items:
        parts = words(item)
        for i in range(max(len(parts) - 10, 0) + 1 if parts else 0):
            found.setdefault(tuple(parts[i : i + 10]), set()).add(item_id)
    return found


def by_hand(doc_id, text, windows):
    own, hit, found = words(text), set(), set()
    for size in {len(w) for w in windows}:
        for j in range(len(own) - size + 1):
            items = windows.get(tuple(own[j : j + size]))
            if items:
                hit |= set(range(j, j + size))
                found |= items - {None}
    digest = sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return doc_id, len(own), len(hit), len(found), digest, bool(hit)


def tables(spark):
    docs = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(None, "zebra", "x", 0)]
    items = spark.createDataFrame([(i, t, "y") for i, t in ITEMS], "item_id long, text string, words string")
    return spark.createDataFrame(docs + docs[3:4], "doc_id long, text string, window string, start int"), items, docs


def test_passages_equal_a_plain_search(spark):
    frame, items, docs = tables(spark)
    assert as_bag(benchmark_report(frame, items).collect()) == as_bag(by_hand(i, t, windows_of(ITEMS)) for i, t, _, _ in docs)


def test_several_passes_find_the_same(spark, monkeypatch):
    frame, items, docs = tables(spark)
    monkeypatch.setattr(benchmarks, "WINDOWS_IN_A_PASS", 12)
    assert as_bag(benchmark_report(frame, items).collect()) == as_bag(by_hand(i, t, windows_of(ITEMS)) for i, t, _, _ in docs)


def test_given_tables(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    own = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: tuple(r) for r in benchmark_report(docs, items).collect()}
    given = windows_of(items.collect())
    assert all(got[i] == by_hand(i, t, given) for i, t in own)


def test_empty_tables(spark):
    frame, items, docs = tables(spark)
    assert benchmark_report(frame.limit(0), items).count() == 0
    assert not any(r.contaminated for r in benchmark_report(frame, items.limit(0)).collect())
