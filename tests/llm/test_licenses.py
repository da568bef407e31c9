"""The license index against a plain search for every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from tarmac.llm.licenses import NOTICES, Notice, license_mentions, license_report


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, notices):
    """``(label, base, at)`` of every place where a phrase stands."""
    there, found = words(text), Counter()
    for n in notices:
        phrase = n.phrase.split()
        found.update((n.label, n.base, k) for k in range(len(there)) if there[k : k + len(phrase)] == phrase)
    return found


def check(rows, texts, notices):
    for row in rows:
        assert Counter((p.label, p.base, p.at) for p in row.places) == by_hand(texts[row.doc_id], notices)
        assert all(0 < p.score <= 1 for p in row.places)


def test_hundreds_of_notices(spark):
    # made-up notices over few words, so that they overlap, repeat words and share their rarest ones
    draw = random.Random(4)
    some = lambda least, most: " ".join(draw.choice("abcdefghij") + draw.choice("xyz") for _ in range(draw.randint(least, most)))
    notices = [Notice(f"n{k}", phrase := some(1, 3), f"{some(0, 4)} {phrase} {some(0, 30)}", k % 2 == 0) for k in range(300)]
    texts = [None, "", "- ", *[f"{draw.choice(['', '('])}{some(1, 60)}." for _ in range(150)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(license_mentions(docs, notices).collect(), texts, notices)


def test_labels_and_scores_of_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    check(license_mentions(docs).collect(), texts, NOTICES)
    for r in license_report(docs).collect():
        found = by_hand(texts[r.doc_id], NOTICES)
        assert r.labels == ",".join(sorted({label for label, _, _ in found}))
        assert r.n_words == len(words(texts[r.doc_id])) and (r.score > 0) == bool(found)


def test_the_whole_wording_scores_one(spark):
    docs = spark.createDataFrame([(1, f"Then: {NOTICES[4].wording}, x"), (2, NOTICES[4].phrase)], "doc_id long, text string")
    whole, part = (r.score for r in license_report(docs).orderBy("doc_id").collect())
    assert part < whole == 1
