"""License mentions in texts, found through their rarest words.

Every notice of the index has a key phrase that must stand word for word.
Corpus document frequencies tell which words of a phrase are rarest; a text is
looked at closely only if it holds such words.  An index tells in which notices
they stand and where.  Positions in the text, less those in a notice, must agree on
where its phrase starts, and the whole phrase is then verified there.
"""

from __future__ import annotations

import json
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What parts words, once texts are in lower case: ASCII other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Postings count notices in steps of the first number, and places in a text from the second.
NOTICE, START = 2**32, 2**31


class Notice(NamedTuple):
    label: str
    phrase: str  # must stand in full
    wording: str  # what usually stands there, for the score
    base: bool = False


NOTICES = [
    Notice("gpl", "gnu general public license", "licensed under the gnu general public license version", True),
    Notice("apache", "apache license", "licensed under the apache license version 2 0", True),
    Notice("cc-by", "cc by", "licensed under cc by", True),
    Notice("mit", "mit license", "released under the mit license", True),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("epl", "eclipse public license", "under the terms of the eclipse public license"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    """Words in order; the first and the last may be empty.

    Other letters in lower case change no word's extent, since they never part words.
    """
    return F.split(F.lower(F.coalesce(text, F.lit(""))), GAP, -1)


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_weights(docs: DataFrame, notices: list[Notice] = NOTICES) -> dict[str, float]:
    """Inverse document frequency over all of ``docs`` of each word of the notices."""
    words = sorted({w for n in notices for w in f"{n.phrase} {n.wording}".split()})
    present = docs.select(F.explode(F.array_append(F.array_intersect(_words(F.col("text")), _literal(words)), "")).alias("word"))
    found = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}  # one row for each word of the notices
    return {w: log(1 + (1 + found.get("", 0)) / (1 + found.get(w, 0))) for w in words}


def _constant(value: list | dict, kind: str) -> Column:
    """Nested data as one expression, which Spark reads once while it plans."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _rarest_first(phrase: str, weights: dict[str, float]) -> list[str]:
    return sorted(dict.fromkeys(phrase.split()), key=lambda w: (-weights[w], w))


def _postings(notices: list[Notice], weights: dict[str, float], rank: int) -> Column:
    """For each word that is its notice's rarest but ``rank``: in which notices it stands, and where.

    A posting is one number, so that adding a place in a text gives a notice and where it would start there.
    """
    found: dict[str, list[int]] = {}
    for k, notice in enumerate(notices):
        rare = _rarest_first(notice.phrase, weights)
        word = rare[min(rank, len(rare) - 1)]
        found.setdefault(word, []).append(k * NOTICE + START - notice.phrase.split().index(word))
    return _constant(found, "map<string,array<bigint>>")


def _table(notices: list[Notice], weights: dict[str, float]) -> Column:
    """The notices as one literal; ``lead`` is where the phrase begins in the usual wording."""
    rows = []
    for notice in notices:
        phrase, wording = notice.phrase.split(), notice.wording.split()
        lead = next(k for k in range(len(wording)) if wording[k : k + len(phrase)] == phrase)
        rows.append({"label": notice.label, "base": notice.base, "phrase": phrase, "wording": wording, "weights": [weights[w] for w in wording], "lead": lead})
    return _constant(rows, "array<struct<label:string,base:boolean,phrase:array<string>,wording:array<string>,weights:array<double>,lead:int>>")


def _places(notices: list[Notice], weights: dict[str, float]) -> Column:
    """Where the phrases of all notices stand, from ``_hits`` and ``_words``."""
    table = _table(notices, weights)

    def starts(rank: int) -> Column:
        postings = _postings(notices, weights, rank)
        here = lambda h: F.transform(F.coalesce(F.try_element_at(postings, h["word"]), F.array().cast("array<bigint>")), lambda p: p + h["at"])
        return F.flatten(F.transform("_hits", here))

    candidate = lambda key: F.struct(
        F.get(table, F.floor(key / F.lit(NOTICE)).cast("int")).alias("notice"), (F.pmod(key, F.lit(NOTICE)) - START).cast("int").alias("start"))
    stands = lambda c: (c["start"] >= 0) & (F.slice("_words", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["notice"]["phrase"])) == c["notice"]["phrase"])

    def place(c: Column) -> Column:
        notice, total = c["notice"], lambda parts: F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
        there = lambda k: F.get("_words", c["start"] + k - notice["lead"])
        aligned = F.transform(notice["wording"], lambda w, k: F.when(there(k) == w, F.get(notice["weights"], k)).otherwise(0.0))
        return F.struct(
            notice["label"].alias("label"),
            notice["base"].alias("base"),
            (c["start"] - F.when(F.get("_words", F.lit(0)) == "", 1).otherwise(0)).cast("long").alias("at"),
            F.least(total(aligned) / total(notice["weights"]), F.lit(1.0)).alias("score"),
        )

    return F.transform(F.filter(F.transform(F.array_intersect(starts(0), starts(1)), candidate), stands), place)


def license_mentions(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` (label, base, at, score) of every row.

    ``notices`` can be hundreds, since they are data that one expression looks up, not code of their own.

    ``at`` counts words from 0.  A null or empty text has no words and no
    places.  Columns other than ``doc_id`` and ``text`` are not looked at, and
    repeated rows are answered one by one.
    """
    weights = word_weights(docs, notices)
    rare = sorted({_rarest_first(n.phrase, weights)[0] for n in notices})
    anchors = sorted({w for n in notices for w in _rarest_first(n.phrase, weights)[:2]})
    hit = lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))
    none = F.array().cast("array<struct<word:string,at:int>>")
    split = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    held = split.select(
        "*",
        F.when(F.arrays_overlap("_words", _literal(rare)), F.filter(F.transform("_words", hit), lambda h: h.isNotNull()))
        .otherwise(none)
        .alias("_hits"),
    )
    empty_ends = sum((F.when(F.element_at("_words", k) == "", 1).otherwise(0) for k in (1, -1)), F.lit(0))
    places = F.when(F.size("_hits") > 0, _places(notices, weights))
    return held.select(
        "doc_id",
        F.greatest(F.size("_words") - empty_ends, F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<label:string,base:boolean,at:bigint,score:double>>")).alias("places"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its word count, where base phrases stand, and all labels with a score."""
    found = license_mentions(docs)
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["at"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
