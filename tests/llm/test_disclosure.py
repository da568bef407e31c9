"""Terms that reveal an identifier, against a plain Python version that compares every pair; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from math import log

from tarmac.llm.privacy import REACH, revealing_terms, row_key, sanitised

MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def words(text):
    return {w.lower() for w in re.findall(r"[^\W\d_]{3,}", MAIL.sub(" ", text))}


def expected(texts, threshold=0.95, contexts=3):
    holders, terms, seen, beside = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(set)
    for i, text in enumerate(texts):
        for t in words(text):
            terms[t].add(i)
        for m in MAIL.finditer(text):
            holders[m[0]].add(i)
            seen[m[0]] += 1
            before, after = text[max(0, m.start() - REACH):m.start()], text[m.end():m.end() + REACH]
            whole = re.sub(r"^[^\W\d_]+", "", before) if m.start() > REACH else before
            cut = re.sub(r"[^\W\d_]+$", "", after) if m.end() + REACH < len(text) else after
            for t in words(f"{whole}\n{cut}"):
                beside[m[0], t].add((before, after))
    n, hidden = len(texts), defaultdict(set)
    for e, rows in holders.items():
        for t in terms:
            both = rows & terms[t]
            if seen[e] < contexts or not both or log(n * len(both) / (len(rows) * len(terms[t]))) / log(n / len(rows)) < threshold:
                continue
            if len({frozenset(words(texts[i])) for i in both}) >= contexts or len(beside[e, t]) >= contexts:
                for i in both:
                    hidden[i].add(t)
    return dict(hidden)


def test_hidden_terms_equal_those_of_every_pair(spark):
    pick = random.Random(5)
    people = [(f"name{chr(97 + i)}", f"kin{chr(97 + i)}", f"p{i}@mail.example.org") for i in range(12)]
    plain = [f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    texts = []
    for i in range(400):
        text = pick.choices(plain, k=pick.randint(1, 25))
        for name, kin, mail in pick.choices(people, k=pick.choice((0, 0, 1, 3))):
            text[pick.randint(0, len(text)):0] = [mail, name] if pick.random() < 0.95 else [mail]
            text += [kin] * (pick.random() < 0.9)
        texts.append(" ".join(text))
    texts += [texts[0]] * 3 + [" and ".join(["solo@mail.example.org hermit", *plain[:k]]) for k in (1, 9)]
    texts.append(". ".join(f"lone@mail.example.org recluse {w} {w} {w} {w}" for w in plain[:5]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = docs.select("doc_id", row_key().alias("row_key"))
    got = {r.doc_id: set(r.hidden) for r in revealing_terms(docs, 0.95, 3).join(keys, "row_key").collect()}
    assert got == expected(texts) and len(got) > 100


def test_long_lists_of_addresses_and_names(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in f"{i:04}")
    entries = [f"q{letters(i)} u{i}@mail.example.org" for i in range(1_000)]
    lists = [f"list {version}: {', '.join(entries)}" for version in ("one", "two", "three")]
    docs = spark.createDataFrame(list(enumerate(lists + ["plain then text"] * 200)), "doc_id long, text string")
    found = revealing_terms(docs, 0.95, 3).collect()
    assert [len(r.hidden) for r in found] == [1_001] * 3  # each name, and "list"
