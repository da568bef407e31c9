"""Spelling variants on made-up words; neighbours against all pairs."""

from __future__ import annotations

from itertools import combinations

from tarmac.llm.spelling import neighbours, spelling_variants


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a in cut if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1


def test_neighbours_equal_all_pairs(spark):
    # made-up words with equal letters in a row, ties and every place of an edit
    words = {"aaaaaaa": 3, "aaaaaaaa": 9, "aabaaaa": 9, "baaaaaa": 1, "aaaaaab": 2, "abcdefg": 5, "abcdefgh": 5, "bcdefgh": 5,
             "abdcefg": 7, "abcdéfg": 5, "xabcdefg": 4, "abccdefg": 6, "abcdfg": 2, "zzzzzzzz": 1}
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if differ_by_one(a, b):
            near[a].add(b)
            near[b].add(a)
    want = {(w, len(v), min((-words[x], x) for x in v)) for w, v in near.items() if v}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {(r.word, r.n_near, (r.less, r.near)) for r in neighbours(frame).collect()} == want


def test_forms_lead_to_a_root(spark):
    # made-up misspellings
    text = "colourful " * 200 + "colourfull " * 20 + "colorfull COLORFULL; " + "é" * 9 + " short short " + "colour×ful" + "x" * 50000
    docs = spark.createDataFrame([(1, text, 2), (2, None, 0), (3, "", 0), (4, "é" * 9, 1)], "doc_id long, text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "colourful": (None, "colourful", 200, 1, None),
        "colourfull": ("colourful", "colourful", 20, 2, 200),
        "colorfull": ("colourfull", "colourful", 2, 1, 20),
        "é" * 9: (None, "é" * 9, 2, 0, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
