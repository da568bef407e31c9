"""Encoding, languages, archives, mixing and vector search on made-up rows, odd ones included."""

from __future__ import annotations

import io
import math
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import archives, encoding, graph_search, language, mixing, topk

TEXTS = [
    None, "", " ", "\n\nx", "a \n\n x  ", "It's 12,000 é　ñ 🙂🙂\t\tdon't!!", "<|endoftext|>", "a<|endoftext|> b\n<|endoftext|>",
    "  leading  and trailing  ", "\r\n\r\n \x0b\x0c.", "word" * 5000, "long text " * 20000, "no\x00nul\x7f",
]


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choice(" \n\t'saé🙂.1 ") for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    tokens = encoding.encoded(docs)
    for r in tokens.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in encoding.decoded(tokens).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encoding.encoded(docs.limit(0)).count() == 0


def test_language_of_held_out_rows(spark):
    words = {"aa": "kato meri suno lira", "bb": "zwif grol hepf brux", None: "kato"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=8)), lang) for i, lang in enumerate(["aa", "bb"] * 60 + [None])]
    odd = [(900, None, "aa"), (901, "123 ² !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.language_report(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert any(r.held_out for r in got.values())
    assert language.with_language(docs).count() == len(rows)
    assert {r.doc_id: r.lang for r in language.with_language(docs).collect()} == {i: lang or "aa" for i, _, lang in rows}
    assert language.with_language(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(rows + odd)
    assert {r.lang_pred for r in language.predicted(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_archives_give_back_every_payload(spark, scratch_dir):
    rows = [(1, "u\n1", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 10), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    written = archives.write_archives(pages, f"{scratch_dir}/packages")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in archives.read_archives(written).collect()}
    assert got == {
        1: ("revisit", 2, 4, None), 2: ("response", None, 4, b"same"), 3: ("revisit", 4, 0, None), 4: ("response", None, 0, b""),
        5: ("response", None, 20, ("é" * 10).encode()),
    }
    assert archives.archive_round_trip(pages.limit(0)).count() == 0


def test_archives_keep_long_page_ids(spark):
    last = 2**53 + 3
    pages = spark.createDataFrame([(last - 2, "u", "same"), (last, "u", "same"), (2**62 + 1, "u", "other")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in archives.archive_round_trip(pages).collect()} == {last - 2: last, last: None, 2**62 + 1: None}


def test_package_directories():
    class File(io.BytesIO):
        def size(self):
            return len(self.getbuffer())

    raw = File()
    with zipfile.ZipFile(raw, "w") as made:
        made.comment = b"a comment"
        for k in range(70000):  # more members than the plain end record can count
            made.writestr(f"m{k}", f"{k}")
        made.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    package = archives.Package(raw)
    assert len(package.members) == 70001 and package.content("m69999") == b"69999"
    with pytest.raises(ValueError):
        package.start("packed")


def test_mix_keeps_all_and_keeps_to_its_limit(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else f"s{i % 30}") for i in range(3000)] + [(5000, None, None), (5001, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("share", F.lit(1))
    times = Counter(r.doc_id for r in mixing.mixing_schedule(docs.where("source is not null"), max_repeats=2.0).collect())
    assert set(times) == set(range(3000)) and set(times.values()) <= {1, 2}
    assert sum(times[i] for i in range(0, 3000, 10)) > 550 and all(times[i] == 1 for i in range(3000) if i % 10)
    mix = mixing.mixing_schedule(docs.where("source is not null"), entropy_share=0.9, budget_tokens=30000).collect()
    tokens = Counter()
    for r in mix:
        tokens[r.source] += r.n_tokens
    total = sum(tokens.values())
    assert abs(total / 30000 - 1) < 0.05
    assert abs(-sum(n / total * math.log(n / total) for n in tokens.values()) / math.log(len(tokens)) - 0.9) < 0.03
    assert mixing.mixed(docs, max_repeats=1e9).columns == docs.columns
    assert mixing.mixing_schedule(docs.limit(0)).count() == 0


def made_up_vectors(spark):
    draw = np.random.default_rng(2)
    near = draw.normal(size=(6, 8))
    rows = [(i, (near[i % 6] + draw.normal(size=8) * 0.4) * (1 + i % 3)) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(60)]  # copies
    odd = [(900, None), (901, [float("nan")] * 8), (902, [0.0] * 8), (950, [None] + [1.0] * 7)]
    return rows, spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows] + odd, "vec_id long, vector array<double>")


def answers(rows, k, every):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % every == 0:
            order = sorted((-s, int(n)) for s, n in zip(vectors @ v, ids) if n != i)[:k]
            out[i] = [(n, -s) for s, n in order]
    return out


def group_sizes(monkeypatch, module):
    """Numbers of queries in the groups that ``module`` makes from now on."""
    sizes, split = [], module.in_blocks

    def noted(queries, there, key, size):
        asked, copies = split(queries, there, key, size)
        sizes.extend(r["count"] for r in asked.groupBy(key, "block").count().collect())
        return asked, copies

    monkeypatch.setattr(module, "in_blocks", noted)
    return sizes


def test_exact_top_k_equals_all_products(spark):
    rows, vectors = made_up_vectors(spark)
    whole = vectors.where(topk.usable(F.col("vector"))).select("vec_id", topk.whole_steps(F.col("vector"), 256).alias("vector"))
    got = {}
    for r in topk.top_products(whole, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = [(i, np.floor(np.asarray(v) * 256)) for i, v in rows] + [(902, np.zeros(8))]
    assert got == answers(exact, 5, 50)
    assert topk.top_products(whole.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    vectors = [(1, [1, 2]), (2, [1, 2]), (3, [1, 2]), (4, [3, 0]), (5, [0, 1, 1]), (6, [2, 2, 2])]
    rows = spark.createDataFrame(vectors * 3, "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.top_products(rows, F.col("vec_id").isin(1, 5), k=3).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 5), (1, 2, 3, 5), (1, 3, 4, 3), (5, 1, 6, 4)]
    near = graph_search.nearest_neighbours(rows, F.col("vec_id").isin(1, 5), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in near] == got


def test_no_task_of_the_exact_search_gets_all_queries(spark, monkeypatch):
    monkeypatch.setattr(topk, "ASKED", 50)
    sizes = group_sizes(monkeypatch, topk)
    rows, vectors = made_up_vectors(spark)
    whole = vectors.where(topk.usable(F.col("vector"))).select("vec_id", topk.whole_steps(F.col("vector"), 256).alias("vector"))
    got = {}
    for r in topk.top_products(whole, F.lit(True)).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = [(i, np.floor(np.asarray(v) * 256)) for i, v in rows] + [(902, np.zeros(8))]
    assert got == answers(exact, 5, 1)
    assert sizes and max(sizes) < 100


def test_graph_search_finds_the_nearest(spark):
    rows, vectors = made_up_vectors(spark)
    want, got = answers(rows, 20, 20), {}
    for r in graph_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert sum(len({n for n, _ in want[q]} & set(got[q])) for q in want) >= 0.95 * 20 * len(want)
    assert graph_search.nearest_neighbours(vectors.where("vec_id > 2000"), F.lit(True)).count() == 0


def test_no_task_of_the_graph_search_gets_all_queries(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "ASKED", 50)
    sizes = group_sizes(monkeypatch, graph_search)
    rows, vectors = made_up_vectors(spark)
    want, got = answers(rows, 20, 1), {}
    for r in graph_search.nearest_neighbours(vectors, F.lit(True)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert sizes and max(sizes) < 100


def test_stages_keep_the_columns_of_documents(spark):
    rows = [(i, f"some text number {i} by a{i}@b.example.org", "en", "s", 9) for i in range(12)] + [(50, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(1) for c in ("blocks", "mix_pass", "mix_source", "row")})  # names that the stages use themselves
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == set(range(12)) and texts[3].endswith("[EMAIL]")
