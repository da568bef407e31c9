"""Benchmark passages in documents, found by a prefix-filtered join of shingles.

A window is ten words in a row of a benchmark item.  For a document to hold a
window it must hold every shingle of it, so one shingle is enough to look for:
the one that is rarest in the documents.  Where that shingle stands, its
offset in the window says where the window would begin; it must fit between
the ends of the document, and is then compared word for word.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.licenses import GAP
from tarmac.llm.tables import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: So many windows are looked for in one pass over the documents: each task holds them in memory, some 200 bytes each.
WINDOWS_IN_A_PASS = 500_000

#: Stands once at the start of every document, so that documents without a window keep a row.
START = 0


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; no words if it is null."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(plain, GAP, -1), "")


def _shingle(words: str, at: Column, size: int) -> Column:
    """A number for the ``size`` words from ``at`` on, fewer if the text ends before."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every different window of ``size`` words, with the ``items`` that hold it; a shorter item is one window."""
    split = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = split.select("item_id", "words", F.explode(starts).alias("start"))
    held = windows.groupBy(F.slice("words", F.col("start") + 1, size).alias("window")).agg(F.collect_set("item_id").alias("items"))
    return held.select(F.monotonically_increasing_id().alias("window_id"), "window", "items")


def _text_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Every shingle of every document with its place ``at``."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    every = [F.transform("words", lambda w, i: _shingle("words", i, size)) for size in sizes]
    shingles = split.select("*", F.concat(F.array(F.lit(START).cast("long")), *every).alias("shingles"))
    # no list is empty; the plain form would make Spark work out every list twice, to filter by its size first
    rows = shingles.select("doc_id", "text_hash", "words", F.posexplode_outer("shingles").alias("place", "shingle"))
    return rows.withColumn("at", F.pmod(F.col("place") - 1, F.greatest(F.size("words"), F.lit(1))))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where each of ``windows`` stands, and one row without a window for every document."""
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())  # at most SHINGLE_WORDS numbers
    offsets = windows.select("window_id", "window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
    # a window shorter than a shingle is one of its own size, since words beyond its end do not count
    parts = stored(offsets.select("*", _shingle("window", F.col("offset"), SHINGLE_WORDS).alias("shingle")), "window_shingles")

    texts = _text_shingles(docs, sizes)
    wanted = F.broadcast(parts.select("shingle").distinct())
    frequency = texts.select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    # windows with a shingle that no document holds cannot occur
    ranked = parts.join(frequency, "shingle", "left").groupBy("window_id", "window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rarest")
    )
    found = ranked.filter("rarest.count > 0").select("window_id", "window", "rarest.offset", "rarest.shingle")
    every = docs.sparkSession.createDataFrame([(None, [], 0, START)], "window_id long, window array<string>, offset int, shingle long")
    sought = F.broadcast(stored(found.unionByName(every), "rarest_shingles"))

    start = F.col("at") - F.col("offset")
    length = F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
    hits = texts.join(sought, (texts["shingle"] == sought["shingle"]) & fits & same)
    return hits.select("doc_id", "text_hash", F.size("words").alias("n_words"), "window_id",
                       F.when(length > 0, F.struct(start.alias("start"), (start + length).alias("end"))).alias("span"))


def benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, the ``spans`` of words that windows of ``items`` cover, and those items' ids.

    Spans count words from 0, ends exclusive, and may overlap; they stand in order.  Null and empty
    texts have no words and no spans; items without words mark nothing, and an item without an id marks words but
    is not listed.  Rows that are equal in ``doc_id`` and ``text`` are one document.
    Other columns are not looked at.
    """
    windows = stored(item_windows(items, window_words), "benchmark_windows")
    passes = max(1, ceil(windows.count() / WINDOWS_IN_A_PASS))
    hits = _occurrences(docs, windows.filter(F.pmod("window_id", F.lit(passes)) == 0))
    for k in range(1, passes):
        hits = hits.unionByName(_occurrences(docs, windows.filter(F.pmod("window_id", F.lit(passes)) == k)))
    document = ["doc_id", "text_hash"]
    found = stored(
        hits.groupBy(*document).agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.collect_set("window_id").alias("windows"),
        ),
        "benchmark_passages",
    )
    held = found.select(*document, F.explode("windows").alias("window_id")).join(windows, "window_id")
    listed = held.select(*document, F.explode("items").alias("item_id")).groupBy(*document).agg(F.collect_set("item_id").alias("item_ids"))
    own = listed.select(F.struct(*document).alias("of"), "item_ids")
    return found.join(own, F.struct(*document).eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "spans", F.coalesce("item_ids", F.array().cast(listed.schema["item_ids"].dataType)).alias("item_ids")
    )


def _covered(spans: Column) -> Column:
    """How many words the spans cover together."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    add = lambda done, s: F.struct(
        F.greatest(done["to"], s["end"]).alias("to"),
        (done["n"] + F.greatest(s["end"] - F.greatest(done["to"], s["start"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(spans, start, add, lambda done: done["n"])


def benchmark_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how many of its words stand in benchmark passages, and a digest of the items concerned."""
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    hit = _covered(F.col("spans"))
    return benchmark_passages(docs, items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
