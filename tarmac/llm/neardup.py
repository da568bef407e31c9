"""Near-duplicate documents: MinHash bands, verified links and connected components.

1. Every text becomes a set of word shingles, a digest of that set and a
   MinHash signature.  Texts with equal sets form one class, and only its
   least id goes on.
2. Signatures are cut into bands; documents that agree on a band share a
   bucket.  Each bucket links its members to one pivot, never to each other.
3. Links are confirmed on the full shingle sets, and connected components
   join what is linked.
4. Members of a bucket that its largest component lacks may still be linked to
   a member other than the pivot.  Their signatures are compared with those of
   the whole bucket in blocks, and likely links are confirmed as before.

With bands of 4 minima, 32 of them miss a pair at similarity 0.8 with a
chance of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.components import connected_components
from tarmac.llm.sketches import MinHasher, jaccard_at_least, set_digest, shingle_set
from tarmac.llm.tables import in_blocks, stored

BANDS, ROWS = 32, 4
#: Documents whose texts or signatures one task compares at a time.
BLOCK = 1000
#: Standard errors by which a signature may understate a similarity.
DOUBT = 4.0


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` and ``signature`` of every row."""
    hasher = MinHasher(BANDS * ROWS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, shingle_words)
                rows.append((len(shingles), set_digest(shingles), hasher.signature(shingles).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest binary, signature binary")


def band_buckets(classes: DataFrame) -> DataFrame:
    """``band``, ``bucket`` and ``doc_id`` for each band of each signature."""
    width = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])
    return classes.select("doc_id", F.posexplode(bands).alias("band", "bucket"))


def block_of(column: str, blocks: int):
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def confirmed(asked: DataFrame, texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs of ``asked`` whose shingle sets are similar enough, as ``left`` and ``right``.

    ``asked`` has ``left``, ``block``, ``rights`` (ids of ``members`` in that block) and
    ``groups``, what each of them is linked with already: one link to a group is
    enough.  A left text travels once to each block that it is compared with, and a
    block that many ask is copied, so that no task holds more than a few thousand texts.
    """

    def compare(lefts: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        texts_of, sets = dict(zip(there["doc_id"], there["text"])), {}
        links = []
        for left, text, rights, groups in zip(lefts["left"], lefts["left_text"], lefts["rights"], lefts["groups"]):
            own, reached = shingle_set(text, shingle_words), set()
            for right, group in zip(rights, groups):
                if group in reached:
                    continue
                if right not in sets:
                    sets[right] = shingle_set(texts_of[right], shingle_words)
                if jaccard_at_least(own, sets[right], percent):
                    links.append((left, right))
                    reached.add(group)
        return pd.DataFrame(links, columns=["left", "right"], dtype="int64")

    asked, copies = in_blocks(asked, members, "block", 4 * BLOCK, by="left", block="part")
    lefts = asked.join(texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text")), "left")
    return lefts.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInPandas(compare, "left long, right long")


def mixed_buckets(buckets: DataFrame, labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their signatures.

    ``main`` is the bucket's largest component, ``pieces`` the number of parts to cut the bucket in,
    and ``turns`` that for its members outside ``main``.
    A bucket of two has been compared in full.
    """
    placed = buckets.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"), F.max("n").alias("n_main"))
        .where("parts > 1 and n > 2")
        .select("bucket", "main", *[F.ceil(n / BLOCK).cast("int").alias(c) for c, n in (("pieces", F.col("n")), ("turns", F.col("n") - F.col("n_main")))])
    )
    return stored(placed.join(mixed, "bucket").join(classes.select("doc_id", "signature"), "doc_id"), "mixed_buckets")


def asking_and_answering(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members outside their bucket's largest component, and all members, by the ``group`` they meet in.

    Each ``turn`` of a bucket's asking members meets each ``piece`` of the bucket once, and either has about ``BLOCK`` at most.
    """
    asks = F.col("component") != F.col("main")
    rows = members.agg(F.sum(F.col("turns") + F.when(asks, F.col("pieces")).otherwise(0))).first()[0] or 0
    group = F.pmod(F.xxhash64("bucket", "turn", "piece"), F.lit(1 + rows // (4 * BLOCK))).cast("int")
    part = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    outside = members.where(asks).select(*[F.col(c).alias(c) for c in members.columns])
    asking = outside.withColumn("turn", part("turns")).withColumn("piece", every("pieces"))
    answering = members.withColumn("piece", part("pieces")).withColumn("turn", every("turns"))
    return asking.withColumn("group", group), answering.withColumn("group", group)


def remaining_candidates(members: DataFrame, blocks: int, percent: int) -> DataFrame:
    """Likely links across components that share a bucket, in the form ``confirmed`` takes.

    Only members outside the bucket's largest component ask, and they ask each
    piece of the bucket.  The first band on which a pair agrees reports it, the likeliest first.
    """
    outside, everyone = asking_and_answering(members.withColumn("block", block_of("doc_id", blocks)))
    share = percent / 100
    least = share - DOUBT * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def compare(asking: pd.DataFrame, answering: pd.DataFrame) -> pd.DataFrame:
        pieces = dict(list(answering.groupby(["bucket", "turn", "piece"])))
        found = []
        for key, some in asking.groupby(["bucket", "turn", "piece"]):
            if key not in pieces:
                continue
            piece = pieces[key]
            ids, component, block = (piece[c].to_numpy() for c in ("doc_id", "component", "block"))
            signatures = np.frombuffer(b"".join(piece["signature"]), np.uint32).reshape(len(ids), -1)
            in_main, band = component == piece["main"].iloc[0], piece["band"].iloc[0]
            for left, own, signature in zip(some["doc_id"], some["component"], some["signature"]):
                same = signatures == np.frombuffer(signature, np.uint32)
                # of two members outside the main component, the one with the smaller id asks
                similar = same.mean(axis=1)
                at = np.flatnonzero((similar >= least) & (component != own) & (in_main | (ids > left)))
                at = at[same[at].reshape(len(at), BANDS, ROWS).all(axis=2).argmax(axis=1) == band]
                at = at[np.argsort(-similar[at], kind="stable")]
                for b in np.unique(block[at]):
                    in_block = at[block[at] == b]
                    found.append((left, b, ids[in_block].tolist(), component[in_block].tolist()))
        return pd.DataFrame(found, columns=["left", "block", "rights", "groups"])

    return outside.groupBy("group").cogroup(everyone.groupBy("group")).applyInPandas(
        compare, "left long, block int, rights array<long>, groups array<long>"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` holds for
    their sets of ``shingle_words``-word shingles, and ``component_id`` is the
    smallest id that links reach; the document with that id is ``kept``.  A
    text that is null, empty or all white space is linked with nothing.  Rows
    that repeat an id are one document.  A row without an id is kept and has no
    component.  Other columns are not looked at.
    """
    sketches = stored(sketch(docs, shingle_words), "sketches")
    first = Window.partitionBy("digest").orderBy("doc_id")
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select("doc_id", "digest", "signature"),
        "classes",
    )
    bands = band_buckets(classes)
    pivots = (
        bands.groupBy("bucket")
        .agg(F.min_by("doc_id", F.xxhash64("bucket", "doc_id")).alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "pivot")
    )
    buckets = stored(bands.join(pivots, "bucket"), "buckets")
    shared = stored(buckets.select("doc_id").distinct(), "shared_ids")
    texts = stored(docs.select("doc_id", "text").join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shared_texts")
    blocks = 1 + texts.count() // BLOCK
    members = texts.withColumn("block", block_of("doc_id", blocks))

    stars = (
        buckets.where("doc_id <> pivot")
        .groupBy(F.col("pivot").alias("left"), block_of("doc_id", blocks).alias("block"))
        .agg(F.collect_set("doc_id").alias("rights"))
        .withColumn("groups", F.col("rights"))
    )
    links = stored(confirmed(stored(stars, "stars"), texts, members, shingle_words, percent), "confirmed")
    labels = stored(connected_components(links).withColumnRenamed("node", "doc_id"), "labels")
    mixed = mixed_buckets(buckets.drop("pivot"), labels, classes)
    likely = stored(remaining_candidates(mixed, blocks, percent), "likely")
    more = confirmed(likely, texts, members.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi"), shingle_words, percent)
    kin = labels.select(F.col("doc_id").alias("left"), F.col("component").alias("right"))
    labels = connected_components(kin.unionByName(more)).withColumnRenamed("node", "doc_id")

    of_class = classes.join(labels, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    linked = F.expr("n_shingles > 0 and doc_id is not null")
    component = F.when(linked, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.drop("signature").join(of_class, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without the documents that ``near_duplicates`` doesn't keep."""
    verdict = near_duplicates(docs, shingle_words, percent)
    # stored, the ids have a known size: while they are few, Spark leaves the texts where they are
    dropped = stored(verdict.where("not kept").select("doc_id"), "dropped_ids")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
