"""Exact top-k inner products by buckets of vector length.

Candidates are grouped by length.  Every query first meets the longest ones; its
k-th best product there is a bound that later answers must reach.  A bucket
whose length times the query's falls short of the bound is never visited.  In the
others the bound becomes a local threshold on the cosine: if it is steep,
candidates whose largest query coordinates cannot reach it are pruned, else
those that are too short.  What is left is verified exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.tables import in_blocks, stored

#: Vectors in a bucket, and length classes for each doubling of the length.
BUCKET, CLASSES = 4000, 8
#: Queries that one task compares with a bucket at a time.
ASKED = 2000
#: Local cosine threshold from which coordinates prune, and how many of them.
STEEP, COORDINATES = 0.3, 3
#: Relative slack of bounds against rounding.
SLACK = 1e-9


def whole_steps(vector: Column, step: int) -> Column:
    """Each component as the number of whole ``1 / step`` in it."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * step))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def _best(query: np.ndarray, own: int, bound: float | None, ids, vectors, lengths, units, k: int):
    """Up to k best (product, id) among candidates sorted from long to short."""
    size = float(np.linalg.norm(query))
    keep = slice(None)
    if bound is not None and bound > 0 and size > 0:
        steep = bound * (1 - SLACK) / (size * max(float(lengths[0]), 1e-300))
        if steep >= STEEP:
            steep, unit = min(steep, 1.0), query / size
            keep = np.ones(len(ids), bool)
            for c in np.argsort(-np.abs(unit))[:COORDINATES]:
                middle, reach = unit[c] * steep, np.sqrt(max(0.0, (1 - steep**2) * (1 - unit[c] ** 2)))
                # a unit vector within the cosine has this coordinate between both ends
                keep &= (units[:, c] >= middle - reach - 1e-6) if unit[c] > 0 else (units[:, c] <= middle + reach + 1e-6)
        else:
            keep = slice(0, int(np.searchsorted(-lengths, -bound * (1 - SLACK) / size, side="right")))
    left, names = vectors[keep], ids[keep]
    if size * float(lengths[0]) < 2**53:
        products = (left.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    else:
        products = left @ query
    other = names != own
    names, products = names[other], products[other]
    order = np.lexsort((names, -products))[:k]
    return products[order], names[order]


def _searched(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Best products of each query of a bucket with the candidates of that bucket."""

    def run(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        there = there.sort_values(["length", "vec_id"], ascending=[False, True])
        found = []
        for width, same in there.groupby(there["vector"].str.len(), sort=False):
            vectors, lengths, ids = np.stack(same["vector"]), same["length"].to_numpy(), same["vec_id"].to_numpy()
            units = vectors / np.maximum(lengths, 1e-300)[:, None]
            for own, query, bound in zip(asked["query_id"], asked["query"], asked["bound"]):
                if len(query) == width:
                    scores, names = _best(np.asarray(query), own, None if pd.isna(bound) else bound, ids, vectors, lengths, units, k)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": names, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked, copies = in_blocks(queries.select("query_id", "query", "bound", F.col("bucket").alias("bucket")), candidates, "bucket", ASKED)
    return asked.groupBy("bucket", "block").cogroup(copies.groupBy("bucket", "block")).applyInPandas(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers.  Every other row is a
    candidate; ties go to the smaller id.  Rows with a null id, a null vector or a null
    component take no part, and vectors meet only those of their own width.  Repeated rows count once; of different
    vectors with one id, each is a candidate and any one may ask.  Products must fit 64 bits.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = rows.select("vec_id", "vector", length.alias("length"), is_query.alias("asks"))
    # of equal vectors only the k + 1 smallest ids can be in an answer
    copies = Window.partitionBy("vector").orderBy("vec_id")
    level = F.coalesce(F.floor(F.log2("length") * CLASSES), F.lit(-(10**6)))
    first = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
    once = first.withColumn("before", F.lag("vec_id").over(copies)).where("before is null or before != vec_id").drop("before")
    able = stored(once.withColumn("level", level), "candidates")
    levels = able.groupBy("level").agg(F.ceil(F.count("*") / BUCKET).alias("pieces"))
    name = F.xxhash64("level", "piece")
    placed = stored(
        able.join(levels, "level").withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces")).withColumn("bucket", name).drop("asks", "copy"),
        "length_buckets",
    )
    buckets = placed.groupBy("bucket").agg(F.max("length").alias("longest"), F.count("*").alias("n"))
    queries = stored(rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length")).dropDuplicates(["query_id"]), "queries")
    head = buckets.orderBy(F.desc("longest"), "bucket").limit(1).select("bucket").collect()
    if not head:
        return queries.select("query_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    first = F.lit(head[0]["bucket"])
    seeds = _searched(queries.withColumn("bucket", first).withColumn("bound", F.lit(None).cast("double")), placed.where(F.col("bucket") == first), k)
    bounds = seeds.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    asked = queries.join(bounds.select("query_id", F.col("least").cast("double").alias("bound")), "query_id", "left")
    # each query visits the buckets that can still reach its bound; buckets are few
    visits = asked.join(buckets, F.col("bound").isNull() | (F.col("query_length") * F.col("longest") * (1 + SLACK) >= F.col("bound")))
    found = _searched(visits, placed, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
