"""Approximate nearest neighbours by inner product, on robust-pruned graphs of shards.

Vectors are dealt to shards.  In each shard, greedy searches from an entry point
propose neighbours for every vector, and relaxed distance pruning keeps diverse
ones: a candidate goes if a kept neighbour is closer to it by a factor.  A
query runs a beam search on every shard's graph, and the best answers of all
shards are merged.  All searches of a block advance together.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.tables import in_blocks, stored
from tarmac.llm.topk import usable

SHARD = 5000
#: Neighbours of a node, beam width, nodes expanded at once, factor of the pruning, passes over the nodes.
DEGREE, BEAM, EXPAND, RELAX, PASSES = 32, 64, 4, 1.2, 2
#: Searches that advance together, and queries that one task runs on a shard.
TOGETHER, ASKED = 256, 2000


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that gives all the same length, so that distance ranks as inner product."""
    squares = (vectors**2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query and their squared distances, nearest first; -1 and infinity where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    squares = (points**2).sum(axis=1)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # node -1 stands for none

    def distance(nodes: np.ndarray) -> np.ndarray:
        return squares[nodes] - 2 * np.einsum("qkd,qd->qk", points[nodes], queries)

    ids = np.tile(entries, (n, 1))
    seen[rows, ids] = True
    far = distance(ids)
    done = np.zeros(ids.shape, bool)
    while True:
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, done = (np.take_along_axis(x, order, 1) for x in (ids, far, done))
        waiting = np.where(done | np.isinf(far), np.inf, far)
        next_at = np.argsort(waiting, axis=1, kind="stable")[:, :EXPAND]
        live = ~np.isinf(np.take_along_axis(waiting, next_at, 1))
        if not live.any():
            return np.where(np.isinf(far), -1, ids), far + (queries**2).sum(axis=1)[:, None]
        done[rows, next_at] = True
        near = np.where(live[:, :, None], graph[ids[rows, next_at]], -1).reshape(n, -1)
        near = np.sort(near, axis=1)
        new = ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        ids = np.hstack([ids, near])
        far = np.hstack([far, np.where(new, distance(near), np.inf)])
        done = np.hstack([done, ~new])


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of each node out of its row of candidates, then the nearest of the others."""
    own = points[nodes]
    there = points[candidates]
    far = ((there - own[:, None]) ** 2).sum(axis=2)
    far[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    there = points[candidates]
    squares = (there**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    same = (candidates[:, :, None] == candidates[:, None, :]) & np.tri(candidates.shape[1], k=-1, dtype=bool)
    far[same.any(axis=2)] = np.inf
    valid, kept, alive = ~np.isinf(far), np.zeros(far.shape, bool), ~np.isinf(far)
    rows = np.arange(len(nodes))
    for _ in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[rows[some], pick[some]] = True
        alive &= ~(some[:, None] & (RELAX**2 * between[rows, pick] <= far))
        alive[rows, pick] = False
    rank = np.where(kept, 0, np.where(valid, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(candidates, order, 1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def entry_points(points: np.ndarray, count: int = 16) -> np.ndarray:
    """The node nearest the centre, and others each far from those before."""
    chosen = [int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())]
    far = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        far[chosen] = -1
    return np.array(chosen)


def build_graph(points: np.ndarray, seed: int = 1) -> np.ndarray:
    """Neighbours of each node, -1 where it has fewer than ``DEGREE``."""
    n, draw = len(points), np.random.default_rng(seed)
    graph = np.full((n, DEGREE), -1)
    if n > 1:
        random = draw.integers(0, n - 1, (n, min(DEGREE, n - 1)))
        graph[:, : random.shape[1]] = random + (random >= np.arange(n)[:, None])
    entries = entry_points(points)
    for _ in range(PASSES):
        order = draw.permutation(n)
        for k in range(0, n, TOGETHER):
            block = order[k : k + TOGETHER]
            found, _ = beam_search(points, graph, entries, points[block], BEAM)
            graph[block] = robust_prune(points, block, np.hstack([found, graph[block]]), DEGREE)
            _link_back(points, graph, block)
    return graph


def _link_back(points: np.ndarray, graph: np.ndarray, block: np.ndarray) -> None:
    """Offer each node of the block to its neighbours as a neighbour."""
    source, target = np.repeat(block, DEGREE), graph[block].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    offered = np.full((len(nodes), counts.max(initial=1)), -1)
    offered[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    for k in range(0, len(nodes), TOGETHER):
        some = slice(k, k + TOGETHER)
        width = counts[some].max(initial=1)
        graph[nodes[some]] = robust_prune(points, nodes[some], np.hstack([graph[nodes[some]], offered[some, :width]]), DEGREE)


def graph_index(vectors: DataFrame, k: int) -> DataFrame:
    """``shard``, ``node``, ``vector``, ``ids`` and ``neighbours`` of every distinct vector.

    ``ids`` are those of the rows with that vector: the k + 1 smallest, as no others can be in an
    answer of k.  ``vectors`` has ``vec_id`` and ``vector``, all usable.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(
        vectors.withColumn("copy", F.dense_rank().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")),
        "distinct_vectors",
    )
    shards = max(1, ceil(distinct.count() / SHARD))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graphs = []
        for _, same in rows.groupby(rows["vector"].str.len()):  # one graph for each width, nodes counted from 0
            graph = build_graph(lifted(np.stack(same["vector"]).astype(np.float64)))
            graphs.append(same.assign(node=np.arange(len(same)), neighbours=list(graph.astype(np.int32))))
        return pd.concat(graphs)[["shard", "node", "vector", "ids", "neighbours"]]

    schema = "shard int, node int, vector array<double>, ids array<long>, neighbours array<int>"
    return stored(dealt.groupBy("shard").applyInPandas(build, schema), "graphs")


def _search_shard(k: int, beam: int):
    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
        widths = shard.groupby(shard["vector"].str.len())
        found = [_searched(asked[asked["query"].str.len() == width], same, k, beam) for width, same in widths]
        return pd.concat([none, *(f for part in found for f in part)])

    return search


def _searched(asked: pd.DataFrame, shard: pd.DataFrame, k: int, beam: int) -> list[pd.DataFrame]:
    """Answers of a graph to the queries of its width."""
    if asked.empty:
        return []
    shard = shard.sort_values("node")
    vectors, graph = np.stack(shard["vector"]), np.stack(shard["neighbours"]).astype(np.int64)
    points, ids, queries = lifted(vectors), shard["ids"].to_numpy(), np.stack(asked["query"])
    entries, found = entry_points(points), []
    flat = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    for at in range(0, len(queries), TOGETHER):
        nodes, _ = beam_search(points, graph, entries, flat[at : at + TOGETHER], beam)
        for own, query, near in zip(asked["query_id"].iloc[at:], queries[at:], nodes):
            near = near[near >= 0]
            scores = (vectors[near] * query).sum(axis=1)
            counts = [len(ids[i]) for i in near]
            names, scores = np.concatenate(ids[near]), np.repeat(scores, counts)
            names, scores = names[names != own], scores[names != own]
            best = np.lexsort((names, -scores))[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": names[best], "score": scores[best]}))
    return found


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = 2 * BEAM) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the k nearest found for each row of ``queries``.

    ``queries`` has ``query_id`` and ``query``; a row of the index with a query's own id is no answer to it.
    """
    last = index.agg(F.max("shard")).first()[0] or 0
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))  # every query asks every shard
    asked, copies = in_blocks(asked, index, "shard", ASKED)
    found = asked.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInPandas(_search_shard(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest rows found for each row of ``vectors`` that ``is_query`` picks.

    Rows with a null id take no part, nor do vectors that are null or zero or hold a null or a
    number that is not finite.  Vectors meet only those of their own width.  Repeated rows count once; other columns are not looked at.
    """
    own = F.transform("vector", lambda x: x.cast("double"))
    able = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    rows = able.select("vec_id", own.alias("vector"), is_query.alias("asks"))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["query_id"])
    return nearest(graph_index(rows.select("vec_id", "vector"), k), queries, k)
