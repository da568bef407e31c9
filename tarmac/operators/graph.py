"""Graph algorithms as iterated DataFrame joins.

Nodes and edges are DataFrames; each step is a join and an aggregation, and
lineage is cut with reliable checkpoints in the session's checkpoint folder
so that long iterations neither grow the plan nor depend on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.storage import ensure_checkpoint_dir

# Key of the helper node that carries the rank of nodes without out-links.
_SINK = "\u0000sink"


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_check: int = 10,
) -> DataFrame:
    """PageRank with uniform teleport and uniform spreading of dangling rank.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and a positive
    ``weight``.  Returns ``(node, score)`` with scores summing to 1, iterated
    until the total absolute change of one step is below ``tolerance``.

    The rank held by nodes without out-links is routed through one helper
    node: each such node links to it with probability 1 and it links to
    every node with probability ``1 / N``.  Every step is then one join of
    the ranks with a fixed table of weighted links, and the fixed point is
    exactly the PageRank vector.  The helper node carries one step's delay,
    which changes the path to the fixed point but not the fixed point.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").checkpoint()
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    base = (1.0 - damping) / n_nodes
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = edges.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("weight") / F.col("_w")).alias("q")
    )
    dangling = nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(_SINK).alias("dst"), F.lit(1.0).alias("q")
    )
    spread = nodes.select(F.lit(_SINK).alias("src"), F.col("node").alias("dst"),
                          F.lit(damping / n_nodes).alias("q"))
    table = links.unionByName(dangling).unionByName(spread).checkpoint()
    teleport = nodes.select("node", F.lit(base).alias("r")).unionByName(
        spark.createDataFrame([(_SINK, 0.0)], "node string, r double")
    ).checkpoint()

    ranks = nodes.select("node", F.lit(1.0 / n_nodes).alias("r")).unionByName(
        spark.createDataFrame([(_SINK, 0.0)], "node string, r double")
    )

    def step(r: DataFrame) -> DataFrame:
        moved = r.join(table, r["node"] == table["src"]).select(
            F.col("dst").alias("node"), (F.col("r") * F.col("q")).alias("r")
        )
        return moved.unionByName(teleport).groupBy("node").agg(F.sum("r").alias("r"))

    while True:
        current = ranks
        for _ in range(steps_per_check - 1):
            current = step(current)
        last = step(current)
        change = last.join(current.select("node", F.col("r").alias("_prev")), "node").select(
            "node", "r", F.abs(F.col("r") - F.col("_prev")).alias("_d")
        ).checkpoint()
        delta = change.filter(F.col("node") != _SINK).agg(F.sum("_d")).first()[0]
        ranks = change.select("node", "r")
        if delta < tolerance:
            break
    return ranks.filter(F.col("node") != _SINK).select("node", F.col("r").alias("score"))


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest edges from ``source`` to every reachable node.

    ``edges`` has ``src`` and ``dst``.  Each round expands the frontier by
    one join and drops nodes already reached; the loop ends when a round
    finds nothing new.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    links = links.checkpoint()
    reached = spark.createDataFrame([(source, 0)], "node string, hops int")
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (
            frontier.join(links, frontier["node"] == links["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached
