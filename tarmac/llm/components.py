"""Connected components of a graph given as links, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(least, "high")
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every linked node.

    ``links`` has the columns ``left`` and ``right``; null ends, links of a
    node with itself and repeated links add nothing.  Both steps only shrink
    neighbourhoods to stars, so no node's links are ever gathered in one
    task; each round is written, and the rounds end when nothing changes.
    """
    now = stored(
        links.where("left <> right")
        .select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
        .distinct(),
        "links",
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = now.agg(mark).first()[0]
    while before[0]:
        now = stored(_small_star(_large_star(now)), "links")
        after = now.agg(mark).first()[0]
        if after == before:
            break
        before = after
    ends = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.unionByName(now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
