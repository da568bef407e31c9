"""Distributed statistics: exact medians, approximate quantiles and distinct counts.

``group_median`` finds an exact median per group without ever holding a
group in one task.  A mergeable quantile sketch first narrows each group's
middle to a thin band of values; only the distinct values inside the band
(plus one count of everything below it) take part in the final ranking.
The band is guaranteed by the sketch's rank error, and the job fails rather
than answer if the ranks were ever to fall outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import fail_when


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    return j.drop(*[f"_r_{k}" for k in keys])


def group_median(rows: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (nulls ignored).

    The median of an even count is the mean of the two middle values.
    Returns ``keys`` + ``median`` with the type of ``value`` widened by one
    decimal when it is a decimal.
    """
    x = rows.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    band = 3.0 / accuracy
    stats = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - band), min(1.0, 0.5 + band)], accuracy).alias("_b"),
    ).select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    j = null_safe_join(x, stats, keys)
    zone = F.when(F.col("_x") < F.col("_lo"), -1).when(F.col("_x") > F.col("_hi"), 1).otherwise(0)
    counted = j.groupBy(*keys, "_n", zone.alias("_zone"), F.when(zone == 0, F.col("_x")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*keys).orderBy("_zone", "_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_cum", F.sum("_c").over(w))
    k1 = ((F.col("_n") + 1) / 2).cast("long")
    k2 = (F.col("_n") / 2).cast("long") + 1

    def at(k: Column) -> Column:
        hit = (F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k)
        return F.when(hit, fail_when(F.col("_zone") != 0, "median fell outside its sketch band", F.col("_v")))

    picked = ranked.groupBy(*keys).agg(F.max(at(k1)).alias("_a"), F.max(at(k2)).alias("_b"))
    return picked.select(*keys, ((F.col("_a") + F.col("_b")) / 2).alias("median"))



def hll_sketch(value: str, lg_k: int = 14) -> Column:
    """A mergeable HyperLogLog sketch of the distinct values of ``value``."""
    return F.hll_sketch_agg(value, lg_k)


def hll_merge_estimate(sketch: str) -> Column:
    """Union sketches and estimate the distinct count of the union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).cast("double")
