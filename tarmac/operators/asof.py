"""As-of lookup: the value a key had at a given date.

Events ``(key, at, ...)`` are matched to the latest observation
``(key, obs_date, value)`` dated on or before ``at``.  Both sides are stacked
and a window per key carries the last observation forward, so each key is
sorted once instead of joining every event to every earlier observation.
Callers should pre-aggregate events to one row per ``(key, at)``: a key then
holds at most one row per date on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_lookup(events: DataFrame, observations: DataFrame, key: str, at: str,
                 obs_date: str, values: list[str]) -> DataFrame:
    """Add to each event the ``values`` of the latest observation at or before ``at``.

    A missing observation gives nulls.  A null in an observed value is kept
    (it is not skipped in favour of an older value).
    """
    ev_cols = [c for c in events.columns if c not in (key, at)]
    ev = events.select(
        key, F.col(at).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*ev_cols).alias("_e"), F.lit(None).cast(
            observations.select(F.struct(*values).alias("_o")).schema["_o"].dataType
        ).alias("_o"),
    )
    ob = observations.select(
        key, F.col(obs_date).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(events.select(F.struct(*ev_cols).alias("_e")).schema["_e"].dataType).alias("_e"),
        F.struct(*values).alias("_o"),
    )
    w = Window.partitionBy(key).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = ev.unionByName(ob).withColumn("_last", F.last("_o", ignorenulls=True).over(w))
    return carried.filter(F.col("_side") == 1).select(
        key, F.col("_t").alias(at), *[F.col(f"_e.{c}").alias(c) for c in ev_cols],
        *[F.col(f"_last.{v}").alias(v) for v in values],
    )
