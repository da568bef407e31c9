"""Connections in time: the earliest arrival at every place with each useful number of rides."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.storage import TableStore


def earliest_arrivals(rides: DataFrame, source: str, start: datetime, transfer: timedelta, store: TableStore) -> DataFrame:
    """``place``, ``legs``, ``arrival`` and the ``rides`` taken, for every number of rides that arrives earlier than fewer do.

    ``rides`` has ``ride``, ``src``, ``dst``, ``departure`` and ``arrival`` (no nulls).  The first ride leaves ``source`` at or after
    ``start``; each further one leaves where the last arrived, at least ``transfer`` later.  Each round adds one ride
    to the arrivals that the round before has improved, as whoever arrives later with more rides can catch nothing else.
    A round keeps one row per place, so it passes on no more rows than there are places.
    """
    spark = rides.sparkSession
    usable = rides.filter(F.col("departure") >= F.lit(start).cast("timestamp_ntz")).select("ride", "src", "dst", "departure", F.col("arrival").alias("lands"))
    timetable = store.write(usable, "timetable")
    here = spark.createDataFrame([(source, 0, start, [])], "place string, legs int, arrival timestamp_ntz, rides array<string>")
    rounds = [here]
    while True:
        here, legs = rounds[-1], len(rounds)
        ready = F.col("arrival") + F.lit(transfer if legs > 1 else timedelta(0))
        caught = here.join(timetable, (F.col("place") == F.col("src")) & (F.col("departure") >= ready))
        first = caught.groupBy("dst").agg(F.min(F.struct("lands", F.array_append("rides", F.col("ride")).alias("rides"))).alias("best"))
        so_far = reduce(DataFrame.unionByName, rounds).groupBy("place").agg(F.min("arrival").alias("earliest"))
        better = first.join(so_far, F.col("dst") == F.col("place"), "left").filter("earliest is null or best.lands < earliest")
        found = store.write(better.select(F.col("dst").alias("place"), F.lit(legs).alias("legs"), F.col("best.lands").alias("arrival"), "best.rides"), f"arrivals_{legs}")
        if found.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(found)
