"""Deferred acceptance: applicants bid for places, and places keep the applicants they like best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.storage import TableStore


def deferred_acceptance(applicants: DataFrame, choices: DataFrame, places: DataFrame, store: TableStore) -> DataFrame:
    """``applicant`` and ``place`` of the stable match: no applicant and place would both rather have each other.

    ``applicants`` has ``applicant``, the ``list`` that they choose from and their ``priority``, the least first (no two
    alike); ``choices`` has the places of each ``list`` with their ``rank`` in it, the least first; ``places`` has how many
    each ``place`` can ``hold``.  Applicants without a place are left out.

    In each round all who wait bid for the best place that may still take them: one that is not full, or holds someone of
    lower priority.  Full places only ever get choosier, so nobody bids for one twice.  Many can share a list,
    which is stored once for all of them.
    """
    most = places.agg(F.max("hold")).first()[0] or 0
    schema = applicants.select("applicant", "list", "priority").schema
    held = applicants.sparkSession.createDataFrame([], schema).join(places.limit(0), F.lit(True))
    waiting, full, turn = applicants.select("applicant", "list", "priority"), None, 0
    open_choices = choices.select("list", "place", "rank").join(places.filter("hold > 0"), "place")
    while True:
        turn += 1
        asked = waiting.join(open_choices, "list")
        if full is not None:
            asked = asked.join(full, "place", "left").filter("worst is null or priority < worst")
        bids = asked.groupBy("applicant", "list", "priority").agg(F.min(F.struct("rank", "place", "hold")).alias("best")).select(
            "applicant", "list", "priority", "best.place", "best.hold")
        bids = store.write(bids, f"bids_{turn}")
        if bids.isEmpty():
            return held.select("applicant", "place")
        # no place holds more than ``most``, so each task passes on no more than that many bids for it
        order = F.row_number().over(Window.partitionBy("place").orderBy("priority"))
        rivals = held.select(*bids.columns).unionByName(bids)
        held = store.write(rivals.withColumn("n", order).filter(F.col("n") <= most).filter("n <= hold").drop("n"), f"held_{turn}")
        full = held.groupBy("place", "hold").agg(F.count("*").alias("n"), F.max("priority").alias("worst")).filter("n = hold").select("place", "worst")
        waiting = rivals.select("applicant", "list", "priority").join(held.select("applicant"), "applicant", "left_anti")
