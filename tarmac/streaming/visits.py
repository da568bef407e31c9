"""Visits: runs of one user's events without a long pause, over a stream of events.

An event counts however late it arrives, so no watermark may close a visit.  The stream keeps what each batch adds,
reduced to one row per user, slot of time and event, and visits are read from those rows.  A batch that Spark
replays after a failure repeats rows, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.storage import TableStore

#: A visit ends when its user does nothing for so long.
PAUSE = "30 minutes"
SLOTS = "user_id long, slot timestamp_ntz, event_id long, first timestamp_ntz, last timestamp_ntz, purchased boolean"


def event_slots(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """First and last time of each event in each slot as long as ``pause``; events without user or time are left out."""
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return events.filter("user_id is not null and ts is not null").groupBy("user_id", F.window("ts", pause).alias("slot"), "event_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max(bought).alias("purchased"),
    ).withColumn("slot", F.col("slot.start"))


def visits(slots: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per visit: ``session_start``, ``session_end``, and its distinct events and purchases.

    Two events of one slot always belong to one visit.  Only slots are put in order, and a year has few of them,
    so a user with very many events is no burden.
    """
    per_slot = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    goes_on = F.coalesce(F.col("first") < F.lag("last").over(by_time) + F.expr(f"interval {pause}"), F.lit(False))
    begun = per_slot.withColumn("begins", F.when(~goes_on, F.col("first")))
    started = begun.select("user_id", "slot", F.last("begins", ignorenulls=True).over(by_time).alias("session_start"))
    events = slots.join(started, ["user_id", "slot"]).groupBy("user_id", "session_start", "event_id").agg(
        F.max("last").alias("last"), F.max("purchased").alias("purchased"))
    return events.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count("event_id").alias("events"), F.count_if("purchased").alias("purchases"))


class VisitStream:
    """Takes events in from a Parquet table that grows, and tells the visits so far."""

    table = "visit_slots"

    def __init__(self, spark: SparkSession, store: TableStore, pause: str = PAUSE):
        self.spark, self.store, self.pause = spark, store, pause

    def run(self, events_path: str, files_per_batch: int = 1000) -> None:
        """Take in every file of a folder or path pattern that is not taken in yet, then return."""
        schema = self.spark.read.parquet(events_path).schema
        source = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(events_path)

        def keep(batch: DataFrame, batch_id: int) -> None:
            self.store.write(event_slots(batch, self.pause), self.table)

        writer = source.writeStream.foreachBatch(keep).option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.table}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def visits(self) -> DataFrame:
        return visits(self.store.read_loads(self.table, SLOTS), self.pause)
