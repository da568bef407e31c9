"""Passenger ids that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.linkage import FIELDS, agreement_weights, compared
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse


def identity_links(passengers: DataFrame, store: TableStore) -> DataFrame:
    """Pairs of ids judged to be one person, each once, with the probability of that.

    A pair needs two of alike names, equal birth dates and equal addresses.  One with alike names, equal birth dates and
    equal nationality or address is always reported, as that is the rule by which accounts are merged; the
    others if they are more likely one person than not.
    """
    pairs = store.write(compared(passengers.withColumnRenamed("passenger_id", "id")), "compared_passengers")
    counts = pairs.groupBy(*FIELDS).count().collect()  # 72 patterns at most
    weights = agreement_weights([(tuple(r[f] for f in FIELDS), r["count"]) for r in counts])
    scores = passengers.sparkSession.createDataFrame(
        [(*p, w) for p, w in weights.items()], ", ".join(f"{f} int" for f in FIELDS) + ", weight double")
    names = (F.col("first") > 0) & (F.col("last") > 0)
    sure = names & (F.col("birth") == 1) & (F.col("nation") + F.col("mail") > 0)
    likely = (names.cast("int") + F.col("birth") + F.col("mail") >= 2) & (F.col("weight") >= 0.5)
    return pairs.join(F.broadcast(scores), list(FIELDS)).filter(sure | likely).select(
        F.col("a").alias("passenger_id_a"), F.col("b").alias("passenger_id_b"), F.greatest("weight", F.lit(0.5)).alias("match_score"))


def passenger_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between all passengers ever listed, within one source system and across both."""
    return identity_links(Warehouse(spark, source_dir).silver_passengers(), TableStore(spark))
