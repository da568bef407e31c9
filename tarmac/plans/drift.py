"""Booking amounts that are distributed unlike those before, such as a drop sent in cents.

What earlier drops held is kept as one quantile sketch per currency, so judging a new drop reads that drop and
the sketches, never an older drop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date
from tarmac.plans.storage import TableStore
from tarmac.sources.feeds import BOOKING_FEED, LAST_DROP, read_feed

NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
#: Accuracy of the sketches: a share read from one is off by about 0.0025.
SKETCH_SIZE = 2000
#: Two distributions are compared by so many quantiles each, which adds at most 0.002.
QUANTILES = 500
#: Two samples of one distribution differ by more than this, times the root of the sum of their inverse sizes, in 1 of 100 cases.
CRITICAL = 1.63
VERDICTS = "drop_date date, currency string, rows_in_drop long, rows_before long, distance double, shifted boolean"


def amount_sketches(bookings: DataFrame) -> DataFrame:
    """Rows and sketch of the amounts per drop and currency; amounts that are no number are left out."""
    amount = F.when(F.col("amount").rlike(NUMBER), F.col("amount").cast("double"))
    return bookings.select("drop_date", "currency", amount.alias("amount")).filter("amount is not null").groupBy("drop_date", "currency").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch"))


def largest_gap(left: Column, right: Column) -> Column:
    """Largest difference between the shares of both sketches' values up to any one value (Kolmogorov-Smirnov)."""
    shares = F.lit([(i + 0.5) / QUANTILES for i in range(QUANTILES)])

    def steps(sketch: Column, height: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda v: F.struct(v.alias("value"), F.lit(height).alias("height")))

    def climb(reached: Column, step: Column) -> Column:
        # the gap counts once all steps at a value are taken
        gap = F.when(step.value == reached.value, 0).otherwise(F.abs(reached.gap))
        return F.struct(step.value.alias("value"), (reached.gap + step.height).alias("gap"), F.greatest(reached.largest, gap).alias("largest"))

    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).alias("gap"), F.lit(0).alias("largest"))
    return F.aggregate(F.array_sort(F.concat(steps(left, 1), steps(right, -1))), start, climb, lambda end: end.largest / QUANTILES)


class AmountWatch:
    """Judges each drop's amounts per currency against all drops before it.

    One load of ``table`` holds the verdicts on its drops and, for every currency known so far, the
    sketch of all its amounts.  Verdicts and sketches therefore become visible together, and the newest load is all
    that the next drop needs.
    """

    table = "amount_drift"

    def __init__(self, store: TableStore):
        self.store = store

    def judge(self, bookings: DataFrame, through: date) -> None:
        """Judge the drops of ``bookings`` up to ``through`` that come after the last one judged."""
        last = self.store.loaded_through(self.table)
        if last is not None and through <= last:
            return
        new = bookings.filter(F.col("drop_date") <= lit_date(through))
        new = new if last is None else new.filter(F.col("drop_date") > lit_date(last))
        rows = amount_sketches(new).withColumn("new", F.lit(True))
        if last is not None:
            known = self.store.read(self.table).filter("sketch is not null")
            rows = rows.unionByName(known.select("drop_date", "currency", F.col("rows_so_far").alias("rows"), "sketch", F.lit(False).alias("new")))
        by_drop = Window.partitionBy("currency").orderBy("drop_date")
        before, so_far = (by_drop.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
        summed = rows.select(
            "drop_date", "currency", "rows", "sketch", "new",
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("rows").over(so_far).alias("rows_so_far"),
            F.kll_merge_agg_double("sketch").over(before).alias("sketch_before"),
            F.kll_merge_agg_double("sketch").over(so_far).alias("sketch_so_far"),
            F.lead("drop_date").over(by_drop).isNull().alias("latest"),
        )
        judged = summed.withColumn("distance", F.when(F.expr("new and rows_before > 0"), largest_gap(F.col("sketch"), F.col("sketch_before"))))
        chance = CRITICAL * F.sqrt(1 / F.col("rows") + 1 / F.col("rows_before"))
        self.store.write(judged.select(
            "drop_date", "currency", F.when(F.col("new"), F.col("rows")).alias("rows_in_drop"), "rows_before", "distance",
            F.when(F.col("distance").isNotNull(), F.col("distance") > chance).alias("shifted"),
            "rows_so_far", F.when(F.col("latest"), F.col("sketch_so_far")).alias("sketch"),
        ), self.table, through=through)

    def verdicts(self) -> DataFrame:
        """One row per judged drop and currency; without earlier amounts there is no distance."""
        return self.store.read_loads(self.table, VERDICTS).filter("rows_in_drop is not null")


def amount_drift_by_drop(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """How far each drop's booking amounts are from those before, per currency, and whether that is more than chance."""
    watch = AmountWatch(TableStore(spark, root))
    watch.judge(read_feed(spark, source_dir, BOOKING_FEED), LAST_DROP)
    return watch.verdicts()
