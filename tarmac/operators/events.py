"""Event feeds: insert-only loading where the first write wins.

Each booking is immutable.  A booking sent again in a later drop is ignored
even when its values differ; identical repeats inside one drop collapse.  If
one drop holds differing rows for a key, the least row wins, comparing the
typed columns in order with nulls first, so the result never depends on
file order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date, run_timestamp

BOOKING_VALUE_COLUMNS = (
    "passenger_id", "flight_id", "airport_id", "seat_class", "amount", "currency",
    "booking_date", "booking_channel",
)


#: Rows that one task gets when many are dealt out by key.
TASK_ROWS = 300_000


def deal_out(rows: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` to so many tasks that none gets more as they grow.

    ``counted`` has at least as many rows, and is quicker to count.
    """
    number = (counted or rows).count()
    if number <= TASK_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, 1 + number // TASK_ROWS), *keys)


def first_receipt(rows: DataFrame, key: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key: the earliest drop's row, least row within that drop.

    Rows are ranked per key by drop date, then by every value column with
    nulls first, and the first is kept.  They are dealt out by key before
    that: Spark would otherwise rank each input split first, and sort it whole
    in one task's memory, however large it is.  The rows are counted for it, as
    the number of tasks follows theirs.
    """
    order = [F.asc_nulls_first("drop_date"), *[F.asc_nulls_first(c) for c in values]]
    ranked = deal_out(rows, key).withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col("_rn") == 1).select(key, *values, F.col("drop_date").alias("first_drop"))


def with_load_audit(first: DataFrame) -> DataFrame:
    """Both audit columns at the run time of the key's first drop."""
    ts = run_timestamp("first_drop")
    return first.withColumns({"insert_timestamp": ts, "update_timestamp": ts})


def insert_if_absent(
    target_keys: DataFrame,
    incoming: DataFrame,
    key: str,
    values: tuple[str, ...] | list[str],
    drop: date | str,
) -> DataFrame:
    """Rows of one drop whose key the target does not hold yet.

    ``incoming`` holds typed rows of drop ``drop``; repeats collapse to the
    least row, and keys already in ``target_keys`` are left alone whatever
    their new values.  Returns the rows to append, stamped with the drop's
    run time.
    """
    d = drop if isinstance(drop, date) else date.fromisoformat(drop)
    fresh = first_receipt(incoming.filter(F.col("drop_date") == lit_date(d)), key, values)
    new = fresh.join(target_keys.select(key), key, "left_anti")
    ts = run_timestamp(lit_date(d))
    return new.select(key, *values, ts.alias("insert_timestamp"), ts.alias("update_timestamp"))
