"""Full-snapshot feeds: current state, one-drop merge, life-cycle and history.

A snapshot feed lists every live key in every drop.  The current table is a
slowly changing dimension of type 1 with soft deletes:

* a listed key gets the drop's values (a null overwrites), becomes active
  and loses its deletion date; its first-seen time never changes;
* an active key missing from the drop is deactivated and dated, never
  removed; an inactive key stays frozen.

Two equivalent ways to build it are offered.  ``merge_snapshot`` applies one
drop to a stored state with one full outer join (the daily path).
``current_state`` rebuilds the state after any number of drops in one
aggregation per key (the backfill path): with drops applied in date order,
the result only depends on each key's first drop, last drop and the values
of that last drop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    fail_when,
    lit_date,
    null_safe_differs,
    require_not_null,
    run_timestamp,
)
from tarmac.operators.events import deal_out
from tarmac.sources.feeds import INITIAL_DROP

STATE_COLUMNS = ("is_active", "deleted_date", "insert_timestamp", "update_timestamp")


def _as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def one_row_per_key_and_drop(snapshots: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Check the snapshot keys and return ``(key, drop_date, values)``.

    A null key, or a key listed twice in one drop, fails the job.  The data
    is hash-partitioned on the key once; the per-drop check and any later
    per-key aggregation reuse that partitioning, so there is one shuffle.
    The number of tasks follows that of the listings: both aggregations sort
    their rows, and a task with too many would spill them to disk.
    """
    checked = snapshots.withColumn(key, require_not_null(key, key))
    per_drop = (
        deal_out(checked, key, counted=snapshots)
        .groupBy(key, "drop_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attributes)).alias("_v"))
    )
    return per_drop.select(
        key,
        "drop_date",
        fail_when(
            F.col("_n") > 1,
            F.concat(F.lit(f"{key} listed twice in one drop: "), F.col(key)),
            F.col("_v"),
        ).alias("_v"),
    )


def current_state(
    snapshots: DataFrame,
    key: str,
    attributes: list[str],
    as_of: date | str,
    first_drop: date | str = INITIAL_DROP,
) -> DataFrame:
    """State of a snapshot dimension after every drop up to ``as_of``.

    One row per key ever delivered: the values of its latest listing, active
    exactly when drop ``as_of`` lists it, ``deleted_date`` the first drop
    after its last listing, ``insert_timestamp`` the run time of its first
    drop and ``update_timestamp`` that of ``as_of`` (active) or of
    ``deleted_date`` (inactive).  Drops are daily.
    """
    as_of = _as_date(as_of)
    window = snapshots.filter(
        (F.col("drop_date") >= lit_date(_as_date(first_drop))) & (F.col("drop_date") <= lit_date(as_of))
    )
    per_drop = one_row_per_key_and_drop(window, key, attributes)
    per_key = per_drop.groupBy(key).agg(
        F.min("drop_date").alias("_first"),
        F.max("drop_date").alias("_last"),
        F.max_by("_v", "drop_date").alias("_v"),
    )
    active = F.col("_last") == lit_date(as_of)
    deleted = F.when(~active, F.date_add(F.col("_last"), 1))
    return per_key.select(
        key,
        *[F.col(f"_v.{a}").alias(a) for a in attributes],
        active.alias("is_active"),
        deleted.alias("deleted_date"),
        run_timestamp("_first").alias("insert_timestamp"),
        run_timestamp(F.coalesce(deleted, lit_date(as_of))).alias("update_timestamp"),
    )



def merge_snapshot(
    state: DataFrame,
    snapshot: DataFrame,
    key: str | list[str],
    attributes: list[str],
    drop: date | str,
) -> DataFrame:
    """Apply one drop's snapshot to a state table (upsert, soft delete, audit).

    One full outer join on the key decides every row:

    ========  ===========  ==========  ===========  ============  ==========
    state     in snapshot  values      is_active    deleted_date  update ts
    ========  ===========  ==========  ===========  ============  ==========
    absent    yes          new         true         null          run time
    any       yes          new         true         null          run time
    active    no           kept        false        drop date     run time
    inactive  no           kept        false        kept          kept
    ========  ===========  ==========  ===========  ============  ==========

    ``insert_timestamp`` is kept, or set to the run time for a new key.  The
    extra column ``change`` says what happened to the row: ``new``,
    ``touched``, ``reactivated``, ``deactivated`` or null.  A null key or a
    key listed twice in the snapshot fails the job.
    """
    keys = [key] if isinstance(key, str) else list(key)
    drop = _as_date(drop)
    run_ts = run_timestamp(lit_date(drop))
    checked = snapshot
    for k in keys:
        checked = checked.withColumn(k, require_not_null(k, k))
    label = F.concat_ws("/", *[F.col(k) for k in keys])
    snap = (
        checked.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attributes)).alias("_v") if attributes
             else F.lit(None).alias("_v"))
        .select(
            *keys,
            fail_when(F.col("_n") > 1, F.concat(F.lit("key listed twice in one drop: "), label), F.col("_v")).alias("_v"),
            F.lit(True).alias("_listed"),
        )
    )
    old = state.select(
        *keys,
        (F.struct(*attributes) if attributes else F.lit(None)).alias("_o"),
        *[F.col(c).alias(f"_o_{c}") for c in STATE_COLUMNS],
        F.lit(True).alias("_known"),
    )
    j = old.join(snap, keys, "full_outer")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    known = F.coalesce(F.col("_known"), F.lit(False))
    was_active = F.coalesce(F.col("_o_is_active"), F.lit(False))
    change = (
        F.when(listed & ~known, F.lit("new"))
        .when(listed & was_active, F.lit("touched"))
        .when(listed, F.lit("reactivated"))
        .when(was_active, F.lit("deactivated"))
    )
    values = [F.when(listed, F.col(f"_v.{a}")).otherwise(F.col(f"_o.{a}")).alias(a) for a in attributes]
    return j.select(
        *keys,
        *values,
        listed.alias("is_active"),
        F.when(listed, F.lit(None).cast("date"))
        .when(was_active, lit_date(drop))
        .otherwise(F.col("_o_deleted_date"))
        .alias("deleted_date"),
        F.coalesce(F.col("_o_insert_timestamp"), run_ts).alias("insert_timestamp"),
        F.when(listed | was_active, run_ts).otherwise(F.col("_o_update_timestamp")).alias("update_timestamp"),
        change.alias("change"),
    )


def listing_history(listings: DataFrame, keys: list[str], attributes: list[str] | None = None) -> DataFrame:
    """Each listing of a key with its previous and next listing.

    Adds ``prev_drop``, ``next_drop`` and, when ``attributes`` are given,
    ``prev_values``.  The window is per key, so one key holds at most one row
    per drop and no key can grow a task beyond the length of the calendar.
    """
    w = Window.partitionBy(*keys).orderBy("drop_date")
    cols = [
        F.lag("drop_date").over(w).alias("prev_drop"),
        F.lead("drop_date").over(w).alias("next_drop"),
    ]
    if attributes:
        cols.append(F.lag(F.struct(*attributes)).over(w).alias("prev_values"))
    return listings.select("*", *cols)


def deactivations(listings: DataFrame, keys: list[str], as_of: date | str) -> DataFrame:
    """Every soft delete: ``(keys, deleted_date, last_seen_date)``.

    A key listed on day ``d`` and absent on ``d + 1`` (up to ``as_of``) is
    deactivated on ``d + 1``.  A key already inactive is not deactivated
    again until it returns.
    """
    h = listing_history(listings.select(*keys, "drop_date"), keys)
    nxt = F.date_add(F.col("drop_date"), 1)
    gone = (F.col("next_drop").isNull() | (F.col("next_drop") > nxt)) & (nxt <= lit_date(_as_date(as_of)))
    return h.filter(gone).select(*keys, nxt.alias("deleted_date"), F.col("drop_date").alias("last_seen_date"))


def reactivations(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Every return: ``(keys, return_date, deleted_date)``.

    A listing whose previous listing is older than the day before is a
    return; the key had been deactivated the day after that listing.
    """
    h = listing_history(listings.select(*keys, "drop_date"), keys)
    back = F.col("prev_drop").isNotNull() & (F.col("prev_drop") < F.date_sub(F.col("drop_date"), 1))
    return h.filter(back).select(
        *keys, F.col("drop_date").alias("return_date"), F.date_add("prev_drop", 1).alias("deleted_date")
    )


def version_history(
    listings: DataFrame, key: str, attributes: list[str], as_of: date | str
) -> DataFrame:
    """Type 2 history: one row per version with its validity range.

    A version is a maximal run of consecutive daily drops listing the key
    with identical values (null equal to null).  ``valid_to`` is the drop
    after the run (exclusive) or null when the run reaches ``as_of``.
    """
    h = listing_history(listings.select(key, "drop_date", *attributes), [key], attributes)
    prev = [F.col(f"prev_values.{a}") for a in attributes]
    cur = [F.col(a) for a in attributes]
    starts = (
        F.col("prev_drop").isNull()
        | (F.col("prev_drop") < F.date_sub(F.col("drop_date"), 1))
        | null_safe_differs(cur, prev)
    )
    w = Window.partitionBy(key).orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    numbered = h.select(key, "drop_date", *attributes, F.sum(starts.cast("int")).over(w).alias("_version"))
    versions = numbered.groupBy(key, "_version").agg(
        F.min("drop_date").alias("valid_from"),
        F.max("drop_date").alias("_last"),
        F.max_by(F.struct(*attributes), "drop_date").alias("_v"),
    )
    ends = F.when(F.col("_last") < lit_date(_as_date(as_of)), F.date_add("_last", 1))
    return versions.select(
        key,
        *[F.col(f"_v.{a}").alias(a) for a in attributes],
        "valid_from",
        ends.alias("valid_to"),
        ends.isNull().alias("is_current"),
    )


def change_flags(listings: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """Classify each listing against the key's listing of the day before.

    Returns ``(keys, drop_date, new, returned, changed, unchanged, vanish_on)``
    where ``vanish_on`` is the next day when the key is absent from it.
    """
    h = listing_history(listings, keys, attributes)
    prev = [F.col(f"prev_values.{a}") for a in attributes]
    cur = [F.col(a) for a in attributes]
    yesterday = F.date_sub(F.col("drop_date"), 1)
    tomorrow = F.date_add(F.col("drop_date"), 1)
    continued = F.col("prev_drop") == yesterday
    differs = null_safe_differs(cur, prev)
    return h.select(
        *keys,
        "drop_date",
        F.col("prev_drop").isNull().alias("new"),
        (F.col("prev_drop") < yesterday).alias("returned"),
        F.coalesce(continued & differs, F.lit(False)).alias("changed"),
        F.coalesce(continued & ~differs, F.lit(False)).alias("unchanged"),
        F.when(F.col("next_drop").isNull() | (F.col("next_drop") > tomorrow), tomorrow).alias("vanish_on"),
    )


def count_true(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.count(F.when(c, F.lit(1))).cast("bigint")
