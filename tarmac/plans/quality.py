"""Data-quality and conformance jobs over the landed feeds.

These jobs watch what arrives (row, null and distinct counts, late rows,
re-sent bookings) and what the warehouse references (orphan keys, departure
airports that are not the flight's origin, currencies without a rate).
They also expose each conformance step on its own so that it can be checked.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    exact_amount,
    fail_when,
    lit_date,
    money,
    null_safe_differs,
    strict_date,
)
from tarmac.operators.conform import (
    DATE_FORMAT,
    english_passengers,
    french_passengers,
    normalize_dates as parse_dates,
    passengers_conform as conform_passengers,
    recode_values as recode,
    rename_columns as rename,
    typed_bookings,
    union_sources as stack,
)
from tarmac.operators.events import BOOKING_VALUE_COLUMNS
from tarmac.plans.lifecycle import entity_grid
from tarmac.plans.warehouse import Warehouse, booking_totals
from tarmac.sources.feeds import (
    AIRPORT_FEED,
    BOOKING_FEED,
    FEEDS,
    FLIGHT_FEED,
    PASSENGER_EN_FEED,
    PASSENGER_FR_FEED,
    dated_drop_scan as scan_drop,
)

# --------------------------------------------------------------------------
# references between tables


# Each checked relation: (name, entity it points to).
INTEGRITY_RELATIONS = (
    ("booking_flight", "flights"),
    ("booking_passenger", "passengers"),
    ("booking_airport", "airports"),
    ("flight_origin", "airports"),
    ("flight_destination", "airports"),
)


def _references(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``(relation, target, ref)`` for every row of ``df`` and every relation in ``columns``."""
    target = dict(INTEGRITY_RELATIONS)
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(rel).alias("relation"), F.lit(target[rel]).alias("target"), F.col(c).alias("ref"))
            for rel, c in columns.items()
        ])).alias("_r")
    ).select("_r.*")


def integrity(w: Warehouse) -> DataFrame:
    """Orphan references from bookings and flights to the dimensions they name.

    One pass: every reference of every relation is stacked, counted per
    distinct value (a hot value such as the hub airport collapses map-side),
    and joined once with the keys ever delivered per entity.  Bookings are
    deduplicated once for all three booking relations.
    """
    refs = _references(
        w.silver_bookings(),
        {"booking_flight": "flight_id", "booking_passenger": "passenger_id", "booking_airport": "airport_id"},
    ).unionByName(_references(
        w.silver_flights(),
        {"flight_origin": "origin_airport_id", "flight_destination": "destination_airport_id"},
    ))
    counted = refs.groupBy("relation", "target", "ref").agg(F.count(F.lit(1)).alias("n"))
    keys = (
        w.feed(FLIGHT_FEED).select(F.lit("flights").alias("target"), F.col("flight_id").alias("ref"))
        .unionByName(w.feed(AIRPORT_FEED).select(F.lit("airports").alias("target"), F.col("airport_id").alias("ref")))
        .unionByName(w.feed(PASSENGER_EN_FEED).select(F.lit("passengers").alias("target"),
                                                      F.col("passenger_id").alias("ref")))
        .unionByName(w.feed(PASSENGER_FR_FEED).select(F.lit("passengers").alias("target"),
                                                      F.col("id_passager").alias("ref")))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    j = counted.join(keys, ["target", "ref"], "left")
    g = j.groupBy("relation").agg(
        F.sum("n").alias("checked_rows"),
        F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("ref").isNotNull() & F.col("_found").isNull(), F.col("n"))).alias("orphan_rows"),
    )
    # Every relation gets its row, with zeros when nothing refers through it.
    names = w.spark.createDataFrame([(r,) for r, _ in INTEGRITY_RELATIONS], "relation string")
    out = names.join(g, "relation", "left")
    return out.select(
        "relation", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("checked_rows", "null_rows", "orphan_rows")]
    )


def inactive_flight_bookings(w: Warehouse) -> DataFrame:
    """Bookings and euro revenue of flights inactive after the last drop."""
    per = booking_totals(w.fact_booking(), ["flight_id"])
    gone = w.silver_flights().filter(~F.col("is_active")).select("flight_id", "airline", "deleted_date")
    j = gone.join(per, "flight_id")
    return j.select(
        "flight_id", "airline", "deleted_date", F.col("nb_bookings").cast("bigint"), money("eur_sum").alias("revenue_eur")
    )


def origin_mismatches(w: Warehouse) -> DataFrame:
    """Bookings whose departure airport is not the booked flight's origin.

    Bookings meet the flight table once; a missing airport equals only a missing one.
    """
    flights = w.silver_flights().select("flight_id", F.col("origin_airport_id").alias("flight_origin_airport_id"))
    j = w.silver_bookings().join(flights, "flight_id")
    return j.filter(~F.col("airport_id").eqNullSafe(F.col("flight_origin_airport_id"))).select(
        "booking_id", "flight_id", F.col("airport_id").alias("booking_airport_id"), "flight_origin_airport_id"
    )


def unknown_currencies(w: Warehouse) -> DataFrame:
    """Bookings whose currency text has no rate, grouped by that text."""
    rates = F.broadcast(w.dim_currency().select("currency"))
    no_rate = w.silver_bookings().join(rates, "currency", "left_anti")
    g = no_rate.groupBy("currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_bookings"),
        F.sum(exact_amount("amount")).alias("_sum"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    return g.select("currency", "nb_bookings", money("_sum").alias("total_amount"),
                    "first_booking_date", "last_booking_date")


def resent_conflicts(w: Warehouse) -> DataFrame:
    """Bookings received more than once, and whether any copy disagrees.

    Some copy differs from the kept one exactly when the copies do not all
    carry the same text, which the least and greatest copy tell in one
    aggregation with a map-side partial step.
    """
    rows = w.feed(BOOKING_FEED)
    text = F.struct(*[F.col(c) for c in BOOKING_VALUE_COLUMNS])
    g = rows.groupBy("booking_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("times_received"),
        F.size(F.collect_set("drop_date")).cast("bigint").alias("drops"),  # no more than there are drops
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
        F.min(text).alias("lo"),
        F.max(text).alias("hi"),
    )
    differs = null_safe_differs(
        [F.col(f"lo.{c}") for c in BOOKING_VALUE_COLUMNS], [F.col(f"hi.{c}") for c in BOOKING_VALUE_COLUMNS]
    )
    return g.filter(F.col("times_received") > 1).select(
        "booking_id", "times_received", "drops", "first_drop", "last_drop", differs.alias("differs")
    )


def feed_profile(w: Warehouse) -> DataFrame:
    """Rows, nulls, distinct values and longest value per feed, drop and column.

    Values are first counted per distinct value (a hot value such as a
    currency collapses map-side), then summarised per column.
    """
    parts = []
    for feed in FEEDS:
        df = w.feed(feed)
        long = df.unpivot(["drop_date"], list(feed.columns), "column_name", "value")
        parts.append(long.withColumn("feed", F.lit(feed.table)))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    per_value = allp.groupBy("feed", "drop_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("feed", "drop_date", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    return g


def booking_lag(w: Warehouse, first: date | None = None) -> DataFrame:
    """Per daily drop: booking rows on time, late or early against their date."""
    first = first or (w.first_drop + timedelta(days=1))
    rows = w.feed(BOOKING_FEED).filter(F.col("drop_date") >= lit_date(first))
    bdate = strict_date("booking_date", "yyyy-M-d", "booking_date")
    lag = F.datediff("drop_date", bdate)
    g = rows.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(lag == 0, 1)).alias("on_time_rows"),
        F.count(F.when(lag > 0, 1)).alias("late_rows"),
        F.count(F.when(lag < 0, 1)).alias("early_rows"),
        F.max(F.when(lag > 0, lag)).cast("int").alias("max_lag_days"),
    )
    grid = entity_grid(w.spark, first, w.as_of, ("bookings",)).select("drop_date")
    j = grid.join(g, "drop_date", "left")
    return j.select(
        "drop_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "on_time_rows", "late_rows", "early_rows")],
        "max_lag_days",
    ).orderBy("drop_date")


# --------------------------------------------------------------------------
# conformance steps, one at a time


def french_renamed(w: Warehouse) -> DataFrame:
    return rename(w.feed(PASSENGER_FR_FEED).drop("file_name")).select(
        "drop_date", "passenger_id", "first_name", "last_name", "gender", "nationality", "email",
        "birth_date", "signup_date",
    )


def french_recoded(w: Warehouse) -> DataFrame:
    fr = w.feed(PASSENGER_FR_FEED).select("drop_date", F.col("id_passager").alias("passenger_id"),
                                          F.col("genre").alias("gender"))
    return recode(fr, "gender")


def passenger_dates(w: Warehouse) -> DataFrame:
    dates = ("birth_date", "signup_date")
    en = parse_dates(english_passengers(w.feed(PASSENGER_EN_FEED)), dates, DATE_FORMAT["EN"], "EN")
    fr = parse_dates(french_passengers(w.feed(PASSENGER_FR_FEED)), dates, DATE_FORMAT["FR"], "FR")
    return stack([en, fr]).select("drop_date", "passenger_id", "source_system", *dates)


def passenger_union(w: Warehouse) -> DataFrame:
    return stack([english_passengers(w.feed(PASSENGER_EN_FEED)), french_passengers(w.feed(PASSENGER_FR_FEED))])


def passenger_snapshot_rows(w: Warehouse) -> DataFrame:
    """Conformed passenger rows; a passenger twice in one drop fails the job."""
    rows = conform_passengers(w.feed(PASSENGER_EN_FEED), w.feed(PASSENGER_FR_FEED))
    n = F.count(F.lit(1)).over(Window.partitionBy("drop_date", "passenger_id"))
    checked = fail_when(
        n > 1, F.concat(F.lit("passenger listed twice in one drop: "), F.col("passenger_id")), F.col("passenger_id")
    )
    return rows.withColumn("passenger_id", checked).select(
        "drop_date", "passenger_id", "first_name", "last_name", "gender", "nationality", "email",
        "birth_date", "signup_date", "source_system",
    )


# --------------------------------------------------------------------------
# jobs over landed feeds


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity(Warehouse(spark, source_dir))


def bookings_on_inactive_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return inactive_flight_bookings(Warehouse(spark, source_dir))


def airport_origin_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return origin_mismatches(Warehouse(spark, source_dir))


def unknown_currency_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_currencies(Warehouse(spark, source_dir))


def resent_booking_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return resent_conflicts(Warehouse(spark, source_dir))


def feed_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_profile(Warehouse(spark, source_dir))


def late_booking_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return booking_lag(Warehouse(spark, source_dir))


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return french_renamed(Warehouse(spark, source_dir))


def recode_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return french_recoded(Warehouse(spark, source_dir))


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_dates(Warehouse(spark, source_dir))


def union_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_union(Warehouse(spark, source_dir))


def passengers_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_snapshot_rows(Warehouse(spark, source_dir))


def typed_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_bookings(Warehouse(spark, source_dir).feed(BOOKING_FEED))


def dated_drop_scan(spark: SparkSession, source_dir: str, drop: date | str = date(2025, 9, 15)) -> DataFrame:
    return scan_drop(spark, source_dir, drop, BOOKING_FEED)
