"""Capacity, currency and passenger jobs: seats filled, rates that moved, and who travels where.

Each job comes as a function of a ``Warehouse`` and as a job over the feeds in a folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import exact_amount, is_overnight, money, month_text, seconds_of_day, to_cents
from tarmac.operators.stats import null_safe_join
from tarmac.plans.storage import TableStore, ensure_checkpoint_dir
from tarmac.plans.warehouse import RATE_TYPE, Warehouse, eur_cents
from tarmac.sources.feeds import RATE_FEED, SEAT_FEED

HOUR = 3600


def load_factors(w: Warehouse) -> DataFrame:
    """Seats, bookings and their ratio per known flight and cabin class.

    The latest seat row of a cabin counts, even if it holds no number.  Seats
    and bookings are stacked and grouped once, so that a cabin with only one of both
    keeps its row and a missing class is a class of its own.
    """
    keys = ["flight_id", "seat_class"]
    seats = w.feed(SEAT_FEED).groupBy(*keys).agg(F.max_by(F.struct("seats"), "drop_date").alias("_last"))
    booked = w.silver_bookings().groupBy(*keys).agg(F.count(F.lit(1)).alias("booked"))
    both = seats.select(*keys, F.col("_last.seats").cast("bigint").alias("seats"), F.lit(0).cast("bigint").alias("booked")).unionByName(
        booked.withColumn("seats", F.lit(None).cast("bigint"))
    )
    cabins = both.groupBy(*keys).agg(F.max("seats").alias("seats"), F.sum("booked").alias("booked"))
    flights = w.silver_flights().select("flight_id", "origin_airport_id", "destination_airport_id")
    factor = F.when(F.col("seats") != 0, F.col("booked") / F.col("seats"))
    return cabins.join(flights, "flight_id").select(
        *keys, "origin_airport_id", "destination_airport_id", "seats", "booked", factor.alias("load_factor")
    )


def dated_rates(w: Warehouse) -> DataFrame:
    """Each currency's rate from ``valid_from`` until before ``valid_to`` (null: still in force).

    Of a rate sent again for the same day, the latest drop counts; rows without a rate do not.
    """
    rows = w.feed(RATE_FEED).filter(F.col("rate_to_eur").isNotNull())
    latest = rows.groupBy("currency", F.col("rate_date").cast("date").alias("valid_from")).agg(
        F.max_by("rate_to_eur", "drop_date").cast(RATE_TYPE).alias("dated_rate")
    )
    return latest.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from")))


def currency_drift(w: Warehouse) -> DataFrame:
    """Daily euro revenue under the fixed rates and under the rate in force on the booking date.

    Only bookings that both ways convert are compared.  Bookings are counted per day, currency
    and amount first; every copy of an amount rounds alike.
    """
    per = w.fact_booking().groupBy("booking_date", "currency", "amount", "amount_eur").agg(F.count(F.lit(1)).alias("n"))
    rates = dated_rates(w).withColumnRenamed("currency", "_currency")
    in_force = (
        (F.col("currency") == F.col("_currency"))
        & (F.col("booking_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("booking_date") < F.col("valid_to")))
    )
    dated = to_cents(exact_amount("amount"), F.col("dated_rate"))
    both = F.col("amount_eur").isNotNull() & dated.isNotNull()
    g = per.join(rates, in_force, "left").groupBy("booking_date").agg(
        F.sum("n").alias("nb_bookings"),
        F.sum(F.when(both, F.col("n")).otherwise(0)).alias("nb_converted"),
        F.sum(F.when(both, eur_cents() * F.col("n"))).alias("_fixed"),
        F.sum(F.when(both, dated * F.col("n"))).alias("_dated"),
    )
    drift = (F.col("_dated") - F.col("_fixed")).cast("double")
    return g.select(
        "booking_date", "nb_bookings", "nb_converted", money("_fixed").alias("revenue_fixed_eur"), money("_dated").alias("revenue_dated_eur"),
        drift.alias("drift_eur"), F.when(F.col("_fixed") != 0, 100 * drift / F.col("_fixed").cast("double")).alias("drift_pct"),
    )


def double_bookings(w: Warehouse) -> DataFrame:
    """Pairs of flights booked by one passenger that are in the air at the same time.

    Of two overlapping flights, the later one starts while the earlier one is under
    way.  So each flight's starting hour is joined with the hours that the other
    flights of its passenger span, and a passenger's distant flights never meet.
    """
    day = F.unix_date("flight_date").cast("bigint") * 24 * HOUR
    start, end = day + seconds_of_day("departure_time"), day + seconds_of_day("arrival_time")
    end = end + F.when(is_overnight("departure_time", "arrival_time"), 24 * HOUR).otherwise(0)
    listed = w.flight_snapshots().filter(F.col("drop_date") == F.lit(w.as_of)).dropDuplicates(["flight_id"])
    times = listed.select("flight_id", start.alias("start"), end.alias("end")).filter("start < end")
    booked = w.silver_bookings().filter(F.col("passenger_id").isNotNull()).select("passenger_id", "flight_id").distinct()
    trips = booked.join(times, "flight_id")
    spans = trips.select(
        "passenger_id", F.col("flight_id").alias("_first"), F.col("start").alias("_start"), F.col("end").alias("_end"),
        F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))).alias("hour"),
    )
    starts = trips.withColumn("hour", F.floor(F.col("start") / HOUR))
    later = (F.col("_start") < F.col("start")) | ((F.col("_start") == F.col("start")) & (F.col("_first") < F.col("flight_id")))
    return starts.join(spans, ["passenger_id", "hour"]).filter(later & (F.col("start") < F.col("_end"))).select(
        "passenger_id",
        F.least("_first", "flight_id").alias("flight_id_a"),
        F.greatest("_first", "flight_id").alias("flight_id_b"),
        (F.least("end", "_end") - F.col("start")).cast("bigint").alias("overlap_seconds"),
    )


def affinities(w: Warehouse) -> DataFrame:
    """How much more often than by chance two destinations are booked by the same passengers.

    Passengers with the same set of destinations are counted together before sets become
    pairs.  A set holds airports, of which there are few, however often its passengers fly.
    """
    ensure_checkpoint_dir(w.spark)
    flights = w.silver_flights().select("flight_id", F.col("destination_airport_id").alias("airport")).filter("airport is not null")
    visits = w.silver_bookings().filter(F.col("passenger_id").isNotNull()).select("passenger_id", "flight_id").distinct()
    sets = visits.join(flights, "flight_id").groupBy("passenger_id").agg(F.array_sort(F.collect_set("airport")).alias("airports"))
    alike = sets.groupBy("airports").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    passengers = alike.agg(F.sum("n")).first()[0] or 0
    pairs = (
        alike.select("n", "airports", F.posexplode("airports").alias("_at", "airport_id_a"))
        .select("n", "airport_id_a", F.explode(F.expr("slice(airports, _at + 2, size(airports))")).alias("airport_id_b"))
        .groupBy("airport_id_a", "airport_id_b")
        .agg(F.sum("n").alias("passengers_both"))
    )
    single = alike.select("n", F.explode("airports").alias("airport")).groupBy("airport").agg(F.sum("n").alias("count"))
    of = lambda side: single.select(F.col("airport").alias(f"airport_id_{side}"), F.col("count").alias(f"passengers_{side}"))
    lift = F.col("passengers_both").cast("double") * passengers / (F.col("passengers_a").cast("double") * F.col("passengers_b"))
    return pairs.join(of("a"), "airport_id_a").join(of("b"), "airport_id_b").select(
        "airport_id_a", "airport_id_b", "passengers_a", "passengers_b", "passengers_both", lift.alias("lift")
    )


def anonymous_bookings(w: Warehouse, secret: str, k: int = 5) -> DataFrame:
    """Bookings without ids; nationality and age bracket only where ``k`` booking passengers share both.

    A passenger's token is a keyed hash of the id.  Whoever holds ``secret`` can repeat it, so keep
    the secret and the job's query plans to yourself; the same secret gives the same tokens again.
    """
    ensure_checkpoint_dir(w.spark)
    fact = w.fact_booking().select("booking_date", "seat_class", "booking_channel", "currency", "amount_eur", "passenger_id").checkpoint()
    traits = w.dim_passenger().select("passenger_id", "nationality", "age_bracket")
    booked = traits.join(fact.select("passenger_id").distinct(), "passenger_id", "left_semi")
    common = booked.groupBy("nationality", "age_bracket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k)
    shown = null_safe_join(booked, common, ["nationality", "age_bracket"])
    # hashed twice, so that a token tells nothing about the hash of a longer id
    token = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), "passenger_id"), 256)), 256)
    return fact.join(shown, "passenger_id", "left").select(
        month_text("booking_date").alias("month"), "seat_class", "booking_channel", "currency", "amount_eur",
        "nationality", "age_bracket", token.alias("passenger_token"),
    )


# --------------------------------------------------------------------------
# jobs over landed feeds


def flight_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_factors(Warehouse(spark, source_dir))


def currency_revenue_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency_drift(Warehouse(spark, source_dir))


def double_booked_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return double_bookings(Warehouse(spark, source_dir))


def destination_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return affinities(Warehouse(spark, source_dir))


def anonymous_booking_extract(spark: SparkSession, source_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Write the extract and return it as stored; without a ``secret``, a new random one is used and forgotten."""
    rows = anonymous_bookings(Warehouse(spark, source_dir), secret or secrets.token_hex(32))
    return TableStore(spark, root).write(rows, "anonymous_bookings")
