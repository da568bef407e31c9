"""Revenue and activity reports over the star schema.

Each report has two forms: a pure function of the gold tables it reads, and
a job ``name(spark, source_dir, ...)`` that returns the report as a DataFrame.
The job builds those tables from the landed feeds in ``source_dir``, up to the drop
``as_of``; with a ``root`` it reads the ones that a load has stored there.

Bookings are always pre-aggregated to the grain of the dimension key before
they meet the dimension, so joins see one row per key rather than one per
booking and a popular flight, airport or passenger cannot skew a task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    exact_amount,
    iso_weekday,
    mean_half_up,
    money,
    month_text,
    ratio_half_up,
    weekday_name,
)
from tarmac.plans.stored import open_warehouse
from tarmac.plans.warehouse import booking_totals

# --------------------------------------------------------------------------
# pure reports


def revenue_by_month_currency_report(fact: DataFrame) -> DataFrame:
    """Bookings and unconverted revenue per booking month and currency text."""
    g = fact.groupBy(month_text("booking_date").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("nb_bookings"),
        F.sum(exact_amount("amount")).alias("_sum"),
    )
    return g.select(
        "month", "currency", F.col("nb_bookings").cast("bigint"), money("_sum").alias("revenue")
    ).orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("currency"))


def top_airlines_report(fact: DataFrame, flights: DataFrame, limit: int = 10) -> DataFrame:
    """Airlines with the highest euro revenue; bookings on unknown flights drop out."""
    per_flight = booking_totals(fact, ["flight_id"])
    j = per_flight.join(flights.select("flight_id", "airline"), "flight_id", "inner")
    g = j.groupBy("airline").agg(F.sum("nb_bookings").alias("nb_bookings"), F.sum("eur_sum").alias("_sum"))
    out = g.select("airline", F.col("nb_bookings").cast("bigint"), money("_sum").alias("revenue_eur"))
    return out.orderBy(F.desc_nulls_last("revenue_eur"), F.asc_nulls_last("airline")).limit(limit)


def seat_class_share_report(fact: DataFrame) -> DataFrame:
    """Bookings per cabin class and their share of all bookings, in percent.

    The total is a window over the grouped result, which holds one row per
    class, so the single partition it needs stays tiny.
    """
    g = fact.groupBy("seat_class").agg(F.count(F.lit(1)).cast("bigint").alias("nb_bookings"))
    total = F.sum("nb_bookings").over(Window.partitionBy())
    return g.select(
        "seat_class", "nb_bookings", ratio_half_up("nb_bookings", total, 100, 1).alias("pct")
    ).orderBy(F.desc("nb_bookings"), F.asc_nulls_last("seat_class"))


def bookings_by_weekday_report(fact: DataFrame) -> DataFrame:
    """Bookings per ISO weekday (Monday is 1) with the English day name."""
    g = fact.filter(F.col("booking_date").isNotNull()).groupBy(
        iso_weekday("booking_date").alias("weekday_num"), weekday_name("booking_date").alias("weekday")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("nb_bookings"))
    return g.orderBy("weekday_num")


def top_departure_airports_report(fact: DataFrame, airports: DataFrame, limit: int = 10) -> DataFrame:
    """Departure airports (by the booking's own airport) with the most bookings."""
    per_airport = fact.groupBy("airport_id").agg(F.count(F.lit(1)).alias("n"))
    j = per_airport.join(airports.select("airport_id", "iata_code", "airport_name", "city"), "airport_id")
    g = j.groupBy("iata_code", "airport_name", "city").agg(F.sum("n").cast("bigint").alias("nb_bookings"))
    return g.orderBy(
        F.desc("nb_bookings"),
        F.asc_nulls_last("iata_code"),
        F.asc_nulls_last("airport_name"),
        F.asc_nulls_last("city"),
    ).limit(limit)


def daily_bookings_report(fact: DataFrame, first: date = date(2025, 9, 1),
                          last: date = date(2025, 9, 30)) -> DataFrame:
    """Bookings per booking day within ``[first, last]``; empty days are absent."""
    return (
        fact.filter(F.col("booking_date").between(F.lit(first), F.lit(last)))
        .groupBy("booking_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nb_bookings"))
        .orderBy("booking_date")
    )


def revenue_currency_rollup_report(fact: DataFrame) -> DataFrame:
    """Original and euro revenue per currency, then a grand-total row.

    The total is a global aggregate over the per-currency rows, so it exists
    even when there are no bookings, and sorts after every currency.
    """
    g = fact.groupBy("currency").agg(
        F.sum(exact_amount("amount")).alias("_orig"),
        F.sum(F.col("amount_eur").cast("decimal(24,2)")).alias("_eur"),
    )
    total = g.agg(F.sum("_orig").alias("_orig"), F.sum("_eur").alias("_eur")).select(
        F.lit(None).cast("string").alias("currency"), "_orig", "_eur", F.lit(1).alias("_total")
    )
    rows = g.select("currency", "_orig", "_eur", F.lit(0).alias("_total")).unionByName(total)
    return rows.orderBy("_total", F.asc_nulls_last("currency")).select(
        "currency",
        money("_orig").alias("revenue_original_currency"),
        money("_eur").alias("revenue_eur"),
    )


def avg_flight_duration_report(flights: DataFrame) -> DataFrame:
    """Active flights per airline and their mean duration in minutes and hours.

    Hours come from the unrounded mean; rows sort by rounded minutes.
    """
    g = flights.filter(F.col("is_active")).groupBy("airline").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_flights"),
        F.sum("flight_duration_min").alias("_sum"),
        F.count("flight_duration_min").alias("_n"),
    )
    return g.select(
        "airline",
        "nb_flights",
        mean_half_up("_sum", "_n", 0).alias("avg_duration_min"),
        ratio_half_up("_sum", F.col("_n") * 60, 1, 1).alias("avg_duration_hours"),
    ).orderBy(F.desc_nulls_last("avg_duration_min"), F.asc_nulls_last("airline"))


def revenue_by_age_bracket_report(fact: DataFrame, passengers: DataFrame) -> DataFrame:
    """Bookings, total and mean euro revenue per passenger age bracket."""
    per_passenger = booking_totals(fact, ["passenger_id"])
    j = per_passenger.join(passengers.select("passenger_id", "age_bracket"), "passenger_id")
    g = j.groupBy("age_bracket").agg(
        F.sum("nb_bookings").cast("bigint").alias("nb_bookings"),
        F.sum("eur_sum").alias("_sum"),
        F.sum("eur_n").alias("_n"),
    )
    return g.select(
        "age_bracket",
        "nb_bookings",
        money("_sum").alias("revenue_eur"),
        mean_half_up("_sum", "_n", 2).alias("avg_amount_eur"),
    ).orderBy("age_bracket")


# --------------------------------------------------------------------------
# jobs over landed feeds


def revenue_by_month_currency(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return revenue_by_month_currency_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def top_airlines_by_revenue(spark: SparkSession, source_dir: str, limit: int = 10, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return top_airlines_report(w.fact_booking(), w.silver_flights(), limit)


def seat_class_share(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return seat_class_share_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def bookings_by_weekday(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return bookings_by_weekday_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def top_departure_airports(spark: SparkSession, source_dir: str, limit: int = 10, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return top_departure_airports_report(w.fact_booking(), w.silver_airports(), limit)


def daily_bookings(spark: SparkSession, source_dir: str, first: date = date(2025, 9, 1), last: date = date(2025, 9, 30),
                   as_of: date | None = None, root: str | None = None) -> DataFrame:
    return daily_bookings_report(open_warehouse(spark, source_dir, as_of, root).fact_booking(), first, last)


def revenue_currency_rollup(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return revenue_currency_rollup_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def avg_flight_duration(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return avg_flight_duration_report(open_warehouse(spark, source_dir, as_of, root).dim_flight())


def revenue_by_age_bracket(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return revenue_by_age_bracket_report(w.fact_booking(), w.dim_passenger())



# --------------------------------------------------------------------------
# further revenue and activity reports


def _with_airline(fact: DataFrame, flights: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Booking totals per ``keys`` + ``flight_id``, with the flight's current airline."""
    per_flight = booking_totals(fact, keys + ["flight_id"])
    return per_flight.join(flights.select("flight_id", "airline"), "flight_id", how)


def route_revenue_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings, booked flights and euro revenue per origin-destination route."""
    per_flight = booking_totals(fact, ["flight_id"])
    j = per_flight.join(
        flights.select("flight_id", "origin_airport_id", "destination_airport_id"), "flight_id"
    )
    g = j.groupBy("origin_airport_id", "destination_airport_id").agg(
        F.sum("nb_bookings").cast("bigint").alias("nb_bookings"),
        F.count(F.lit(1)).cast("bigint").alias("nb_flights"),
        F.sum("eur_sum").alias("_sum"),
    )
    return g.select(
        "origin_airport_id", "destination_airport_id", "nb_bookings", "nb_flights", money("_sum").alias("revenue_eur")
    ).orderBy(F.desc("nb_bookings"), F.asc_nulls_last("origin_airport_id"), F.asc_nulls_last("destination_airport_id"))


def airline_monthly_revenue_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Per current airline (null for unknown flights) and booking month."""
    per = booking_totals(fact, [month_text("booking_date").alias("month"), "flight_id"])
    j = per.join(flights.select("flight_id", "airline"), "flight_id", "left")
    g = j.groupBy("airline", "month").agg(
        F.sum("nb_bookings").cast("bigint").alias("nb_bookings"),
        F.sum("eur_sum").alias("_sum"),
        F.sum("eur_n").alias("_n"),
    )
    return g.select(
        "airline", "month", "nb_bookings", money("_sum").alias("revenue_eur"),
        mean_half_up("_sum", "_n", 2).alias("avg_amount_eur"),
    ).orderBy(F.asc_nulls_last("airline"), F.asc_nulls_last("month"))


def passenger_value_report(fact: DataFrame) -> DataFrame:
    """Per booking passenger: bookings, euro revenue, first and last booking date."""
    g = fact.filter(F.col("passenger_id").isNotNull()).groupBy("passenger_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_bookings"),
        F.sum(F.col("amount_eur").cast("decimal(24,2)")).alias("_sum"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    return g.select(
        "passenger_id", "nb_bookings", money("_sum").alias("revenue_eur"), "first_booking_date", "last_booking_date"
    )


def repeat_passenger_share_report(fact: DataFrame) -> DataFrame:
    """Per booking month: booking passengers and the share who booked twice or more."""
    per = (
        fact.filter(F.col("passenger_id").isNotNull())
        .groupBy(month_text("booking_date").alias("month"), "passenger_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = per.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("passengers"),
        F.count(F.when(F.col("n") >= 2, 1)).cast("bigint").alias("repeat_passengers"),
    )
    return g.select(
        "month", "passengers", "repeat_passengers",
        (F.col("repeat_passengers") / F.col("passengers")).cast("double").alias("repeat_share"),
    ).orderBy(F.asc_nulls_last("month"))


# The four booking channels, one output column each; anything else is "other".
BOOKING_CHANNELS = ("web", "mobile", "agency", "call_center")


def channel_mix_by_airline_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings per current airline spread over the booking channels."""
    per = fact.groupBy("flight_id").agg(
        *[F.count(F.when(F.col("booking_channel") == c, 1)).alias(c) for c in BOOKING_CHANNELS],
        F.count(F.lit(1)).alias("total"),
    )
    j = per.join(flights.select("flight_id", "airline"), "flight_id", "left")
    g = j.groupBy("airline").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in BOOKING_CHANNELS],
        F.sum("total").cast("bigint").alias("total"),
    )
    other = F.col("total") - sum((F.col(c) for c in BOOKING_CHANNELS), F.lit(0))
    return g.select(
        "airline", *BOOKING_CHANNELS, other.cast("bigint").alias("other_channel"), "total"
    ).orderBy(F.desc("total"), F.asc_nulls_last("airline"))


def seat_class_by_age_bracket_report(fact: DataFrame, passengers: DataFrame) -> DataFrame:
    """Cabin class mix inside each passenger age bracket, in percent of the bracket."""
    per = fact.groupBy("passenger_id", "seat_class").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(passengers.select("passenger_id", "age_bracket"), "passenger_id")
    g = j.groupBy("age_bracket", "seat_class").agg(F.sum("n").cast("bigint").alias("nb_bookings"))
    bracket_total = F.sum("nb_bookings").over(Window.partitionBy("age_bracket"))
    return g.select(
        "age_bracket", "seat_class", "nb_bookings",
        ratio_half_up("nb_bookings", bracket_total, 100, 1).alias("pct_of_bracket"),
    ).orderBy("age_bracket", F.desc("nb_bookings"), F.asc_nulls_last("seat_class"))


def revenue_by_nationality_report(fact: DataFrame, passengers: DataFrame) -> DataFrame:
    """Booking passengers, bookings and euro revenue per passenger nationality."""
    per = booking_totals(fact, ["passenger_id"])
    j = per.join(passengers.select("passenger_id", "nationality"), "passenger_id")
    g = j.groupBy("nationality").agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_passengers"),
        F.sum("nb_bookings").cast("bigint").alias("nb_bookings"),
        F.sum("eur_sum").alias("_sum"),
    )
    return g.select("nationality", "nb_passengers", "nb_bookings", money("_sum").alias("revenue_eur")).orderBy(
        F.desc("nb_bookings"), F.asc_nulls_last("nationality")
    )


def booking_lead_time_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Days between booking and flight date, per airline."""
    per = fact.groupBy("flight_id", "booking_date").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(flights.select("flight_id", "airline", "flight_date"), "flight_id")
    lead = F.datediff("flight_date", "booking_date")
    j = j.withColumn("lead", lead)
    g = j.groupBy("airline").agg(
        F.sum("n").cast("bigint").alias("nb_bookings"),
        F.sum(F.col("lead") * F.col("n")).alias("_lead_sum"),
        F.sum(F.when(F.col("lead").isNotNull(), F.col("n"))).alias("_lead_n"),
        F.min("lead").cast("int").alias("min_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
        F.sum(F.when(F.col("lead") < 0, F.col("n")).otherwise(0)).cast("bigint").alias("negative_leads"),
    )
    return g.select(
        "airline", "nb_bookings",
        (F.col("_lead_sum") / F.col("_lead_n")).cast("double").alias("avg_lead_days"),
        "min_lead_days", "max_lead_days", "negative_leads",
    ).orderBy(F.asc_nulls_last("airline"))


def _daily_airline_revenue(fact: DataFrame, flights: DataFrame, how: str) -> DataFrame:
    j = _with_airline(fact, flights, ["booking_date"], how)
    return j.groupBy("airline", "booking_date").agg(
        F.sum("nb_bookings").alias("nb_bookings"), F.sum("eur_sum").alias("eur_sum")
    )


def daily_revenue_running_total_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Daily euro revenue per airline and its running total since the first day.

    The running sum is a window per airline over its booking days, so one
    airline holds at most one row per day in a task.
    """
    g = _daily_airline_revenue(fact, flights, "left").withColumn(
        "eur_sum", F.coalesce(F.col("eur_sum"), F.lit(0).cast("decimal(24,2)"))
    )
    w = Window.partitionBy("airline").orderBy(F.asc_nulls_last("booking_date")).rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "airline", "booking_date", money("eur_sum").alias("revenue_eur"),
        money(F.sum("eur_sum").over(w)).alias("running_revenue_eur"),
    ).orderBy(F.asc_nulls_last("airline"), F.asc_nulls_last("booking_date"))


def airline_daily_rank_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Airlines ranked by euro revenue on every booking day; ties share a rank."""
    g = _daily_airline_revenue(fact, flights, "inner").withColumn(
        "eur_sum", F.coalesce(F.col("eur_sum"), F.lit(0).cast("decimal(24,2)"))
    )
    w = Window.partitionBy("booking_date").orderBy(F.desc("eur_sum"))
    return g.select(
        "booking_date", "airline", money("eur_sum").alias("revenue_eur"),
        F.rank().over(w).cast("int").alias("revenue_rank"),
    ).orderBy(F.asc_nulls_last("booking_date"), "revenue_rank", F.asc_nulls_last("airline"))


def weekly_revenue_change_report(fact: DataFrame) -> DataFrame:
    """Bookings and euro revenue per Monday-to-Sunday week, against the week before."""
    week = F.date_sub("booking_date", F.weekday("booking_date"))
    g = fact.filter(F.col("booking_date").isNotNull()).groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_bookings"),
        F.coalesce(F.sum(F.col("amount_eur").cast("decimal(24,2)")), F.lit(0).cast("decimal(24,2)")).alias("_sum"),
    )
    prev = g.select(F.date_add("week_start", 7).alias("week_start"), F.col("_sum").alias("_prev"))
    j = g.join(prev, "week_start", "left")
    change = F.when(F.col("_prev") != 0, ratio_half_up(F.col("_sum") - F.col("_prev"), "_prev", 100, 1))
    return j.select(
        "week_start", "nb_bookings", money("_sum").alias("revenue_eur"),
        money("_prev").alias("prev_revenue_eur"), change.alias("change_pct"),
    ).orderBy("week_start")


def signup_cohort_bookings_report(fact: DataFrame, passengers: DataFrame) -> DataFrame:
    """Per signup month: passengers, booking passengers, their bookings and revenue."""
    per = booking_totals(fact, ["passenger_id"])
    j = passengers.select("passenger_id", month_text("signup_date").alias("cohort")).join(
        per, "passenger_id", "left"
    )
    g = j.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("passengers"),
        F.count("nb_bookings").cast("bigint").alias("booking_passengers"),
        F.coalesce(F.sum("nb_bookings"), F.lit(0)).cast("bigint").alias("nb_bookings"),
        F.coalesce(F.sum("eur_sum"), F.lit(0).cast("decimal(24,2)")).alias("_sum"),
    )
    return g.select(
        "cohort", "passengers", "booking_passengers", "nb_bookings", money("_sum").alias("revenue_eur")
    ).orderBy(F.asc_nulls_last("cohort"))


def gender_mix_by_source_report(passengers: DataFrame) -> DataFrame:
    """Passengers per source system and conformed gender label."""
    return (
        passengers.groupBy("source_system", "gender")
        .agg(F.count(F.lit(1)).cast("bigint").alias("passengers"))
        .orderBy("source_system", F.asc_nulls_last("gender"))
    )


def top_booked_flights_report(fact: DataFrame, flights: DataFrame, limit: int = 20) -> DataFrame:
    """Flights with the most bookings, with route, airline and euro revenue."""
    per = booking_totals(fact, ["flight_id"])
    j = per.join(
        flights.select("flight_id", "airline", "origin_airport_id", "destination_airport_id", "flight_date"),
        "flight_id",
    )
    return j.select(
        "flight_id", "airline", "origin_airport_id", "destination_airport_id", "flight_date",
        F.col("nb_bookings").cast("bigint").alias("nb_bookings"), money("eur_sum").alias("revenue_eur"),
    ).orderBy(F.desc("nb_bookings"), "flight_id").limit(limit)


def revenue_cube_report(fact: DataFrame) -> DataFrame:
    """Bookings and euro revenue for every subset of currency, class and channel.

    ``cube`` expands each row into the eight grouping sets before the
    partial aggregation, so subtotals cost one shuffle of aggregated rows.
    ``grouping_id`` tells a subtotal from a real null.
    """
    g = fact.cube("currency", "seat_class", "booking_channel").agg(
        F.grouping_id().cast("bigint").alias("grouping_id"),
        F.count(F.lit(1)).cast("bigint").alias("nb_bookings"),
        F.sum(F.col("amount_eur").cast("decimal(24,2)")).alias("_sum"),
    )
    return g.select(
        "currency", "seat_class", "booking_channel", "grouping_id", "nb_bookings", money("_sum").alias("revenue_eur")
    ).orderBy("grouping_id", F.asc_nulls_last("currency"), F.asc_nulls_last("seat_class"),
              F.asc_nulls_last("booking_channel"))


def route_revenue(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return route_revenue_report(w.fact_booking(), w.silver_flights())


def airline_monthly_revenue(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return airline_monthly_revenue_report(w.fact_booking(), w.silver_flights())


def passenger_value(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return passenger_value_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def repeat_passenger_share(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return repeat_passenger_share_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def channel_mix_by_airline(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return channel_mix_by_airline_report(w.fact_booking(), w.silver_flights())


def seat_class_by_age_bracket(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return seat_class_by_age_bracket_report(w.fact_booking(), w.dim_passenger())


def revenue_by_nationality(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return revenue_by_nationality_report(w.fact_booking(), w.silver_passengers())


def booking_lead_time(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return booking_lead_time_report(w.fact_booking(), w.silver_flights())


def daily_revenue_running_total(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return daily_revenue_running_total_report(w.fact_booking(), w.silver_flights())


def airline_daily_rank(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return airline_daily_rank_report(w.fact_booking(), w.silver_flights())


def weekly_revenue_change(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return weekly_revenue_change_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


def signup_cohort_bookings(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return signup_cohort_bookings_report(w.fact_booking(), w.silver_passengers())


def gender_mix_by_source(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return gender_mix_by_source_report(open_warehouse(spark, source_dir, as_of, root).silver_passengers())


def top_booked_flights(spark: SparkSession, source_dir: str, limit: int = 20, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return top_booked_flights_report(w.fact_booking(), w.silver_flights(), limit)


def revenue_cube(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    return revenue_cube_report(open_warehouse(spark, source_dir, as_of, root).fact_booking())


# --------------------------------------------------------------------------
# market, loyalty and accounting reports


def airline_market_share_report(fact: DataFrame, flights: DataFrame) -> DataFrame:
    """Each current airline's share of the bookings per month and departure airport.

    Unknown months, airports and airlines are groups of their own, so the
    shares of one month and airport add up to 1.
    """
    per = fact.groupBy(month_text("booking_date").alias("month"), "airport_id", "flight_id").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(flights.select("flight_id", "airline"), "flight_id", "left")
    g = j.groupBy("month", "airport_id", "airline").agg(F.sum("n").cast("bigint").alias("nb_bookings"))
    total = F.sum("nb_bookings").over(Window.partitionBy("month", "airport_id"))
    return g.select("month", "airport_id", "airline", "nb_bookings", (F.col("nb_bookings") / total).alias("share"))


def passenger_churn_report(fact: DataFrame, passengers: DataFrame, month: date = date(2025, 8, 1)) -> DataFrame:
    """Passengers who booked in ``month`` and how many of them did not book in the next one."""
    booked = F.trunc("booking_date", "month")
    per = fact.groupBy("passenger_id").agg(
        F.max(booked == F.lit(month)).alias("_then"), F.max(booked == F.add_months(F.lit(month), 1)).alias("_next")
    ).filter("_then")
    g = per.join(passengers.select("passenger_id", "nationality", "source_system"), "passenger_id").groupBy(
        "nationality", "source_system"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("august_passengers"),
        F.count(F.when(~F.col("_next"), 1)).cast("bigint").alias("churned_passengers"),
    )
    return g.withColumn("churn_rate", F.col("churned_passengers") / F.col("august_passengers"))


def unflown_revenue_report(fact: DataFrame, flights: DataFrame, closing: date = date(2025, 9, 30)) -> DataFrame:
    """Booked revenue by what became of the flight until ``closing``: flown, unflown, withdrawn or unknown."""
    known = flights.select("flight_id", "airline", "flight_date", "is_active", "deleted_date")
    j = booking_totals(fact, ["flight_id"]).join(known, "flight_id", "left")
    status = (
        F.when(F.col("flight_date").isNull(), "unknown")
        .when(~F.col("is_active") & (F.col("deleted_date") <= F.col("flight_date")), "withdrawn")
        .when(F.col("flight_date") <= F.lit(closing), "flown")
        .otherwise("unflown")
    )
    g = j.groupBy(status.alias("status"), "airline", month_text("flight_date").alias("flight_month")).agg(
        F.sum("nb_bookings").cast("bigint").alias("nb_bookings"), F.sum("eur_sum").alias("_sum")
    )
    return g.select("status", "airline", "flight_month", "nb_bookings", money("_sum").alias("revenue_eur"))


def airline_market_share_by_airport(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return airline_market_share_report(w.fact_booking(), w.silver_flights())


def passenger_churn(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return passenger_churn_report(w.fact_booking(), w.silver_passengers())


def unflown_revenue(spark: SparkSession, source_dir: str, as_of: date | None = None, root: str | None = None) -> DataFrame:
    w = open_warehouse(spark, source_dir, as_of, root)
    return unflown_revenue_report(w.fact_booking(), w.silver_flights())
