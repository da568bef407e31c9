"""The airline warehouse: silver tables, star schema and daily aggregate.

``Warehouse`` turns the five landed feeds into lazily built DataFrames:

* silver: ``silver_airports``, ``silver_flights``, ``silver_passengers``
  (snapshot dimensions with soft deletes) and ``silver_bookings``
  (insert-only);
* gold: ``dim_airport``, ``dim_flight``, ``dim_passenger``,
  ``dim_currency``, ``fact_booking`` and ``agg_revenue_daily_airline``.

The gold derivations are plain functions of their silver inputs, so they run
the same on freshly computed or on stored silver tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    CENTS_TYPE,
    age_bracket,
    completed_years,
    exact_amount,
    flight_duration_min,
    is_overnight,
    lit_date,
    mean_half_up,
    money,
    run_timestamp,
    to_cents,
)
from tarmac.operators.conform import (
    airports_conform,
    flights_conform,
    passengers_conform,
    typed_bookings,
)
from tarmac.operators.events import BOOKING_VALUE_COLUMNS, first_receipt, with_load_audit
from tarmac.operators.snapshot import current_state
from tarmac.sources.feeds import (
    AIRPORT_FEED,
    BOOKING_FEED,
    FLIGHT_FEED,
    INITIAL_DROP,
    LAST_DROP,
    PASSENGER_EN_FEED,
    PASSENGER_FR_FEED,
    Feed,
    read_feed,
)

AIRPORT_ATTRIBUTES = ["iata_code", "airport_name", "city", "country"]
FLIGHT_ATTRIBUTES = [
    "flight_number", "airline", "origin_airport_id", "destination_airport_id", "flight_date",
    "departure_time", "arrival_time", "aircraft_type",
]
PASSENGER_ATTRIBUTES = [
    "first_name", "last_name", "gender", "nationality", "email", "birth_date", "signup_date",
    "source_system",
]

# Fixed exchange rates to euro, as (currency, rate).  Currencies match
# exactly: case and spaces count.
CURRENCY_RATES = (("EUR", "1.0"), ("USD", "0.92"), ("GBP", "1.16"))
RATE_TYPE = "decimal(12,6)"
# Reference date for passenger ages.
AGE_REFERENCE_DATE = date(2025, 9, 30)


def currency_rates(spark: SparkSession) -> DataFrame:
    """The rate table ``(currency STRING, rate_to_eur DOUBLE)``."""
    rows = [(c, float(r)) for c, r in CURRENCY_RATES]
    return spark.createDataFrame(rows, "currency string, rate_to_eur double")


# --------------------------------------------------------------------------
# gold derivations


def dim_airport(silver_airports: DataFrame) -> DataFrame:
    """The airport dimension is the current airport table, inactive rows included."""
    return silver_airports


def dim_flight(silver_flights: DataFrame) -> DataFrame:
    """Flights plus ``flight_duration_min`` and ``is_overnight``.

    Either time null gives null in both columns.
    """
    return silver_flights.withColumns(
        {
            "flight_duration_min": flight_duration_min("departure_time", "arrival_time"),
            "is_overnight": is_overnight("departure_time", "arrival_time"),
        }
    )


def dim_passenger(silver_passengers: DataFrame, reference: date = AGE_REFERENCE_DATE) -> DataFrame:
    """Passengers plus ``age`` (completed years at ``reference``) and ``age_bracket``.

    A null birth date gives a null age and falls into the oldest bracket.
    """
    age = completed_years("birth_date", reference)
    return silver_passengers.withColumns({"age": age, "age_bracket": age_bracket(age)})


def fact_booking(silver_bookings: DataFrame, rates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per booking with ``amount_eur`` rounded half-up to cents per row.

    The rate table is joined by exact currency text with a broadcast: it has
    one row per currency, a bound that does not grow with the bookings.  An
    unknown currency or a missing amount gives a null ``amount_eur`` and the
    row stays.
    """
    r = F.broadcast(rates.select("currency", F.col("rate_to_eur").cast(RATE_TYPE).alias("_rate")))
    j = silver_bookings.join(r, "currency", "left")
    eur = to_cents(exact_amount("amount"), F.col("_rate"))
    return j.select(
        "booking_id",
        "booking_date",
        "passenger_id",
        "flight_id",
        "airport_id",
        "currency",
        "seat_class",
        "booking_channel",
        "amount",
        eur.cast("double").alias("amount_eur"),
        "insert_timestamp",
        "update_timestamp",
        *extra,
    )


def eur_cents(c: str = "amount_eur"):
    """A published euro amount back to its exact cents."""
    return F.col(c).cast(CENTS_TYPE)


def booking_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate bookings by ``keys``: count, exact euro sum, non-null count.

    Run before any join to a dimension so that the join sees one row per key
    instead of one per booking; the partial aggregation also absorbs hot keys.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_bookings"),
        F.sum(eur_cents()).alias("eur_sum"),
        F.count("amount_eur").alias("eur_n"),
    )


def agg_revenue_daily_airline(fact: DataFrame, flights: DataFrame, as_of: date = LAST_DROP) -> DataFrame:
    """Bookings and euro revenue per booking date and current airline.

    Bookings on unknown flights count under a null airline; inactive flights
    keep their revenue.  Audit columns carry the run time of ``as_of``.
    """
    per_flight = booking_totals(fact, ["booking_date", "flight_id"])
    j = per_flight.join(flights.select("flight_id", "airline"), "flight_id", "left")
    g = j.groupBy("booking_date", "airline").agg(
        F.sum("nb_bookings").alias("nb_bookings"),
        F.sum("eur_sum").alias("eur_sum"),
        F.sum("eur_n").alias("eur_n"),
    )
    ts = run_timestamp(lit_date(as_of))
    return g.select(
        "booking_date",
        "airline",
        F.col("nb_bookings").cast("bigint").alias("nb_bookings"),
        money("eur_sum").alias("revenue_eur"),
        mean_half_up("eur_sum", "eur_n", 2).alias("avg_amount_eur"),
        ts.alias("insert_timestamp"),
        ts.alias("update_timestamp"),
    ).orderBy(F.asc_nulls_last("booking_date"), F.asc_nulls_last("airline"))


# --------------------------------------------------------------------------
# the warehouse over landed feeds


class Warehouse:
    """Silver and gold tables computed from the feeds in ``source_dir``.

    ``as_of`` is the last drop applied; drops run daily from ``first_drop``.
    Every table is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP,
                 first_drop: date = INITIAL_DROP):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
        self.first_drop = first_drop

    # raw feeds, limited to the drops applied
    def feed(self, feed: Feed) -> DataFrame:
        df = read_feed(self.spark, self.source_dir, feed)
        return df.filter(
            (F.col("drop_date") >= lit_date(self.first_drop)) & (F.col("drop_date") <= lit_date(self.as_of))
        )

    # conformed snapshots
    def airport_snapshots(self) -> DataFrame:
        return airports_conform(self.feed(AIRPORT_FEED))

    def flight_snapshots(self) -> DataFrame:
        return flights_conform(self.feed(FLIGHT_FEED))

    def passenger_snapshots(self) -> DataFrame:
        return passengers_conform(self.feed(PASSENGER_EN_FEED), self.feed(PASSENGER_FR_FEED))

    def typed_bookings(self) -> DataFrame:
        return typed_bookings(self.feed(BOOKING_FEED))

    # silver
    def silver_airports(self) -> DataFrame:
        return current_state(self.airport_snapshots(), "airport_id", AIRPORT_ATTRIBUTES, self.as_of, self.first_drop)

    def silver_flights(self) -> DataFrame:
        return current_state(self.flight_snapshots(), "flight_id", FLIGHT_ATTRIBUTES, self.as_of, self.first_drop)

    def silver_passengers(self) -> DataFrame:
        return current_state(
            self.passenger_snapshots(), "passenger_id", PASSENGER_ATTRIBUTES, self.as_of, self.first_drop
        )

    def first_bookings(self) -> DataFrame:
        """Each booking as first received, with ``first_drop`` and audit columns."""
        return with_load_audit(first_receipt(self.typed_bookings(), "booking_id", BOOKING_VALUE_COLUMNS))

    def silver_bookings(self) -> DataFrame:
        return self.first_bookings().select("booking_id", *BOOKING_VALUE_COLUMNS, "insert_timestamp", "update_timestamp")

    # gold
    def dim_airport(self) -> DataFrame:
        return dim_airport(self.silver_airports())

    def dim_flight(self) -> DataFrame:
        return dim_flight(self.silver_flights())

    def dim_passenger(self) -> DataFrame:
        return dim_passenger(self.silver_passengers())

    def dim_currency(self) -> DataFrame:
        return currency_rates(self.spark)

    def fact_booking(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """The booking fact; ``extra`` may add ``first_drop``."""
        return fact_booking(self.first_bookings(), self.dim_currency(), extra)

    def agg_revenue_daily_airline(self) -> DataFrame:
        return agg_revenue_daily_airline(self.fact_booking(), self.silver_flights(), self.as_of)
