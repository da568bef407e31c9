"""Raw feed tables and the drop calendar.

A *drop* is the set of files delivered for one day.  The initial drop
(2025-08-31) holds the whole starting state; each later day brings one file
per feed.  Every landed row carries ``drop_date`` and ``file_name``; every
business column is text exactly as delivered.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.csv_files import read_csv_files

# First and last drop of the month that the warehouse loads.
INITIAL_DROP = date(2025, 8, 31)
LAST_DROP = date(2025, 9, 30)


@dataclass(frozen=True)
class Feed:
    """One raw feed: its table name, file base name and business columns."""

    table: str
    file_base: str
    key: str
    columns: tuple[str, ...]


# The five feeds as delivered.  Column names are the ones in the files.
AIRPORT_FEED = Feed(
    "airport_feed", "airports", "airport_id",
    ("airport_id", "iata_code", "airport_name", "city", "country"),
)
FLIGHT_FEED = Feed(
    "flight_feed", "flights", "flight_id",
    ("flight_id", "flight_number", "airline", "origin_airport_id", "destination_airport_id",
     "flight_date", "departure_time", "arrival_time", "aircraft_type"),
)
PASSENGER_EN_FEED = Feed(
    "passenger_en_feed", "passengers_en", "passenger_id",
    ("passenger_id", "first_name", "last_name", "gender", "nationality", "email",
     "birth_date", "signup_date"),
)
PASSENGER_FR_FEED = Feed(
    "passenger_fr_feed", "passengers_fr", "id_passager",
    ("id_passager", "prenom", "nom", "genre", "nationalite", "email",
     "date_naissance", "date_inscription"),
)
BOOKING_FEED = Feed(
    "booking_feed", "bookings", "booking_id",
    ("booking_id", "passenger_id", "flight_id", "airport_id", "seat_class", "amount",
     "currency", "booking_date", "booking_channel"),
)
# Feeds outside the warehouse's daily load: seats on sale per flight and cabin, and dated exchange rates.
SEAT_FEED = Feed("seat_capacity_feed", "seats", "flight_id", ("flight_id", "seat_class", "seats"))
RATE_FEED = Feed("exchange_rate_feed", "exchange_rates", "currency", ("currency", "rate_date", "rate_to_eur"))
FEEDS = (AIRPORT_FEED, FLIGHT_FEED, PASSENGER_EN_FEED, PASSENGER_FR_FEED, BOOKING_FEED)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}


def read_feed(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    """Read one landed feed table (``drop_date``, ``file_name`` + text columns).

    Columns are selected by name, so extra columns are ignored and a missing
    one fails at analysis time.
    """
    f = FEEDS_BY_TABLE[feed] if isinstance(feed, str) else feed
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{f.table}.parquet")
    return df.select("drop_date", "file_name", *f.columns)



def expected_file_name(feed: Feed, drop: date, initial: date = INITIAL_DROP) -> str:
    """Relative name of a feed's file in a drop, as the sender names it."""
    if drop == initial:
        return f"init/{feed.file_base}.csv"
    return f"{drop:%Y-%m}/{feed.file_base}_{drop.isoformat()}.csv"


def feed_of_file(file_name: str | Column) -> Column:
    """Feed base name of a file: ``2025-09/flights_2025-09-07.csv`` -> ``flights``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]+?)(_\d{4}-\d{2}-\d{2})?\.csv$", 1)


def drop_date_of_file(file_name: str | Column, initial: date = INITIAL_DROP) -> Column:
    """Drop date of a file: the date in its name, or the initial drop for ``init/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    dated = F.regexp_extract(c, r"_(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return (
        F.when(dated != "", F.to_date(dated))
        .when(c.rlike(r"(^|/)init/"), F.lit(initial))
    )


def dated_drop_scan(
    spark: SparkSession,
    source_dir: str,
    drop: date | str = date(2025, 9, 15),
    feed: Feed | str = BOOKING_FEED,
    first: date = INITIAL_DROP,
    last: date = LAST_DROP,
) -> DataFrame:
    """Every row of one feed's file for drop ``drop``, exactly as delivered.

    The initial drop selects the ``init/`` file.  A day outside the calendar
    has no file and is an error.  Both filters reach the Parquet scan, so
    only the row groups of that drop are read.
    """
    d = drop if isinstance(drop, date) else date.fromisoformat(drop)
    if d < first or d > last:
        raise ValueError(f"no drop on {d}: drops run from {first} to {last}")
    f = FEEDS_BY_TABLE[feed] if isinstance(feed, str) else feed
    name = expected_file_name(f, d, first)
    rows = read_feed(spark, source_dir, f)
    return rows.filter((F.col("drop_date") == F.lit(d)) & (F.col("file_name") == F.lit(name)))


def read_csv_drops(spark: SparkSession, inbox: str, feed: Feed, initial: date = INITIAL_DROP) -> DataFrame:
    """Every delivered CSV file of one feed under ``inbox`` as text, with its drop attached.

    Files may order their columns differently: columns are picked by name, so a missing one fails.  Values stay
    as they are, line breaks and spaces included; only an empty field is null.  ``file_name`` is the
    file's folder and name.
    """
    rows = read_csv_files(spark, inbox, f"{{{feed.file_base}.csv,{feed.file_base}_*.csv}}", feed.columns)
    below = F.expr("array_join(slice(split(path, '/'), -2, 2), '/')")
    text = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    return rows.select(drop_date_of_file(below, initial).alias("drop_date"), below.alias("file_name"), *map(text, feed.columns))
