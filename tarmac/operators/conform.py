"""Conformance: bring every source to one naming, labelling and typing.

Each function is a plain ``DataFrame -> DataFrame`` transformation without a
shuffle, so conformance fuses into the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    normalize_time,
    parse_amount,
    require_not_null,
    strict_date,
)

# French passenger column names and their English equivalents.
FRENCH_TO_ENGLISH_COLUMNS = {
    "id_passager": "passenger_id",
    "prenom": "first_name",
    "nom": "last_name",
    "genre": "gender",
    "nationalite": "nationality",
    "email": "email",
    "date_naissance": "birth_date",
    "date_inscription": "signup_date",
}
# French gender labels recoded to English ones; any other value passes through.
FRENCH_TO_ENGLISH_GENDER = {"Homme": "Male", "Femme": "Female"}
# Date formats per source system: English year-month-day, French
# day/month/year with optional leading zeros.
DATE_FORMAT = {"EN": "yyyy-M-d", "FR": "d/M/yyyy"}

PASSENGER_COLUMNS = (
    "passenger_id", "first_name", "last_name", "gender", "nationality", "email",
    "birth_date", "signup_date",
)


def rename_columns(df: DataFrame, mapping: dict[str, str] = FRENCH_TO_ENGLISH_COLUMNS) -> DataFrame:
    """Rename columns; values are untouched."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def recode_values(df: DataFrame, column: str,
                  mapping: dict[str, str] = FRENCH_TO_ENGLISH_GENDER) -> DataFrame:
    """Replace whole values of ``column`` that appear in ``mapping``.

    Matching is exact (case and spaces count); other values and nulls pass
    through unchanged.
    """
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(old), F.lit(new))
    return df.withColumn(column, c if expr is None else expr.otherwise(c))


def normalize_dates(df: DataFrame, columns: tuple[str, ...], fmt: str, source: str) -> DataFrame:
    """Parse text dates strictly with one format; a malformed value fails the job."""
    return df.withColumns({c: strict_date(c, fmt, f"{source} {c}") for c in columns})


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source_system", F.lit(source))


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Stack sources by column name, without removing anything."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def english_passengers(en: DataFrame) -> DataFrame:
    """English feed rows in the common layout, source ``EN``, dates still text."""
    return tag_source(en.select("drop_date", *PASSENGER_COLUMNS), "EN")


def french_passengers(fr: DataFrame) -> DataFrame:
    """French feed rows renamed to English, source ``FR``, dates still text."""
    renamed = rename_columns(fr.select("drop_date", *FRENCH_TO_ENGLISH_COLUMNS))
    return tag_source(renamed.select("drop_date", *PASSENGER_COLUMNS), "FR")


def passengers_conform(en: DataFrame, fr: DataFrame) -> DataFrame:
    """Both passenger feeds as one typed snapshot stream with English names.

    Only the French feed is recoded; each feed's dates are parsed with its
    own strict format.  Key checks (nulls, a passenger twice in one drop,
    including once in each feed) belong to the snapshot loader.
    """
    dates = ("birth_date", "signup_date")
    e = normalize_dates(english_passengers(en), dates, DATE_FORMAT["EN"], "EN")
    f = normalize_dates(
        recode_values(french_passengers(fr), "gender"), dates, DATE_FORMAT["FR"], "FR"
    )
    return union_sources([e, f])


def airports_conform(feed: DataFrame) -> DataFrame:
    """Airport snapshots: every attribute kept as delivered."""
    return feed.select(
        "drop_date", "airport_id", "iata_code", "airport_name", "city", "country"
    )


def flights_conform(feed: DataFrame) -> DataFrame:
    """Flight snapshots: ``flight_date`` as a date, times as ``HH:mm:ss``.

    An unparsable date or time fails the job.
    """
    return feed.select(
        "drop_date",
        "flight_id",
        "flight_number",
        "airline",
        "origin_airport_id",
        "destination_airport_id",
        strict_date("flight_date", "yyyy-M-d", "flight_date").alias("flight_date"),
        normalize_time("departure_time", "departure_time").alias("departure_time"),
        normalize_time("arrival_time", "arrival_time").alias("arrival_time"),
        "aircraft_type",
    )


BOOKING_COLUMNS = (
    "booking_id", "passenger_id", "flight_id", "airport_id", "seat_class", "amount",
    "currency", "booking_date", "booking_channel",
)


def typed_bookings(feed: DataFrame) -> DataFrame:
    """Project the booking feed by name onto its typed schema.

    ``amount`` becomes a double parsed from its decimal text and
    ``booking_date`` a date; strings pass through untouched.  A null
    ``booking_id`` or an uncastable value fails the whole job.
    """
    return feed.select(
        "drop_date",
        require_not_null("booking_id", "booking_id").alias("booking_id"),
        "passenger_id",
        "flight_id",
        "airport_id",
        "seat_class",
        parse_amount("amount").cast("double").alias("amount"),
        "currency",
        strict_date("booking_date", "yyyy-M-d", "booking_date").alias("booking_date"),
        "booking_channel",
    )
