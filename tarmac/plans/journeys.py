"""How passengers travel: whole journeys of connecting flights, and routes flown one after another."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_overnight
from tarmac.operators.events import deal_out
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feeds import BOOKING_FEED

#: A connecting flight leaves at most so long after the landing.
LONGEST_STOP = "24 hours"
#: A sequence of routes is reported from this many passengers on.
MIN_PASSENGERS = 50
#: Passengers whose later routes are counted together.
GROUP_ROWS = 50_000


def _at(day: Column, time: Column) -> Column:
    return F.to_timestamp_ntz(F.concat_ws(" ", day, time), F.lit("yyyy-MM-dd HH:mm:ss"))


def booked_flights(w: Warehouse) -> DataFrame:
    """Each passenger's booked flights, each flight once, with ``src``, ``dst``, ``departure`` and ``arrival``.

    Flights without an airport, a date or a departure time are left out, and so are bookings without a passenger.
    """
    flights = w.silver_flights().dropna(subset=["origin_airport_id", "destination_airport_id", "flight_date", "departure_time"])
    lands = F.date_add("flight_date", is_overnight("departure_time", "arrival_time").cast("int"))
    timed = flights.select(
        "flight_id", F.col("origin_airport_id").alias("src"), F.col("destination_airport_id").alias("dst"),
        _at(F.col("flight_date"), F.col("departure_time")).alias("departure"),
        F.when(F.col("arrival_time").isNotNull(), _at(lands, F.col("arrival_time"))).alias("arrival"),
    )
    booked = w.silver_bookings().filter("passenger_id is not null and flight_id is not null").select("passenger_id", "flight_id")
    by_flight = deal_out(booked, "flight_id", counted=w.feed(BOOKING_FEED))  # for the join, too
    return by_flight.distinct().join(timed, "flight_id")


def journeys(flights: DataFrame, longest_stop: str = LONGEST_STOP) -> DataFrame:
    """``passenger_id``, ``src``, ``dst`` and number of ``flights`` of every journey.

    A flight continues the journey of the passenger's flight before it if it leaves from where that one landed, at most
    ``longest_stop`` later, for an airport that the journey has not touched.

    Flights that connect in place and time form a chain, found with a window.  Only within a chain does it
    matter which airports were touched, so only chains are walked through.
    """
    in_order = Window.partitionBy("passenger_id").orderBy("departure", "flight_id")
    landed = F.lag("arrival").over(in_order)
    connects = (F.lag("dst").over(in_order) == F.col("src")) & F.col("departure").between(landed, landed + F.expr(f"interval {longest_stop}"))
    linked = flights.withColumn("breaks", F.when(connects, 0).otherwise(1))
    chains = linked.withColumn("chain", F.sum("breaks").over(in_order)).groupBy("passenger_id", "chain").agg(
        F.array_sort(F.collect_list(F.struct("departure", "flight_id", "src", "dst"))).alias("legs"))

    def travel(so_far: Column, leg: Column) -> Column:
        now = F.try_element_at(so_far, F.lit(-1))
        extended = F.struct(F.concat(now.touched, F.array(leg.dst)).alias("touched"))
        begun = F.struct(F.array(leg.src, leg.dst).alias("touched"))
        goes_on = F.coalesce(~F.array_contains(now.touched, leg.dst), F.lit(False))
        return F.when(goes_on, F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(extended))).otherwise(F.concat(so_far, F.array(begun)))

    none = F.array().cast("array<struct<touched:array<string>>>")
    found = chains.select("passenger_id", F.explode(F.aggregate("legs", none, travel)).alias("journey"))
    touched = F.col("journey.touched")
    return found.select("passenger_id", touched[0].alias("src"), F.element_at(touched, -1).alias("dst"), (F.size(touched) - 1).alias("flights"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``number`` each, from 0 without gaps."""
    counted = rows.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    return rows.sparkSession.createDataFrame(counted, rows.schema.simpleString()[7:-1].replace(":", " ") + ", number int")


def continuations(reached: DataFrame, rows: int, min_passengers: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``sequence``, ``route`` and ``passengers`` where at least ``min_passengers`` fly ``route`` after ``sequence``.

    ``reached`` has a row for each ``sequence`` and passenger who flies it: its ``passengers``, ``passenger_id`` and
    ``later``, the distinct routes flown after it.  A passenger's later routes travel as one array, so that
    pairs of routes are counted where they meet and never become rows.  Sequences with more than ``group_rows``
    passengers are counted in parts.
    """

    def count(group: pd.DataFrame) -> pd.DataFrame:
        pairs = np.repeat(group["sequence"].to_numpy("int64") << 32, group["later"].str.len()) | np.concatenate(group["later"].to_numpy())
        found, passengers = np.unique(pairs, return_counts=True)
        in_parts = np.isin(found >> 32, group.loc[group["parts"] > 1, "sequence"])
        kept = in_parts | (passengers >= min_passengers)
        return pd.DataFrame({"sequence": found[kept] >> 32, "route": found[kept] & 0xFFFFFFFF, "passengers": passengers[kept]})

    parted = reached.filter(F.size("later") > 0).withColumn("parts", F.ceil(F.col("passengers") / group_rows).cast("int"))
    part = F.pmod(F.xxhash64("passenger_id"), "parts")
    group = F.pmod(F.xxhash64("sequence", part), F.lit(1 + rows // group_rows)).cast("int")
    counts = parted.select(group.alias("group"), "sequence", "parts", "later").groupBy("group").applyInPandas(
        count, "sequence int, route int, passengers long")
    return counts.groupBy("sequence", "route").agg(F.sum("passengers").alias("passengers")).filter(F.col("passengers") >= min_passengers)


def frequent_sequences(flights: DataFrame, store: TableStore, min_passengers: int = MIN_PASSENGERS) -> DataFrame:
    """``routes`` that at least ``min_passengers`` fly in this order, each departing later than the one before.

    Sequences grow by one route at a time, as only frequent ones can be part of longer ones.  For each passenger of a
    sequence it is enough to know when they can have flown it first: whatever departs later continues it.
    """
    flown = store.write(flights.select("passenger_id", "departure", F.concat_ws(">", "src", "dst").alias("routes")), "flown_routes")
    often = flown.groupBy("routes").agg(F.count_distinct("passenger_id").alias("passengers")).filter(F.col("passengers") >= min_passengers)
    single = store.write(_numbered(store.write(often, "frequent_routes")), "numbered_routes")
    names = single.select(F.col("number").alias("route"), F.col("routes").alias("next"))
    in_order = F.array_sort(F.collect_list(F.struct("departure", F.col("number").alias("route"), F.col("passengers").cast("int").alias("often"))))
    legs = store.write(
        flown.join(single, "routes").groupBy("passenger_id").agg(in_order.alias("legs")).select(
            "passenger_id", *[F.col(f"legs.{c}").alias(c) for c in ("departure", "route", "often")]),
        "frequent_legs")
    placed = legs.select("*", F.posexplode("route").alias("place", "sequence"))
    reached = placed.filter(F.array_position("route", F.col("sequence")) == F.col("place") + 1).select(
        "sequence", F.get("often", "place").alias("passengers"), "passenger_id", F.get("departure", "place").alias("end"), "departure", "route")
    # legs are in order: those that depart after ``end`` are as many as come before it from the back
    count_after = F.array_position(F.reverse("departure"), F.col("end")).cast("int") - 1
    after = lambda column: F.slice(column, F.size(column) - count_after + 1, count_after)
    found, sequences = [single], single
    while rows := sequences.agg(F.sum("passengers")).first()[0]:
        later = F.array_distinct(after("route"))
        more = store.write(continuations(reached.withColumn("later", later), rows, min_passengers), "continuations")
        longer = more.join(sequences.select(F.col("number").alias("sequence"), "routes"), "sequence").join(names, "route").select(
            "sequence", "route", "passengers", F.concat_ws(",", "routes", "next").alias("routes"))
        sequences = store.write(_numbered(store.write(longer, "longer_sequences")), "numbered_sequences")
        found.append(sequences)
        go_on = reached.join(sequences.select("sequence").distinct(), "sequence", "left_semi")
        flies = go_on.select("sequence", "passenger_id", F.inline(F.arrays_zip(after("departure").alias("departure"), after("route").alias("route"))))
        ends = flies.join(sequences.select("sequence", "route", "number", "passengers"), ["sequence", "route"]).groupBy(
            F.col("number").alias("sequence"), "passengers", "passenger_id").agg(F.min("departure").alias("end"))
        reached = store.write(ends, "reached").join(legs.drop("often"), "passenger_id")
    return reduce(DataFrame.unionByName, [
        s.select("routes", F.lit(k).alias("legs"), "passengers") for k, s in enumerate(found, 1)])


def journey_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys, flights and passengers between the first and last airport of whole journeys."""
    w = Warehouse(spark, source_dir)
    flights = deal_out(booked_flights(w).filter("arrival is not null"), "passenger_id", counted=w.feed(BOOKING_FEED))
    return journeys(flights).groupBy(F.col("src").alias("origin_airport_id"), F.col("dst").alias("destination_airport_id")).agg(
        F.count("*").alias("journeys"), F.count_if(F.col("flights") > 1).alias("connecting_journeys"),
        F.sum("flights").alias("flights"), F.count_distinct("passenger_id").alias("passengers"))


def route_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes that at least fifty passengers fly one after another, with how many do."""
    return frequent_sequences(booked_flights(Warehouse(spark, source_dir)), TableStore(spark))
