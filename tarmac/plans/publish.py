"""Jobs that publish tables: each gold table, one drop's new bookings, and a pack of reports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import lit_date
from tarmac.operators.conform import typed_bookings
from tarmac.plans import reports
from tarmac.plans.jobs import BOOKING_LOAD, append_drop, backfill, lacks_bookings_before, write_silver_backfill_bookings
from tarmac.plans.storage import TableStore
from tarmac.plans.warehouse import Warehouse, eur_cents
from tarmac.sources.feeds import BOOKING_FEED, LAST_DROP, read_feed


def insert_if_absent(spark: SparkSession, source_dir: str, drop: date | str = date(2025, 9, 15),
                     root: str | None = None) -> DataFrame:
    """Append one drop's new bookings to the stored table; return what the table holds of that drop.

    A table that lacks drops before is first filled with them.  A rerun appends nothing.
    """
    d = drop if isinstance(drop, date) else date.fromisoformat(drop)
    store = TableStore(spark, root)
    if lacks_bookings_before(store, d):
        write_silver_backfill_bookings(Warehouse(spark, source_dir, d - timedelta(days=1)), store)
    rows = read_feed(spark, source_dir, BOOKING_FEED).filter(F.col("drop_date") == lit_date(d))
    append_drop(store, typed_bookings(rows), d)
    loads = store.read_loads("silver_bookings", BOOKING_LOAD)
    return loads.filter(F.col("drop") == lit_date(d)).drop("drop", "update_timestamp")


def publish(spark: SparkSession, source_dir: str, table: str, as_of: date | str = LAST_DROP,
            root: str | None = None) -> DataFrame:
    """Write one gold table from the feeds up to ``as_of`` and return it as stored."""
    return TableStore(spark, root).write(getattr(Warehouse(spark, source_dir, as_of if isinstance(as_of, date) else date.fromisoformat(as_of)), table)(), table)


def dim_airport(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    return publish(spark, source_dir, "dim_airport", as_of, root)


def dim_flight(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    return publish(spark, source_dir, "dim_flight", as_of, root)


def dim_passenger(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    return publish(spark, source_dir, "dim_passenger", as_of, root)


def fact_booking(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    return publish(spark, source_dir, "fact_booking", as_of, root)


def agg_revenue_daily_airline(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    return publish(spark, source_dir, "agg_revenue_daily_airline", as_of, root)


def report_pack(spark: SparkSession, source_dir: str, as_of: date | str = LAST_DROP, root: str | None = None) -> DataFrame:
    """Load the warehouse once, write nine reports from its stored gold tables, and return control totals of each.

    A report without a column ``nb_bookings`` or ``revenue_eur``, or with nothing to sum in it, has a null there.
    """
    store, _ = backfill(spark, source_dir, root, as_of)
    fact, flights, passengers, airports = map(store.read, ("fact_booking", "dim_flight", "dim_passenger", "dim_airport"))
    pack = {
        "revenue_by_month_currency": reports.revenue_by_month_currency_report(fact),
        "top_airlines_by_revenue": reports.top_airlines_report(fact, flights),
        "seat_class_share": reports.seat_class_share_report(fact),
        "bookings_by_weekday": reports.bookings_by_weekday_report(fact),
        "top_departure_airports": reports.top_departure_airports_report(fact, airports),
        "daily_bookings": reports.daily_bookings_report(fact),
        "revenue_currency_rollup": reports.revenue_currency_rollup_report(fact),
        "avg_flight_duration": reports.avg_flight_duration_report(flights),
        "revenue_by_age_bracket": reports.revenue_by_age_bracket_report(fact, passengers),
    }
    totals = []
    for name, report in pack.items():
        rows = store.write(report, f"report_{name}")
        bookings = F.sum("nb_bookings") if "nb_bookings" in rows.columns else F.lit(None)
        revenue = F.sum(eur_cents("revenue_eur")) if "revenue_eur" in rows.columns else F.lit(None)
        if name == "revenue_currency_rollup":
            revenue = revenue / 2  # its last row repeats the sum of all others
        totals.append(rows.agg(F.count(F.lit(1)).alias("row_count"), bookings.cast("bigint").alias("nb_bookings"),
                               revenue.cast("double").alias("revenue_eur")).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, totals)
