"""Short-horizon forecast of daily counts with a weekday profile.

For each series the forecast of a future day is the mean count of the same
weekday over the last ``weeks`` weeks of history, with days without events
counted as zero.  Each series is computed independently with ordinary
aggregations, so the work spreads over the series.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_profile_forecast(counts: DataFrame, series: str, day: str, value: str,
                             last_day: date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast ``value`` per ``series`` for the ``horizon`` days after ``last_day``.

    ``counts`` holds ``(series, day, value)``; missing days count as zero.
    Returns ``(series, forecast_date, weekday, forecast, history_mean)``.
    """
    first_day = last_day - timedelta(days=7 * weeks - 1)
    hist = counts.filter(F.col(day).between(F.lit(first_day), F.lit(last_day)))
    totals = hist.groupBy(series, F.weekday(day).alias("_wd")).agg(F.sum(value).alias("_sum"))
    overall = hist.groupBy(series).agg((F.sum(value) / F.lit(7.0 * weeks)).alias("history_mean"))
    future = overall.select(
        series, "history_mean",
        F.explode(F.sequence(F.lit(last_day + timedelta(days=1)), F.lit(last_day + timedelta(days=horizon)))).alias(
            "forecast_date"
        ),
    ).withColumn("_wd", F.weekday("forecast_date"))
    of_series = totals.select(F.col(series).alias("_series"), F.col("_wd").alias("_day"), "_sum")
    # a null series, as of bookings on unknown flights, is a series too
    j = future.join(of_series, F.col(series).eqNullSafe(F.col("_series")) & (F.col("_wd") == F.col("_day")), "left")
    return j.select(
        series,
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("weekday"),
        (F.coalesce(F.col("_sum"), F.lit(0)) / F.lit(float(weeks))).cast("double").alias("forecast"),
        F.col("history_mean").cast("double"),
    )
