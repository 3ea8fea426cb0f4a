"""Demand over the calendar: days unlike their neighbours, and hourly forecasts per zone.

Both work on counts per day or per zone and hour, which no number of trips makes
longer, on a calendar filled up with the days and hours that had no trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import ratio2

#: The same weekday in the four weeks before and after.
NEIGHBOURS = [-28, -21, -14, -7, 7, 14, 21, 28]
#: Weeks of history that a forecast looks back, and after how many a week counts half.
HISTORY_WEEKS, HALF_LIFE = 12, 6.0
#: How many weeks' worth of evidence the city's weekly pattern is for a single zone's.
PATTERN_WEEKS = 6.0
#: Days back that the naive forecast repeats: the same weekday, and surely before a month's start.
NAIVE_DAYS = 35


def unusual_days(featured: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date from ``first`` to ``last``: trips, the usual number for its weekday then, and the deviation in percent.

    Usual is the median over the same weekday of the four weeks before and after, as
    far as they lie in the period. Dates without trips count as 0, here and there.
    ``deviation_pct`` is NULL where usual is 0.
    """
    spark = featured.sparkSession
    span = F.expr(f"explode(sequence(DATE '{first}', DATE '{last}'))")
    counts = featured.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date")).agg(F.count(F.lit(1)).alias("n"))
    days = spark.range(1).select(span.alias("pickup_date")).join(counts, "pickup_date", "left").select(
        "pickup_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("trip_count"))
    moved = days.select(F.expr(f"explode(transform(array({', '.join(map(str, NEIGHBOURS))}), d -> date_add(pickup_date, d)))").alias("pickup_date"), "trip_count")
    usual = moved.groupBy("pickup_date").agg(F.median("trip_count").alias("usual_trips"))
    # Medians of counts are whole or halves: doubled they are exact.
    return days.join(usual, "pickup_date", "left").select(
        "pickup_date", "trip_count", "usual_trips",
        ratio2("(trip_count * 2 - CAST(usual_trips * 2 AS BIGINT))", "(CAST(usual_trips * 2 AS BIGINT))", 100).alias("deviation_pct")).orderBy("pickup_date")


def _hour_number(ts: str | Column) -> Column:
    return F.floor(F.unix_timestamp(ts) / 3600)


def forecast_zone_demand(featured: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per zone and hour from ``start`` up to ``end``: trips picked up, those forecast, and those of a naive forecast.

    The forecast is a weekly pattern learnt from the weeks before ``start``, recent ones
    counting more. A zone's own mean for an hour of the week is drawn towards the
    zone's weekly total dealt out as the whole city's is, which matters where a zone
    has few trips. ``naive_trips`` repeats the count of 35 days before, or the latest such
    week that lies before ``start``. Trips from ``start`` on change neither.
    """
    spark = featured.sparkSession
    first, hours = int((start - dt.datetime(1970, 1, 1)).total_seconds()) // 3600, int((end - start).total_seconds()) // 3600
    own = featured.groupBy(F.col("PULocationID").alias("location_id"), _hour_number("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    since = first - HISTORY_WEEKS * 168
    past = own.where(F.col("hour").between(since, first - 1))
    # Weeks count back from the start; the first is 0.
    weight = F.pow(F.lit(0.5), F.floor((first - 1 - F.col("hour")) / 168) / HALF_LIFE)
    weeks = sum(0.5 ** (w / HALF_LIFE) for w in range(HISTORY_WEEKS))
    slots = past.groupBy("location_id", F.pmod("hour", F.lit(168)).alias("slot")).agg(F.sum(F.col("n") * weight).alias("own"))
    city = slots.groupBy("slot").agg(F.sum("own").alias("city")).withColumn("all", F.sum("city").over(Window.partitionBy()))
    totals = slots.groupBy("location_id").agg(F.sum("own").alias("zone"))
    grid = zones.select(F.col("LocationID").alias("location_id"), F.expr(f"explode(sequence({first}L, {first + hours - 1}L)) AS hour")) \
        .withColumns({"slot": F.pmod("hour", F.lit(168)), "before": F.col("hour") - 24 * NAIVE_DAYS * F.ceil((F.col("hour") - first + 1) / (24 * NAIVE_DAYS))})
    expected = (F.coalesce("own", F.lit(0.0)) + PATTERN_WEEKS * F.coalesce(F.col("zone") * F.col("city") / F.col("all") / weeks, F.lit(0.0))) / (weeks + PATTERN_WEEKS)
    return grid.join(slots, ["location_id", "slot"], "left").join(totals, "location_id", "left").join(city, "slot", "left") \
        .join(own.withColumnRenamed("n", "actual"), ["location_id", "hour"], "left") \
        .join(own.select("location_id", F.col("hour").alias("before"), F.col("n").alias("naive")), ["location_id", "before"], "left") \
        .select("location_id", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS INT))").alias("hour_start"),
                F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips"), expected.alias("forecast_trips"), F.coalesce("naive", F.lit(0)).cast("bigint").alias("naive_trips"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """``method`` (forecast or naive), trips expected and counted, and the squared and absolute errors added up."""
    rows = forecast.selectExpr("actual_trips", "stack(2, 'forecast', forecast_trips, 'naive', double(naive_trips)) AS (method, expected)")
    error = F.col("expected") - F.col("actual_trips")
    return rows.groupBy("method").agg(
        F.sum("expected").alias("expected_trips"), F.sum("actual_trips").alias("actual_trips"),
        F.sum(error * error).alias("squared_error"), F.sum(F.abs(error)).alias("absolute_error")).orderBy("method")
