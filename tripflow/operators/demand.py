"""Demand breakdowns beyond the eight reports: borough by hour, flows, service zones, weekly grid.

They follow the zone reports' pattern: trips are reduced to exact totals per
pickup (and drop-off) location and calendar key first -- combined per task,
so a hot zone costs one row per task -- and only those totals meet the
size-checked, broadcast zone lookup before being added up per borough or
service zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions.money import ratio2, round2, total2, units
from .reports import AVG_DISTANCE, AVG_FARE, REVENUE, Measure, Report, finish, merge_aggs, partials

BOROUGH_HOURLY_DEMAND = Report(
    "borough_hourly_demand", ("borough", "pickup_hour"),
    (Measure("trip_count", "count"), REVENUE, AVG_FARE),
    order=(("borough", True), ("pickup_hour", True)),
)
BOROUGH_FLOWS = Report(
    "borough_flows", ("pickup_borough", "dropoff_borough"),
    (Measure("trip_count", "count"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("trip_count", False), ("pickup_borough", True), ("dropoff_borough", True)),
)
SERVICE_ZONE_SUMMARY = Report(
    "service_zone_summary", ("service_zone",),
    (Measure("trip_count", "count"), REVENUE, AVG_FARE, AVG_DISTANCE,
     Measure("avg_tip_percentage", "mean", "tip_percentage")),
    order=(("trip_count", False), ("service_zone", True)),
)
WEEKDAY_HOUR_DEMAND = Report(
    "weekday_hour_demand", ("pickup_day_num", "pickup_hour"),
    (Measure("trip_count", "count"), REVENUE),
    order=(("pickup_day_num", True), ("pickup_hour", True)),
    labels={"pickup_day_of_week": lambda: feat.day_name_of_num("pickup_day_num")},
)


def _zone_side(zones: DataFrame, id_name: str, **renames: str) -> DataFrame:
    cols = [F.col("LocationID").alias(id_name)] + [F.col(src).alias(dst) for dst, src in renames.items()]
    return zones.select(*cols)


def borough_hourly_demand(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup borough and pickup hour."""
    report = BOROUGH_HOURLY_DEMAND
    totals = partials(featured, ["PULocationID", "pickup_hour"], report.sources)
    joined = totals.join(_zone_side(zones, "PULocationID", borough="Borough"), "PULocationID")
    merged = joined.groupBy("borough", "pickup_hour").agg(*merge_aggs(report.sources))
    return finish(merged, report)


def borough_flows(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs; trips with either zone unknown drop out."""
    report = BOROUGH_FLOWS
    totals = partials(featured, ["PULocationID", "DOLocationID"], report.sources)
    joined = (
        totals.join(_zone_side(zones, "PULocationID", pickup_borough="Borough"), "PULocationID")
        .join(_zone_side(zones, "DOLocationID", dropoff_borough="Borough"), "DOLocationID")
    )
    merged = joined.groupBy("pickup_borough", "dropoff_borough").agg(*merge_aggs(report.sources))
    return finish(merged, report)


def service_zone_summary(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare, distance and tip percentage per pickup service zone."""
    report = SERVICE_ZONE_SUMMARY
    totals = partials(featured, ["PULocationID"], report.sources)
    joined = totals.join(_zone_side(zones, "PULocationID", service_zone="service_zone"),
                         "PULocationID")
    merged = joined.groupBy("service_zone").agg(*merge_aggs(report.sources))
    return finish(merged, report)


def weekday_hour_demand(featured: DataFrame) -> DataFrame:
    """Trips and revenue in every (weekday, hour) cell of the week."""
    report = WEEKDAY_HOUR_DEMAND
    return finish(partials(featured, list(report.keys), report.sources), report)


def rate_code_fares(featured: DataFrame) -> DataFrame:
    """Per rate code: trips, revenue, and fare per mile and per minute of all its trips.

    Fare per mile is the rate code's total fare over its total distance (and
    per minute over its total rounded minutes), exact and rounded at the end;
    flat airport fares show up as a low fare per mile on long trips.
    """
    sources = ["total_amount", "fare_amount", "trip_distance", "trip_duration_min"]
    totals = partials(featured, ["RatecodeID"], sources)
    return totals.select(
        F.col("RatecodeID").alias("rate_code"),
        F.col("n").alias("trip_count"),
        total2("s_total_amount").alias("total_revenue_usd"),
        ratio2("s_fare_amount", "s_trip_distance").alias("fare_per_mile_usd"),
        ratio2("s_fare_amount", "s_trip_duration_min").alias("fare_per_minute_usd"),
    ).orderBy(F.col("trip_count").desc(), F.col("rate_code").asc_nulls_first())


def late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per delivery month, how many trips were picked up in an earlier month, and how many days late.

    Of a month delivered in several editions the highest counts. Trips are first
    counted by month, edition and days late, so the medians, which are exact,
    come from a few thousand counts.
    """
    month = F.trunc(F.col("delivery_month").cast("date"), "month")
    days = F.date_diff(month, F.col("pickup_datetime").cast("date"))
    counts = deliveries.groupBy(month.alias("delivery_month"), "edition", F.when(days > 0, days).alias("days_late")) \
        .agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("edition").over(Window.partitionBy("delivery_month"))
    totals = counts.withColumn("latest", latest).where("edition = latest").groupBy("delivery_month").agg(
        F.sum("n").alias("trips"),
        F.coalesce(F.sum(F.when(F.col("days_late").isNotNull(), F.col("n"))), F.lit(0)).alias("late_trips"),
        F.percentile("days_late", F.lit(0.5), F.col("n")).alias("median_days_late"),
        F.max("days_late").cast("bigint").alias("max_days_late"))
    return totals.select("delivery_month", "trips", "late_trips", ratio2("late_trips", "trips", 100).alias("late_pct"),
                         "median_days_late", "max_days_late").orderBy("delivery_month")


def compare_fleets(first: DataFrame, second: DataFrame, zones: DataFrame) -> DataFrame:
    """Featured trips and revenue of two fleets per pickup zone and month, and how the second's share changed in a year.

    A fleet without trips has 0. ``share_change`` is NULL where the zone had no trips in that month a year
    earlier. Trips from unknown zones drop out.
    """
    keys = ["PULocationID", "pickup_year", "pickup_month"]

    def totals(trips: DataFrame, own: str, other: str) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        return partials(trips, keys, ["total_amount"]).select(
            *keys, F.col("n").alias(f"{own}_trips"), F.col("s_total_amount").alias(f"{own}_units"), zero.alias(f"{other}_trips"), zero.alias(f"{other}_units"))

    both = totals(first, "first", "second").unionByName(totals(second, "second", "first")).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("first_trips", "second_trips", "first_units", "second_units")])
    placed = both.join(zones.select("LocationID"), F.col("PULocationID") == F.col("LocationID")).select(
        F.col("LocationID").alias("location_id"), "pickup_year", "pickup_month", "first_trips", "second_trips",
        F.coalesce(total2("first_units"), F.lit(0.0)).alias("first_revenue_usd"), F.coalesce(total2("second_units"), F.lit(0.0)).alias("second_revenue_usd"),
        ratio2("second_trips", "(first_trips + second_trips)", 100).alias("second_share_pct"))
    # The same month of the year before is the month's row before this one, or there is none.
    by = Window.partitionBy("location_id", "pickup_month").orderBy("pickup_year")
    earlier = F.when(F.lag("pickup_year").over(by) == F.col("pickup_year") - 1, F.lag("second_share_pct").over(by))
    return placed.withColumn("share_change", round2(F.col("second_share_pct") - earlier)).orderBy("location_id", "pickup_year", "pickup_month")


def settle_refunds(featured: DataFrame, raw: DataFrame) -> DataFrame:
    """Per pickup month: trips, those paid back, revenue paid back and left, and refunds that match no trip.

    A refund is a raw record with a negative total. It cancels one featured trip of the same vendor,
    times and zones with the opposite total; a NULL in any of these matches nothing. Refunds are counted
    per such key first, and only the counts meet the trips.
    """
    keys, months = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"], ["pickup_year", "pickup_month"]
    calendar = {"pickup_year": F.year("pickup_datetime"), "pickup_month": F.month("pickup_datetime")}
    refunds = raw.where("total_amount < 0").select(*keys[:-1], (-F.col("total_amount")).alias("total_amount")).groupBy(*keys).agg(F.count(F.lit(1)).alias("refunds"))
    cancelled = featured.select(*keys).join(refunds, keys).groupBy(*keys).agg(F.least(F.count(F.lit(1)), F.max("refunds")).alias("n"))
    parts = [
        partials(featured, months, ["total_amount"]).select(*months, F.col("n").alias("trips"), F.col("s_total_amount").alias("units")),
        refunds.withColumns(calendar).select(*months, "refunds"),
        cancelled.withColumns(calendar).select(*months, F.col("n").alias("cancelled"), (F.col("n") * units("total_amount")).alias("back"))]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    sums = every.groupBy(*months).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trips", "units", "refunds", "cancelled", "back")])
    return sums.select(*months, F.col("trips").alias("trip_count"), F.col("cancelled").alias("cancelled_trips"), total2("back").alias("cancelled_revenue_usd"),
                       total2("(units - back)").alias("net_revenue_usd"), (F.col("refunds") - F.col("cancelled")).alias("unmatched_refunds")) \
        .orderBy(*[F.col(c).asc_nulls_first() for c in months])
