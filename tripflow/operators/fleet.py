"""How trips use the fleet: cabs busy at once, trips that could share a cab, and where cabs gather.

Every job reduces trips to totals per place and short span of time before it
compares any, so a hot zone or a busy hour costs no task more than its share, and
the windows run over such totals only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import micros
from ..functions.money import mean2, ratio2, units
from ..schema import FEATURED_COLUMNS, RAW_COLUMNS

HOUR = 3_600_000_000
MINUTE = 60_000_000
#: Columns that follow from a trip's own, so they need no comparison.
DERIVED = set(FEATURED_COLUMNS) - set(RAW_COLUMNS)


def _whole(at: str, width: int) -> Column:
    """How many whole ``width`` fit below ``at``, in integers."""
    return F.expr(f"({at} - pmod({at}, {width})) div {width}")


def trips_under_way(featured: DataFrame) -> DataFrame:
    """Per clock hour with any trip under way: the most at one instant, and the average.

    A trip is under way from its pickup up to, not including, its drop-off. It is
    cut at the hours it crosses, so each hour starts with the trips carried into it
    and none needs the hours before. Within an hour, starts and ends are added up per
    instant, then the running count per minute, then over the minutes.
    """
    trips = featured.select(micros("pickup_datetime").alias("start"), micros("dropoff_datetime").alias("end")).where("start < end")
    hours = F.sequence(_whole("start", HOUR), _whole("(end - 1)", HOUR))
    parts = trips.select("start", "end", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    steps = parts.selectExpr("hour", "stack(2, start, 1, end - start, end, -1, 0L) AS (at, step, length)")
    instants = steps.where(F.col("at") < (F.col("hour") + 1) * HOUR).groupBy("hour", "at").agg(F.sum("step").alias("step"), F.sum("length").alias("length"))
    within = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = instants.withColumn("minute", _whole("at", MINUTE)).withColumn("count", F.sum("step").over(within)).groupBy("hour", "minute").agg(
        F.max("count").alias("most"), F.sum("step").alias("step"), F.sum("length").alias("length"))
    before = F.sum("step").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    return minutes.withColumn("most", F.col("most") + F.coalesce(before, F.lit(0))).groupBy("hour").agg(
        F.max("most").alias("peak_trips"), (F.sum("length") / HOUR).alias("avg_trips")).select(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS INT))").alias("hour_start"), "peak_trips", "avg_trips").orderBy("hour_start")


def shareable_trips(featured: DataFrame, zones: DataFrame, seconds: int = 300) -> DataFrame:
    """Per pickup hour: trips, and those with another trip between the same zones at most ``seconds`` apart.

    Rows equal in every column count as one trip. Trips are counted per zone pair
    and cell of ``seconds``. Two trips of one cell are always near enough; a lone one
    is compared with the last of the cell before and the first of the cell after.
    Pairs with a zone that is NULL or not in ``zones`` share nothing. ``seconds`` has to divide an hour.
    """
    if seconds < 1 or 3600 % seconds:
        raise ValueError("seconds has to divide an hour")
    width = seconds * 1_000_000
    own = [c for c in featured.columns if c not in DERIVED]
    at = micros("pickup_datetime").alias("at")
    cells = featured.select(*own).distinct().select("PULocationID", "DOLocationID", at).groupBy(
        "PULocationID", "DOLocationID", _whole("at", width).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    ids = zones.select("LocationID").distinct()
    known = cells.join(ids, F.col("PULocationID") == F.col("LocationID"), "left_semi").join(ids, F.col("DOLocationID") == F.col("LocationID"), "left_semi")
    pair = Window.partitionBy("PULocationID", "DOLocationID").orderBy("cell")
    near = (F.col("n") > 1) | (F.col("first") - F.lag("last").over(pair) <= width) | (F.lead("first").over(pair) - F.col("last") <= width)
    hour = F.pmod(_whole(f"(cell * {width})", HOUR), F.lit(24)).cast("int").alias("pickup_hour")
    shared = known.select(hour, F.when(near, F.col("n")).otherwise(0).alias("shareable"), F.lit(0).cast("bigint").alias("n"))
    both = cells.select(hour, F.lit(0).cast("bigint").alias("shareable"), "n").unionByName(shared)
    return both.groupBy("pickup_hour").agg(F.sum("n").alias("trip_count"), F.sum("shareable").alias("shareable_trips")).withColumn(
        "shareable_pct", ratio2("shareable_trips", "trip_count", 100)).orderBy("pickup_hour")


def zone_fleet_balance(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and hour of day with any trip: trips that leave, trips that arrive, and the difference.

    One scan counts both ends of each trip, at the hours they happen. An end with a
    zone that is NULL or not in ``zones`` counts nowhere; the other end still does.
    """
    ends = featured.selectExpr("stack(2, PULocationID, pickup_hour, 1, 0, DOLocationID, dropoff_hour, 0, 1) AS (location_id, hour, departs, arrives)")
    counts = ends.where("location_id is not null").groupBy("location_id", "hour").agg(F.sum("departs").alias("departures"), F.sum("arrives").alias("arrivals"))
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name"))
    return counts.join(names, "location_id").select(
        "location_id", "hour", "zone_name", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_arrivals")).orderBy("location_id", "hour")


def route_travel_times(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone, drop-off zone and pickup hour: trips, and the median and 90th percentile of their minutes.

    Both percentiles are durations that occur: the smallest that at least half (nine
    tenths) of the trips don't exceed. Trips are first counted per rounded duration,
    of which a day has 86,400 at most, so no route's trips meet in one row.
    """
    route = ["PULocationID", "DOLocationID", "pickup_hour"]
    counts = featured.groupBy(*route, "trip_duration_min").agg(F.count(F.lit(1)).alias("n"))
    by = Window.partitionBy(*route)
    ranked = counts.withColumns({"up_to": F.sum("n").over(by.orderBy("trip_duration_min")), "all": F.sum("n").over(by)})
    times = ranked.groupBy(*route).agg(
        F.max("all").alias("trip_count"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("all"), F.col("trip_duration_min"))).alias("median_minutes"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("trip_duration_min"))).alias("p90_minutes"))
    start = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone"))
    end = zones.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    return times.join(start, "PULocationID").join(end, "DOLocationID").select(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"), "pickup_hour",
        "pickup_zone", "dropoff_zone", "trip_count", "median_minutes", "p90_minutes").orderBy("pickup_location_id", "dropoff_location_id", "pickup_hour")


def route_counts(featured: DataFrame, zones: DataFrame, least: int = 10) -> DataFrame:
    """Trips per route at the finest period that holds at least ``least`` of them, so that no row shows a single passenger.

    A route is a pickup and a drop-off zone, both in ``zones``. Its hours with enough trips are
    published; trips left over are added up per date, and those still left per month. What
    is left then is withheld. Rows equal in every column count as one trip, and no trip is in two
    rows. Windows run over totals per route and hour only.
    """
    own = [c for c in featured.columns if c not in DERIVED]
    trips = featured.select(*own, "trip_duration_min").distinct()
    day = F.col("pickup_datetime").cast("date")
    hours = trips.groupBy("PULocationID", "DOLocationID", F.trunc(day, "MM").alias("month"), day.alias("day"), F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(units("fare_amount")).alias("fare"), F.sum(units("trip_duration_min")).alias("minutes"))
    for side in ("PULocationID", "DOLocationID"):
        hours = hours.join(zones.select(F.col("LocationID").alias(side)).distinct(), side, "left_semi")
    route = ["PULocationID", "DOLocationID", "month"]
    left = F.when(F.col("n") < least, F.col("n"))
    by_day = hours.withColumn("of_day", F.sum(left).over(Window.partitionBy(*route, "day")))
    period = F.when(F.col("n") >= least, "hour").when(F.col("of_day") >= least, "day").otherwise("month")
    start = F.expr("CASE period WHEN 'hour' THEN CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) WHEN 'day' THEN CAST(day AS TIMESTAMP_NTZ) ELSE CAST(month AS TIMESTAMP_NTZ) END")
    totals = by_day.withColumn("period", period).withColumn("period_start", start).groupBy(*route, "period", "period_start").agg(
        *[F.sum(c).alias(c) for c in ("n", "fare", "minutes")]).where(F.col("n") >= least)
    return totals.select("period", "period_start", F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
                         F.col("n").alias("trip_count"), mean2("fare", "n").alias("avg_fare_usd"), mean2("minutes", "n").alias("avg_duration_minutes"))
