"""Joining trips to the zone lookup, and the zone reports.

The lookup is a dimension keyed by ``LocationID``. Spark broadcasts it while its
size is under ``spark.sql.autoBroadcastJoinThreshold``; beyond that, adaptive
execution splits skewed keys of the shuffle join (a single pickup zone may hold
a large share of all trips).

The zone reports never join trip by trip: trips are first reduced to exact
totals per pickup location (combined per task before the shuffle), and only
those few hundred rows meet the lookup. Borough totals are the sums of the
zone totals, which is exact because the totals are integer sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import total2
from .reports import (BOROUGH_ANALYSIS, MEASURED, TOP_PICKUP_ZONES, Report, finish,
                      merge_aggs, partials)

def join_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip paired with every zone row whose ``LocationID`` equals its ``PULocationID``.

    An inner equi-join: NULL and unmatched pickup ids drop out, zones without
    trips do not appear, zone text is kept exactly.
    """
    return trips.join(zones, trips["PULocationID"] == zones["LocationID"], "inner")


def zone_totals(featured: DataFrame, zones: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Exact totals per pickup zone, joined to the lookup.

    ``featured`` may already be per-location totals (columns ``PULocationID``,
    ``n``, ``s_x``, ``c_x``), as the report cube provides them.
    """
    sources = MEASURED if sources is None else sources
    if "n" in featured.columns:
        per_location = featured.where(F.col("PULocationID").isNotNull())
    else:
        per_location = partials(featured.where(F.col("PULocationID").isNotNull()),
                                ["PULocationID"], sources)
    return per_location.join(zones, per_location["PULocationID"] == zones["LocationID"], "inner")


def top_pickup_zones_from(totals: DataFrame, k: int = 20) -> DataFrame:
    report = Report(TOP_PICKUP_ZONES.name, TOP_PICKUP_ZONES.keys, TOP_PICKUP_ZONES.measures,
                    TOP_PICKUP_ZONES.order, k)
    named = totals.select(
        F.col("PULocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        *[c for c in totals.columns if c == "n" or c.startswith(("s_", "c_"))],
    )
    return finish(named, report)


def borough_analysis_from(totals: DataFrame) -> DataFrame:
    sources = [c[2:] for c in totals.columns if c.startswith("s_")]
    per_borough = totals.groupBy(F.col("Borough").alias("borough")).agg(*merge_aggs(sources))
    return finish(per_borough, BOROUGH_ANALYSIS)


def top_pickup_zones(featured: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pickup zones with most trips; ties at the cut go to the lower id."""
    return top_pickup_zones_from(zone_totals(featured, zones, TOP_PICKUP_ZONES.sources), k)


def borough_analysis(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup borough (inner join)."""
    return borough_analysis_from(zone_totals(featured, zones, BOROUGH_ANALYSIS.sources))


def unmatched_pickup_trips(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup id is NULL or matches no zone, per pickup id.

    Totals per pickup id first, then an anti-join against the lookup's ids:
    the trips never meet the lookup row by row.
    """
    per_location = partials(featured, ["PULocationID"], ["total_amount"])
    ids = zones.select("LocationID")
    unmatched = per_location.join(ids, per_location["PULocationID"] == ids["LocationID"],
                                  "left_anti")
    return unmatched.select(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("n").alias("trip_count"),
        total2("s_total_amount").alias("total_revenue_usd"),
    ).orderBy(F.col("pickup_location_id").asc_nulls_first())


def top_zone_series_from(totals: DataFrame, k: int = 10) -> DataFrame:
    """The chart series of the ``k`` busiest pickup zones: rank, id, name and pickups.

    The window runs over the ``k`` rows left after the top-k cut only.
    """
    top = top_pickup_zones_from(totals, k)
    order = Window.orderBy(F.col("pickup_trip_count").desc(), F.col("location_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "location_id", "zone_name", "pickup_trip_count",
    ).orderBy("rank")


def top_zone_series(featured: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    return top_zone_series_from(zone_totals(featured, zones, TOP_PICKUP_ZONES.sources), k)
