"""The demand mart: additive trip totals that dashboards slice without reading trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import total2
from ..operators.reports import merge_aggs, partials
from ..sources.sinks import write_table

#: Measures of the mart, by the trip column they add up.
TOTALS = {
    "total_revenue_usd": "total_amount",
    "total_fare_usd": "fare_amount",
    "total_distance_miles": "trip_distance",
    "total_duration_min": "trip_duration_min",
    "total_tip_usd": "tip_amount",
}


def demand_mart(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and sums per pickup date, hour, zone and payment type.

    Trips whose pickup zone is NULL or not in ``zones`` share a NULL ``location_id``, so
    every trip is in one row. Sums are exact and skip NULL and NaN; ``tip_count`` says
    how many trips have a tip, as means need it.
    """
    keys, sources = ["pickup_date", "pickup_hour", "PULocationID", "payment_type_name"], list(TOTALS.values())
    totals = partials(featured.withColumn("pickup_date", F.col("pickup_datetime").cast("date")), keys, sources)
    ids = zones.select(F.col("LocationID").alias("location_id")).distinct()
    placed = totals.join(ids, totals.PULocationID == ids.location_id, "left")
    merged = placed.groupBy("pickup_date", "pickup_hour", "location_id", "payment_type_name").agg(*merge_aggs(sources))
    return merged.select(
        "pickup_date", "pickup_hour", "location_id", "payment_type_name", F.col("n").alias("trip_count"),
        *[F.coalesce(total2(f"s_{source}"), F.lit(0.0)).alias(name) for name, source in TOTALS.items()],
        F.col("c_tip_amount").alias("tip_count"))


def build_demand_mart(featured: DataFrame, zones: DataFrame, path: str, files: int | None = None) -> None:
    """Write the mart to ``path``, replacing what was there, in at most ``files`` files."""
    write_table(demand_mart(featured, zones), path, files)
