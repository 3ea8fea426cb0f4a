"""SQL over named views, and the cached table behind interactive queries.

Analysts query featured trips and zones with SQL through two temporary
views, ``taxi_trips`` and ``taxi_zones``. Catalyst plans that SQL exactly like
the DataFrame jobs: filters and column pruning reach the Parquet scan.

For a session of several interactive queries the featured trips are cached
first, keeping only the columns those queries read; a narrow cache is a
fraction of the table and spills to disk instead of failing when it does not
fit in memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from .reports import HOURLY_BRIEF, run_report

TRIPS_VIEW = "taxi_trips"
ZONES_VIEW = "taxi_zones"


def register_views(featured: DataFrame, zones: DataFrame | None) -> None:
    featured.createOrReplaceTempView(TRIPS_VIEW)
    if zones is not None:
        zones.createOrReplaceTempView(ZONES_VIEW)
    else:  # an earlier folder's lookup must not answer
        featured.sparkSession.catalog.dropTempView(ZONES_VIEW)


def sql_over_trip_views(spark: SparkSession, featured: DataFrame, zones: DataFrame | None,
                        query: str) -> DataFrame:
    """Register the two views and run ``query`` over them."""
    register_views(featured, zones)
    return spark.sql(query)


def cached_trips(featured: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A cached copy of ``featured`` (only ``columns`` if given), filled right away."""
    narrow = featured.select(*columns) if columns else featured
    cached = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def cached_hourly_brief(featured: DataFrame) -> DataFrame:
    """The hourly brief over a cached copy of the columns it reads.

    The small result is checkpointed before the cache is released, so the
    returned table does not depend on the cache.
    """
    cached = cached_trips(featured, ["pickup_hour", "total_amount", "fare_amount"])
    try:
        return materialize(run_report(cached, HOURLY_BRIEF))
    finally:
        cached.unpersist()
