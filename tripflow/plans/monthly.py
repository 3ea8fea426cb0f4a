"""Keeping month-partitioned outputs current when trip files are reprocessed or arrive.

Both jobs replace whole months instead of appending, with Spark's dynamic
partition overwrite: a write replaces exactly the partitions present in the
data written and leaves every other partition untouched.

* :func:`rewrite_featured_months` stores featured trips partitioned by pickup
  year and month. Rerunning it over the raw rows of some months replaces only
  those months. Late rows belong to the month of their own pickup.
* :class:`MonthlyReportStore` keeps the monthly report current as files
  arrive. Each file is reduced to exact per-month totals (count, sums in 1/10000 units,
  value counts), stored per file; reprocessing a file replaces its totals, so
  it is idempotent. The months a file touches are then recomputed from the
  totals of all files and written over the stored report's rows for those
  months. Both stores hold a handful of rows per file and month, never trips.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..operators import cleaning, enrich
from ..operators.reports import MONTHLY_ANALYSIS, finish, merge_aggs, partials
from ..schema import FEATURED_TRIP_SCHEMA
from ..session import materialize
from ..sources.trips import qualified, read_stored_trips, read_trip_table, to_raw_layout, trip_tables

log = logging.getLogger(__name__)

MONTH_KEYS = ["pickup_year", "pickup_month"]


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def rewrite_featured_months(featured: DataFrame, path: str) -> None:
    """Replace the stored months present in ``featured``; other months stay as they are.

    Rows are brought together by month first, in parts of bounded size. So a month
    has few files, and what a task sorts doesn't grow with the trips.
    """
    _dynamic_overwrite(featured.hint("rebalance", *map(F.col, MONTH_KEYS)), path, MONTH_KEYS)


def read_featured_months(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned featured table, in the featured column order; other columns follow."""
    return read_stored_trips(spark, path, FEATURED_TRIP_SCHEMA)


class MonthlyReportStore:
    """A stored monthly report kept current by merging months as trip files arrive."""

    SOURCES = list(MONTHLY_ANALYSIS.sources)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.totals_path = f"{root}/month_totals"
        self.report_path = f"{root}/monthly_analysis"

    def _file_totals(self, path: str) -> DataFrame:
        featured = enrich.featured_trips(cleaning.clean_trips(to_raw_layout(read_trip_table(self.spark, path))))
        return partials(featured, MONTH_KEYS, self.SOURCES)

    def _stored_totals(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.totals_path).where("pickup_year is not null")

    def process_file(self, path: str) -> None:
        """Fold one file in: store its month totals, then rewrite the months it touches."""
        file_id = F.lit(qualified(self.spark, path))
        totals = materialize(self._file_totals(path))
        schema = T.StructType([*totals.schema, T.StructField("source_file", T.StringType())])
        # A row without a month makes even an empty file replace what was stored of it.
        empty = self.spark.createDataFrame([(None,) * len(totals.columns)], T.StructType([T.StructField(f.name, f.dataType) for f in totals.schema]))
        touched = totals.select(*MONTH_KEYS)
        if trip_tables(self.spark, self.totals_path, "source_file=*"):
            # Months that the file held before and may have lost.
            touched = materialize(touched.union(self._stored_totals(schema).where(F.col("source_file") == file_id).select(*MONTH_KEYS)).distinct())
        _dynamic_overwrite(totals.union(empty).withColumn("source_file", file_id), self.totals_path, ["source_file"])
        months = touched.join(self._stored_totals(schema), MONTH_KEYS, "left")
        merged = months.groupBy(*MONTH_KEYS).agg(*merge_aggs(self.SOURCES))
        report = finish(merged, MONTHLY_ANALYSIS, ordered=False)
        _dynamic_overwrite(report, self.report_path, MONTH_KEYS)
        log.info("monthly report updated from %s", path)

    def report(self) -> DataFrame:
        """The stored report, by year and month; empty before the first file."""
        cols = ["pickup_year", "pickup_month", "year_month", "trip_count", "total_revenue_usd",
                "avg_fare_usd", "avg_distance_miles"]
        schema = ("pickup_year int, pickup_month int, year_month string, trip_count bigint, "
                  "total_revenue_usd double, avg_fare_usd double, avg_distance_miles double")
        try:
            stored = self.spark.read.schema(schema).parquet(self.report_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            stored = self.spark.createDataFrame([], schema)
        # A month that a corrected file has emptied stays stored with no trips.
        return stored.where("trip_count > 0").select(*cols).orderBy(*MONTH_KEYS)


def upsert_monthly_analysis(spark: SparkSession, files: list[str], root: str) -> DataFrame:
    """Process trip files in arrival order into a stored monthly report; return it."""
    store = MonthlyReportStore(spark, root)
    for path in files:
        store.process_file(path)
    return store.report()
