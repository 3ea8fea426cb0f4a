"""Every job of the library as a function of ``(spark, data_dir)``.

A data folder holds the raw trip files of the feed -- Parquet files whose
names start with ``trips`` (here ``trips.parquet`` in the older layout and
``trips_recent.parquet`` in the newer one) -- and the zone lookup
``zones.parquet``. Each function reads that folder, runs one job lazily and
returns its result as a DataFrame; jobs that must write (stage tables, CSV
exports, streaming sinks) write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import streaming
from .operators import cleaning, demand, enrich, fares, fleet, forecast
from .operators import insights as ins
from .operators import profile as prof
from .operators import reports as rep
from .operators import views
from .operators import zones as zn
from .plans import deliveries, mart, monthly, stages
from .schema import ZONE_SCHEMA
from .session import materialize, work_dir
from .sources.sinks import write_table
from .sources.trips import normalize_columns, read_raw_trips, read_trip_table
from .sources.zones import read_zones as _read_zones

log = logging.getLogger(__name__)

# File name patterns of the data folder.
RAW_PATTERN = "trips*.parquet"
LEGACY_FILE = "trips.parquet"
CURRENT_FILE = "trips_recent.parquet"
ZONES_FILE = "zones.parquet"
DELIVERIES_FILE = "deliveries.parquet"
# The dates that the trip files cover, and the month to forecast from those before it.
FIRST_DAY, LAST_DAY = dt.date(2015, 1, 1), dt.date(2017, 4, 30)
FORECAST_START, FORECAST_END = dt.datetime(2017, 4, 1), dt.datetime(2017, 5, 1)


def _dir(data_dir: str) -> str:
    return data_dir.rstrip("/")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's trip files, both layouts, as one raw table."""
    return read_raw_trips(spark, _dir(data_dir), RAW_PATTERN)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that pass the five cleaning rules (lazy, not written)."""
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their features, at or under the speed limit (lazy, not written)."""
    return enrich.featured_trips(clean(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The zone lookup, or ``None`` when the folder has none."""
    return _read_zones(spark, f"{_dir(data_dir)}/{ZONES_FILE}")


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older-layout trip table as stored, with its own column names."""
    return read_trip_table(spark, f"{_dir(data_dir)}/{LEGACY_FILE}")


# --- reading and cleaning -------------------------------------------------------

def read_raw_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trip files as one table in the unified layout."""
    return raw_trips(spark, data_dir)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with its declared schema (empty when there is none)."""
    z = zones(spark, data_dir)
    return spark.createDataFrame([], ZONE_SCHEMA) if z is None else z


def normalize_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older trip table with its timestamps renamed to the unprefixed names."""
    return normalize_columns(legacy_trips(spark, data_dir))


def trip_duration_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's exact duration in minutes, from whole-second times."""
    return cleaning.trip_duration_exact(raw_trips(spark, data_dir))


def valid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with both times, drop-off after pickup and 1 to 1440 minutes between."""
    return cleaning.keep_rule(raw_trips(spark, data_dir), "valid_time")


def valid_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips carrying 1 to 9 passengers."""
    return cleaning.keep_rule(raw_trips(spark, data_dir), "valid_passengers")


def valid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a distance above 0 and at most 500 miles."""
    return cleaning.keep_rule(raw_trips(spark, data_dir), "valid_distance")


def valid_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a fare of 2.50 to 1000 dollars."""
    return cleaning.keep_rule(raw_trips(spark, data_dir), "valid_fare")


def valid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a total of 2.50 to 1500 dollars."""
    return cleaning.keep_rule(raw_trips(spark, data_dir), "valid_total")


def valid_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips at or under 100 mph (rounded speed over rounded minutes)."""
    return enrich.speed_check(clean(spark, data_dir))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule, the rows it checked and the rows it rejected."""
    return cleaning.rule_failure_counts(raw_trips(spark, data_dir))


def trip_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip labelled keep or with the first rule that rejects it."""
    return cleaning.rule_outcomes(raw_trips(spark, data_dir))


# --- features -------------------------------------------------------------------

def _feature(spark: SparkSession, data_dir: str, source: list[str], name: str) -> DataFrame:
    return enrich.derived_column(clean(spark, data_dir), source, name)


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each clean trip's pickup."""
    return _feature(spark, data_dir, ["pickup_datetime"], "pickup_hour")


def dropoff_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each clean trip's drop-off."""
    return _feature(spark, data_dir, ["dropoff_datetime"], "dropoff_hour")


def pickup_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """English weekday name of each clean trip's pickup date."""
    return _feature(spark, data_dir, ["pickup_datetime"], "pickup_day_of_week")


def pickup_day_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number (Sunday 1 to Saturday 7) of each clean trip's pickup date."""
    return _feature(spark, data_dir, ["pickup_datetime"], "pickup_day_num")


def pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of each clean trip's pickup."""
    return _feature(spark, data_dir, ["pickup_datetime"], "pickup_month")


def pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each clean trip's pickup."""
    return _feature(spark, data_dir, ["pickup_datetime"], "pickup_year")


def trip_duration_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's duration rounded to two decimals of a minute."""
    return _feature(spark, data_dir, ["trip_duration_minutes"], "trip_duration_min")


def trip_speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's speed from its distance and rounded duration."""
    return _feature(spark, data_dir, ["trip_distance", "trip_duration_min"], "trip_speed_mph")


def tip_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's tip as a percentage of its fare."""
    return _feature(spark, data_dir, ["tip_amount", "fare_amount"], "tip_percentage")


def payment_type_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's payment code and its name."""
    return _feature(spark, data_dir, ["payment_type"], "payment_type_name")


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup year and month of the featured trips with its YYYY-MM label."""
    return enrich.year_months(featured(spark, data_dir))


# --- reports --------------------------------------------------------------------

def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: trips, revenue and mean fare, distance, duration and tip."""
    return rep.overall_metrics(featured(spark, data_dir))


def hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare, distance and duration per pickup hour."""
    return rep.hourly_analysis(featured(spark, data_dir))


def daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup weekday."""
    return rep.daily_analysis(featured(spark, data_dir))


def monthly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup year and month."""
    return rep.monthly_analysis(featured(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare, tip and tip percentage per payment type."""
    return rep.payment_analysis(featured(spark, data_dir))


def passenger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and distance per passenger count."""
    return rep.passenger_analysis(featured(spark, data_dir))


def _zones_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, data_dir)


def join_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured trips paired with their pickup zone (inner join on the id)."""
    trips = featured(spark, data_dir).select(
        "pickup_datetime", "PULocationID", "fare_amount", "trip_distance", "total_amount")
    return zn.join_pickup_zones(trips, _zones_or_empty(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 pickup zones with most trips, with borough, revenue, fare and distance."""
    return zn.top_pickup_zones(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def borough_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup borough."""
    return zn.borough_analysis(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def unmatched_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup id that is NULL or has no zone."""
    return zn.unmatched_pickup_trips(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and revenue: the series behind the hourly demand chart."""
    return rep.hourly_analysis(featured(spark, data_dir)).select(
        "pickup_hour", "trip_count", "total_revenue_usd")


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in millions of dollars: the monthly revenue chart."""
    return rep.monthly_analysis(featured(spark, data_dir)).select(
        "year_month", (F.col("total_revenue_usd") / 1_000_000).alias("revenue_musd"))


def payment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type: the series behind the payment chart."""
    return rep.payment_analysis(featured(spark, data_dir)).select(
        "payment_type_name", "trip_count")


def passenger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count: the series behind the passenger chart."""
    return rep.passenger_analysis(featured(spark, data_dir)).select(
        "passenger_count", "trip_count")


def top_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones, ranked: the series behind the zone chart."""
    return zn.top_zone_series(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


# --- derived figures ------------------------------------------------------------

def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment type's share of all trips and of all revenue."""
    return ins.payment_share(featured(spark, data_dir))


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup borough's share of all trips, unmatched trips included."""
    return ins.borough_share(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest and quietest hours, weekdays and months by trips and revenue."""
    return ins.peak_periods(featured(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grouped report's trips and revenue against the overall totals."""
    return ins.report_reconciliation(featured(spark, data_dir), zones(spark, data_dir))


# --- profiling ------------------------------------------------------------------

def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total size of the raw trip files."""
    return prof.file_inventory(spark, _dir(data_dir), RAW_PATTERN)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each trip table and of the zone lookup."""
    tables = {"trips": legacy_trips(spark, data_dir),
              "trips_recent": read_trip_table(spark, f"{_dir(data_dir)}/{CURRENT_FILE}")}
    z = zones(spark, data_dir)
    if z is not None:
        tables["zones"] = z
    return prof.row_counts(tables)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's columns with position, Spark type and nullability."""
    tables = {"trips": legacy_trips(spark, data_dir).schema,
              "trips_recent": read_trip_table(spark, f"{_dir(data_dir)}/{CURRENT_FILE}").schema}
    z = zones(spark, data_dir)
    if z is not None:
        tables["zones"] = spark.read.parquet(f"{_dir(data_dir)}/{ZONES_FILE}").schema
    return prof.schema_profile(spark, tables)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty partition of the older trip table as read."""
    return prof.partition_profile(legacy_trips(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of NULL and NaN counts per column of the older trip table."""
    return prof.null_counts(legacy_trips(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN count and percentage per column of the older trip table."""
    return prof.null_profile(legacy_trips(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample (seed 42) of the older trip table."""
    return prof.sample_rows(legacy_trips(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the older trip table, in no set order."""
    return prof.preview(legacy_trips(spark, data_dir))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw trip per pickup time, passengers, distance and fare."""
    return prof.distinct_trips(raw_trips(spark, data_dir))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact share of raw trips repeating an earlier trip's duplicate key."""
    return prof.duplicate_rate(raw_trips(spark, data_dir))


def duplicate_rate_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate rate as seen in a 1% row sample (an understatement)."""
    return prof.duplicate_rate_sampled(raw_trips(spark, data_dir))


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-table, per-column NULL profile; the other figures are logged."""
    p = stages.profile_raw_trips(spark, _dir(data_dir), RAW_PATTERN,
                                 f"{_dir(data_dir)}/{ZONES_FILE}")
    stages.log_profile(p)
    return p.nulls


# --- stage jobs -----------------------------------------------------------------

def clean_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table under a new work folder and return it as written."""
    out = f"{work_dir(spark, 'clean_raw_trips')}/clean"
    stages.clean_stage(spark, _dir(data_dir), RAW_PATTERN, out)
    return spark.read.parquet(out)


def build_featured_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and featured tables under a new work folder; return the featured one."""
    root = work_dir(spark, "build_featured_trips")
    stages.clean_stage(spark, _dir(data_dir), RAW_PATTERN, f"{root}/clean")
    stages.features_stage(spark, f"{root}/clean", f"{root}/featured")
    return spark.read.parquet(f"{root}/featured")


def analyze_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight reports from one scan, logged; one row per report with its size."""
    return stages.analyze_trip_reports(featured(spark, data_dir), zones(spark, data_dir))


def export_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight reports and five chart series written as CSV; one row per report file."""
    out = f"{work_dir(spark, 'export_trip_reports')}/reports"
    return stages.export_trip_reports(featured(spark, data_dir), zones(spark, data_dir), out)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean, features, reports and export in order; one row per finished stage."""
    out = work_dir(spark, "run_all_stages")
    return stages.run_all_stages(spark, _dir(data_dir), RAW_PATTERN,
                                 f"{_dir(data_dir)}/{ZONES_FILE}", out)


#: Where long rides start: boroughs by their share of trips over ten miles.
LONG_RIDES_SQL = """
SELECT z.Borough AS borough, count(*) AS trips,
       round(100 * avg(CASE WHEN t.trip_distance > 10 THEN 1 ELSE 0 END), 2) AS long_ride_pct
FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
ORDER BY long_ride_pct DESC, borough
"""


def sql_over_trip_views(spark: SparkSession, data_dir: str, query: str = LONG_RIDES_SQL) -> DataFrame:
    """Register ``taxi_trips`` and ``taxi_zones`` and answer ``query`` over them."""
    return views.sql_over_trip_views(spark, featured(spark, data_dir), zones(spark, data_dir),
                                     query)


def hourly_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup hour, over a cached narrow copy of the trips."""
    return views.cached_hourly_brief(featured(spark, data_dir))


# --- incremental jobs -----------------------------------------------------------

STREAM_SOURCES = [(LEGACY_FILE, "legacy"), (CURRENT_FILE, "current")]


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips written incrementally by a restartable stream, read back."""
    root = work_dir(spark, "stream_clean_trips")
    streaming.stream_clean_trips(spark, _dir(data_dir), STREAM_SOURCES,
                                 f"{root}/clean", f"{root}/checkpoint")
    return streaming.read_clean_table(spark, f"{root}/clean")


def stream_featured_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured trips written incrementally by a restartable stream, read back."""
    root = work_dir(spark, "stream_featured_trips")
    streaming.stream_featured_trips(spark, _dir(data_dir), STREAM_SOURCES,
                                    f"{root}/featured", f"{root}/checkpoint")
    return streaming.read_featured_table(spark, f"{root}/featured")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report kept by a streaming aggregation, read back."""
    root = work_dir(spark, "stream_hourly_demand")
    streaming.stream_hourly_demand(spark, _dir(data_dir), STREAM_SOURCES,
                                   f"{root}/hourly", f"{root}/checkpoint")
    return streaming.read_report(spark, f"{root}/hourly", rep.HOURLY_ANALYSIS)


def stream_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall metrics kept by a streaming aggregation, read back."""
    root = work_dir(spark, "stream_overall_metrics")
    streaming.stream_overall_metrics(spark, _dir(data_dir), STREAM_SOURCES,
                                     f"{root}/overall", f"{root}/checkpoint")
    return streaming.read_report(spark, f"{root}/overall", rep.OVERALL_METRICS)


def upsert_monthly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the trip files in, one after the other, into a stored monthly report."""
    files = [f"{_dir(data_dir)}/{LEGACY_FILE}", f"{_dir(data_dir)}/{CURRENT_FILE}"]
    return monthly.upsert_monthly_analysis(spark, files, work_dir(spark, "upsert_monthly_analysis"))


# --- further demand breakdowns --------------------------------------------------

def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup borough and hour."""
    return demand.borough_hourly_demand(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean fare and distance per pickup and drop-off borough pair."""
    return demand.borough_flows(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def service_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, fare, distance and tip percentage per pickup service zone."""
    return demand.service_zone_summary(featured(spark, data_dir), _zones_or_empty(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue in each weekday-hour cell of the week."""
    return demand.weekday_hour_demand(featured(spark, data_dir))


def rule_failures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month and cleaning rule, raw rows checked and rejected."""
    return cleaning.rule_failures_by_month(raw_trips(spark, data_dir))


def rate_code_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, fare per mile and fare per minute per rate code."""
    return demand.rate_code_fares(featured(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, trips picked up in an earlier month and how late they arrived."""
    return demand.late_arrivals(spark.read.parquet(f"{_dir(data_dir)}/{DELIVERIES_FILE}"))


# --- fleet use, routes and the calendar ------------------------------------------

def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and average trips under way at once per clock hour."""
    return fleet.trips_under_way(featured(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour, trips with another between the same zones within five minutes."""
    return fleet.shareable_trips(featured(spark, data_dir), read_zones(spark, data_dir))


def zone_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that leave and arrive per zone and hour of day."""
    return fleet.zone_fleet_balance(featured(spark, data_dir), read_zones(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the minutes between every two zones per pickup hour."""
    return fleet.route_travel_times(featured(spark, data_dir), read_zones(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's trips beside the usual number for its weekday at that time of year."""
    return forecast.unusual_days(featured(spark, data_dir), FIRST_DAY, LAST_DAY)


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_zone_demand(featured(spark, data_dir), read_zones(spark, data_dir), FORECAST_START, FORECAST_END)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone of the latest month, forecast from earlier ones, beside the actual; logs the errors."""
    found = materialize(_forecast(spark, data_dir))
    for row in forecast.forecast_errors(found).collect():
        log.info("%s: %s", row.method, row.asDict())
    return found.drop("naive_trips")


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand forecast's errors over the latest month beside a naive forecast's."""
    return forecast.forecast_errors(_forecast(spark, data_dir))


def build_demand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand mart under a new work folder and return it as written."""
    out = f"{work_dir(spark, 'build_demand_mart')}/mart"
    mart.build_demand_mart(featured(spark, data_dir), read_zones(spark, data_dir), out)
    return spark.read.parquet(out)


def load_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into a new trip store and return the trips it holds."""
    store = deliveries.DeliveryStore(spark, work_dir(spark, "load_monthly_deliveries"))
    store.load(spark.read.parquet(f"{_dir(data_dir)}/{DELIVERIES_FILE}"))
    return store.trips()


def compare_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips and revenue of both fleets per pickup zone and month."""
    return demand.compare_fleets(featured(spark, data_dir), load_monthly_deliveries(spark, data_dir), read_zones(spark, data_dir))


def list_delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that each corrected delivery added and removed."""
    return deliveries.list_delivery_corrections(spark.read.parquet(f"{_dir(data_dir)}/{DELIVERIES_FILE}"))


def settle_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue without the trips that were paid back, and refunds that match no trip."""
    return demand.settle_refunds(featured(spark, data_dir), raw_trips(spark, data_dir))


def publish_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips per route at the finest period that hides each passenger, and return them as written."""
    out = f"{work_dir(spark, 'publish_route_counts')}/routes"
    write_table(fleet.route_counts(featured(spark, data_dir), read_zones(spark, data_dir)), out)
    return spark.read.parquet(out)


def estimate_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fares of the latest month's trips beside those to be expected; logs the mean error and a naive estimate's."""
    trips = featured(spark, data_dir)
    found = materialize(fares.estimate_fares(trips, FORECAST_START, FORECAST_END))
    log.info("fare estimates: %s", fares.fare_errors(found, trips, FORECAST_START).first().asDict())
    return found
