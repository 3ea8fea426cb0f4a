"""The reports on a small trip table whose figures were worked out by hand.

All trips and zones are made up. Four trips start on Monday 2015-01-05 at
10:00: two in zone 1, one in zone 2, one in a zone that the lookup lacks.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trips_fixture import legacy_row

from tripflow.operators import cleaning, demand, enrich, insights, reports, views, zones
from tripflow.plans import stages
from tripflow.plans.monthly import upsert_monthly_analysis
from tripflow.schema import LEGACY_TRIP_SCHEMA
from tripflow.sources.trips import read_raw_trips, to_raw_layout


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([(1, "North", "Mill", "In"), (2, "South", "Quay", "Out"), (3, "South", "Empty", "Out")],
                                 "LocationID long, Borough string, Zone string, service_zone string")


def featured(spark, rows: list[tuple], places: list[int | None]):
    """Featured trips from (seconds, passengers, miles, fare, tip, total, payment code) and pickup zones."""
    raw = [legacy_row(i, *row, location=place) for i, (row, place) in enumerate(zip(rows, places, strict=True))]
    return enrich.featured_trips(cleaning.clean_trips(to_raw_layout(spark.createDataFrame(raw, LEGACY_TRIP_SCHEMA))))


@pytest.fixture(scope="module")
def trips(spark):
    return featured(spark, [
        (600, 1, 2.0, 10.0, 2.0, 12.8, 1), (1200, 1, 4.0, 20.0, None, 20.8, 2),
        (600, 2, 1.0, 5.0, 1.0, 6.8, 1), (600, 2, 3.0, 8.01, 0.0, 8.81, 2)], [1, 1, 2, 99]).cache()


def plain(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_trip_reports(trips):
    assert plain(reports.overall_metrics(trips)) == [(4, 49.21, 10.75, 2.5, 12.5, 1.0, 13.33)]
    assert plain(reports.hourly_analysis(trips)) == [(10, 4, 49.21, 10.75, 2.5, 12.5)]
    assert [r[-4:] for r in plain(reports.daily_analysis(trips))] == [(4, 49.21, 10.75, 2.5)]
    assert [r[-4:] for r in plain(reports.monthly_analysis(trips))] == [(4, 49.21, 10.75, 2.5)]
    # Two trips each: the tie goes to the name.
    assert plain(reports.payment_analysis(trips)) == [("Cash", 2, 29.61, 14.01, 0.0, 0.0), ("Credit Card", 2, 19.6, 7.5, 1.5, 20.0)]
    assert plain(reports.passenger_analysis(trips)) == [(1, 2, 33.6, 15.0, 3.0), (2, 2, 15.61, 6.51, 2.0)]


def test_zone_reports_leave_out_the_unmatched_zone(trips, lookup):
    assert plain(zones.top_pickup_zones(trips, lookup)) == [(1, "North", "Mill", 2, 33.6, 15.0, 3.0), (2, "South", "Quay", 1, 6.8, 5.0, 1.0)]
    assert plain(zones.borough_analysis(trips, lookup)) == [("North", 2, 33.6, 15.0, 3.0), ("South", 1, 6.8, 5.0, 1.0)]


def test_demand_breakdowns(spark, trips, lookup):
    # All trips end in zone 236.
    places = lookup.union(spark.createDataFrame([(236, "South", "Dock", "Out")], lookup.schema))
    assert plain(demand.borough_hourly_demand(trips, places)) == [("North", 10, 2, 33.6, 15.0), ("South", 10, 1, 6.8, 5.0)]
    assert plain(demand.borough_flows(trips, places)) == [("North", "South", 2, 33.6, 15.0, 3.0), ("South", "South", 1, 6.8, 5.0, 1.0)]
    assert plain(demand.borough_flows(trips, lookup)) == []
    # A trip without a recorded tip has no tip percentage and doesn't lower the mean.
    assert plain(demand.service_zone_summary(trips, places)) == [("In", 2, 33.6, 15.0, 3.0, 20.0), ("Out", 1, 6.8, 5.0, 1.0, 20.0)]
    monday = demand.weekday_hour_demand(trips).collect()
    assert [(r.pickup_day_num, r.pickup_day_of_week, r.pickup_hour, r.trip_count, r.total_revenue_usd) for r in monday] == [(2, "Monday", 10, 4, 49.21)]
    # 43.01 dollars over 10 miles and 50 minutes.
    assert plain(demand.rate_code_fares(trips)) == [(1, 4, 49.21, 4.3, 0.86)]


def test_rule_failures_by_month(spark):
    rows = [(600, 1, 2.0, 10.0, 2.0, 12.8, 1), (0, 1, 2.0, 10.0, 2.0, 12.8, 1), (600, 0, 2.0, 10.0, 2.0, 12.8, 1), (60, 1, 1.67, 10.0, 2.0, 12.8, 1)]
    raw = to_raw_layout(spark.createDataFrame([legacy_row(i, *row) for i, row in enumerate(rows)], LEGACY_TRIP_SCHEMA))
    assert plain(cleaning.rule_failures_by_month(raw)) == [
        (2015, 1, "valid_time", 4, 1), (2015, 1, "valid_passengers", 4, 1), (2015, 1, "valid_distance", 4, 0),
        (2015, 1, "valid_fare", 4, 0), (2015, 1, "valid_total", 4, 0), (2015, 1, "valid_speed", 2, 1)]


def test_late_arrivals_count_the_latest_edition(spark):
    january, february = dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 1)
    rows = [(january, 1, january)] * 3 + [(january, 2, when) for when in (
        dt.datetime(2015, 1, 3), dt.datetime(2014, 12, 31, 23), dt.datetime(2014, 12, 22), None)] + [(february, 1, february)]
    deliveries = spark.createDataFrame(rows, "delivery_month timestamp_ntz, edition long, pickup_datetime timestamp_ntz")
    assert plain(demand.late_arrivals(deliveries)) == [(january.date(), 4, 2, 50.0, 5.5, 10), (february.date(), 1, 0, 0.0, None, None)]


def test_very_large_tips_count_in_full(spark):
    rows = [(600, 1, 2.0, 10.0, 2e14, 12.8, 1), (600, 1, 2.0, 10.0, 2.0, 12.8, 1)]
    row = reports.overall_metrics(featured(spark, rows, [1, 1])).first()
    assert row.avg_tip_usd == 1e14 + 1 and row.avg_tip_percentage == pytest.approx(1e15 + 10, rel=1e-14)


def test_reports_without_any_trip(spark, lookup, scratch):
    none = featured(spark, [(0, 1, 2.0, 10.0, 2.0, 12.8, 1)], [1])
    counts = {r.report: r.rows for r in stages.analyze_trip_reports(none, lookup).collect()}
    assert counts.pop("overall_metrics") == 1 and set(counts.values()) == {0} and len(counts) == 7
    assert {r.report: r.rows for r in stages.export_trip_reports(none, None, f"{scratch}/out").collect()}["overall_metrics"] == 1
    assert insights.report_reconciliation(none, lookup).count() == 6


def test_zone_reports_are_skipped_without_pickup_zones(spark, lookup, scratch):
    columns = [f.name for f in LEGACY_TRIP_SCHEMA if f.name != "PULocationID"]
    rows = spark.createDataFrame([legacy_row(0, 600, 1, 2.0, 10.0, 2.0, 12.8, 1)], LEGACY_TRIP_SCHEMA)
    rows.select(*columns).write.parquet(f"{scratch}/trips.parquet")
    trips = enrich.featured_trips(cleaning.clean_trips(read_raw_trips(spark, scratch)))
    assert stages.analyze_trip_reports(trips, lookup).count() == 6
    trips.write.parquet(f"{scratch}/featured")
    assert stages.analyze_trip_reports(spark.read.parquet(f"{scratch}/featured"), lookup).count() == 6


def test_zone_view_of_an_earlier_folder_is_gone(spark, trips, lookup):
    views.register_views(trips, lookup)
    views.register_views(trips, None)
    assert not spark.catalog.tableExists(views.ZONES_VIEW)


def test_monthly_store_follows_corrected_files(spark, scratch):
    def deliver(name: str, rows: list[tuple], month: int) -> str:
        raw = spark.createDataFrame([legacy_row(i, *row) for i, row in enumerate(rows)], LEGACY_TRIP_SCHEMA)
        moved = {c: F.col(c) + F.make_interval(months=F.lit(month - 1)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
        raw.withColumns(moved).write.mode("overwrite").parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    good, bad = (600, 1, 2.0, 10.0, 2.0, 12.8, 1), (0, 1, 2.0, 10.0, 2.0, 12.8, 1)
    store = f"{scratch}/store"

    def update(*files: str) -> list[tuple]:
        return [(r.pickup_month, r.trip_count) for r in upsert_monthly_analysis(spark, list(files), store).collect()]

    assert update(deliver("a", [bad], 1)) == []
    assert update(deliver("b", [good, good], 1), deliver("c", [good], 2)) == [(1, 2), (2, 1)]
    assert update(f"file:{scratch}/b", f"{scratch}/x/../b") == [(1, 2), (2, 1)]
    assert update(deliver("c", [good], 3)) == [(1, 2), (3, 1)]
