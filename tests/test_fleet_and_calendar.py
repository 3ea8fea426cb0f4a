"""Fleet use, travel times, the calendar and the stores, on trips whose figures were worked out by hand.

All trips and zones are made up.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from trips_fixture import legacy_row

from tripflow import catalog
from tripflow.operators import cleaning, demand, enrich, fares, fleet, forecast, reports
from tripflow.plans.deliveries import DeliveryStore, list_delivery_corrections
from tripflow.plans.mart import build_demand_mart, demand_mart
from tripflow.schema import LEGACY_TRIP_SCHEMA
from tripflow.sources.trips import to_raw_layout

DAY = dt.datetime(2015, 1, 5)
GOOD = (1, 2.0, 10.0, 2.0, 12.8, 1)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([(1, "North", "Mill", "In"), (2, "South", "Quay", "Out")],
                                 "LocationID long, Borough string, Zone string, service_zone string")


def at(clock: str, day: int = 0) -> dt.datetime:
    hours, minutes, seconds = map(float, clock.split(":"))
    return DAY + dt.timedelta(days=day, hours=hours, minutes=minutes, seconds=seconds)


def raw(spark, rows: list[tuple]):
    """Raw trips from (pickup, seconds, pickup zone, drop-off zone)."""
    made = []
    for start, seconds, left, reached in rows:
        row = list(legacy_row(0, seconds, *GOOD, pickup=start, location=left))
        row[8] = reached
        made.append(tuple(row))
    return to_raw_layout(spark.createDataFrame(made, LEGACY_TRIP_SCHEMA))


def featured(spark, rows: list[tuple]):
    return enrich.featured_trips(cleaning.clean_trips(raw(spark, rows)))


def plain(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_trips_under_way_are_carried_over_the_hour(spark):
    found = fleet.trips_under_way(featured(spark, [
        (at("10:30:0"), 3600, 1, 1),      # until 11:30
        (at("10:45:0"), 900, 1, 1),       # ends on the hour, so not under way from 11:00
        (at("11:30:0"), 900, 1, 1),       # begins as the first ends
        (at("11:10:0"), 600, 1, 1), (at("11:10:0"), 600, 1, 1)]))
    assert plain(found) == [(at("10:0:0"), 2, 0.75), (at("11:0:0"), 3, pytest.approx(0.5 + 0.25 + 2 / 6))]


def test_trips_under_way_match_counting_every_instant(spark):
    rng = random.Random(1)
    rows = [(DAY + dt.timedelta(microseconds=rng.randrange(30_000_000_000)), rng.randrange(120, 20_000), 1, 1) for _ in range(300)]
    rows += [(at("23:59:59.5"), 90, 1, 1)] * 2
    spans = [(a, a + dt.timedelta(seconds=s)) for a, s, *_ in rows]
    found = {r.hour_start: r for r in fleet.trips_under_way(featured(spark, rows)).collect()}
    for hour, row in found.items():
        end = hour + dt.timedelta(hours=1)
        moments = [hour, *[a for a, _ in spans if hour <= a < end]]
        assert row.peak_trips == max(sum(a <= m < b for a, b in spans) for m in moments)
        assert row.avg_trips == pytest.approx(sum(max((min(b, end) - max(a, hour)).total_seconds(), 0) for a, b in spans) / 3600)
    assert sum(r.avg_trips for r in found.values()) == pytest.approx(sum((b - a).total_seconds() for a, b in spans) / 3600)


def test_shareable_trips_at_the_borders_of_time(spark, lookup):
    rows = [(at("23:58:0"), 600, 1, 2), (at("0:3:0", 1), 600, 1, 2),            # exactly five minutes, over midnight
            (at("8:0:0"), 600, 1, 2), (at("8:5:0.000001"), 600, 1, 2),          # a microsecond too late
            (at("9:0:0"), 600, 1, 2), (at("9:1:0"), 600, 2, 1),                 # the other direction
            (at("12:0:0"), 600, 1, 1), (at("12:0:0"), 600, 1, 1),               # a copied record
            (at("13:0:0"), 600, 1, 9), (at("13:1:0"), 600, 1, 9), (at("13:0:0"), 600, None, 1), (at("13:0:1"), 600, None, 1)]
    assert plain(fleet.shareable_trips(featured(spark, rows), lookup)) == [
        (0, 1, 1, 100.0), (8, 2, 0, 0.0), (9, 2, 0, 0.0), (12, 1, 0, 0.0), (13, 4, 0, 0.0), (23, 1, 1, 100.0)]


def test_fleet_balance_counts_the_known_end_of_a_trip(spark, lookup):
    rows = [(at("10:50:0"), 900, 1, 2), (at("10:0:0"), 900, 1, None), (at("10:0:0"), 900, 99, 1)]
    assert plain(fleet.zone_fleet_balance(featured(spark, rows), lookup)) == [(1, 10, "Mill", 2, 1, -1), (2, 11, "Quay", 0, 1, 1)]


def test_travel_times_occur_in_their_group(spark, lookup):
    rows = [(at("10:0:0"), 60 * m, 1, 2) for m in (9, 3, 7, 5)] + [(at("10:0:0"), 600, 2, 2)] + [(at("11:0:0"), 60 * m, 1, 2) for m in range(2, 11)]
    rows += [(at("10:0:0"), 600, 1, 9), (at("10:0:0"), 600, None, 2)]
    assert plain(fleet.route_travel_times(featured(spark, rows), lookup)) == [
        (1, 2, 10, "Mill", "Quay", 4, 5.0, 9.0), (1, 2, 11, "Mill", "Quay", 9, 6.0, 10.0), (2, 2, 10, "Quay", "Quay", 1, 10.0, 10.0)]


def test_unusual_days_fill_the_calendar(spark):
    counts = {0: 2, 7: 0, 14: 3, 21: 4}
    rows = [(at("10:0:0", d), 600, 1, 1) for d, n in counts.items() for _ in range(n)] + [(at("10:0:0", -30), 600, 1, 1)]
    found = {r.pickup_date.day: tuple(r)[1:] for r in forecast.unusual_days(featured(spark, rows), DAY.date(), dt.date(2015, 1, 26)).collect()}
    assert len(found) == 22
    # The median of 0, 3 and 4; of 2, 3 and 4; of 2, 0 and 4; of 2, 0 and 3.
    assert [found[d] for d in (5, 12, 19, 26)] == [(2, 3.0, -33.33), (0, 3.0, -100.0), (3, 2.0, 50.0), (4, 2.0, 100.0)]
    assert found[6] == (0, 0.0, None)


def test_forecast_learns_the_week_and_only_from_the_past(spark, lookup):
    start = dt.datetime(2015, 4, 1)
    past = [(start - dt.timedelta(days=7 * w) + dt.timedelta(hours=8), 600, 1, 1) for w in range(1, 12) for _ in range(2 + w % 3)]
    later = [(start + dt.timedelta(days=7 * w, hours=8), 600, 1, 1) for w in range(4) for _ in range(3)]

    def run(rows):
        return forecast.forecast_zone_demand(featured(spark, rows), lookup, start, dt.datetime(2015, 5, 1)).cache()

    found, without = run(past + later), run(past + [(start, 600, 2, 2)])
    assert found.count() == 2 * 720
    expected = {(r.location_id, r.hour_start): r.forecast_trips for r in found.collect()}
    assert expected == {(r.location_id, r.hour_start): r.forecast_trips for r in without.collect()}
    assert 2.5 < expected[1, start + dt.timedelta(hours=8)] < 3.5 and expected[1, start] == expected[2, start] == 0
    errors = {r.method: r for r in forecast.forecast_errors(found).collect()}
    assert errors["forecast"].squared_error < errors["naive"].squared_error and errors["naive"].actual_trips == 12


def test_mart_holds_every_trip_and_adds_up(spark, lookup, scratch):
    trips = featured(spark, [(at("10:0:0"), 600, zone, 1) for zone in (1, 1, 99, None)])
    trips = trips.withColumn("tip_amount", F.when(F.col("PULocationID") == 1, F.lit(None).cast("double")).otherwise(F.col("tip_amount")))
    build_demand_mart(trips, lookup, f"{scratch}/mart", files=1)
    build_demand_mart(trips, lookup, f"{scratch}/mart", files=1)
    stored = spark.read.parquet(f"{scratch}/mart").orderBy(F.col("location_id").asc_nulls_first())
    assert plain(stored) == [(DAY.date(), 10, None, "Credit Card", 2, 25.6, 20.0, 4.0, 20.0, 4.0, 2), (DAY.date(), 10, 1, "Credit Card", 2, 25.6, 20.0, 4.0, 20.0, 0.0, 0)]


def test_mart_agrees_with_the_reports(spark, sf001):
    from tripflow import catalog

    trips = catalog.featured(spark, sf001).cache()
    mart = demand_mart(trips, catalog.read_zones(spark, sf001)).cache()
    assert mart.agg(F.sum("trip_count")).first()[0] == reports.overall_metrics(trips).first().total_trips
    assert plain(mart.groupBy("pickup_hour").agg(F.sum("trip_count")).orderBy("pickup_hour")) == [r[:2] for r in plain(reports.hourly_analysis(trips))]


def test_deliveries_replace_their_month_in_any_order(spark, scratch):
    def delivery(month: int, edition: int, seconds: list[int], **more):
        rows = raw(spark, [(at("10:0:0"), s, 1, 1) for s in seconds])
        return rows.withColumns({"delivery_month": F.expr(f"TIMESTAMP_NTZ '2015-{month:02}-01'"), "edition": F.lit(edition).cast("long"),
                                 **{k: F.lit(v) for k, v in more.items()}})

    loads = [delivery(1, 1, [600, 600, 700]), delivery(1, 2, [800]), delivery(2, 1, [900], note="kept"), delivery(3, 1, [600]), delivery(3, 2, [0])]
    wanted = [(1, 2, 800, None), (2, 1, 900, "kept")]
    for k, order in enumerate([[0, 1, 2, 3, 4], [4, 3, 2, 1, 0, 2, 0]]):
        store = DeliveryStore(spark, f"{scratch}/{k}")
        written = [store.load(loads[i], files=1) for i in order]
        assert written[:5] == ([3, 1, 1, 1, 0] if k == 0 else [0, 1, 1, 1, 3])
        found = store.trips().select(F.month("delivery_month"), "edition", F.round(F.col("trip_duration_minutes") * 60).cast("int"), "note")
        assert sorted(plain(found)) == wanted
    # All at once, and with a correction that has lost rows.
    store = DeliveryStore(spark, f"{scratch}/all")
    whole = loads[0].unionByName(loads[1]).unionByName(loads[2], allowMissingColumns=True)
    assert store.load(whole) == 2 and store.trips().count() == 2


def test_corrections_list_what_changed_with_repeats(spark):
    """Five equal records become three, one appears, and a third edition takes it away again."""
    def edition(number: int, seconds: list[int], month: int = 1):
        return raw(spark, [(at("10:0:0"), s, 1, 1) for s in seconds]).select(
            F.expr(f"TIMESTAMP_NTZ '2015-0{month}-03 05:00:00'").alias("delivery_month"), F.lit(number).cast("long").alias("edition"), "*").withColumn("trip_distance", F.lit(float("nan")))

    whole = edition(1, [600] * 5 + [700]).union(edition(2, [600] * 3 + [700, 800])).union(edition(4, [600] * 3 + [700])).union(edition(1, [900], 2))
    found = list_delivery_corrections(whole).select("delivery_month", "edition", "change", F.expr("timestampdiff(SECOND, pickup_datetime, dropoff_datetime)"))
    first = dt.date(2015, 1, 1)
    assert sorted(plain(found)) == [(first, 2, "added", 800), (first, 2, "removed", 600), (first, 2, "removed", 600), (first, 4, "removed", 800)]


def test_refunds_cancel_one_trip_each(spark):
    trips = raw(spark, [(at("10:0:0"), 600, 1, 1)] * 3 + [(at("11:0:0"), 600, 1, 1), (at("12:0:0"), 600, None, 1)])
    back = raw(spark, [(at("10:0:0"), 600, 1, 1)] * 2 + [(at("11:0:0"), 601, 1, 1), (at("12:0:0"), 600, None, 1)])
    back = back.withColumns({c: -F.col(c) for c in ("fare_amount", "total_amount")})
    every = trips.union(back).union(back.limit(1).withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz")))
    found = demand.settle_refunds(enrich.featured_trips(cleaning.clean_trips(every)), every)
    assert plain(found) == [(None, None, 0, 0, 0.0, 0.0, 1), (2015, 1, 5, 2, 25.6, 38.4, 2)]


def test_fleets_side_by_side_with_the_year_before(spark, lookup):
    first = featured(spark, [(at("10:0:0"), 600, 1, 1)] * 2 + [(at("10:0:0", 365), 600, 1, 1), (at("10:0:0"), 600, 99, 1)])
    second = featured(spark, [(at("10:0:0"), 600, 1, 1), (at("10:0:0", 365), 600, 1, 1), (at("10:0:0", 365), 600, 2, 1)])
    assert plain(demand.compare_fleets(first, second, lookup)) == [
        (1, 2015, 1, 2, 1, 25.6, 12.8, 33.33, None), (1, 2016, 1, 1, 1, 12.8, 12.8, 50.0, 16.67), (2, 2016, 1, 0, 1, 0.0, 12.8, 100.0, None)]


def test_routes_are_published_at_the_finest_period_that_hides_passengers(spark, lookup):
    def trips(n: int, clock: str, day: int = 0, left: int = 1, reached: int = 2) -> list[tuple]:
        hour = at(clock, day)
        return [(hour + dt.timedelta(seconds=i), 600, left, reached) for i in range(n)]

    rows = [*trips(10, "8:0:0"),                             # enough in their hour
            *trips(9, "9:0:0"), *trips(1, "23:0:0"),         # enough on their day only
            *trips(9, "9:0:0", 1), *trips(2, "9:0:0", 2),    # enough in their month only
            *trips(9, "9:0:0", 40), *trips(1, "9:0:0", 40),  # nine trips, one of them copied
            *trips(9, "8:0:0", left=2, reached=1), *trips(20, "8:0:0", reached=77), *trips(20, "8:0:0", left=None)]
    found = fleet.route_counts(featured(spark, rows), lookup).orderBy("period")
    assert plain(found) == [("day", DAY, 1, 2, 10, 10.0, 10.0), ("hour", at("8:0:0"), 1, 2, 10, 10.0, 10.0), ("month", DAY.replace(day=1), 1, 2, 11, 10.0, 10.0)]


def test_fares_are_expected_from_earlier_trips_alone(spark):
    """Invented fares: 3 dollars, 2 a mile and half a dollar a minute; code 2 costs 52; a few charges are wrong."""
    rng = random.Random(8)
    end, rows = DAY + dt.timedelta(days=60), []
    for i in range(600):
        miles, minutes, code = rng.randrange(1, 20) / 2, float(rng.randrange(3, 40)), (1, 2, None)[i % 3 if i % 7 else 0]
        fare = 900.0 if i % 97 == 0 else 52.0 if code == 2 else 3 + 2 * miles + minutes / 2
        rows.append((DAY + dt.timedelta(hours=i), DAY, 1, 2, code, miles, fare, minutes))
    new = [(end, DAY, None, 2, code, 4.0, charged, 10.0) for code in (1, None, 2, 55) for charged in (16.0, 700.0)]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, RatecodeID long, trip_distance double, fare_amount double, trip_duration_min double"
    trips = spark.createDataFrame(rows + new, schema)
    found = {(r.RatecodeID, r.fare_amount): r.expected_fare for r in fares.estimate_fares(trips, end, end + dt.timedelta(days=1)).collect()}
    assert len(found) == 8
    assert all(found[code, charged] == pytest.approx(want, abs=0.01) for code, want in ((1, 16.0), (None, 16.0), (2, 52.0)) for charged in (16.0, 700.0))
    assert found[55, 16.0] == found[55, 700.0] > 0
    nothing = fares.estimate_fares(trips, DAY - dt.timedelta(days=1), end)
    assert nothing.count() == 600 and nothing.where("expected_fare <> 0 OR expected_fare IS NULL").isEmpty()


def test_trips_are_not_dealt_out_by_rate_code(spark, sf001):
    found = fares.estimate_fares(catalog.featured(spark, sf001), catalog.FORECAST_START, catalog.FORECAST_END)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_expected_fares_beat_the_usual_fare(spark, sf001):
    trips = catalog.featured(spark, sf001)
    errors = fares.fare_errors(catalog.estimate_fares(spark, sf001), trips, catalog.FORECAST_START).first()
    assert errors.trips > 0 and errors.mean_error < errors.naive_mean_error / 4
