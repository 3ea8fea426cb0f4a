"""Cleaning rules and features on hand-made boundary rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from trips_fixture import BOUNDARY_ROWS, PICKUP, boundary_trips, legacy_row
from tripflow.operators import cleaning, enrich
from tripflow.schema import FEATURED_COLUMNS, LEGACY_TRIP_SCHEMA, RAW_COLUMNS
from tripflow.sources.trips import to_raw_layout


def _raw(spark):
    return to_raw_layout(boundary_trips(spark))


def test_outcome_of_every_boundary_row(spark):
    got = [r.outcome for r in cleaning.rule_outcomes(_raw(spark)).collect()]
    assert got == [r[7] for r in BOUNDARY_ROWS]


def test_features_of_kept_rows(spark):
    featured = enrich.featured_trips(cleaning.clean_trips(_raw(spark))).collect()
    want = [r for r in BOUNDARY_ROWS if r[7] == "keep"]
    assert len(featured) == len(want)
    for row, exp in zip(featured, want):
        assert row.trip_duration_min == exp[8]
        assert row.trip_speed_mph == exp[9]
        if exp[10] is None:
            assert row.tip_percentage is None
        else:
            assert row.tip_percentage == exp[10]
        assert row.payment_type_name == exp[11]
        assert row.pickup_hour == 10 and row.pickup_day_num == 2
        assert row.pickup_day_of_week == "Monday"
        assert (row.pickup_year, row.pickup_month) == (2015, 1)


def test_featured_columns_in_order(spark):
    featured = enrich.featured_trips(cleaning.clean_trips(_raw(spark)))
    assert featured.columns == FEATURED_COLUMNS
    types = dict(featured.dtypes)
    assert types["pickup_hour"] == "int" and types["trip_speed_mph"] == "double"


def test_clean_keeps_repeated_rows(spark):
    rows = [legacy_row(0, 600, 1, 2.0, 10.0, 2.0, 12.8, 1)] * 3
    df = to_raw_layout(spark.createDataFrame(rows, LEGACY_TRIP_SCHEMA))
    assert cleaning.clean_trips(df).count() == 3


def test_clean_is_idempotent(spark):
    once = cleaning.clean_trips(_raw(spark))
    twice = cleaning.clean_trips(once.select(*RAW_COLUMNS))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_sub_second_times_are_truncated(spark):
    # 10:00:00.9 to 10:01:00.1 is 60 whole seconds, so it passes the one-minute floor.
    start = dt.datetime(2015, 1, 5, 10, 0, 0, 900000)
    row = list(legacy_row(0, None, 1, 0.5, 10.0, 0.0, 10.8, 2, pickup=start))
    row[2] = dt.datetime(2015, 1, 5, 10, 1, 0, 100000)
    df = to_raw_layout(spark.createDataFrame([tuple(row)], LEGACY_TRIP_SCHEMA))
    out = cleaning.clean_trips(df).collect()
    assert len(out) == 1 and out[0].trip_duration_minutes == 1.0


def test_spring_forward_is_wall_clock(spark):
    # 01:55 to 03:05 on the night clocks go forward is 70 minutes of wall clock.
    start = dt.datetime(2015, 3, 8, 1, 55)
    row = list(legacy_row(0, 70 * 60, 1, 2.0, 10.0, 0.0, 10.8, 2, pickup=start))
    df = to_raw_layout(spark.createDataFrame([tuple(row)], LEGACY_TRIP_SCHEMA))
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            out = enrich.featured_trips(cleaning.clean_trips(df)).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert out[0].trip_duration_minutes == 70.0
        assert out[0].pickup_hour == 1 and out[0].dropoff_hour == 3
        assert out[0].pickup_day_of_week == "Sunday" and out[0].pickup_day_num == 1


def test_trip_across_new_year(spark):
    start = dt.datetime(2015, 12, 31, 23, 50)
    row = legacy_row(0, 20 * 60, 1, 3.0, 12.0, 1.0, 14.3, 1, pickup=start)
    df = to_raw_layout(spark.createDataFrame([row], LEGACY_TRIP_SCHEMA))
    out = enrich.featured_trips(cleaning.clean_trips(df)).collect()[0]
    assert (out.pickup_year, out.pickup_month, out.pickup_hour) == (2015, 12, 23)
    assert out.dropoff_hour == 0
    assert out.pickup_day_of_week == "Thursday"


def test_speed_is_null_safe_for_zero_minutes(spark):
    df = spark.createDataFrame([(2.0, 0.0), (2.0, None), (0.005, 10.0)],
                               "trip_distance double, trip_duration_min double")
    from tripflow.functions.features import speed_mph
    got = [r[0] for r in df.select(speed_mph()).collect()]
    assert got[0] is None and got[1] is None and got[2] == 0.03


def test_half_up_rounding_on_decimal_form(spark):
    from tripflow.functions.money import round2
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (100.33333,)], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [1.01, 2.68, -1.01, 100.33]


def test_nan_distance_fails_only_distance(spark):
    raw = _raw(spark)
    failures = {r.rule: r.failed for r in cleaning.rule_failure_counts(raw).collect()}
    want = {}
    for r in BOUNDARY_ROWS:
        miles = r[2]
        if miles is None or math.isnan(miles) or not (0 < miles <= 500):
            want["valid_distance"] = want.get("valid_distance", 0) + 1
    assert failures["valid_distance"] == want["valid_distance"]


def test_both_timestamp_spellings(spark):
    legacy = boundary_trips(spark)
    current = legacy.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                         "tpep_dropoff_datetime": "dropoff_datetime"})
    a = to_raw_layout(legacy).collect()
    b = to_raw_layout(current).collect()
    assert list(map(str, a)) == list(map(str, b))
    assert PICKUP == a[0].pickup_datetime
