"""Profiling: NULL and NaN counts, duplicates, samples, files and partitions."""

from __future__ import annotations

from pathlib import Path

import math
import os

from trips_fixture import legacy_row, write_legacy
from tripflow import catalog
from tripflow.operators import profile as prof
from tripflow.plans import stages


def test_null_counts_count_nan_in_doubles_only(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), "a"), (1, None, None), (2, 1.0, "b")], "a bigint, b double, c string")
    row = prof.null_counts(df).first()
    assert (row.a, row.b, row.c) == (1, 2, 1)
    profile = {r.column_name: (r.null_count, r.null_pct) for r in prof.null_profile(df).collect()}
    assert profile["b"] == (2, 66.67) and profile["a"] == (1, 33.33)


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a bigint, b double")
    rows = prof.null_profile(df).collect()
    assert [(r.null_count, r.null_pct) for r in rows] == [(0, None), (0, None)]
    assert tuple(prof.null_counts(df).first()) == (0, 0)


def test_duplicate_rate_matches_null_and_nan_keys(spark):
    rows = [(None, 1, float("nan"), 5.0)] * 3 + [(None, 1, 2.0, 5.0), (None, None, None, None)] * 2
    df = spark.createDataFrame(
        rows, "pickup_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
              "fare_amount double")
    r = prof.duplicate_rate(df).first()
    assert (r.rows, r.distinct_rows) == (7, 3)
    assert r.duplicate_pct == 57.14
    assert prof.distinct_trips(df).count() == 3
    empty = prof.duplicate_rate(df.limit(0)).first()
    assert (empty.rows, empty.distinct_rows, empty.duplicate_pct) == (0, 0, None)


def test_sample_size_within_bounds(spark, sf001):
    trips = catalog.legacy_trips(spark, sf001)
    n = trips.count()
    k = catalog.sample_rows(spark, sf001).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert catalog.sample_rows(spark, sf001).count() == k
    s = catalog.duplicate_rate_sampled(spark, sf001).first()
    assert 0 <= s.distinct_rows <= s.sample_rows


def test_preview_and_partitions(spark, sf001):
    assert catalog.preview_rows(spark, sf001).count() == 5
    parts = catalog.partition_profile(spark, sf001).collect()
    assert sum(r.rows for r in parts) == catalog.legacy_trips(spark, sf001).count()
    assert len({r.partition for r in parts}) == len(parts) and all(r.rows > 0 for r in parts)


def test_file_inventory_counts_part_files_and_skips_the_rest(spark, scratch):
    rows = [legacy_row(0, 600, 1, 2.0, 10.0, 2.0, 12.8, 1)]
    write_legacy(spark, rows, f"{scratch}/archive")
    write_legacy(spark, rows, f"{scratch}/table.parquet")
    part = next(p.stat().st_size for p in Path(scratch, "table.parquet").glob("*.parquet"))
    with open(f"{scratch}/notes.txt", "w") as fh:
        fh.write("not a trip file")  # made up for the test
    with open(f"{scratch}/a.parquet", "wb") as fh:
        fh.write(b"x" * 100)
    inv = prof.file_inventory(spark, scratch).first()
    assert (inv.files, inv.bytes, inv.gib) == (2, 100 + part, 0.0)
    empty = prof.file_inventory(spark, f"{scratch}/missing").first()
    assert (empty.files, empty.bytes, empty.gib) == (0, 0, 0.0)


def test_profile_reports_every_column_of_each_table(spark, sf001):
    nulls = catalog.profile_raw_trips(spark, sf001).collect()
    tables = {r.table for r in nulls}
    assert tables == {"trips", "trips_recent"}
    assert len(nulls) == 17 + 19
    types = {(r.table, r.column_name): r.data_type for r in nulls}
    assert types[("trips_recent", "passenger_count")] == "double"
    assert types[("trips", "tpep_pickup_datetime")] == "timestamp_ntz"


def test_profile_of_an_empty_file(spark, scratch):
    write_legacy(spark, [legacy_row(0, 600, 1, 2.0, 10.0, None, 12.8, 1)], f"{scratch}/f1")
    write_legacy(spark, [], f"{scratch}/f2")
    for name in ("f1", "f2"):
        part = [p for p in os.listdir(f"{scratch}/{name}") if p.endswith(".parquet")]
        if part:
            os.link(f"{scratch}/{name}/{part[0]}", f"{scratch}/trips_{name}.parquet")
    p = stages.profile_raw_trips(spark, scratch, "trips_*.parquet")
    rows = {(r.table, r.column_name): (r.null_count, r.null_pct) for r in p.nulls.collect()}
    assert rows[("trips_f1", "tip_amount")] == (1, 100.0)
    assert rows[("trips_f2", "tip_amount")] == (0, None)


def test_schema_profile_positions(spark, sf001):
    rows = catalog.schema_profile(spark, sf001).collect()
    zones = [r for r in rows if r.table == "zones"]
    assert [r.column_name for r in sorted(zones, key=lambda r: r.position)] == \
        ["LocationID", "Borough", "Zone", "service_zone"]
    assert {r.table for r in rows} == {"trips", "trips_recent", "zones"}


def test_rule_failure_counts_checked(spark, sf001):
    counts = {r.rule: r for r in catalog.rule_failure_counts(spark, sf001).collect()}
    raw = catalog.raw_trips(spark, sf001).count()
    assert all(counts[n].checked == raw for n in counts if n != "valid_speed")
    assert counts["valid_speed"].checked == catalog.clean(spark, sf001).count()
    assert counts["valid_speed"].checked - counts["valid_speed"].failed == \
        catalog.featured(spark, sf001).count()
