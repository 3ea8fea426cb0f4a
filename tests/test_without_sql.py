"""Jobs whose result is not one fixed table, checked against brute-force Python."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import pyarrow.parquet as pq

from tripflow import catalog
from tripflow.schema import DUPLICATE_KEY


def _key(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def test_distinct_trips_keeps_one_whole_row_per_key(spark, sf001):
    raw = catalog.raw_trips(spark, sf001).collect()
    out = catalog.distinct_trips(spark, sf001).collect()
    keys_in = {tuple(_key(r[k]) for k in DUPLICATE_KEY) for r in raw}
    keys_out = [tuple(_key(r[k]) for k in DUPLICATE_KEY) for r in out]
    assert len(keys_out) == len(set(keys_out)) == len(keys_in)
    assert set(keys_out) == keys_in
    whole_rows = Counter(str(r) for r in raw)
    assert all(whole_rows[str(r)] > 0 for r in out)


def test_preview_rows_come_from_the_table(spark, sf001):
    rows = Counter(str(r) for r in catalog.legacy_trips(spark, sf001).collect())
    preview = catalog.preview_rows(spark, sf001).collect()
    assert len(preview) == 5
    for r in preview:
        assert rows[str(r)] > 0
        rows[str(r)] -= 1


def test_file_inventory_matches_the_file_system(sf001, spark):
    paths = sorted(glob.glob(os.path.join(sf001, "trips*.parquet")))
    size = sum(os.path.getsize(p) for p in paths)
    row = catalog.file_inventory(spark, sf001).first()
    assert (row.files, row.bytes) == (len(paths), size)
    assert row.gib == round(size / 1024 ** 3, 2)


def test_schema_profile_matches_the_footers(spark, sf001):
    rows = catalog.schema_profile(spark, sf001).collect()
    for table in ("trips", "trips_recent", "zones"):
        names = pq.read_schema(os.path.join(sf001, f"{table}.parquet")).names
        got = [r.column_name for r in sorted((r for r in rows if r.table == table),
                                             key=lambda r: r.position)]
        assert got == names


def test_sampled_duplicate_rate_agrees_with_its_sample(spark, sf001):
    row = catalog.duplicate_rate_sampled(spark, sf001).first()
    assert row.duplicate_pct == round(100 * (row.sample_rows - row.distinct_rows)
                                      / row.sample_rows, 2)


def test_sql_over_views_answers_a_query(spark, sf001):
    df = catalog.sql_over_trip_views(spark, sf001)
    shares = {r.borough: r.long_ride_pct for r in df.collect()}
    assert list(shares.values()) == sorted(shares.values(), reverse=True) and len(shares) > 3
    zones = spark.sql("SELECT count(*) AS n FROM taxi_zones").first().n
    assert zones == spark.read.parquet(os.path.join(sf001, "zones.parquet")).count()
