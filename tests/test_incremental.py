"""Streaming jobs with stops and restarts, and month-by-month upkeep."""

from __future__ import annotations

import glob
import os
import shutil

from compare import diff
from pyspark.sql import functions as F
from trips_fixture import boundary_trips, legacy_row, write_legacy
from tripflow import catalog, streaming
from tripflow.operators import cleaning, enrich
from tripflow.sources.trips import read_raw_trips, to_raw_layout
from tripflow.plans.monthly import (MonthlyReportStore, read_featured_months,
                                    rewrite_featured_months)


def _copy_file(src_folder: str, dst: str) -> None:
    part = glob.glob(f"{src_folder}/*.parquet")[0]
    shutil.copyfile(part, dst)


def _trip_files(spark, scratch: str, n: int) -> list[str]:
    files = []
    for i in range(n):
        rows = [legacy_row(j, 300 + 60 * j, 1 + j % 3, 1.0 + j, 8.0 + j, 1.0, 10.3 + j, 1 + j % 2)
                for j in range(i * 5, i * 5 + 5)]
        rows.append(rows[0])
        write_legacy(spark, rows, f"{scratch}/gen{i}")
        files.append(f"{scratch}/gen{i}")
    return files


def test_stream_clean_survives_restarts(spark, scratch):
    feed, out, ck = f"{scratch}/feed", f"{scratch}/clean", f"{scratch}/ck"
    os.makedirs(feed)
    generated = _trip_files(spark, scratch, 3)
    sources = [("trips_*.parquet", "legacy")]
    for i, folder in enumerate(generated):
        _copy_file(folder, f"{feed}/trips_{i}.parquet")
        streaming.stream_clean_trips(spark, feed, sources, out, ck)
        streaming.stream_clean_trips(spark, feed, sources, out, ck)  # a restart with nothing new
    got = streaming.read_clean_table(spark, out).collect()
    want = cleaning.clean_trips(read_raw_trips(spark, feed)).collect()
    assert not diff(got, want, ordered=False)
    assert len(got) == 18


def test_stream_reports_equal_batch(spark, sf001):
    hourly = catalog.stream_hourly_demand(spark, sf001).collect()
    assert hourly == catalog.hourly_analysis(spark, sf001).collect()
    overall = catalog.stream_overall_metrics(spark, sf001).collect()
    assert overall == catalog.overall_metrics(spark, sf001).collect()


def test_upsert_is_idempotent(spark, sf001, scratch):
    store = MonthlyReportStore(spark, scratch)
    store.process_file(f"{sf001}/trips_recent.parquet")
    first = store.report().collect()
    store.process_file(f"{sf001}/trips_recent.parquet")
    assert store.report().collect() == first
    store.process_file(f"{sf001}/trips.parquet")
    store.process_file(f"{sf001}/trips_recent.parquet")
    assert store.report().collect() == catalog.monthly_analysis(spark, sf001).collect()


def test_rewrite_some_months_replaces_only_them(spark, sf001, scratch):
    path = f"{scratch}/by_month"
    featured = catalog.featured(spark, sf001)
    rewrite_featured_months(featured, path)
    january = featured.where("pickup_year = 2015 AND pickup_month = 1")
    rewrite_featured_months(january, path)
    rewrite_featured_months(january, path)
    back = read_featured_months(spark, path)
    assert back.columns == featured.columns
    assert not diff(back.collect(), featured.collect(), ordered=False)


def test_months_keep_columns_that_only_some_of_them_have(spark, scratch):
    trips = enrich.featured_trips(cleaning.clean_trips(to_raw_layout(boundary_trips(spark))))
    rewrite_featured_months(trips, scratch)
    later = trips.withColumns({"pickup_month": F.lit(2), "shift": F.lit("night")})
    rewrite_featured_months(later, scratch)
    back = read_featured_months(spark, scratch)
    assert back.columns == [*trips.columns, "shift"]
    counts = {(r.pickup_month, r["shift"]): r["count"] for r in back.groupBy("pickup_month", "shift").count().collect()}
    assert counts == {(1, None): trips.count(), (2, "night"): trips.count()}


def test_streams_and_outcomes_keep_columns_outside_the_layout(spark, scratch):
    raw = boundary_trips(spark).withColumn("shift", F.lit("night"))
    raw.coalesce(1).write.parquet(f"{scratch}/made")
    os.makedirs(f"{scratch}/feed")
    _copy_file(f"{scratch}/made", f"{scratch}/feed/trips_1.parquet")
    streaming.stream_featured_trips(spark, f"{scratch}/feed", [("trips_*.parquet", raw.schema)], f"{scratch}/out", f"{scratch}/ck")
    got = streaming.read_featured_table(spark, f"{scratch}/out")
    outcomes = cleaning.rule_outcomes(to_raw_layout(raw))
    assert outcomes.columns[-2:] == ["shift", "outcome"] and outcomes.where("shift = 'night'").count() == raw.count()
    assert got.where("shift = 'night'").count() == got.count() == outcomes.where("outcome = 'keep'").count() > 0


def test_streams_before_any_file_arrives(spark, scratch):
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    sources = [("trips_*.parquet", "legacy")]
    streaming.stream_clean_trips(spark, feed, sources, f"{scratch}/clean", f"{scratch}/ck1")
    assert streaming.read_clean_table(spark, f"{scratch}/clean").count() == 0
    streaming.stream_overall_metrics(spark, feed, sources, f"{scratch}/overall", f"{scratch}/ck2")
    from tripflow.operators.reports import OVERALL_METRICS
    row = streaming.read_report(spark, f"{scratch}/overall", OVERALL_METRICS).first()
    assert row.total_trips == 0 and row.total_revenue_usd is None


def test_monthly_store_before_any_file(spark, scratch):
    assert MonthlyReportStore(spark, scratch).report().count() == 0


def test_months_have_few_files_however_many_tasks_hold_them(spark, sf0001, scratch):
    rewrite_featured_months(catalog.featured(spark, sf0001).repartition(12), scratch)
    months = glob.glob(f"{scratch}/pickup_year=*/pickup_month=*")
    assert months and all(len(glob.glob(f"{month}/*.parquet")) == 1 for month in months)
