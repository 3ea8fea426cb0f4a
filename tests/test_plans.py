"""The physical plans are the ones intended: pushed filters, pruned scans, no Python."""

from __future__ import annotations

import pytest

from tripflow import catalog
from tripflow.operators import reports as rep


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Plans show the scans, not tables that other tests have cached."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_rules_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(catalog.clean(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("GreaterThanOrEqual(passenger_count,1)", "LessThanOrEqual(trip_distance,500.0)",
                   "GreaterThanOrEqual(fare_amount,2.5)", "LessThanOrEqual(total_amount,1500.0)"):
        assert pushed in plan


def test_reports_read_only_their_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(catalog.hourly_analysis(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "store_and_fwd_flag" not in plan and "tolls_amount" not in plan
    assert "congestion_surcharge" not in plan


def test_zone_reports_aggregate_before_a_broadcast_join(spark, sf001):
    df = catalog.top_pickup_zones(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:]


def test_no_python_in_any_report(spark, sf001):
    for fn in (catalog.overall_metrics, catalog.monthly_analysis, catalog.borough_analysis,
               catalog.trip_rule_outcomes, catalog.duplicate_rate, catalog.payment_share):
        plan = _plan(fn(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cube_scans_the_trips_once(spark, sf001):
    cube = rep.report_cube(catalog.featured(spark, sf001))
    plan = _optimized(cube)
    assert plan.count("Expand") == 1
    assert plan.count("trips.parquet") <= 1 and plan.count("Relation") == 2


def test_features_stay_in_generated_code(spark, sf001):
    df = catalog.featured(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_cleaning_and_features_need_no_shuffle(spark, sf001):
    for df in (catalog.clean(spark, sf001), catalog.featured(spark, sf001),
               catalog.trip_rule_outcomes(spark, sf001)):
        plan = _plan(df)
        assert "Exchange" not in plan and "Sort" not in plan


def test_all_reports_share_one_scan_in_the_reports_stage(spark, sf001):
    from tripflow.plans.stages import analyze_trip_reports

    out = analyze_trip_reports(catalog.featured(spark, sf001), catalog.zones(spark, sf001),
                               log_rows=False)
    assert "trips.parquet" not in _plan(out)
