"""Laws between the reports, and independence from partitioning and time zone."""

from __future__ import annotations

from decimal import Decimal

from tripflow import catalog
from tripflow.operators import reports as rep
from tripflow.operators import zones as zn


def test_group_reports_add_up_to_overall(spark, sf001):
    featured = catalog.featured(spark, sf001)
    overall = rep.overall_metrics(featured).first()
    for report in (rep.hourly_analysis, rep.daily_analysis, rep.monthly_analysis,
                   rep.payment_analysis, rep.passenger_analysis):
        rows = report(featured).collect()
        assert sum(r.trip_count for r in rows) == overall.total_trips


def test_borough_plus_unmatched_is_overall(spark, sf001):
    featured = catalog.featured(spark, sf001)
    zones = catalog.zones(spark, sf001)
    overall = rep.overall_metrics(featured).first().total_trips
    boroughs = sum(r.total_trips for r in zn.borough_analysis(featured, zones).collect())
    unmatched = sum(r.trip_count for r in zn.unmatched_pickup_trips(featured, zones).collect())
    assert boroughs + unmatched == overall
    recon = {r.report: r for r in catalog.report_reconciliation(spark, sf001).collect()}
    assert recon["borough_analysis"].missing_trips == unmatched
    for name, r in recon.items():
        if name != "borough_analysis":
            assert r.missing_trips == 0 and r.group_revenue == r.overall_revenue


def test_revenue_is_exact_across_groupings(spark, sf001):
    featured = catalog.featured(spark, sf001)
    total = Decimal(str(rep.overall_metrics(featured).first().total_revenue_usd))
    per_hour = rep.partials(featured, ["pickup_hour"], ["total_amount"]).collect()
    units = sum(r.s_total_amount for r in per_hour)
    assert (Decimal(units) / 10000).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") == total


def test_same_result_after_repartition(spark, sf001):
    featured = catalog.featured(spark, sf001)
    a = rep.hourly_analysis(featured).collect()
    b = rep.hourly_analysis(featured.repartition(13, "pickup_month")).collect()
    assert a == b


def test_same_result_in_another_session_time_zone(spark, sf001):
    a = catalog.daily_analysis(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        b = catalog.daily_analysis(spark, sf001).collect()
        c = catalog.hourly_analysis(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert a == b
    assert c == catalog.hourly_analysis(spark, sf001).collect()


def test_cube_gives_the_same_reports(spark, sf001):
    featured = catalog.featured(spark, sf001)
    cube = rep.report_cube(featured)
    for report in rep.TRIP_REPORTS:
        assert rep.from_cube(cube, report).collect() == rep.run_report(featured, report).collect()


def test_series_follow_their_reports(spark, sf001):
    hourly = catalog.hourly_analysis(spark, sf001).collect()
    series = catalog.hourly_series(spark, sf001).collect()
    assert [(r.pickup_hour, r.trip_count, r.total_revenue_usd) for r in hourly] == \
        [tuple(r) for r in series]
    brief = catalog.hourly_brief(spark, sf001).collect()
    assert [(r.pickup_hour, r.trip_count, r.total_revenue_usd, r.avg_fare_usd) for r in hourly] \
        == [tuple(r) for r in brief]


def test_rule_outcomes_keep_rows_are_featured_rows(spark, sf001):
    keep = catalog.trip_rule_outcomes(spark, sf001).where("outcome = 'keep'").count()
    assert keep == catalog.featured(spark, sf001).count()


def test_shares_add_up(spark, sf001):
    pay = catalog.payment_share(spark, sf001).collect()
    assert abs(sum(r.trip_share_pct for r in pay) - 100) < 0.05 * len(pay)
    boroughs = catalog.borough_share(spark, sf001).collect()
    assert sum(r.trip_share_pct for r in boroughs) < 100


def test_overall_metrics_of_no_trips(spark, sf001):
    empty = catalog.featured(spark, sf001).limit(0)
    row = rep.overall_metrics(empty).first()
    assert row.total_trips == 0
    assert all(row[c] is None for c in row.__fields__[1:])
    assert rep.hourly_analysis(empty).count() == 0
