"""Figures derived from the reports: shares, peak periods and reconciliation.

They all start from exact group totals (:mod:`tripflow.operators.reports`),
so the trips are scanned once and everything after the first aggregation
works on at most a few hundred rows. Windows here run over those small
aggregated tables only, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import ratio2, total2
from .reports import (DAILY_ANALYSIS, HOURLY_ANALYSIS, MONTHLY_ANALYSIS, from_cube, partials,
                      report_cube)
from ..session import materialize


def _all() -> Window:
    return Window.partitionBy()


def payment_share(featured: DataFrame) -> DataFrame:
    """Each payment type's percentage of all trips and of all revenue."""
    totals = partials(featured, ["payment_type_name"], ["total_amount"])
    with_all = totals.select(
        "*",
        F.sum("n").over(_all()).alias("all_n"),
        F.sum("s_total_amount").over(_all()).alias("all_s"),
    )
    return with_all.select(
        "payment_type_name",
        F.col("n").alias("trip_count"),
        ratio2("n", "all_n", 100).alias("trip_share_pct"),
        ratio2("s_total_amount", "all_s", 100).alias("revenue_share_pct"),
    ).orderBy(F.col("trip_count").desc(), F.col("payment_type_name").asc_nulls_first())


def borough_share(featured: DataFrame, zones: DataFrame) -> DataFrame:
    """Each pickup borough's percentage of all trips, unmatched trips in the denominator."""
    per_location = partials(featured, ["PULocationID"], []).select(
        "PULocationID", "n", F.sum("n").over(_all()).alias("all_n"))
    joined = per_location.join(zones, per_location["PULocationID"] == zones["LocationID"], "inner")
    per_borough = joined.groupBy(F.col("Borough").alias("borough")).agg(
        F.sum("n").alias("total_trips"), F.max("all_n").alias("all_n"))
    return per_borough.select(
        "borough", "total_trips",
        ratio2("total_trips", "all_n", 100).alias("trip_share_pct"),
    ).orderBy(F.col("total_trips").desc(), F.col("borough").asc_nulls_first())


PERIOD_SETS = ("hour", "weekday", "month")


def peak_periods(featured: DataFrame, k: int = 3, periods: tuple[str, ...] = PERIOD_SETS,
                 measures: tuple[str, ...] = ("trips", "revenue")) -> DataFrame:
    """The ``k`` highest and lowest periods by each measure.

    ``periods`` are any of ``hour``, ``weekday`` and ``month``; ``measures``
    any of ``trips`` and ``revenue``. Values are the figures of the hourly,
    daily and monthly reports (revenue as rounded there); ties go to the
    period's own order.
    """
    cube = materialize(report_cube(featured, PERIOD_SETS, DAILY_ANALYSIS.sources + ["trip_duration_min"]))
    hourly = from_cube(cube, HOURLY_ANALYSIS, ordered=False).select(
        F.lit("hour").alias("period"), F.col("pickup_hour").cast("bigint").alias("sort_key"),
        F.col("pickup_hour").cast("string").alias("period_value"),
        "trip_count", "total_revenue_usd")
    daily = from_cube(cube, DAILY_ANALYSIS, ordered=False).select(
        F.lit("weekday").alias("period"), F.col("pickup_day_num").cast("bigint").alias("sort_key"),
        F.col("pickup_day_of_week").alias("period_value"), "trip_count", "total_revenue_usd")
    monthly = from_cube(cube, MONTHLY_ANALYSIS, ordered=False).select(
        F.lit("month").alias("period"),
        (F.col("pickup_year").cast("bigint") * 100 + F.col("pickup_month")).alias("sort_key"),
        F.col("year_month").alias("period_value"), "trip_count", "total_revenue_usd")
    by_period = {"hour": hourly, "weekday": daily, "month": monthly}
    groups = None
    for name in periods:
        groups = by_period[name] if groups is None else groups.unionByName(by_period[name])
    values = {"trips": F.col("trip_count").cast("double"), "revenue": F.col("total_revenue_usd")}
    measures = groups.select(
        "period", "sort_key", "period_value",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), values[m].alias("value"))
                           for m in measures])),
    )
    by = Window.partitionBy("period", "measure")
    ranked = measures.select(
        "*",
        F.row_number().over(by.orderBy(F.col("value").desc_nulls_last(), "sort_key"))
        .alias("high"),
        F.row_number().over(by.orderBy(F.col("value").asc_nulls_last(), "sort_key"))
        .alias("low"),
    )
    picked = ranked.select(
        "period", "measure", "period_value", "value", "sort_key",
        F.inline(F.array(
            F.struct(F.lit("highest").alias("direction"), F.col("high").alias("rank")),
            F.struct(F.lit("lowest").alias("direction"), F.col("low").alias("rank")),
        )),
    ).where(F.col("rank") <= k)
    period_order = F.when(F.col("period") == "hour", 0).when(F.col("period") == "weekday", 1) \
        .otherwise(2)
    return picked.select(
        "period", "measure", "direction", F.col("rank").cast("int").alias("rank"),
        "period_value", "value",
    ).orderBy(period_order, F.col("measure").desc(), "direction", "rank")


RECONCILED = [
    ("hourly_analysis", "hour"),
    ("daily_analysis", "weekday"),
    ("monthly_analysis", "month"),
    ("payment_analysis", "payment"),
    ("passenger_analysis", "passengers"),
]


def report_reconciliation(featured: DataFrame, zones: DataFrame | None) -> DataFrame:
    """Trip and revenue totals of each grouped report against the overall metrics.

    One cube pass gives every report's group totals. A report that covers all
    trips has ``missing_trips`` 0 and the same revenue to the cent; the
    borough report falls short by the trips with no matching zone.
    """
    cube = materialize(report_cube(featured, sources=["total_amount"]))
    per_set = cube.groupBy("set").agg(
        F.sum("n").alias("group_n"), F.sum("s_total_amount").alias("group_s"))
    # Without trips a report has no groups, but still its row here.
    names = featured.sparkSession.createDataFrame(RECONCILED, "report string, set string")
    rows = names.join(per_set, "set", "left").select("report", "group_n", "group_s")
    if zones is not None:
        located = cube.where((F.col("set") == "zone") & F.col("PULocationID").isNotNull())
        ids = zones.select("LocationID")
        matched = located.join(ids, located["PULocationID"] == ids["LocationID"], "left_semi")
        rows = rows.unionByName(matched.agg(
            F.lit("borough_analysis").alias("report"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("group_n"),
            F.sum("s_total_amount").alias("group_s")))
    overall = per_set.where(F.col("set") == "overall").select(
        F.col("group_n").alias("overall_n"), F.col("group_s").alias("overall_s"))
    # ``overall`` is a single row; attaching it to the few report rows with a
    # window keeps the plan free of cross joins.
    marked = rows.select("report", "group_n", "group_s",
                         F.lit(None).cast("bigint").alias("overall_n"),
                         F.lit(None).cast("bigint").alias("overall_s")).unionByName(
        overall.select(F.lit(None).cast("string").alias("report"),
                       F.lit(None).cast("bigint").alias("group_n"),
                       F.lit(None).cast("bigint").alias("group_s"),
                       "overall_n", "overall_s"))
    spread = marked.select(
        "report", "group_n", "group_s",
        F.max("overall_n").over(_all()).alias("overall_n"),
        F.max("overall_s").over(_all()).alias("overall_s"),
    ).where(F.col("report").isNotNull())
    order = F.array_position(F.array(*[F.lit(r) for r, _ in RECONCILED + [("borough_analysis", "")]]),
                             F.col("report"))
    return spread.select(
        "report",
        F.coalesce(F.col("group_n"), F.lit(0)).cast("bigint").alias("group_trips"),
        F.coalesce(F.col("overall_n"), F.lit(0)).cast("bigint").alias("overall_trips"),
        (F.coalesce(F.col("overall_n"), F.lit(0)) - F.coalesce(F.col("group_n"), F.lit(0)))
        .cast("bigint").alias("missing_trips"),
        total2("group_s").alias("group_revenue"),
        total2("overall_s").alias("overall_revenue"),
    ).orderBy(order)
