"""Demand and revenue reports over featured trips.

A report is a declaration: group keys, measures, order and an optional
limit. Every report is computed in two steps:

1. ``partials`` groups the trips and keeps exact running totals per group --
   the row count ``n`` and, for each measured column ``x``, the exact sum
   ``s_x`` (in 1/10000 units) and the count of its values ``c_x``. These are plain
   ``count``/``sum`` aggregates, so Spark combines them per task before the
   shuffle (a hot key costs one row per task, not one row per trip) and they
   can be added up again: per zone into per borough, per file into per month,
   per micro-batch into a running total.
2. ``finish`` turns totals into the published figures, rounded half away from
   zero to two decimals.

:func:`report_cube` computes the totals of every report in one scan with
``GROUPING SETS``; the stage jobs derive all eight reports from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions.money import high_units, joined_units, low_units, mean2, total2, units


@dataclass(frozen=True)
class Measure:
    """An output figure: ``count`` of rows, exact ``sum`` or exact ``mean`` of a column."""

    name: str
    kind: str
    source: str | None = None


@dataclass(frozen=True)
class Report:
    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    order: tuple[tuple[str, bool], ...] = ()  # (column, ascending)
    limit: int | None = None
    labels: dict = field(default_factory=dict)  # derived key columns: name -> builder

    @property
    def sources(self) -> list[str]:
        seen: list[str] = []
        for m in self.measures:
            if m.source and m.source not in seen:
                seen.append(m.source)
        return seen

    def order_columns(self) -> list[Column]:
        return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()
                for c, asc in self.order]


def _count(name: str) -> Measure:
    return Measure(name, "count")


def _sum(name: str, source: str) -> Measure:
    return Measure(name, "sum", source)


def _mean(name: str, source: str) -> Measure:
    return Measure(name, "mean", source)


REVENUE = _sum("total_revenue_usd", "total_amount")
AVG_FARE = _mean("avg_fare_usd", "fare_amount")
AVG_DISTANCE = _mean("avg_distance_miles", "trip_distance")

OVERALL_METRICS = Report(
    "overall_metrics", (),
    (_count("total_trips"), REVENUE, AVG_FARE,
     _mean("avg_trip_distance_miles", "trip_distance"),
     _mean("avg_trip_duration_minutes", "trip_duration_min"),
     _mean("avg_tip_usd", "tip_amount"),
     _mean("avg_tip_percentage", "tip_percentage")),
)
HOURLY_ANALYSIS = Report(
    "hourly_analysis", ("pickup_hour",),
    (_count("trip_count"), REVENUE, AVG_FARE, AVG_DISTANCE,
     _mean("avg_duration_minutes", "trip_duration_min")),
    order=(("pickup_hour", True),),
)
DAILY_ANALYSIS = Report(
    "daily_analysis", ("pickup_day_num",),
    (_count("trip_count"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("pickup_day_num", True),),
    labels={"pickup_day_of_week": lambda: feat.day_name_of_num("pickup_day_num")},
)
MONTHLY_ANALYSIS = Report(
    "monthly_analysis", ("pickup_year", "pickup_month"),
    (_count("trip_count"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("pickup_year", True), ("pickup_month", True)),
    labels={"year_month": lambda: feat.year_month()},
)
PAYMENT_ANALYSIS = Report(
    "payment_analysis", ("payment_type_name",),
    (_count("trip_count"), REVENUE, AVG_FARE,
     _mean("avg_tip_usd", "tip_amount"), _mean("avg_tip_percentage", "tip_percentage")),
    order=(("trip_count", False), ("payment_type_name", True)),
)
PASSENGER_ANALYSIS = Report(
    "passenger_analysis", ("passenger_count",),
    (_count("trip_count"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("passenger_count", True),),
)
HOURLY_BRIEF = Report(
    "hourly_brief", ("pickup_hour",),
    (_count("trip_count"), REVENUE, AVG_FARE),
    order=(("pickup_hour", True),),
)
TOP_PICKUP_ZONES = Report(
    "top_pickup_zones", ("location_id", "borough", "zone_name"),
    (_count("pickup_trip_count"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("pickup_trip_count", False), ("location_id", True)),
    limit=20,
)
BOROUGH_ANALYSIS = Report(
    "borough_analysis", ("borough",),
    (_count("total_trips"), REVENUE, AVG_FARE, AVG_DISTANCE),
    order=(("total_trips", False), ("borough", True)),
)

# Reports that need no zones, and the two that join the zone lookup.
TRIP_REPORTS = (OVERALL_METRICS, HOURLY_ANALYSIS, DAILY_ANALYSIS, MONTHLY_ANALYSIS,
                PAYMENT_ANALYSIS, PASSENGER_ANALYSIS)
ZONE_REPORTS = (TOP_PICKUP_ZONES, BOROUGH_ANALYSIS)
ALL_REPORTS = TRIP_REPORTS + ZONE_REPORTS

# Every column any report measures.
MEASURED = ["total_amount", "fare_amount", "trip_distance", "trip_duration_min",
            "tip_amount", "tip_percentage"]


# Measures that no cleaning rule bounds.
UNBOUNDED = {"tip_amount", "tip_percentage"}


def with_units(df: DataFrame, keys: list[str], sources: list[str]) -> DataFrame:
    """The group keys and, per measured column ``x``, ``u_x``: its value in 1/10000 units.

    Of a column that no rule bounds, ``h_x`` has the upper part of very large values.
    """
    cols = [F.col(k) for k in keys]
    for s in sources:
        cols += [low_units(s).alias(f"u_{s}"), high_units(s).alias(f"h_{s}")] if s in UNBOUNDED else [units(s).alias(f"u_{s}")]
    return df.select(*cols)


def partial_aggs(sources: list[str]) -> list[Column]:
    """Exact, re-addable totals over :func:`with_units` columns.

    ``n`` counts rows; ``s_x`` sums the 1/10000 units of ``x`` and ``c_x``
    counts its non-NULL values.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in sources:
        total = F.sum(f"u_{s}")
        aggs.append((joined_units(total, F.sum(f"h_{s}")) if s in UNBOUNDED else total).alias(f"s_{s}"))
        aggs.append(F.count(f"u_{s}").alias(f"c_{s}"))
    return aggs


def merge_aggs(sources: list[str]) -> list[Column]:
    """Add totals up again (per zone into per borough, per batch into a running total)."""
    aggs = [F.sum("n").alias("n")]
    for s in sources:
        aggs.append(F.sum(f"s_{s}").alias(f"s_{s}"))
        aggs.append(F.sum(f"c_{s}").alias(f"c_{s}"))
    return aggs


def partials(df: DataFrame, keys: list[str] | tuple[str, ...], sources: list[str]) -> DataFrame:
    """Exact totals per group of ``keys`` (one row overall when there are no keys)."""
    prepared = with_units(df, list(keys), sources)
    if keys:
        return prepared.groupBy(*keys).agg(*partial_aggs(sources))
    return prepared.agg(*partial_aggs(sources))


def measure_column(m: Measure) -> Column:
    if m.kind == "count":
        return F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(m.name)
    if m.kind == "sum":
        return total2(f"s_{m.source}").alias(m.name)
    return mean2(f"s_{m.source}", f"c_{m.source}").alias(m.name)


def finish(totals: DataFrame, report: Report, ordered: bool = True) -> DataFrame:
    """Published figures from totals, with labels, order and limit applied."""
    cols: list[Column] = [F.col(k) for k in report.keys]
    cols += [builder().alias(name) for name, builder in report.labels.items()]
    cols += [measure_column(m) for m in report.measures]
    out = totals.select(*cols)
    if ordered and report.order:
        out = out.orderBy(*report.order_columns())
    if report.limit is not None:
        out = out.limit(report.limit)
    return out


def run_report(featured: DataFrame, report: Report) -> DataFrame:
    """One report straight from featured trips (one scan, one small shuffle)."""
    return finish(partials(featured, list(report.keys), report.sources), report)


def overall_metrics(featured: DataFrame) -> DataFrame:
    return run_report(featured, OVERALL_METRICS)


def hourly_analysis(featured: DataFrame) -> DataFrame:
    return run_report(featured, HOURLY_ANALYSIS)


def daily_analysis(featured: DataFrame) -> DataFrame:
    return run_report(featured, DAILY_ANALYSIS)


def monthly_analysis(featured: DataFrame) -> DataFrame:
    return run_report(featured, MONTHLY_ANALYSIS)


def payment_analysis(featured: DataFrame) -> DataFrame:
    return run_report(featured, PAYMENT_ANALYSIS)


def passenger_analysis(featured: DataFrame) -> DataFrame:
    return run_report(featured, PASSENGER_ANALYSIS)


def hourly_brief(featured: DataFrame) -> DataFrame:
    return run_report(featured, HOURLY_BRIEF)


# --- one scan for every report -------------------------------------------------

# Grouping sets of the cube: report totals are read back by set name.
CUBE_SETS = {
    "overall": (),
    "hour": ("pickup_hour",),
    "weekday": ("pickup_day_num",),
    "month": ("pickup_year", "pickup_month"),
    "payment": ("payment_type_name",),
    "passengers": ("passenger_count",),
    "zone": ("PULocationID",),
}
CUBE_KEYS = ["pickup_hour", "pickup_day_num", "pickup_year", "pickup_month",
             "payment_type_name", "passenger_count", "PULocationID"]
SET_OF_REPORT = {
    "overall_metrics": "overall",
    "hourly_analysis": "hour",
    "daily_analysis": "weekday",
    "monthly_analysis": "month",
    "payment_analysis": "payment",
    "passenger_analysis": "passengers",
}


def _set_id(keys: tuple[str, ...]) -> int:
    width = len(CUBE_KEYS)
    return sum(1 << (width - 1 - i) for i, k in enumerate(CUBE_KEYS) if k not in keys)


def report_cube(featured: DataFrame, sets: list[str] | tuple[str, ...] | None = None, sources: list[str] = MEASURED) -> DataFrame:
    """Totals of many report groupings in one pass; ``set`` names the grouping set.

    Spark expands each trip once per grouping set inside the same codegen
    stage and combines per task, so the shuffle carries at most a few hundred
    rows per task whatever the input size. ``sets`` picks grouping sets from
    :data:`CUBE_SETS` and ``sources`` the columns to add up (all by default).
    """
    chosen = {name: CUBE_SETS[name] for name in (sets or CUBE_SETS)}
    if "PULocationID" not in featured.columns:
        featured = featured.withColumn("PULocationID", F.lit(None).cast("bigint"))
    gid = F.grouping_id(*[F.col(k) for k in CUBE_KEYS])
    label = None
    for name, keys in chosen.items():
        cond = gid == _set_id(keys)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    prepared = with_units(featured, CUBE_KEYS, sources)
    grouped = prepared.groupingSets([[F.col(k) for k in keys] for keys in chosen.values()],
                                    *[F.col(k) for k in CUBE_KEYS])
    return grouped.agg(*partial_aggs(sources), label.alias("set"))


def from_cube(cube: DataFrame, report: Report, ordered: bool = True) -> DataFrame:
    """A trip report read from the cube."""
    totals = cube.where(F.col("set") == SET_OF_REPORT[report.name])
    if not report.keys:  # one row also for no trips at all
        totals = totals.agg(*merge_aggs(MEASURED))
    return finish(totals, report, ordered)
