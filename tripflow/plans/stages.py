"""The batch stages of the trip pipeline and the job that runs them in order.

profile -> clean -> features -> reports -> export. Each stage reads what the
one before wrote and replaces its own output, so a rerun after a failure
gives the same tables. Stage tables are Parquet; written tables also cut the
lineage, so losing an executor late in the run never recomputes earlier
stages. The reports stage and the export stage scan the featured table once:
one grouping-sets aggregation gives the totals of all eight reports, and that
small result is checkpointed into the shared checkpoint folder before the
reports are derived from it.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, enrich
from ..operators import profile as prof
from ..operators.reports import ALL_REPORTS, TRIP_REPORTS, from_cube, report_cube
from ..operators.zones import (borough_analysis_from, top_pickup_zones_from, top_zone_series_from,
                               zone_totals)
from ..session import materialize
from ..sources.sinks import write_report_csv, write_table, written_count
from ..sources.trips import holds, layout_groups, read_layouts
from ..sources.zones import read_zones

log = logging.getLogger(__name__)

# Report files written at the same time by the export stage.
WRITE_THREADS = 8


# --- profile -------------------------------------------------------------------

@dataclass
class Profile:
    """What the profiling stage reports about a raw trip folder."""

    inventory: DataFrame      # files, bytes, gib
    row_counts: DataFrame     # table, rows
    schema: DataFrame         # table, position, column_name, data_type, nullable
    nulls: DataFrame          # table, column_name, data_type, null_count, null_pct
    duplicates: DataFrame     # rows, distinct_rows, duplicate_pct
    preview: DataFrame        # five raw rows
    partitions: DataFrame     # partition, rows
    raw_rows: int = 0


def _table_name(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def profile_raw_trips(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      zones_path: str | None = None, sample_fraction: float | None = None) -> Profile:
    """Profile a raw trip folder; every trip file is a table with its own columns.

    Per-table NULL counts and row counts come from one grouped pass per file
    layout. The duplicate rate is exact unless ``sample_fraction`` asks for the
    cheaper sampled estimate.
    """
    groups = layout_groups(spark, folder, pattern)
    nulls, counts, schemas = [], [], {}
    for schema, group_paths in groups:
        df = spark.read.schema(schema).parquet(*group_paths)
        names = spark.createDataFrame([(_table_name(p),) for p in group_paths], "table string")
        nulls.append(prof.file_null_profile(df, names))
        per_file = df.select(
            prof.table_of_path().alias("table")
        ).groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(names.join(per_file, "table", "left").select(
            "table", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")))
        for p in group_paths:
            schemas[_table_name(p)] = schema
    zones = read_zones(spark, zones_path) if zones_path else None
    if zones is not None:
        counts.append(prof.row_counts({"zones": zones}))
        schemas["zones"] = zones.schema
    empty_nulls = "table string, position int, column_name string, data_type string, " \
                  "null_count bigint, null_pct double"
    null_df = _union(nulls) if nulls else spark.createDataFrame([], empty_nulls)
    count_df = _union(counts) if counts else spark.createDataFrame([], "table string, rows bigint")
    raw = read_layouts(spark, groups)
    if sample_fraction:
        dups = prof.duplicate_rate_sampled(raw, sample_fraction)
    else:
        dups = prof.duplicate_rate(raw)
    return Profile(
        inventory=prof.file_inventory(spark, folder, pattern),
        row_counts=count_df,
        schema=prof.schema_profile(spark, schemas),
        nulls=materialize(null_df.orderBy("table", "position").select(
            "table", "column_name", "data_type", "null_count", "null_pct")),  # logged and returned
        duplicates=dups,
        preview=prof.preview(raw),
        partitions=prof.partition_profile(raw),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_profile(p: Profile) -> int:
    """Log the profile's small results; returns the raw row count."""
    inv = p.inventory.first()
    log.info("files: %s, bytes: %s (%s GiB)", inv["files"], inv["bytes"], inv["gib"])
    raw_rows = 0
    for row in p.row_counts.collect():
        log.info("rows in %s: %s", row["table"], row["rows"])
        if row["table"] != "zones":
            raw_rows += row["rows"]
    for row in p.nulls.where(F.col("null_count") > 0).collect():
        log.info("NULLs in %s.%s: %s (%s%%)", row["table"], row["column_name"],
                 row["null_count"], row["null_pct"])
    dup = p.duplicates.first()
    log.info("duplicate rate: %s", dup.asDict())
    log.info("partitions read: %s", p.partitions.count())
    for row in p.preview.collect():
        log.info("preview: %s", row.asDict())
    p.raw_rows = raw_rows
    return raw_rows


# --- clean and features ---------------------------------------------------------

def clean_stage(spark: SparkSession, folder: str, pattern: str, out_path: str,
                files: int | None = None) -> int:
    """Validate all raw trips and replace the clean table; returns the rows written."""
    raw = read_layouts(spark, layout_groups(spark, folder, pattern))
    write_table(cleaning.clean_trips(raw), out_path, files)
    rows = written_count(spark, out_path)
    log.info("clean trips written to %s: %d rows", out_path, rows)
    return rows


def features_stage(spark: SparkSession, clean_path: str, out_path: str,
                   files: int | None = None) -> int:
    """Enrich the clean table, drop trips over the speed limit, replace the featured table."""
    write_table(enrich.featured_trips(spark.read.parquet(clean_path)), out_path, files)
    rows = written_count(spark, out_path)
    log.info("featured trips written to %s: %d rows", out_path, rows)
    return rows


# --- reports --------------------------------------------------------------------

def _has_locations(featured: DataFrame) -> bool:
    return holds(featured, "PULocationID")


def build_reports(cube: DataFrame, zones: DataFrame | None, top_k: int = 20,
                  with_locations: bool = True) -> dict[str, DataFrame]:
    """All reports from the cube; the zone reports only when there is a lookup."""
    out = {r.name: from_cube(cube, r) for r in TRIP_REPORTS}
    if zones is not None and with_locations:
        totals = zone_totals(cube.where(F.col("set") == "zone"), zones)
        out["top_pickup_zones"] = top_pickup_zones_from(totals, top_k)
        out["borough_analysis"] = borough_analysis_from(totals)
    return out


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """``report, rows`` for every report, counted in one job."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("report"), "rows")
                   for name, df in reports.items()])


def report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """Every row of every report as ``report, line`` (the row as JSON), in report order."""
    return _union([df.select(F.lit(name).alias("report"),
                             F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("line"))
                   for name, df in reports.items()])


def analyze_trip_reports(featured: DataFrame, zones: DataFrame | None, top_k: int = 15,
                         log_rows: bool = True) -> DataFrame:
    """Compute the eight reports from one scan of ``featured``; log them; count their rows.

    The reports are small aggregates (a row per hour, weekday, month, payment
    type, passenger count, borough, and the top zones), so logging them reads
    a few hundred rows in one job over the checkpointed totals.
    """
    with_locations = _has_locations(featured)
    sets = None if (zones is not None and with_locations) else [
        "overall", "hour", "weekday", "month", "payment", "passengers"]
    cube = materialize(report_cube(featured, sets))
    reports = build_reports(cube, zones, top_k, with_locations)
    if not log_rows:
        return report_rows(reports)
    counts = dict.fromkeys(reports, 0)
    for row in report_lines(reports).collect():
        counts[row.report] += 1
        log.info("%s: %s", row.report, row.line)
    return featured.sparkSession.createDataFrame(list(counts.items()), "report string, rows bigint")


def chart_series(reports: dict[str, DataFrame], zone_totals_df: DataFrame | None) -> dict:
    """The tables behind the five charts, derived from the reports."""
    series = {
        "hourly_series": reports["hourly_analysis"].select(
            "pickup_hour", "trip_count", "total_revenue_usd"),
        "monthly_revenue_series": reports["monthly_analysis"].select(
            "year_month", (F.col("total_revenue_usd") / 1_000_000).alias("revenue_musd")),
        "payment_series": reports["payment_analysis"].select("payment_type_name", "trip_count"),
        "passenger_series": reports["passenger_analysis"].select("passenger_count", "trip_count"),
    }
    if zone_totals_df is not None:
        series["top_zone_series"] = top_zone_series_from(zone_totals_df, 10)
    return series


def _series_order(name: str) -> list:
    """The sort columns of a chart series: its report's order, by rank for the top zones."""
    if name == "top_zone_series":
        return [F.col("rank")]
    if name == "monthly_revenue_series":
        return [F.col("year_month")]
    base = {"hourly_series": "hourly_analysis", "payment_series": "payment_analysis",
            "passenger_series": "passenger_analysis"}[name]
    return _order_of(base)


def _order_of(name: str) -> list:
    """The sort columns, with their directions, of the report called ``name``."""
    for r in ALL_REPORTS:
        if r.name == name:
            return r.order_columns()
    return []


def export_trip_reports(featured: DataFrame, zones: DataFrame | None, out_dir: str,
                        top_k: int = 20) -> DataFrame:
    """Write one CSV per report (and one per chart series) under ``out_dir``.

    Returns ``report, rows, header`` for every report file, with the rows
    counted from the files as written.
    """
    spark = featured.sparkSession
    with_locations = _has_locations(featured)
    use_zones = zones is not None and with_locations
    sets = None if use_zones else ["overall", "hour", "weekday", "month", "payment", "passengers"]
    cube = materialize(report_cube(featured, sets))
    reports = build_reports(cube, zones, top_k, with_locations)
    totals = zone_totals(cube.where(F.col("set") == "zone"), zones) if use_zones else None
    written = [(name, f"{out_dir}/{name}.csv", ",".join(df.columns)) for name, df in reports.items()]
    writes = [(df, f"{out_dir}/{name}.csv", _order_of(name)) for name, df in reports.items()]
    writes += [(df, f"{out_dir}/charts/{name}.csv", _series_order(name))
               for name, df in chart_series(reports, totals).items()]
    # The files are small and independent: their write jobs run side by side.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(lambda job: write_report_csv(*job), writes))
    parts = [
        spark.read.option("header", "true").csv(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows", F.lit(header).alias("header"))
        for name, path, header in written
    ]
    return _union(parts)


# --- the whole run --------------------------------------------------------------

STAGES = ["profile", "clean", "features", "reports", "export"]


def run_all_stages(spark: SparkSession, folder: str, pattern: str, zones_path: str | None,
                   out_dir: str, files: int | None = None) -> DataFrame:
    """Run the five stages in order; one row per stage that finished.

    ``rows`` is the raw row count for profile, the rows written for clean and
    features, the number of reports for reports and the CSV files written for
    export. The first failing stage ends the run; its error is logged and it
    and later stages have no row.
    """
    clean_path, featured_path = f"{out_dir}/clean", f"{out_dir}/featured"
    zones = read_zones(spark, zones_path) if zones_path else None

    def profile() -> int:
        return log_profile(profile_raw_trips(spark, folder, pattern, zones_path))

    def clean() -> int:
        return clean_stage(spark, folder, pattern, clean_path, files)

    def features() -> int:
        return features_stage(spark, clean_path, featured_path, files)

    def reports() -> int:
        counts = analyze_trip_reports(spark.read.parquet(featured_path), zones)
        return counts.count()

    def export() -> int:
        return export_trip_reports(spark.read.parquet(featured_path), zones, f"{out_dir}/reports").count()

    done = []
    for name, step in zip(STAGES, [profile, clean, features, reports, export]):
        start = time.perf_counter()
        try:
            rows = step()
        except Exception:
            log.exception("stage %s failed; stopping the run", name)
            break
        log.info("stage %s: %d in %.1f s", name, rows, time.perf_counter() - start)
        done.append((name, int(rows)))
    return spark.createDataFrame(done, "stage string, rows bigint")

