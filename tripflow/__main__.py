"""Command line: run the trip pipeline, or one of its stages, with spark-submit or python -m.

    python -m tripflow run --raw /data/trips --zones /data/zones.csv --out /data/out
    python -m tripflow clean --raw /data/trips --out /data/out/clean
    python -m tripflow features --clean /data/out/clean --out /data/out/featured
    python -m tripflow reports --featured /data/out/featured --zones /data/zones.csv
    python -m tripflow export --featured /data/out/featured --zones /data/zones.csv --out /data/out/reports
    python -m tripflow monthly --store /data/monthly /data/trips/2017-05.parquet ...

Without ``--master`` the session takes its master from spark-submit or the
environment; ``--master local[8]`` runs on one machine.
"""

from __future__ import annotations

import argparse
import logging
import sys

from .plans import monthly, stages
from .session import build_session
from .sources.zones import read_zones


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="profile, clean, features, reports and export in order")
    run.add_argument("--raw", required=True, help="folder of raw trip Parquet files")
    run.add_argument("--pattern", default="*.parquet", help="file name pattern of trip files")
    run.add_argument("--zones", default=None, help="zone lookup (CSV or Parquet)")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--files", type=int, default=None, help="most files per written table; no limit by default")

    clean = sub.add_parser("clean", help="validate raw trips and write the clean table")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--pattern", default="*.parquet")
    clean.add_argument("--out", required=True)
    clean.add_argument("--files", type=int, default=None)

    feat = sub.add_parser("features", help="enrich the clean table and write the featured table")
    feat.add_argument("--clean", required=True)
    feat.add_argument("--out", required=True)
    feat.add_argument("--files", type=int, default=None)

    rep = sub.add_parser("reports", help="compute and log the eight reports")
    rep.add_argument("--featured", required=True)
    rep.add_argument("--zones", default=None)
    rep.add_argument("--top", type=int, default=15)

    exp = sub.add_parser("export", help="write the reports and chart series as CSV files")
    exp.add_argument("--featured", required=True)
    exp.add_argument("--zones", default=None)
    exp.add_argument("--out", required=True)

    mon = sub.add_parser("monthly", help="fold arriving trip files into the stored monthly report")
    mon.add_argument("--store", required=True)
    mon.add_argument("files", nargs="+")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    if args.command == "run":
        result = stages.run_all_stages(spark, args.raw, args.pattern, args.zones, args.out, args.files)
        finished = result.collect()
        for row in finished:
            print(f"{row.stage}\t{row.rows}")
        return 0 if len(finished) == len(stages.STAGES) else 1
    if args.command == "clean":
        print(stages.clean_stage(spark, args.raw, args.pattern, args.out, args.files))
    elif args.command == "features":
        print(stages.features_stage(spark, args.clean, args.out, args.files))
    elif args.command == "reports":
        zones = read_zones(spark, args.zones)
        stages.analyze_trip_reports(spark.read.parquet(args.featured), zones, args.top).show()
    elif args.command == "export":
        zones = read_zones(spark, args.zones)
        stages.export_trip_reports(spark.read.parquet(args.featured), zones, args.out).show(
            truncate=False)
    elif args.command == "monthly":
        monthly.upsert_monthly_analysis(spark, args.files, args.store).show(100)
    return 0


if __name__ == "__main__":
    sys.exit(main())
