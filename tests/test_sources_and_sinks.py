"""Reading the feed and the lookup; writing tables and report files."""

from __future__ import annotations

import glob
import os

import pytest
from trips_fixture import legacy_row, write_legacy
from tripflow.plans import stages
from tripflow.schema import CURRENT_TRIP_SCHEMA, RAW_COLUMNS
from tripflow.sources.sinks import as_csv_text, write_report_csv
from tripflow.operators.profile import file_inventory
from tripflow.sources.trips import holds, layout_groups, read_raw_trips
from tripflow.sources.zones import read_zones

# A zone lookup as delivered: a quoted CSV with a header. Rows are made up for the test.
ZONES_CSV = '''"LocationID","Borough","Zone","service_zone"
11,"North","Mill Lane","Inner"
12,"North","Old Quay","Inner"
13,"North","Old Quay","Inner"
14,"South","St. Anne's/Castle Hill","Outer"
15,"South","Ferry Steps ","Outer"
16,"Unknown","No Place","N/A"
17,"N/A","Beyond the City","N/A"
18,"South","Café Row",
'''


def test_read_zones_keeps_text_exactly(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(ZONES_CSV)
    by_id = {r.LocationID: r for r in read_zones(spark, path).collect()}
    assert len(by_id) == 8
    assert by_id[16].Borough == "Unknown" and by_id[16].service_zone == "N/A"
    assert by_id[17].Borough == "N/A"
    assert by_id[15].Zone == "Ferry Steps "
    assert by_id[14].Zone == "St. Anne's/Castle Hill"
    assert by_id[18].Zone == "Café Row" and by_id[18].service_zone is None
    assert by_id[12].Zone == by_id[13].Zone


def test_missing_zones_is_not_an_error(spark, scratch):
    assert read_zones(spark, f"{scratch}/nothing.csv") is None
    assert read_zones(spark, f"{scratch}/nothing.parquet") is None


def test_read_raw_trips_unifies_layouts_and_ignores_other_files(spark, scratch):
    legacy = [legacy_row(0, 600, 2, 2.0, 10.0, 2.0, 12.8, 1)]
    write_legacy(spark, legacy, f"{scratch}/old")
    current = [(2, legacy[0][1], legacy[0][2], 3.0, 1.5, None, "N", 7, 8, 2, 9.0, 0.0, 0.5,
                0.0, 0.0, 0.3, 9.8, 2.5, float("nan"))]
    spark.createDataFrame(current, CURRENT_TRIP_SCHEMA).coalesce(1).write.parquet(f"{scratch}/new")
    for name in ("old", "new"):
        part = glob.glob(f"{scratch}/{name}/*.parquet")[0]
        with open(part, "rb") as src, open(f"{scratch}/{name}.parquet", "wb") as dst:
            dst.write(src.read())
    with open(f"{scratch}/readme.txt", "w") as fh:
        fh.write("not a trip file")  # made up for the test
    df = read_raw_trips(spark, scratch)
    assert df.columns == RAW_COLUMNS
    types = dict(df.dtypes)
    assert types["passenger_count"] == "bigint" and types["RatecodeID"] == "bigint"
    rows = sorted(df.collect(), key=lambda r: r.VendorID)
    assert rows[0].congestion_surcharge is None and rows[0].passenger_count == 2
    assert rows[1].passenger_count == 3 and rows[1].RatecodeID is None
    assert rows[1].congestion_surcharge == 2.5


def test_missing_and_empty_folders_are_errors(spark, scratch):
    for folder in (scratch, f"{scratch}/nothing"):
        with pytest.raises(FileNotFoundError):
            read_raw_trips(spark, folder)
        assert tuple(file_inventory(spark, folder).first()) == (0, 0, 0.0)
    assert stages.run_all_stages(spark, f"{scratch}/nothing", "*.parquet", None, f"{scratch}/out").collect() == []


def test_every_way_to_name_a_feed_reads_all_rows(spark, scratch):
    """Relative paths, ``..``, and tables stored as folders of part files."""
    rows = [legacy_row(0, 600, 2, 2.0, 10.0, 2.0, 12.8, 1)] * 7
    write_legacy(spark, rows, f"{scratch}/feed/trips_a.parquet")
    write_legacy(spark, rows, f"{scratch}/feed/trips_b.parquet")
    for folder in (f"{scratch}/feed", f"{scratch}/feed/../feed", os.path.relpath(f"{scratch}/feed"), f"file:{scratch}/feed/"):
        assert read_raw_trips(spark, folder).count() == 14
        assert file_inventory(spark, folder).first().files >= 2


def test_names_match_without_case_and_unlisted_columns_follow(spark, scratch):
    (spark.createDataFrame([(2.5, 1.25)], "Airport_fee double, cbd_fee double")
     .write.parquet(f"{scratch}/trips.parquet"))
    df = read_raw_trips(spark, scratch)
    assert df.columns == [*RAW_COLUMNS, "cbd_fee"]
    assert df.select("airport_fee", "cbd_fee").first() == (2.5, 1.25)
    assert holds(df, "airport_fee") and not holds(df, "PULocationID")


def test_csv_measures_are_plain_decimals(spark, scratch):
    df = spark.createDataFrame([(1, 5036877204.83, 12.9, 0.0, None, -1.5)],
                               "k int, a double, b double, c double, d double, e double")
    row = as_csv_text(df).first()
    assert tuple(row) == (1, "5036877204.83", "12.9", "0.0", None, "-1.5")
    write_report_csv(df, f"{scratch}/r.csv")
    text = open(glob.glob(f"{scratch}/r.csv/*.csv")[0]).read().splitlines()
    assert text == ["k,a,b,c,d,e", "1,5036877204.83,12.9,0.0,,-1.5"]


def test_export_writes_one_csv_per_report(spark, sf001, scratch):
    from tripflow import catalog
    out = stages.export_trip_reports(catalog.featured(spark, sf001), catalog.zones(spark, sf001),
                                     f"{scratch}/reports")
    rows = {r.report: r for r in out.collect()}
    assert len(rows) == 8
    assert rows["top_pickup_zones"].rows == 20
    assert rows["overall_metrics"].header == (
        "total_trips,total_revenue_usd,avg_fare_usd,avg_trip_distance_miles,"
        "avg_trip_duration_minutes,avg_tip_usd,avg_tip_percentage")
    hourly = open(glob.glob(f"{scratch}/reports/hourly_analysis.csv/*.csv")[0]).read().splitlines()
    assert hourly[0].startswith("pickup_hour,trip_count")
    assert [int(line.split(",")[0]) for line in hourly[1:]] == list(range(24))
    assert "E" not in "".join(hourly)
    payment = open(glob.glob(f"{scratch}/reports/payment_analysis.csv/*.csv")[0]).read().splitlines()
    counts = [int(line.split(",")[1]) for line in payment[1:]]
    assert counts == sorted(counts, reverse=True) and len(counts) > 2
    top = open(glob.glob(f"{scratch}/reports/top_pickup_zones.csv/*.csv")[0]).read().splitlines()
    assert top[1].split(",")[0] == str(catalog.top_pickup_zones(spark, sf001).first().location_id)
    charts = glob.glob(f"{scratch}/reports/charts/*.csv")
    assert len(charts) == 5
    again = stages.export_trip_reports(catalog.featured(spark, sf001), None, f"{scratch}/reports2")
    assert again.count() == 6


def test_run_all_stages(spark, sf001, scratch):
    from tripflow import catalog
    out = {r.stage: r.rows for r in catalog.run_all_stages(spark, sf001).collect()}
    assert list(out) == ["profile", "clean", "features", "reports", "export"]
    assert out["profile"] == catalog.raw_trips(spark, sf001).count()
    assert out["features"] == catalog.featured(spark, sf001).count()
    assert out["reports"] == 8 and out["export"] == 8


def test_run_stops_at_first_failure(spark, scratch):
    import os
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/trips_bad.parquet", "wb") as fh:
        fh.write(b"this is not parquet")  # a deliberately corrupted file, made up for the test
    out = stages.run_all_stages(spark, f"{scratch}/raw", "*.parquet", None, f"{scratch}/out")
    assert out.collect() == []


def test_stage_rerun_replaces_its_output(spark, sf0001, scratch):
    out = f"{scratch}/clean"
    first = stages.clean_stage(spark, sf0001, "trips*.parquet", out)
    again = stages.clean_stage(spark, sf0001, "trips*.parquet", out)
    assert first == again == spark.read.parquet(out).count()
    featured = stages.features_stage(spark, out, f"{scratch}/featured")
    assert featured == stages.features_stage(spark, out, f"{scratch}/featured")


def test_write_table_caps_files_without_a_shuffle(spark, sf0001, scratch):
    from tripflow import catalog
    from tripflow.sources.sinks import write_table

    df = catalog.clean(spark, sf0001)
    write_table(df, f"{scratch}/capped", files=1)
    assert len(glob.glob(f"{scratch}/capped/*.parquet")) == 1
    assert spark.read.parquet(f"{scratch}/capped").count() == df.count()


def test_monthly_files_of_two_layouts_are_two_scans(spark, sf0001, scratch):
    import shutil

    for month in range(1, 13, 2):  # the layouts alternate
        shutil.copyfile(f"{sf0001}/trips.parquet", f"{scratch}/trips_2016-{month:02d}.parquet")
        shutil.copyfile(f"{sf0001}/trips_recent.parquet", f"{scratch}/trips_2016-{month + 1:02d}.parquet")
    assert [(len(paths), schema.fieldNames()[1]) for schema, paths in layout_groups(spark, scratch)] == \
        [(6, "tpep_pickup_datetime"), (6, "pickup_datetime")]
    legacy = spark.read.parquet(f"{sf0001}/trips.parquet").count()
    current = spark.read.parquet(f"{sf0001}/trips_recent.parquet").count()
    assert read_raw_trips(spark, scratch).count() == 6 * (legacy + current)


def test_report_csv_keeps_text_exactly(spark, scratch):
    # Zone-like names made up for the test: trailing blank, comma, quote, apostrophe, accents.
    names = ["Fieldston ", "Soho, North", 'The "Hook"', "Governor's Island", "Café", None]
    df = spark.createDataFrame([(i, n, float(i)) for i, n in enumerate(names)],
                               "location_id bigint, zone_name string, share double")
    write_report_csv(df, f"{scratch}/z.csv", ["location_id"])
    back = (spark.read.option("header", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema("location_id bigint, zone_name string, share string")
            .csv(f"{scratch}/z.csv").orderBy("location_id").collect())
    assert [r.zone_name for r in back] == names
    assert [r.share for r in back] == ["0.0", "1.0", "2.0", "3.0", "4.0", "5.0"]


def test_a_single_file_can_be_read_as_the_feed(spark, sf0001):
    df = read_raw_trips(spark, f"{sf0001}/trips_recent.parquet")
    assert df.count() == spark.read.parquet(f"{sf0001}/trips_recent.parquet").count()
