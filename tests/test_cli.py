"""The command line runs stages against a folder of trip files."""

from __future__ import annotations

from tripflow.__main__ import main


def test_clean_and_features_from_the_command_line(spark, sf0001, scratch, capsys):
    assert main(["clean", "--raw", sf0001, "--pattern", "trips*.parquet",
                 "--out", f"{scratch}/clean"]) == 0
    clean_rows = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert clean_rows == spark.read.parquet(f"{scratch}/clean").count()
    assert main(["features", "--clean", f"{scratch}/clean", "--out", f"{scratch}/featured"]) == 0
    featured_rows = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert 0 < featured_rows <= clean_rows


def test_monthly_from_the_command_line(spark, sf0001, scratch, capsys):
    files = [f"{sf0001}/trips.parquet", f"{sf0001}/trips_recent.parquet"]
    assert main(["monthly", "--store", f"{scratch}/store", *files]) == 0
    assert "year_month" in capsys.readouterr().out


def test_whole_run_from_the_command_line(spark, sf0001, scratch, capsys):
    code = main(["run", "--raw", sf0001, "--pattern", "trips*.parquet",
                 "--zones", f"{sf0001}/zones.parquet", "--out", f"{scratch}/out"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert code == 0
    assert [line.split("\t")[0] for line in lines[-5:]] == [
        "profile", "clean", "features", "reports", "export"]
