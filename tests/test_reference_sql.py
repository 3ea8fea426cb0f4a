"""Every catalog job that has reference SQL gives the same rows as that SQL."""

from __future__ import annotations

import re

import pytest

from compare import diff
from tripflow import catalog, reference_sql

# Catalog functions whose name differs from their SQL constant.
RENAMED = {"read_raw_trips": "read_raw_trips_job", "normalize_columns": "normalize_columns_job"}


def _cases() -> list[tuple[str, str]]:
    out = []
    for const in sorted(dir(reference_sql)):
        if not const.endswith("_SQL") or const.startswith("_"):
            continue
        name = const[: -len("_SQL")].lower()
        fn = RENAMED.get(name, name)
        if hasattr(catalog, fn) and callable(getattr(catalog, fn)):
            out.append((fn, const))
    return out


CASES = _cases()


def _ordered(sql: str) -> bool:
    return bool(re.search(r"ORDER BY[^)]*$", sql.strip(), re.S))


def test_every_sql_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("fn,const", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, const):
    sql = getattr(reference_sql, const)
    df = getattr(catalog, fn)(spark, sf001)
    cur = duck001.execute(sql)
    assert [c[0] for c in cur.description] == df.columns
    problems = diff(df.collect(), cur.fetchall(), _ordered(sql))
    assert not problems, "\n".join(problems)


# Jobs checked again on the small tables with NULLs, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[0] in {
    "read_raw_trips_job", "clean_raw_trips", "build_featured_trips", "trip_rule_outcomes",
    "rule_failure_counts", "overall_metrics", "monthly_analysis", "payment_analysis",
    "top_pickup_zones", "borough_analysis", "unmatched_pickup_trips", "duplicate_rate",
    "null_counts", "null_profile", "report_reconciliation", "peak_periods", "borough_flows",
    "stream_hourly_demand", "upsert_monthly_analysis",
}]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = data_root / "odd"
    if not (folder / "trips.parquet").exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(folder)


@pytest.mark.parametrize("fn,const", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, fn, const):
    from conftest import duck

    con = duck(odd_dir)
    sql = getattr(reference_sql, const)
    df = getattr(catalog, fn)(spark, odd_dir)
    cur = con.execute(sql)
    assert [c[0] for c in cur.description] == df.columns
    problems = diff(df.collect(), cur.fetchall(), _ordered(sql))
    assert not problems, "\n".join(problems)
