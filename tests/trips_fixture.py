"""Small trip tables built by the tests, one row per boundary case.

All rows are made up for the tests. Pickup is Monday 2015-01-05 10:00:00
and drop-off ``secs`` seconds later; ``expect`` is ``keep`` or the first rule
that rejects the row, followed by the expected rounded minutes, speed, tip
percentage and payment name of kept rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import LEGACY_TRIP_SCHEMA

PICKUP = dt.datetime(2015, 1, 5, 10, 0, 0)
NAN = float("nan")

# secs, passengers, miles, fare, tip, total, code, outcome, minutes, mph, tip %, label
BOUNDARY_ROWS = [
    (600, 1, 2.0, 10.0, 2.0, 12.8, 1, "keep", 10.0, 12.0, 20.0, "Credit Card"),
    (None, 1, 2.0, 10.0, 2.0, 12.8, 1, "valid_time", None, None, None, None),
    (0, 1, 2.0, 10.0, 2.0, 12.8, 1, "valid_time", None, None, None, None),
    (-60, 1, 2.0, 10.0, 2.0, 12.8, 1, "valid_time", None, None, None, None),
    (59, 1, 0.5, 10.0, 2.0, 12.8, 1, "valid_time", None, None, None, None),
    (60, 1, 0.5, 10.0, 0.0, 10.8, 2, "keep", 1.0, 30.0, 0.0, "Cash"),
    (86400, 1, 500.0, 10.0, 0.0, 10.8, 3, "keep", 1440.0, 20.83, 0.0, "No Charge"),
    (86401, 1, 2.0, 10.0, 2.0, 12.8, 1, "valid_time", None, None, None, None),
    (600, 0, 2.0, 10.0, 2.0, 12.8, 1, "valid_passengers", None, None, None, None),
    (600, 9, 2.0, 10.0, 0.0, 10.8, 4, "keep", 10.0, 12.0, 0.0, "Dispute"),
    (600, 10, 2.0, 10.0, 2.0, 12.8, 1, "valid_passengers", None, None, None, None),
    (600, None, 2.0, 10.0, 2.0, 12.8, 1, "valid_passengers", None, None, None, None),
    (600, 1, 0.0, 10.0, 2.0, 12.8, 1, "valid_distance", None, None, None, None),
    (600, 1, 0.005, 10.0, 0.0, 10.8, 5, "keep", 10.0, 0.03, 0.0, "Unknown"),
    (86400, 1, 500.01, 10.0, 2.0, 12.8, 1, "valid_distance", None, None, None, None),
    (600, 1, NAN, 10.0, 2.0, 12.8, 1, "valid_distance", None, None, None, None),
    (600, 1, 2.0, 2.49, 2.0, 12.8, 1, "valid_fare", None, None, None, None),
    (600, 1, 2.0, 2.5, 0.0, 2.5, 6, "keep", 10.0, 12.0, 0.0, "Voided Trip"),
    (600, 1, 2.0, 1000.0, 500.0, 1500.0, 7, "keep", 10.0, 12.0, 50.0, "Other"),
    (600, 1, 2.0, 1000.01, 2.0, 1100.0, 1, "valid_fare", None, None, None, None),
    (600, 1, 2.0, 10.0, 2.0, 2.49, 1, "valid_total", None, None, None, None),
    (600, 1, 2.0, 10.0, 2.0, 1500.01, 1, "valid_total", None, None, None, None),
    (180, 1, 5.0, 10.0, 2.0, 12.8, 1, "keep", 3.0, 100.0, 20.0, "Credit Card"),
    (60, 1, 1.67, 10.0, 2.0, 12.8, 1, "valid_speed", None, None, None, None),
    (61, 1, 1.7, 10.0, 2.0, 12.8, 1, "keep", 1.02, 100.0, 20.0, "Credit Card"),
    (600, 1, 2.0, 10.0, None, 12.8, None, "keep", 10.0, 12.0, None, "Other"),
    (600, 1, 2.0, 10.0, -1.0, 9.8, 1, "keep", 10.0, 12.0, -10.0, "Credit Card"),
    (600, 1, 2.0, 8.0, 0.23, 9.03, 1, "keep", 10.0, 12.0, 2.88, "Credit Card"),
    (600, 1, 2.0, NAN, 2.0, 12.8, 1, "valid_fare", None, None, None, None),
    (600, 1, 2.0, 10.0, 2.0, NAN, 1, "valid_total", None, None, None, None),
    (600, 1, -3.0, 10.0, 2.0, 12.8, 1, "valid_distance", None, None, None, None),
    (600, 1, 2.0, -10.0, -2.0, -12.8, 1, "valid_fare", None, None, None, None),
]


def legacy_row(i: int, secs, passengers, miles, fare, tip, total, code, pickup=PICKUP,
               location=161):
    dropoff = None if secs is None else pickup + dt.timedelta(seconds=secs)
    return (1 + i % 2, pickup, dropoff, passengers, miles, 1, "N", location, 236, code,
            fare, 0.5, 0.5, tip, 0.0, 0.3, total)


def boundary_trips(spark: SparkSession) -> DataFrame:
    rows = [legacy_row(i, *r[:7]) for i, r in enumerate(BOUNDARY_ROWS)]
    return spark.createDataFrame(rows, LEGACY_TRIP_SCHEMA)


def write_legacy(spark: SparkSession, rows: list[tuple], path: str) -> None:
    spark.createDataFrame(rows, LEGACY_TRIP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
