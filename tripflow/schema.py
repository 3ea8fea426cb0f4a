"""Column layouts of the trip feed, its clean and featured forms, and zones.

The feed changed format once: older files name the timestamps
``tpep_pickup_datetime`` / ``tpep_dropoff_datetime`` and store
``passenger_count`` and ``RatecodeID`` as bigint; newer files use the
unprefixed names, store those two columns as double and add
``congestion_surcharge`` and ``airport_fee``. Both layouts are declared here
so that streaming readers never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Old and new spellings of the two timestamp columns.
TIMESTAMP_ALIASES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_TS = T.TimestampNTZType()

# Files of the older layout, as delivered.
LEGACY_TRIP_SCHEMA = _fields([
    ("VendorID", _LONG),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _LONG),
    ("trip_distance", _DOUBLE),
    ("RatecodeID", _LONG),
    ("store_and_fwd_flag", _STRING),
    ("PULocationID", _LONG),
    ("DOLocationID", _LONG),
    ("payment_type", _LONG),
    ("fare_amount", _DOUBLE),
    ("extra", _DOUBLE),
    ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE),
    ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE),
])

# Files of the newer layout, as delivered.
CURRENT_TRIP_SCHEMA = _fields([
    ("VendorID", _LONG),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("passenger_count", _DOUBLE),
    ("trip_distance", _DOUBLE),
    ("RatecodeID", _DOUBLE),
    ("store_and_fwd_flag", _STRING),
    ("PULocationID", _LONG),
    ("DOLocationID", _LONG),
    ("payment_type", _LONG),
    ("fare_amount", _DOUBLE),
    ("extra", _DOUBLE),
    ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE),
    ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE),
    ("congestion_surcharge", _DOUBLE),
    ("airport_fee", _DOUBLE),
])

TRIP_LAYOUTS = {"legacy": LEGACY_TRIP_SCHEMA, "current": CURRENT_TRIP_SCHEMA}

# The unified raw table every layout is brought to.
RAW_TRIP_SCHEMA = _fields([
    ("VendorID", _LONG),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("passenger_count", _LONG),
    ("trip_distance", _DOUBLE),
    ("RatecodeID", _LONG),
    ("store_and_fwd_flag", _STRING),
    ("PULocationID", _LONG),
    ("DOLocationID", _LONG),
    ("payment_type", _LONG),
    ("fare_amount", _DOUBLE),
    ("extra", _DOUBLE),
    ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE),
    ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE),
    ("congestion_surcharge", _DOUBLE),
    ("airport_fee", _DOUBLE),
])
RAW_COLUMNS = RAW_TRIP_SCHEMA.fieldNames()

# Clean trips append the exact duration.
CLEAN_TRIP_SCHEMA = _fields(
    [(f.name, f.dataType) for f in RAW_TRIP_SCHEMA] + [("trip_duration_minutes", _DOUBLE)]
)
CLEAN_COLUMNS = CLEAN_TRIP_SCHEMA.fieldNames()

# Featured trips append these, in this order.
FEATURE_FIELDS = [
    ("pickup_hour", T.IntegerType()),
    ("dropoff_hour", T.IntegerType()),
    ("pickup_day_of_week", _STRING),
    ("pickup_day_num", T.IntegerType()),
    ("pickup_month", T.IntegerType()),
    ("pickup_year", T.IntegerType()),
    ("trip_duration_min", _DOUBLE),
    ("trip_speed_mph", _DOUBLE),
    ("tip_percentage", _DOUBLE),
    ("payment_type_name", _STRING),
]
FEATURED_TRIP_SCHEMA = _fields([(f.name, f.dataType) for f in CLEAN_TRIP_SCHEMA] + FEATURE_FIELDS)
FEATURED_COLUMNS = FEATURED_TRIP_SCHEMA.fieldNames()

# The zone lookup.
ZONE_SCHEMA = _fields([
    ("LocationID", _LONG),
    ("Borough", _STRING),
    ("Zone", _STRING),
    ("service_zone", _STRING),
])

# Columns that identify a repeated trip: no column of the feed is a trip id.
DUPLICATE_KEY = ["pickup_datetime", "passenger_count", "trip_distance", "fare_amount"]
