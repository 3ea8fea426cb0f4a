"""The catalog's deterministic jobs restated as plain SQL, for cross-checking.

Each constant answers the same question as the catalog function of the same
name, written in DuckDB's dialect over the tables ``trips``, ``trips_recent``
and ``zones``. The tests run both and compare. Where the two engines differ,
the SQL spells out the library's semantics:

* rounding is half away from zero on the value's shortest decimal form
  (DuckDB would round 1.005 to 1.0 on its binary value), via a detour through
  text and a wide decimal;
* sums are exact over values taken to four decimals, and means and shares are
  rounded with integer arithmetic on the exact totals;
* weekday numbers run Sunday 1 to Saturday 7 (DuckDB counts Sunday as 0).
"""

from __future__ import annotations


def _round2(x: str) -> str:
    return (f"coalesce(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE, "
            f"round({x}, 2))")


def _d4(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,4))"


def _total2(x: str) -> str:
    return f"round(sum({_d4(x)}), 2)::DOUBLE"


def _ratio2(num: str, den: str, scale: int = 1) -> str:
    """``scale * num / den`` rounded half away from zero; both sides exact, scale 4 for num."""
    n = f"(abs({num}) * 10000)::HUGEINT"
    d = f"(abs({den}) * 10000)::HUGEINT"
    return (f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE "
            f"CAST(sign({num}) * sign({den}) * (({n} * {200 * scale} + {d}) // "
            f"({d} * 2)) AS DOUBLE) / 100 END")


def _mean2(x: str) -> str:
    return _ratio2(f"sum({_d4(x)})", f"count({_d4(x)})")


RAW_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, CAST(NULL AS DOUBLE) AS congestion_surcharge,
       CAST(NULL AS DOUBLE) AS airport_fee
FROM trips
UNION ALL
SELECT VendorID, pickup_datetime, dropoff_datetime,
       TRY_CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       TRY_CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag, PULocationID,
       DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee
FROM trips_recent
"""

DURATION_SQL = ("CAST(epoch_ms(date_trunc('second', dropoff_datetime)) // 1000 - "
                "epoch_ms(date_trunc('second', pickup_datetime)) // 1000 AS DOUBLE) / 60")

VALID_TIME_COND = ("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
                   "AND dropoff_datetime > pickup_datetime "
                   "AND trip_duration_minutes BETWEEN 1 AND 1440")
VALID_PASSENGERS_COND = "passenger_count BETWEEN 1 AND 9"
VALID_DISTANCE_COND = "trip_distance > 0 AND trip_distance <= 500"
VALID_FARE_COND = "fare_amount BETWEEN 2.5 AND 1000"
VALID_TOTAL_COND = "total_amount BETWEEN 2.5 AND 1500"
VALID_SPEED_COND = "trip_speed_mph <= 100"

TIMED_TRIPS_SQL = f"SELECT *, {DURATION_SQL} AS trip_duration_minutes FROM ({RAW_TRIPS_SQL}) raw"

CLEAN_RAW_TRIPS_SQL = f"""
SELECT * FROM ({TIMED_TRIPS_SQL}) timed
WHERE ({VALID_TIME_COND}) AND ({VALID_PASSENGERS_COND}) AND ({VALID_DISTANCE_COND})
  AND ({VALID_FARE_COND}) AND ({VALID_TOTAL_COND})
"""

_PAYMENT_NAME_SQL = ("CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' "
                     "WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' "
                     "WHEN 6 THEN 'Voided Trip' ELSE 'Other' END")

_WITH_MINUTES_SQL = f"""
SELECT *, {_round2('trip_duration_minutes')} AS trip_duration_min
FROM ({CLEAN_RAW_TRIPS_SQL}) clean
"""

_WITH_SPEED_SQL = f"""
SELECT *, CASE WHEN trip_duration_min = 0 THEN NULL
               ELSE {_round2('trip_distance / (trip_duration_min / 60)')} END AS trip_speed_mph
FROM ({_WITH_MINUTES_SQL}) m
"""

FEATURES_SQL = f"""
SELECT VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, trip_duration_minutes,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       dayname(pickup_datetime) AS pickup_day_of_week,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_num,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       trip_duration_min, trip_speed_mph,
       CASE WHEN tip_amount IS NULL THEN NULL
            WHEN fare_amount > 0 THEN {_round2('tip_amount / fare_amount * 100')}
            ELSE 0.0 END AS tip_percentage,
       {_PAYMENT_NAME_SQL} AS payment_type_name
FROM ({_WITH_SPEED_SQL}) s
"""

BUILD_FEATURED_TRIPS_SQL = f"SELECT * FROM ({FEATURES_SQL}) f WHERE {VALID_SPEED_COND}"

_FEATURED = f"({BUILD_FEATURED_TRIPS_SQL}) t"
_CLEAN = f"({CLEAN_RAW_TRIPS_SQL}) c"

READ_RAW_TRIPS_SQL = RAW_TRIPS_SQL

NORMALIZE_COLUMNS_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount
FROM trips
"""

TRIP_DURATION_EXACT_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes FROM ({TIMED_TRIPS_SQL}) t
"""

_RAW_COLS = ("VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
             "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
             "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
             "total_amount, congestion_surcharge, airport_fee")

VALID_TIME_SQL = f"SELECT * FROM ({TIMED_TRIPS_SQL}) t WHERE {VALID_TIME_COND}"
VALID_PASSENGERS_SQL = f"SELECT * FROM ({RAW_TRIPS_SQL}) r WHERE {VALID_PASSENGERS_COND}"
VALID_DISTANCE_SQL = f"SELECT * FROM ({RAW_TRIPS_SQL}) r WHERE {VALID_DISTANCE_COND}"
VALID_FARE_SQL = f"SELECT * FROM ({RAW_TRIPS_SQL}) r WHERE {VALID_FARE_COND}"
VALID_TOTAL_SQL = f"SELECT * FROM ({RAW_TRIPS_SQL}) r WHERE {VALID_TOTAL_COND}"
VALID_SPEED_SQL = f"""
SELECT pickup_datetime, trip_distance, trip_duration_min, trip_speed_mph
FROM ({_WITH_SPEED_SQL}) s WHERE {VALID_SPEED_COND}
"""

TRIP_DURATION_MIN_SQL = f"SELECT trip_duration_minutes, trip_duration_min FROM ({_WITH_MINUTES_SQL}) m"
TRIP_SPEED_MPH_SQL = f"SELECT trip_distance, trip_duration_min, trip_speed_mph FROM ({_WITH_SPEED_SQL}) s"
TIP_PERCENTAGE_SQL = f"SELECT tip_amount, fare_amount, tip_percentage FROM ({FEATURES_SQL}) f"
PAYMENT_TYPE_NAME_SQL = f"SELECT payment_type, payment_type_name FROM ({FEATURES_SQL}) f"
PICKUP_HOUR_SQL = f"SELECT pickup_datetime, pickup_hour FROM ({FEATURES_SQL}) f"
DROPOFF_HOUR_SQL = f"SELECT dropoff_datetime, dropoff_hour FROM ({FEATURES_SQL}) f"
PICKUP_DAY_NUM_SQL = f"SELECT pickup_datetime, pickup_day_num FROM ({FEATURES_SQL}) f"
PICKUP_DAY_OF_WEEK_SQL = f"SELECT pickup_datetime, pickup_day_of_week FROM ({FEATURES_SQL}) f"
PICKUP_MONTH_SQL = f"SELECT pickup_datetime, pickup_month FROM ({FEATURES_SQL}) f"
PICKUP_YEAR_SQL = f"SELECT pickup_datetime, pickup_year FROM ({FEATURES_SQL}) f"

_YEAR_MONTH = "CAST(pickup_year AS VARCHAR) || '-' || lpad(CAST(pickup_month AS VARCHAR), 2, '0')"

YEAR_MONTH_SQL = f"""
SELECT DISTINCT pickup_year, pickup_month, {_YEAR_MONTH} AS year_month
FROM {_FEATURED} ORDER BY pickup_year, pickup_month
"""

OVERALL_METRICS_SQL = f"""
SELECT count(*) AS total_trips, {_total2('total_amount')} AS total_revenue_usd,
       {_mean2('fare_amount')} AS avg_fare_usd,
       {_mean2('trip_distance')} AS avg_trip_distance_miles,
       {_mean2('trip_duration_min')} AS avg_trip_duration_minutes,
       {_mean2('tip_amount')} AS avg_tip_usd,
       {_mean2('tip_percentage')} AS avg_tip_percentage
FROM {_FEATURED}
"""

HOURLY_ANALYSIS_SQL = f"""
SELECT pickup_hour, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd,
       {_mean2('fare_amount')} AS avg_fare_usd, {_mean2('trip_distance')} AS avg_distance_miles,
       {_mean2('trip_duration_min')} AS avg_duration_minutes
FROM {_FEATURED} GROUP BY pickup_hour ORDER BY pickup_hour
"""

DAILY_ANALYSIS_SQL = f"""
SELECT pickup_day_num, pickup_day_of_week, count(*) AS trip_count,
       {_total2('total_amount')} AS total_revenue_usd, {_mean2('fare_amount')} AS avg_fare_usd,
       {_mean2('trip_distance')} AS avg_distance_miles
FROM {_FEATURED} GROUP BY pickup_day_num, pickup_day_of_week ORDER BY pickup_day_num
"""

MONTHLY_ANALYSIS_SQL = f"""
SELECT pickup_year, pickup_month, {_YEAR_MONTH} AS year_month, count(*) AS trip_count,
       {_total2('total_amount')} AS total_revenue_usd, {_mean2('fare_amount')} AS avg_fare_usd,
       {_mean2('trip_distance')} AS avg_distance_miles
FROM {_FEATURED} GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month
"""

PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_type_name, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd,
       {_mean2('fare_amount')} AS avg_fare_usd, {_mean2('tip_amount')} AS avg_tip_usd,
       {_mean2('tip_percentage')} AS avg_tip_percentage
FROM {_FEATURED} GROUP BY payment_type_name ORDER BY trip_count DESC, payment_type_name
"""

PASSENGER_ANALYSIS_SQL = f"""
SELECT passenger_count, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd,
       {_mean2('fare_amount')} AS avg_fare_usd, {_mean2('trip_distance')} AS avg_distance_miles
FROM {_FEATURED} GROUP BY passenger_count ORDER BY passenger_count
"""

HOURLY_BRIEF_SQL = f"""
SELECT pickup_hour, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd,
       {_mean2('fare_amount')} AS avg_fare_usd
FROM {_FEATURED} GROUP BY pickup_hour ORDER BY pickup_hour
"""

HOURLY_SERIES_SQL = f"""
SELECT pickup_hour, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd
FROM {_FEATURED} GROUP BY pickup_hour ORDER BY pickup_hour
"""

MONTHLY_REVENUE_SERIES_SQL = f"""
SELECT {_YEAR_MONTH} AS year_month, {_total2('total_amount')} / 1000000 AS revenue_musd
FROM {_FEATURED} GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month
"""

PAYMENT_SERIES_SQL = f"""
SELECT payment_type_name, count(*) AS trip_count
FROM {_FEATURED} GROUP BY payment_type_name ORDER BY trip_count DESC, payment_type_name
"""

PASSENGER_SERIES_SQL = f"""
SELECT passenger_count, count(*) AS trip_count
FROM {_FEATURED} GROUP BY passenger_count ORDER BY passenger_count
"""

_ZONED = f"{_FEATURED} JOIN zones z ON t.PULocationID = z.LocationID"

JOIN_PICKUP_ZONES_SQL = f"""
SELECT t.pickup_datetime, t.PULocationID, t.fare_amount, t.trip_distance, t.total_amount,
       z.LocationID, z.Borough, z.Zone, z.service_zone
FROM {_ZONED}
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT t.PULocationID AS location_id, z.Borough AS borough, z.Zone AS zone_name,
       count(*) AS pickup_trip_count, {_total2('t.total_amount')} AS total_revenue_usd,
       {_mean2('t.fare_amount')} AS avg_fare_usd, {_mean2('t.trip_distance')} AS avg_distance_miles
FROM {_ZONED}
GROUP BY t.PULocationID, z.Borough, z.Zone
ORDER BY pickup_trip_count DESC, location_id
LIMIT 20
"""

TOP_ZONE_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, t.PULocationID) AS INTEGER) AS rank,
       t.PULocationID AS location_id, z.Zone AS zone_name, count(*) AS pickup_trip_count
FROM {_ZONED}
GROUP BY t.PULocationID, z.Zone
ORDER BY rank
LIMIT 10
"""

BOROUGH_ANALYSIS_SQL = f"""
SELECT z.Borough AS borough, count(*) AS total_trips, {_total2('t.total_amount')} AS total_revenue_usd,
       {_mean2('t.fare_amount')} AS avg_fare_usd, {_mean2('t.trip_distance')} AS avg_distance_miles
FROM {_ZONED}
GROUP BY z.Borough
ORDER BY total_trips DESC, borough NULLS FIRST
"""

UNMATCHED_PICKUP_TRIPS_SQL = f"""
SELECT t.PULocationID AS pickup_location_id, count(*) AS trip_count,
       {_total2('t.total_amount')} AS total_revenue_usd
FROM {_FEATURED}
WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.LocationID = t.PULocationID)
GROUP BY t.PULocationID
ORDER BY pickup_location_id NULLS FIRST
"""

PAYMENT_SHARE_SQL = f"""
WITH g AS (
  SELECT payment_type_name, count(*) AS trip_count, sum({_d4('total_amount')}) AS revenue
  FROM {_FEATURED} GROUP BY payment_type_name
), a AS (SELECT sum(trip_count) AS trips, sum(revenue) AS revenue FROM g)
SELECT g.payment_type_name, g.trip_count,
       {_ratio2('CAST(g.trip_count AS DECIMAL(38,4))', 'CAST(a.trips AS DECIMAL(38,4))', 100)} AS trip_share_pct,
       {_ratio2('g.revenue', 'a.revenue', 100)} AS revenue_share_pct
FROM g, a
ORDER BY g.trip_count DESC, g.payment_type_name
"""

BOROUGH_SHARE_SQL = f"""
WITH b AS (
  SELECT z.Borough AS borough, count(*) AS total_trips FROM {_ZONED} GROUP BY z.Borough
), a AS (SELECT count(*) AS trips FROM {_FEATURED})
SELECT b.borough, b.total_trips,
       {_ratio2('CAST(b.total_trips AS DECIMAL(38,4))', 'CAST(a.trips AS DECIMAL(38,4))', 100)} AS trip_share_pct
FROM b, a
ORDER BY b.total_trips DESC, b.borough NULLS FIRST
"""

RULE_FAILURE_COUNTS_SQL = f"""
WITH s AS (
  SELECT *, {_round2('trip_duration_minutes')} AS trip_duration_min FROM ({TIMED_TRIPS_SQL}) t
), f AS (
  SELECT *,
    coalesce({VALID_TIME_COND}, false) AS ok_time,
    coalesce({VALID_PASSENGERS_COND}, false) AS ok_passengers,
    coalesce({VALID_DISTANCE_COND}, false) AS ok_distance,
    coalesce({VALID_FARE_COND}, false) AS ok_fare,
    coalesce({VALID_TOTAL_COND}, false) AS ok_total,
    coalesce(CASE WHEN trip_duration_min = 0 THEN NULL
             ELSE {_round2('trip_distance / (trip_duration_min / 60)')} END <= 100, false) AS ok_speed
  FROM s
), c AS (SELECT *, ok_time AND ok_passengers AND ok_distance AND ok_fare AND ok_total AS ok_clean FROM f)
SELECT 'valid_time' AS rule, count(*) AS checked, count(*) FILTER (WHERE NOT ok_time) AS failed FROM c
UNION ALL SELECT 'valid_passengers', count(*), count(*) FILTER (WHERE NOT ok_passengers) FROM c
UNION ALL SELECT 'valid_distance', count(*), count(*) FILTER (WHERE NOT ok_distance) FROM c
UNION ALL SELECT 'valid_fare', count(*), count(*) FILTER (WHERE NOT ok_fare) FROM c
UNION ALL SELECT 'valid_total', count(*), count(*) FILTER (WHERE NOT ok_total) FROM c
UNION ALL SELECT 'valid_speed', count(*) FILTER (WHERE ok_clean),
                 count(*) FILTER (WHERE ok_clean AND NOT ok_speed) FROM c
"""

TRIP_RULE_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT *, {_round2('trip_duration_minutes')} AS trip_duration_min FROM ({TIMED_TRIPS_SQL}) t
)
SELECT {_RAW_COLS},
  CASE WHEN NOT coalesce({VALID_TIME_COND}, false) THEN 'valid_time'
       WHEN NOT coalesce({VALID_PASSENGERS_COND}, false) THEN 'valid_passengers'
       WHEN NOT coalesce({VALID_DISTANCE_COND}, false) THEN 'valid_distance'
       WHEN NOT coalesce({VALID_FARE_COND}, false) THEN 'valid_fare'
       WHEN NOT coalesce({VALID_TOTAL_COND}, false) THEN 'valid_total'
       WHEN NOT coalesce(CASE WHEN trip_duration_min = 0 THEN NULL
            ELSE {_round2('trip_distance / (trip_duration_min / 60)')} END <= 100, false)
            THEN 'valid_speed'
       ELSE 'keep' END AS outcome
FROM s
"""

_DUP_KEY = "pickup_datetime, passenger_count, trip_distance, fare_amount"

DUPLICATE_RATE_SQL = f"""
WITH r AS ({RAW_TRIPS_SQL}),
k AS (SELECT count(*) AS n FROM (SELECT {_DUP_KEY} FROM r GROUP BY {_DUP_KEY}) g),
a AS (SELECT count(*) AS rows FROM r)
SELECT a.rows, k.n AS distinct_rows,
       {_ratio2('CAST(a.rows - k.n AS DECIMAL(38,4))', 'CAST(a.rows AS DECIMAL(38,4))', 100)} AS duplicate_pct
FROM a, k
"""

_NULL_COLS = [
    ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", False), ("trip_distance", True), ("RatecodeID", False),
    ("store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
    ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
    ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
    ("total_amount", True),
]


def _null_cond(col: str, floating: bool) -> str:
    return f"{col} IS NULL OR isnan({col})" if floating else f"{col} IS NULL"


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_null_cond(c, fl)}) AS {c}" for c, fl in _NULL_COLS
) + " FROM trips"

NULL_PROFILE_SQL = "WITH a AS (SELECT count(*) AS rows FROM trips)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_cond(c, fl)}) AS null_count, "
    f"{_ratio2('CAST(count(*) FILTER (WHERE ' + _null_cond(c, fl) + ') AS DECIMAL(38,4))', 'CAST(any_value(a.rows) AS DECIMAL(38,4))', 100)} AS null_pct "
    f"FROM trips, a"
    for c, fl in _NULL_COLS
)

ROW_COUNT_SQL = """
SELECT 'trips' AS "table", count(*) AS rows FROM trips
UNION ALL SELECT 'trips_recent', count(*) FROM trips_recent
UNION ALL SELECT 'zones', count(*) FROM zones
"""

READ_ZONES_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM zones"

# Incremental jobs end with the same tables as their batch counterparts.
STREAM_CLEAN_TRIPS_SQL = CLEAN_RAW_TRIPS_SQL
STREAM_FEATURED_TRIPS_SQL = BUILD_FEATURED_TRIPS_SQL
STREAM_HOURLY_DEMAND_SQL = HOURLY_ANALYSIS_SQL
STREAM_OVERALL_METRICS_SQL = OVERALL_METRICS_SQL
UPSERT_MONTHLY_ANALYSIS_SQL = MONTHLY_ANALYSIS_SQL
REWRITE_FEATURED_MONTHS_SQL = BUILD_FEATURED_TRIPS_SQL

_PERIODS = f"""
SELECT 'hour' AS period, CAST(pickup_hour AS BIGINT) AS sort_key,
       CAST(pickup_hour AS VARCHAR) AS period_value, count(*) AS trips,
       {_total2('total_amount')} AS revenue
FROM {_FEATURED} GROUP BY pickup_hour
UNION ALL
SELECT 'weekday', CAST(pickup_day_num AS BIGINT), any_value(pickup_day_of_week), count(*),
       {_total2('total_amount')}
FROM {_FEATURED} GROUP BY pickup_day_num
UNION ALL
SELECT 'month', CAST(pickup_year AS BIGINT) * 100 + pickup_month,
       {_YEAR_MONTH}, count(*), {_total2('total_amount')}
FROM {_FEATURED} GROUP BY pickup_year, pickup_month
"""

PEAK_PERIODS_SQL = f"""
WITH p AS ({_PERIODS}),
m AS (
  SELECT period, sort_key, period_value, 'trips' AS measure, CAST(trips AS DOUBLE) AS value FROM p
  UNION ALL
  SELECT period, sort_key, period_value, 'revenue', revenue FROM p
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY period, measure ORDER BY value DESC NULLS LAST, sort_key) AS high,
            row_number() OVER (PARTITION BY period, measure ORDER BY value ASC NULLS LAST, sort_key) AS low
  FROM m
),
d AS (
  SELECT period, measure, 'highest' AS direction, high AS rank, period_value, value FROM r WHERE high <= 3
  UNION ALL
  SELECT period, measure, 'lowest', low, period_value, value FROM r WHERE low <= 3
)
SELECT period, measure, direction, CAST(rank AS INTEGER) AS rank, period_value, value
FROM d
ORDER BY CASE period WHEN 'hour' THEN 0 WHEN 'weekday' THEN 1 ELSE 2 END, measure DESC, direction, rank
"""

REPORT_RECONCILIATION_SQL = f"""
WITH t AS (SELECT * FROM {_FEATURED}),
o AS (SELECT count(*) AS n, sum({_d4('total_amount')}) AS s FROM t),
g AS (
  SELECT 1 AS pos, 'hourly_analysis' AS report, count(*) AS n, sum({_d4('total_amount')}) AS s FROM t
  UNION ALL SELECT 2, 'daily_analysis', count(*), sum({_d4('total_amount')}) FROM t
  UNION ALL SELECT 3, 'monthly_analysis', count(*), sum({_d4('total_amount')}) FROM t
  UNION ALL SELECT 4, 'payment_analysis', count(*), sum({_d4('total_amount')}) FROM t
  UNION ALL SELECT 5, 'passenger_analysis', count(*), sum({_d4('total_amount')}) FROM t
  UNION ALL SELECT 6, 'borough_analysis', count(*), sum({_d4('t.total_amount')})
            FROM t JOIN zones z ON t.PULocationID = z.LocationID
)
SELECT g.report, g.n AS group_trips, o.n AS overall_trips, o.n - g.n AS missing_trips,
       round(g.s, 2)::DOUBLE AS group_revenue, round(o.s, 2)::DOUBLE AS overall_revenue
FROM g, o ORDER BY g.pos
"""

BOROUGH_HOURLY_DEMAND_SQL = f"""
SELECT z.Borough AS borough, t.pickup_hour, count(*) AS trip_count,
       {_total2('t.total_amount')} AS total_revenue_usd, {_mean2('t.fare_amount')} AS avg_fare_usd
FROM {_ZONED}
GROUP BY z.Borough, t.pickup_hour
ORDER BY borough NULLS FIRST, t.pickup_hour
"""

BOROUGH_FLOWS_SQL = f"""
SELECT z.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trip_count,
       {_total2('t.total_amount')} AS total_revenue_usd, {_mean2('t.fare_amount')} AS avg_fare_usd,
       {_mean2('t.trip_distance')} AS avg_distance_miles
FROM {_ZONED} JOIN zones d ON t.DOLocationID = d.LocationID
GROUP BY z.Borough, d.Borough
ORDER BY trip_count DESC, pickup_borough NULLS FIRST, dropoff_borough NULLS FIRST
"""

SERVICE_ZONE_SUMMARY_SQL = f"""
SELECT z.service_zone, count(*) AS trip_count, {_total2('t.total_amount')} AS total_revenue_usd,
       {_mean2('t.fare_amount')} AS avg_fare_usd, {_mean2('t.trip_distance')} AS avg_distance_miles,
       {_mean2('t.tip_percentage')} AS avg_tip_percentage
FROM {_ZONED}
GROUP BY z.service_zone
ORDER BY trip_count DESC, z.service_zone NULLS FIRST
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT pickup_day_num, pickup_hour, any_value(pickup_day_of_week) AS pickup_day_of_week,
       count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd
FROM {_FEATURED}
GROUP BY pickup_day_num, pickup_hour
ORDER BY pickup_day_num, pickup_hour
"""

_REPORT_SIZES = f"""
WITH t AS (SELECT * FROM {_FEATURED}),
j AS (SELECT t.*, z.Borough FROM t JOIN zones z ON t.PULocationID = z.LocationID)
SELECT 1 AS pos, 'overall_metrics' AS report, 1 AS n
UNION ALL SELECT 2, 'hourly_analysis', count(DISTINCT pickup_hour) FROM t
UNION ALL SELECT 3, 'daily_analysis', count(DISTINCT pickup_day_num) FROM t
UNION ALL SELECT 4, 'monthly_analysis', count(*) FROM (SELECT DISTINCT pickup_year, pickup_month FROM t)
UNION ALL SELECT 5, 'payment_analysis', count(DISTINCT payment_type_name) FROM t
UNION ALL SELECT 6, 'passenger_analysis', count(DISTINCT passenger_count) FROM t
UNION ALL SELECT 7, 'top_pickup_zones', count(DISTINCT PULocationID) FROM j
UNION ALL SELECT 8, 'borough_analysis', count(*) FROM (SELECT DISTINCT Borough FROM j)
"""

ANALYZE_TRIP_REPORTS_SQL = f"""
SELECT report, CAST(CASE WHEN report = 'top_pickup_zones' THEN least(n, 15) ELSE n END AS BIGINT) AS rows
FROM ({_REPORT_SIZES}) s
"""

_HEADERS = {
    "overall_metrics": "total_trips,total_revenue_usd,avg_fare_usd,avg_trip_distance_miles,"
                       "avg_trip_duration_minutes,avg_tip_usd,avg_tip_percentage",
    "hourly_analysis": "pickup_hour,trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles,"
                       "avg_duration_minutes",
    "daily_analysis": "pickup_day_num,pickup_day_of_week,trip_count,total_revenue_usd,avg_fare_usd,"
                      "avg_distance_miles",
    "monthly_analysis": "pickup_year,pickup_month,year_month,trip_count,total_revenue_usd,"
                        "avg_fare_usd,avg_distance_miles",
    "payment_analysis": "payment_type_name,trip_count,total_revenue_usd,avg_fare_usd,avg_tip_usd,"
                        "avg_tip_percentage",
    "passenger_analysis": "passenger_count,trip_count,total_revenue_usd,avg_fare_usd,"
                          "avg_distance_miles",
    "top_pickup_zones": "location_id,borough,zone_name,pickup_trip_count,total_revenue_usd,"
                        "avg_fare_usd,avg_distance_miles",
    "borough_analysis": "borough,total_trips,total_revenue_usd,avg_fare_usd,avg_distance_miles",
}

EXPORT_TRIP_REPORTS_SQL = f"""
SELECT report, CAST(CASE WHEN report = 'top_pickup_zones' THEN least(n, 20) ELSE n END AS BIGINT) AS rows,
       CASE report {' '.join(f"WHEN '{r}' THEN '{h}'" for r, h in _HEADERS.items())} END AS header
FROM ({_REPORT_SIZES}) s
"""

RUN_ALL_STAGES_SQL = f"""
SELECT 'profile' AS stage, count(*) AS rows FROM ({RAW_TRIPS_SQL}) r
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_RAW_TRIPS_SQL}) c
UNION ALL SELECT 'features', count(*) FROM {_FEATURED}
UNION ALL SELECT 'reports', CAST(8 AS BIGINT)
UNION ALL SELECT 'export', CAST(8 AS BIGINT)
"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per column of ``table``: Spark type name, missing count and percentage."""
    parts = []
    for pos, (col, spark_type) in enumerate(columns, start=1):
        cond = _null_cond(col, spark_type == "double")
        parts.append(
            f"SELECT '{table}' AS \"table\", {pos} AS pos, '{col}' AS column_name, "
            f"'{spark_type}' AS data_type, count(*) FILTER (WHERE {cond}) AS null_count, "
            f"{_ratio2('CAST(count(*) FILTER (WHERE ' + cond + ') AS DECIMAL(38,4))', 'CAST(count(*) AS DECIMAL(38,4))', 100)} AS null_pct "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_LEGACY_TYPES = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
]
_CURRENT_TYPES = [
    ("VendorID", "bigint"), ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
]

PROFILE_RAW_TRIPS_SQL = f"""
SELECT "table", column_name, data_type, null_count, null_pct FROM (
{_profile_sql('trips', _LEGACY_TYPES)}
UNION ALL
{_profile_sql('trips_recent', _CURRENT_TYPES)}
) p ORDER BY "table", pos
"""

RULE_FAILURES_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT *, {_round2('trip_duration_minutes')} AS trip_duration_min FROM ({TIMED_TRIPS_SQL}) t
), f AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
    coalesce({VALID_TIME_COND}, false) AS ok_time,
    coalesce({VALID_PASSENGERS_COND}, false) AS ok_passengers,
    coalesce({VALID_DISTANCE_COND}, false) AS ok_distance,
    coalesce({VALID_FARE_COND}, false) AS ok_fare,
    coalesce({VALID_TOTAL_COND}, false) AS ok_total,
    coalesce(CASE WHEN trip_duration_min = 0 THEN NULL
             ELSE {_round2('trip_distance / (trip_duration_min / 60)')} END <= 100, false) AS ok_speed
  FROM s
), c AS (SELECT *, ok_time AND ok_passengers AND ok_distance AND ok_fare AND ok_total AS ok_clean FROM f),
g AS (
  SELECT pickup_year, pickup_month, count(*) AS rows, count(*) FILTER (WHERE ok_clean) AS clean_rows,
         count(*) FILTER (WHERE NOT ok_time) AS valid_time,
         count(*) FILTER (WHERE NOT ok_passengers) AS valid_passengers,
         count(*) FILTER (WHERE NOT ok_distance) AS valid_distance,
         count(*) FILTER (WHERE NOT ok_fare) AS valid_fare,
         count(*) FILTER (WHERE NOT ok_total) AS valid_total,
         count(*) FILTER (WHERE ok_clean AND NOT ok_speed) AS valid_speed
  FROM c GROUP BY pickup_year, pickup_month
), r AS (
  SELECT pickup_year, pickup_month, 0 AS pos, 'valid_time' AS rule, rows AS checked, valid_time AS failed FROM g
  UNION ALL SELECT pickup_year, pickup_month, 1, 'valid_passengers', rows, valid_passengers FROM g
  UNION ALL SELECT pickup_year, pickup_month, 2, 'valid_distance', rows, valid_distance FROM g
  UNION ALL SELECT pickup_year, pickup_month, 3, 'valid_fare', rows, valid_fare FROM g
  UNION ALL SELECT pickup_year, pickup_month, 4, 'valid_total', rows, valid_total FROM g
  UNION ALL SELECT pickup_year, pickup_month, 5, 'valid_speed', clean_rows, valid_speed FROM g
)
SELECT pickup_year, pickup_month, rule, checked, failed
FROM r ORDER BY pickup_year NULLS FIRST, pickup_month NULLS FIRST, pos
"""

RATE_CODE_FARES_SQL = f"""
SELECT RatecodeID AS rate_code, count(*) AS trip_count, {_total2('total_amount')} AS total_revenue_usd,
       {_ratio2(f"sum({_d4('fare_amount')})", f"sum({_d4('trip_distance')})")} AS fare_per_mile_usd,
       {_ratio2(f"sum({_d4('fare_amount')})", f"sum({_d4('trip_duration_min')})")} AS fare_per_minute_usd
FROM {_FEATURED}
GROUP BY RatecodeID
ORDER BY trip_count DESC, rate_code NULLS FIRST
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT date_trunc('month', delivery_month)::DATE AS m, pickup_datetime::DATE AS p, edition,
         max(edition) OVER (PARTITION BY date_trunc('month', delivery_month)) AS latest
  FROM deliveries
), k AS (SELECT m, CASE WHEN p < m THEN m - p END AS days FROM d WHERE edition = latest)
SELECT m AS delivery_month, count(*) AS trips, count(days) AS late_trips,
       {_ratio2("100 * count(days)", "count(*)")} AS late_pct,
       median(days)::DOUBLE AS median_days_late, max(days) AS max_days_late
FROM k GROUP BY m
ORDER BY delivery_month
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT pickup_datetime AS a, dropoff_datetime AS b FROM {_FEATURED} WHERE pickup_datetime < dropoff_datetime),
parts AS (
  SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM trips)),
steps AS (SELECT h, a AS moment, 1 AS step FROM parts UNION ALL SELECT h, b, -1 FROM parts),
counts AS (SELECT h, sum(sum(step)) OVER (PARTITION BY h ORDER BY moment) AS n FROM steps GROUP BY h, moment)
SELECT h AS hour_start, CAST(max(n) AS BIGINT) AS peak_trips,
       (SELECT sum(epoch_us(b) - epoch_us(a)) / 3600000000 FROM parts p WHERE p.h = c.h) AS avg_trips
FROM counts c GROUP BY h ORDER BY h
"""

_KNOWN_ROUTES = ("PULocationID IN (SELECT LocationID FROM zones) AND "
                 "DOLocationID IN (SELECT LocationID FROM zones)")

SHAREABLE_TRIPS_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM {_FEATURED}),
gaps AS (
  SELECT pickup_hour, pickup_datetime AS moment,
         lag(pickup_datetime) OVER route AS before, lead(pickup_datetime) OVER route AS after
  FROM once WHERE {_KNOWN_ROUTES}
  WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime)),
shared AS (
  SELECT pickup_hour, count(*) AS n FROM gaps
  WHERE moment - before <= INTERVAL 5 MINUTE OR after - moment <= INTERVAL 5 MINUTE GROUP BY pickup_hour),
hours AS (SELECT pickup_hour, count(*) AS trip_count FROM once GROUP BY pickup_hour)
SELECT pickup_hour, trip_count, coalesce(n, 0) AS shareable_trips,
       CAST((20000 * coalesce(n, 0) + trip_count) // (2 * trip_count) AS DOUBLE) / 100 AS shareable_pct
FROM hours LEFT JOIN shared USING (pickup_hour) ORDER BY pickup_hour
"""

ZONE_FLEET_BALANCE_SQL = f"""
WITH ends AS (
  SELECT PULocationID AS location_id, pickup_hour AS hour, 1 AS d, 0 AS a FROM {_FEATURED}
  UNION ALL SELECT DOLocationID, dropoff_hour, 0, 1 FROM {_FEATURED})
SELECT location_id, hour, Zone AS zone_name, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(a) - sum(d) AS BIGINT) AS net_arrivals
FROM ends JOIN zones ON location_id = LocationID GROUP BY location_id, hour, Zone ORDER BY location_id, hour
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, pickup_hour,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone, count(*) AS trip_count,
       quantile_disc(trip_duration_min, 0.5) AS median_minutes, quantile_disc(trip_duration_min, 0.9) AS p90_minutes
FROM {_FEATURED} JOIN zones p ON PULocationID = p.LocationID JOIN zones d ON DOLocationID = d.LocationID
GROUP BY ALL ORDER BY pickup_location_id, dropoff_location_id, pickup_hour
"""

UNUSUAL_DAYS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2017-04-30', INTERVAL 1 DAY)) AS DATE) AS pickup_date),
counts AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n FROM {_FEATURED} GROUP BY 1),
filled AS (SELECT pickup_date, coalesce(n, 0) AS trip_count FROM days LEFT JOIN counts USING (pickup_date)),
usual AS (
  SELECT a.pickup_date, a.trip_count, median(b.trip_count) AS usual_trips FROM filled a
  JOIN filled b ON abs(a.pickup_date - b.pickup_date) IN (7, 14, 21, 28) GROUP BY a.pickup_date, a.trip_count)
SELECT pickup_date, trip_count, usual_trips,
       {_ratio2("(trip_count - usual_trips::DECIMAL(18,1))", "usual_trips::DECIMAL(18,1)", 100)} AS deviation_pct
FROM usual ORDER BY pickup_date
"""


def _sum2(x: str) -> str:
    return f"coalesce({_total2(x)}, 0.0)"


BUILD_DEMAND_MART_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_hour, LocationID AS location_id, payment_type_name,
       count(*) AS trip_count, {_sum2('total_amount')} AS total_revenue_usd, {_sum2('fare_amount')} AS total_fare_usd,
       {_sum2('trip_distance')} AS total_distance_miles, {_sum2('trip_duration_min')} AS total_duration_min,
       {_sum2('tip_amount')} AS total_tip_usd, count(tip_amount) FILTER (NOT isnan(tip_amount)) AS tip_count
FROM {_FEATURED} LEFT JOIN zones ON PULocationID = LocationID GROUP BY ALL
"""

_DELIVERED = """SELECT * FROM deliveries d WHERE edition = (
  SELECT max(edition) FROM deliveries e WHERE date_trunc('month', e.delivery_month) = date_trunc('month', d.delivery_month))"""

#: The featured trips' SQL over the latest deliveries, with the columns these have.
LOAD_MONTHLY_DELIVERIES_SQL = (
    BUILD_FEATURED_TRIPS_SQL.replace(RAW_TRIPS_SQL, _DELIVERED)
    .replace("SELECT VendorID", "SELECT delivery_month, edition, VendorID")
    .replace("total_amount, congestion_surcharge, airport_fee, trip_duration_minutes", "total_amount, hail_type, trip_duration_minutes"))

COMPARE_FLEETS_SQL = f"""
WITH fleets AS (
  SELECT PULocationID AS id, pickup_year AS y, pickup_month AS m, total_amount AS a, 1 AS f FROM {_FEATURED}
  UNION ALL SELECT PULocationID, pickup_year, pickup_month, total_amount, 2 FROM ({LOAD_MONTHLY_DELIVERIES_SQL}) d),
shares AS (
  SELECT id, y, m, count(*) FILTER (f = 1) AS n1, count(*) FILTER (f = 2) AS n2,
         coalesce(round(sum({_d4('a')}) FILTER (f = 1), 2)::DOUBLE, 0) AS r1, coalesce(round(sum({_d4('a')}) FILTER (f = 2), 2)::DOUBLE, 0) AS r2,
         CAST((20000 * count(*) FILTER (f = 2) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) / 100 AS share
  FROM fleets JOIN zones ON id = LocationID GROUP BY id, y, m)
SELECT s.id AS location_id, s.y AS pickup_year, s.m AS pickup_month, s.n1 AS first_trips, s.n2 AS second_trips,
       s.r1 AS first_revenue_usd, s.r2 AS second_revenue_usd, s.share::DOUBLE AS second_share_pct, round(s.share - b.share, 2)::DOUBLE AS share_change
FROM shares s LEFT JOIN shares b ON b.id = s.id AND b.m = s.m AND b.y = s.y - 1 ORDER BY s.id, s.y, s.m
"""

_EDITIONS = """WITH records AS (SELECT * REPLACE (CAST(date_trunc('month', delivery_month) AS DATE) AS delivery_month) FROM deliveries),
pairs AS (SELECT * FROM (SELECT delivery_month AS m, edition AS high, lag(edition) OVER (PARTITION BY delivery_month ORDER BY edition) AS low
                         FROM (SELECT DISTINCT delivery_month, edition FROM records)) WHERE low IS NOT NULL),
higher AS (SELECT r.* FROM records r JOIN pairs ON delivery_month = m AND edition = high),
lower AS (SELECT r.* REPLACE (high AS edition) FROM records r JOIN pairs ON delivery_month = m AND edition = low)"""

LIST_DELIVERY_CORRECTIONS_SQL = f"""{_EDITIONS}
SELECT delivery_month, edition, 'added' AS change, * EXCLUDE (delivery_month, edition) FROM (SELECT * FROM higher EXCEPT ALL SELECT * FROM lower)
UNION ALL SELECT delivery_month, edition, 'removed', * EXCLUDE (delivery_month, edition) FROM (SELECT * FROM lower EXCEPT ALL SELECT * FROM higher)
"""

_REFUND_KEY = "VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID"

#: Equal trips and equal refunds are numbered, and those of one number match.
SETTLE_REFUNDS_SQL = f"""
WITH trips1 AS (SELECT {_REFUND_KEY}, total_amount AS a, row_number() OVER (PARTITION BY {_REFUND_KEY}, total_amount) AS k FROM {_FEATURED}),
refunds AS (SELECT {_REFUND_KEY}, -total_amount AS a, row_number() OVER (PARTITION BY {_REFUND_KEY}, total_amount) AS k FROM ({RAW_TRIPS_SQL}) r WHERE total_amount < 0),
t AS (SELECT year(x.pickup_datetime) AS y, month(x.pickup_datetime) AS m, {_d4('x.a')} AS a, r.k IS NOT NULL AS back FROM trips1 x LEFT JOIN refunds r USING ({_REFUND_KEY}, a, k)),
u AS (SELECT year(r.pickup_datetime) AS y, month(r.pickup_datetime) AS m, x.k IS NULL AS alone FROM refunds r LEFT JOIN trips1 x USING ({_REFUND_KEY}, a, k)),
every AS (SELECT y, m, a, back, 1 AS n, 0 AS alone FROM t UNION ALL SELECT y, m, 0, false, 0, alone::INT FROM u)
SELECT CAST(y AS INT) AS pickup_year, CAST(m AS INT) AS pickup_month, CAST(sum(n) AS BIGINT) AS trip_count, count(*) FILTER (back) AS cancelled_trips,
       coalesce(round(sum(a) FILTER (back), 2), 0)::DOUBLE AS cancelled_revenue_usd, coalesce(round(sum(a) FILTER (NOT back), 2), 0)::DOUBLE AS net_revenue_usd,
       CAST(sum(alone) AS BIGINT) AS unmatched_refunds
FROM every GROUP BY y, m ORDER BY y NULLS FIRST, m NULLS FIRST
"""

PUBLISH_ROUTE_COUNTS_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM {_FEATURED} WHERE {_KNOWN_ROUTES}),
hours AS (
  SELECT *, count(*) OVER (PARTITION BY PULocationID, DOLocationID, date_trunc('hour', pickup_datetime)) AS n_hour FROM once),
days AS (
  SELECT *, count(*) FILTER (n_hour < 10) OVER (PARTITION BY PULocationID, DOLocationID, CAST(pickup_datetime AS DATE)) AS n_day FROM hours),
placed AS (SELECT *, CASE WHEN n_hour >= 10 THEN 'hour' WHEN n_day >= 10 THEN 'day' ELSE 'month' END AS period FROM days)
SELECT period, CAST(date_trunc(period, pickup_datetime) AS TIMESTAMP) AS period_start,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS trip_count,
       {_mean2('fare_amount')} AS avg_fare_usd, {_mean2('trip_duration_min')} AS avg_duration_minutes
FROM placed GROUP BY ALL HAVING count(*) >= 10
"""
