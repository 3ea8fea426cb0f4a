"""Column expressions for trip features.

Timestamps are wall-clock times without a zone (``timestamp_ntz``); every
expression here reads them as stored, so no session time zone or daylight
saving change shifts an hour, a weekday or a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import round2

# Weekday names in the order of Spark's dayofweek, Sunday = 1 to Saturday = 7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Payment type codes of the trip feed and their names; any other code, or NULL, is "Other".
PAYMENT_TYPE_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
OTHER_PAYMENT = "Other"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_minutes(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> Column:
    """Exact duration in minutes; each time is first truncated to its whole second."""
    return F.expr(f"(unix_timestamp(`{dropoff}`) - unix_timestamp(`{pickup}`)) / 60")


def hour_of(ts: str) -> Column:
    return F.expr(f"hour(`{ts}`)")


def day_num(ts: str) -> Column:
    """Weekday number of the date, Sunday 1 to Saturday 7."""
    return F.expr(f"dayofweek(to_date(`{ts}`))")


def _day_name_sql(num_sql: str) -> str:
    names = ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    return f"element_at(array({names}), {num_sql})"


def day_name_of_num(num: str) -> Column:
    """English weekday name of a weekday number (column ``num``), Sunday 1 to Saturday 7."""
    return F.expr(_day_name_sql(f"`{num}`"))


def day_name(ts: str) -> Column:
    """Full English weekday name of the date."""
    return F.expr(_day_name_sql(f"dayofweek(to_date(`{ts}`))"))


def month_of(ts: str) -> Column:
    return F.expr(f"month(to_date(`{ts}`))")


def year_of(ts: str) -> Column:
    return F.expr(f"year(to_date(`{ts}`))")


def rounded_minutes(minutes: str | Column = "trip_duration_minutes") -> Column:
    return round2(_c(minutes))


def speed_mph(distance: str | Column = "trip_distance",
              rounded_min: str | Column = "trip_duration_min") -> Column:
    """Distance over the rounded duration in hours, rounded; NULL for a zero duration."""
    return round2(F.try_divide(_c(distance), _c(rounded_min) / 60))


def tip_percentage(tip: str | Column = "tip_amount", fare: str | Column = "fare_amount") -> Column:
    """Tip as a percentage of a positive fare, rounded; 0 for other fares, NULL for no tip."""
    t, f = _c(tip), _c(fare)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(f > 0, round2(t / f * 100))
        .otherwise(F.lit(0.0))
    )


def payment_name(code: str = "payment_type") -> Column:
    """The payment type's name; any other code, or NULL, is "Other"."""
    cases = " ".join(f"WHEN {k} THEN '{name}'" for k, name in PAYMENT_TYPE_NAMES.items())
    return F.expr(f"CASE `{code}` {cases} ELSE '{OTHER_PAYMENT}' END")


def year_month(year: str | Column = "pickup_year", month: str | Column = "pickup_month") -> Column:
    """``YYYY-MM`` label: the year as a plain integer and the month zero-padded."""
    return F.concat(_c(year).cast("string"), F.lit("-"), F.lpad(_c(month).cast("string"), 2, "0"))


def micros(ts: str) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session's time zone."""
    return F.expr(f"unix_timestamp(`{ts}`) * 1000000 + CAST(extract(SECOND FROM `{ts}`) * 1000000 AS BIGINT) % 1000000")
