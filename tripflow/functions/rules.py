"""Validation rules for raw trips, as boolean columns.

Each rule is a plain comparison on the row's columns: it is true when the row
passes, and false or NULL when it fails (a NULL or NaN in a tested column never
passes). Filters use the plain form, which Catalyst pushes into the Parquet
scan; :func:`passes` wraps a rule so that it is never NULL, for labelling and
counting rows. Bounds are parameters whose defaults are the cleaning
thresholds of the trip feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Bounds of the cleaning rules, all inclusive except the distance floor."""

    min_minutes: float = 1.0
    max_minutes: float = 1440.0
    min_passengers: int = 1
    max_passengers: int = 9
    max_miles: float = 500.0
    min_fare: float = 2.5
    max_fare: float = 1000.0
    min_total: float = 2.5
    max_total: float = 1500.0
    max_mph: float = 100.0


DEFAULT = Thresholds()

# Rule names in the order they are tried when labelling a row.
RULE_ORDER = [
    "valid_time",
    "valid_passengers",
    "valid_distance",
    "valid_fare",
    "valid_total",
    "valid_speed",
]
CLEANING_RULES = RULE_ORDER[:5]


def _d(x: float) -> str:
    """A double literal in SQL text."""
    return f"{float(x)!r}D"


def valid_time(t: Thresholds = DEFAULT) -> Column:
    """Both times present, drop-off strictly later, duration within bounds."""
    return F.expr(
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
        "AND dropoff_datetime > pickup_datetime "
        f"AND trip_duration_minutes BETWEEN {_d(t.min_minutes)} AND {_d(t.max_minutes)}"
    )


def valid_passengers(t: Thresholds = DEFAULT) -> Column:
    return F.expr(f"passenger_count BETWEEN {int(t.min_passengers)} AND {int(t.max_passengers)}")


def valid_distance(t: Thresholds = DEFAULT) -> Column:
    """Above zero (open bound) and at most the maximum; NaN fails the upper bound."""
    return F.expr(f"trip_distance > 0.0D AND trip_distance <= {_d(t.max_miles)}")


def valid_fare(t: Thresholds = DEFAULT) -> Column:
    return F.expr(f"fare_amount BETWEEN {_d(t.min_fare)} AND {_d(t.max_fare)}")


def valid_total(t: Thresholds = DEFAULT) -> Column:
    return F.expr(f"total_amount BETWEEN {_d(t.min_total)} AND {_d(t.max_total)}")


def valid_speed(t: Thresholds = DEFAULT) -> Column:
    """Rounded speed at most the maximum; a NULL speed fails."""
    return F.expr(f"trip_speed_mph <= {_d(t.max_mph)}")


def rule(name: str, t: Thresholds = DEFAULT) -> Column:
    return {
        "valid_time": valid_time,
        "valid_passengers": valid_passengers,
        "valid_distance": valid_distance,
        "valid_fare": valid_fare,
        "valid_total": valid_total,
        "valid_speed": valid_speed,
    }[name](t)


def passes(name: str, t: Thresholds = DEFAULT) -> Column:
    """The rule as a column that is never NULL: true when the row passes."""
    return F.coalesce(rule(name, t), F.lit(False))


def all_cleaning_rules(t: Thresholds = DEFAULT) -> Column:
    """The conjunction of the five cleaning rules (not the speed rule)."""
    cond = rule(CLEANING_RULES[0], t)
    for name in CLEANING_RULES[1:]:
        cond = cond & rule(name, t)
    return cond
