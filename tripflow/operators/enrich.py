"""Enriching clean trips with time, duration, speed, tip and payment features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions import rules
from ..functions.rules import DEFAULT, Thresholds


def feature_columns() -> dict:
    """The calendar features of a clean trip, in output order."""
    return {
        "pickup_hour": feat.hour_of("pickup_datetime"),
        "dropoff_hour": feat.hour_of("dropoff_datetime"),
        "pickup_day_of_week": feat.day_name("pickup_datetime"),
        "pickup_day_num": feat.day_num("pickup_datetime"),
        "pickup_month": feat.month_of("pickup_datetime"),
        "pickup_year": feat.year_of("pickup_datetime"),
    }


def speed_columns() -> dict:
    """``trip_duration_min`` and ``trip_speed_mph`` of a row with ``trip_duration_minutes``.

    ``trip_speed_mph`` uses the rounded duration, and the speed rule tests the
    rounded speed: 1.7 miles in 61 seconds is 1.02 minutes and exactly 100.0 mph.
    """
    minutes = feat.rounded_minutes("trip_duration_minutes")
    return {
        "trip_duration_min": minutes,
        "trip_speed_mph": feat.speed_mph("trip_distance", minutes),
    }


def with_speed(df: DataFrame) -> DataFrame:
    """Append ``trip_duration_min`` and ``trip_speed_mph`` (see :func:`speed_columns`)."""
    return df.withColumns(speed_columns())


def add_features(clean: DataFrame) -> DataFrame:
    """Append the ten feature columns to clean trips, without the speed filter.

    All ten are one projection, so the plan is analysed once, not per column.
    """
    return clean.withColumns({
        **feature_columns(),
        **speed_columns(),
        "tip_percentage": feat.tip_percentage(),
        "payment_type_name": feat.payment_name(),
    })


def featured_trips(clean: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Clean trips with features, keeping only trips at or under the speed limit."""
    return add_features(clean).where(rules.valid_speed(t))


def speed_check(clean: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Clean trips kept by the speed rule, with the columns that decide it."""
    df = with_speed(clean.select("pickup_datetime", "trip_distance", "trip_duration_minutes"))
    return df.select("pickup_datetime", "trip_distance", "trip_duration_min",
                     "trip_speed_mph").where(rules.valid_speed(t))


def year_months(featured: DataFrame) -> DataFrame:
    """Each pickup year and month present, with its ``YYYY-MM`` label."""
    return (
        featured.select("pickup_year", "pickup_month").distinct()
        .withColumn("year_month", feat.year_month())
        .orderBy("pickup_year", "pickup_month")
    )


def derived_column(clean: DataFrame, source: list[str], name: str) -> DataFrame:
    """One feature of every clean trip next to the columns it derives from."""
    df = add_features(clean) if name not in clean.columns else clean
    return df.select(*[F.col(c) for c in source], F.col(name))
