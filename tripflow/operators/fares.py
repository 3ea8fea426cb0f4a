"""What a trip should cost, learnt from earlier trips' fares, distances and times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: A rate code with fewer trips than this is priced like all trips together.
LEAST_TRIPS = 30
#: After a first fit, charges further from it than this many dollars and this share of it teach no more.
ODD_DOLLARS, ODD_SHARE = 5.0, 0.25
X, Z, Y = "trip_distance", "trip_duration_min", "fare_amount"
TRIP = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "RatecodeID", X, Y]


def _plane(keys: list[str], trips: DataFrame) -> DataFrame:
    """The least-squares plane of fares over miles and minutes, for each value of ``keys``."""
    means = {f"mean_{name}": F.avg(c) for name, c in (("x", X), ("z", Z), ("y", Y))}
    spread = {"xx": F.var_pop(X), "zz": F.var_pop(Z), "xz": F.covar_pop(X, Z), "xy": F.covar_pop(X, Y), "zy": F.covar_pop(Z, Y)}
    found = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), *[c.alias(name) for name, c in (means | spread).items()])
    # Where miles and minutes rise together or not at all, the fare is flat or follows miles alone.
    flat = F.expr("xx * zz - xz * xz <= 1e-9 * xx * zz")
    mile = F.when(F.expr("xx <= 1e-9"), 0.0).when(flat, F.expr("xy / nullif(xx, 0)")).otherwise(F.expr("(xy * zz - zy * xz) / nullif(xx * zz - xz * xz, 0)"))
    minute = F.when(F.expr("xx <= 1e-9") | flat, 0.0).otherwise(F.expr("(zy * xx - xy * xz) / nullif(xx * zz - xz * xz, 0)"))
    return found.select(*keys, "trips", mile.alias("mile"), minute.alias("minute"), "mean_x", "mean_z", "mean_y").selectExpr(
        *keys, "trips", "mile", "minute", "mean_y - mile * mean_x - minute * mean_z AS base")


def fit_fares(earlier: DataFrame) -> DataFrame:
    """One row per rate code, and one with ``every`` true for all trips together: ``base``, ``mile`` and ``minute`` in dollars.

    The fit is made twice, the second time without charges far from the first, so a
    few wrong charges don't move it.
    """
    def fit(trips: DataFrame) -> DataFrame:
        codes = _plane(["RatecodeID"], trips).where(F.col("trips") >= LEAST_TRIPS).withColumn("every", F.lit(False))
        every = _plane([], trips).where("trips > 0").select(F.lit(None).cast("bigint").alias("RatecodeID"), "trips", "mile", "minute", "base", F.lit(True).alias("every"))
        return materialize(codes.unionByName(every))

    usual = _priced(earlier, fit(earlier))
    off = F.abs(F.col(Y) - F.col("expected_fare"))
    return fit(usual.where((off <= ODD_DOLLARS) | (off <= F.col("expected_fare") * ODD_SHARE)).drop("expected_fare"))


def _priced(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """``trips`` with ``expected_fare`` in dollars and cents."""
    general = fares.where("every").first()  # None if there is nothing to learn from
    terms = {name: F.coalesce(F.col(f"own.{name}"), F.lit(general[name] if general else 0.0)) for name in ("base", "mile", "minute")}
    own = fares.where("NOT every").select(F.col("RatecodeID").alias("code"), F.struct("base", "mile", "minute").alias("own"))
    price = terms["base"] + terms["mile"] * F.col(X) + terms["minute"] * F.col(Z)
    # Nearly all trips have one rate code: dealt out by code, one task would read them all.
    found = trips.join(F.broadcast(own), F.col("RatecodeID").eqNullSafe(F.col("code")), "left")
    return found.withColumn("expected_fare", F.round(F.greatest(price, F.lit(0.0)), 2)).drop("code", "own")


def estimate_fares(featured: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips picked up from ``start`` up to ``end``, with the fare charged and ``expected_fare``.

    The estimate follows miles and minutes by rate code, as learnt from all trips before
    ``start``; rare, new and NULL codes are priced like all trips. No amount of the trip itself
    changes it. It is never negative, and 0 if there are no earlier trips.
    """
    at = F.col("pickup_datetime")
    fares = fit_fares(featured.where(at < F.lit(start).cast("timestamp_ntz")).select("RatecodeID", X, Z, Y))
    period = featured.where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))
    return _priced(period.select(*TRIP, Z), fares).select(*TRIP, "expected_fare")


def fare_errors(estimates: DataFrame, featured: DataFrame, start: dt.datetime) -> DataFrame:
    """``trips``, and the mean absolute error of the estimates and of the median of earlier fares."""
    usual = featured.where(F.col("pickup_datetime") < F.lit(start).cast("timestamp_ntz")).agg(F.median(Y)).first()[0]
    return estimates.agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.abs(F.col(Y) - F.col("expected_fare"))).alias("mean_error"),
        F.avg(F.abs(F.col(Y) - F.lit(usual).cast("double"))).alias("naive_mean_error"))
