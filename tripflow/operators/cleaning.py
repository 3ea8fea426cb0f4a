"""Cleaning raw trips: duration, validation, rule outcomes and failure counts.

All operators here are narrow (no shuffle): they add columns and filter, so
they stream through the scan in one whole-stage-codegen pipeline. Failure
counts are one global aggregate, combined per task before a single-row
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions import rules
from ..functions.rules import DEFAULT, Thresholds
from .enrich import with_speed


def with_duration(raw: DataFrame) -> DataFrame:
    """Append ``trip_duration_minutes``: exact, unrounded, from whole-second times."""
    return raw.withColumn("trip_duration_minutes", feat.duration_minutes())


def trip_duration_exact(raw: DataFrame) -> DataFrame:
    return raw.select("pickup_datetime", "dropoff_datetime",
                      feat.duration_minutes().alias("trip_duration_minutes"))


def keep_rule(raw: DataFrame, name: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Raw rows that pass one cleaning rule, unchanged."""
    if name == "valid_time":
        return with_duration(raw).where(rules.valid_time(t))
    return raw.where(rules.rule(name, t))


def clean_trips(raw: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Rows passing all five cleaning rules, with ``trip_duration_minutes`` appended.

    Repeated rows are kept: cleaning validates values and never deduplicates.
    """
    return with_duration(raw).where(rules.all_cleaning_rules(t))


def rule_outcomes(raw: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Every raw row, all columns, with ``outcome``: the first rule it fails, or ``keep``.

    The speed rule applies only to rows that pass the five cleaning rules, so
    rows labelled ``keep`` are exactly the featured trips.
    """
    df = with_speed(with_duration(raw))
    outcome = None
    for name in rules.RULE_ORDER:
        failed = ~rules.passes(name, t)
        outcome = (F.when(failed, F.lit(name)) if outcome is None
                   else outcome.when(failed, F.lit(name)))
    outcome = outcome.otherwise(F.lit("keep"))
    return df.select(*[F.col(f"`{c}`") for c in raw.columns if c.lower() != "outcome"], outcome.alias("outcome"))


def rule_failure_counts(raw: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per rule, rows checked and rows failed, in one pass over the raw table.

    The five cleaning rules each check every raw row, whatever the others
    say; the speed rule checks the clean rows only.
    """
    df = with_speed(with_duration(raw))
    clean = rules.all_cleaning_rules(t)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(clean).alias("clean_rows")]
    for name in rules.CLEANING_RULES:
        aggs.append(F.count_if(~rules.passes(name, t)).alias(name))
    aggs.append(F.count_if(clean & ~rules.passes("valid_speed", t)).alias("valid_speed"))
    totals = df.agg(*aggs)
    pairs = []
    for name in rules.RULE_ORDER:
        checked = "clean_rows" if name == "valid_speed" else "rows"
        pairs.append(F.struct(F.lit(name).alias("rule"), F.col(checked).alias("checked"),
                              F.col(name).alias("failed")))
    return totals.select(F.inline(F.array(*pairs)))


def rule_failures_by_month(raw: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per pickup year and month and per rule, rows checked and rows failed.

    The month is the raw pickup's own (NULL when the pickup time is missing).
    The five cleaning rules check every raw row of the month; the speed rule
    checks the month's clean rows. One grouped pass; months are few, so the
    shuffle carries one row per month and task.
    """
    df = with_speed(with_duration(raw)).withColumns({
        "pickup_year": F.year(F.to_date("pickup_datetime")),
        "pickup_month": F.month(F.to_date("pickup_datetime")),
    })
    clean = rules.all_cleaning_rules(t)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(clean).alias("clean_rows")]
    for name in rules.CLEANING_RULES:
        aggs.append(F.count_if(~rules.passes(name, t)).alias(name))
    aggs.append(F.count_if(clean & ~rules.passes("valid_speed", t)).alias("valid_speed"))
    totals = df.groupBy("pickup_year", "pickup_month").agg(*aggs)
    pairs = []
    for position, name in enumerate(rules.RULE_ORDER):
        checked = "clean_rows" if name == "valid_speed" else "rows"
        pairs.append(F.struct(F.lit(position).alias("position"), F.lit(name).alias("rule"),
                              F.col(checked).alias("checked"), F.col(name).alias("failed")))
    return (
        totals.select("pickup_year", "pickup_month", F.inline(F.array(*pairs)))
        .orderBy(F.col("pickup_year").asc_nulls_first(), F.col("pickup_month").asc_nulls_first(),
                 "position")
        .drop("position")
    )
