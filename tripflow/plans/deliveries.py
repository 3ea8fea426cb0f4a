"""A trip store filled by monthly deliveries, in which corrected editions replace earlier ones.

A delivery is all rows of one month and edition. Its clean, enriched trips are
stored in a folder of their own, and a ledger notes the delivery and its rows once
they are written. Readers take each month's highest edition by the ledger. So loading in any
order, or again, gives the same table; a load that fails changes nothing that is
read; and a month whose latest edition has no valid trip is empty.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, enrich
from ..schema import RAW_TRIP_SCHEMA
from ..session import materialize
from ..sources.trips import normalize_columns, trip_tables

log = logging.getLogger(__name__)

#: Folders of the store: the month as YYYYMM, 0 if unknown, and the edition.
PLACE = ["store_month", "store_edition"]
LEDGER = "store_month int, store_edition bigint, rows bigint"


def in_feed_types(df: DataFrame) -> DataFrame:
    """``df`` with all its columns in order; those of the trip feed get their declared names and types."""
    declared = {f.name.lower(): f for f in RAW_TRIP_SCHEMA}
    cols = []
    for field in normalize_columns(df).schema:
        known = declared.get(field.name.lower())
        if known is None or known.dataType == field.dataType:
            cols.append(f"`{field.name}`" + (f" AS `{known.name}`" if known else ""))
        else:
            cols.append(f"try_cast(`{field.name}` AS {known.dataType.simpleString()}) AS `{known.name}`")
    return normalize_columns(df).selectExpr(*cols)


class DeliveryStore:
    """Clean, enriched trips by delivery, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.trips_path, self.ledger_path = f"{root}/trips", f"{root}/ledger"

    def ledger(self) -> DataFrame:
        """``store_month``, ``store_edition`` and ``rows`` of every delivery loaded."""
        if not trip_tables(self.spark, self.ledger_path, "store_month=*"):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path)

    def load(self, deliveries: DataFrame, files: int | None = None) -> int:
        """Store one or more deliveries; returns the trips written.

        ``deliveries`` has ``delivery_month`` and ``edition`` beside the trip columns. Of a
        month's editions in it the highest is stored. ``files`` is the most files a
        delivery's trips are written to; by default each task writes its own.
        """
        placed = in_feed_types(deliveries).withColumns({
            "store_month": F.coalesce(F.year("delivery_month") * 100 + F.month("delivery_month"), F.lit(0)),
            "store_edition": F.coalesce(F.col("edition").cast("bigint"), F.lit(0))})
        latest = materialize(placed.groupBy("store_month").agg(F.max("store_edition").alias("store_edition")))
        valid = enrich.featured_trips(cleaning.clean_trips(placed.join(F.broadcast(latest), PLACE, "left_semi")))
        if files is not None:
            rest = [c for c in valid.columns if c not in PLACE]
            valid = valid.repartition(*PLACE, F.pmod(F.xxhash64(*rest), F.lit(files)))
        self._replace(valid, self.trips_path)
        written = self._trips().join(F.broadcast(latest), PLACE, "left_semi").groupBy(*PLACE).agg(F.count(F.lit(1)).alias("rows")) \
            if trip_tables(self.spark, self.trips_path, "store_month=*") else self.spark.createDataFrame([], LEDGER)
        noted = materialize(latest.join(written, PLACE, "left").select(*PLACE, F.coalesce("rows", F.lit(0)).alias("rows")))
        self._replace(noted.coalesce(1), self.ledger_path)
        rows = 0
        for r in noted.orderBy(*PLACE).collect():
            log.info("delivery %s, edition %s: %d trips stored", r.store_month, r.store_edition, r.rows)
            rows += r.rows
        return rows

    def _trips(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.trips_path)

    @staticmethod
    def _replace(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(path)

    def trips(self) -> DataFrame:
        """The trips of each month's highest edition, with every column that was delivered."""
        latest = self.ledger().groupBy("store_month").agg(F.max_by(F.struct("store_edition", "rows"), "store_edition").alias("latest")) \
            .where("latest.rows > 0").select("store_month", "latest.store_edition")
        return self._trips().join(F.broadcast(latest), PLACE, "left_semi").drop(*PLACE)


def list_delivery_corrections(deliveries: DataFrame) -> DataFrame:
    """The records that each corrected edition of a month added to and removed from the edition before it.

    Records are equal if all their columns are, NULL and NaN included; repeats count. An added
    record stands for one step up and a removed one for one step down, so equal records
    cancel out per task before any is shuffled. Months with a single edition drop out at once.
    """
    own = [c for c in deliveries.columns if c not in ("delivery_month", "edition")]
    month = F.trunc(F.col("delivery_month").cast("date"), "month").alias("delivery_month")
    records = deliveries.select(month, *[c for c in deliveries.columns if c != "delivery_month"])
    by = Window.partitionBy("delivery_month").orderBy("edition")
    editions = records.select("delivery_month", "edition").distinct().withColumns({"lower": F.lag("edition").over(by), "higher": F.lead("edition").over(by)})
    steps = editions.selectExpr("delivery_month", "edition", "stack(2, if(lower IS NULL, NULL, edition), 1, higher, -1) AS (corrected, step)").where("corrected IS NOT NULL")
    changed = records.join(steps, ["delivery_month", "edition"]).groupBy("delivery_month", "corrected", *own).agg(F.sum("step").alias("steps")).where("steps <> 0")
    return changed.select("delivery_month", F.col("corrected").alias("edition"), F.when(F.col("steps") > 0, "added").otherwise("removed").alias("change"), *own,
                          F.explode(F.sequence(F.lit(1), F.abs("steps").cast("int"))).alias("repeat")).drop("repeat")
