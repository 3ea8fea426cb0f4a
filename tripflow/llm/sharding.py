"""Sharding: cut a corpus into shards of near equal bytes by sampled splitters.

Records are ordered by a key that starts with the checksum of their text, so
equal texts lie side by side, and ends with a hash of their id, so that even a
text held by a third of all records can be cut. A size-weighted sample of keys
gives quantile boundaries; the records between two boundaries form a range.
Ranges that turn out overfull are divided again. Exact range sizes, added up in
order, then place every record in its shard and slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import materialize

KEY_BITS = 31
#: Records of one range that a task sorts at a time, on average.
RANGE_ROWS = 1_000_000
#: Ranges for each shard at least, and sampled keys for each range.
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 25


def shard_key(text: Column, record_id: Column) -> Column:
    """The checksum of the text above a hash of the id, as one non-negative long."""
    low = F.xxhash64(record_id).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    return F.shiftleft(F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")), KEY_BITS).bitwiseOR(low)


def _weighted_quantiles(keys: np.ndarray, copies: np.ndarray, ranges: int) -> np.ndarray:
    order = np.argsort(keys)
    keys, reached = keys[order], np.cumsum(copies[order])
    cuts = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)
    return np.unique(keys[cuts])


def shard_by_bytes(records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``key`` names a non-null long column to order by, ``size`` a positive long
    column. Shard sizes differ by about one record at most. Every row is placed,
    repeated rows too; rows that tie in key and size take their slots in any
    order. Columns already named ``shard`` or ``slot`` are replaced. Pass a table
    that is cheap to read, as it is read four times. An empty table stays empty.
    The driver holds the sampled keys: 25 for each range of a million records.
    """
    records = records.drop("shard", "slot")
    rows, total = records.agg(F.count("*"), F.sum(size)).first()
    if not rows:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = shards * max(RANGES_PER_SHARD, -(-rows // (shards * RANGE_ROWS)))
    draws = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64(F.lit("draw"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    sample = (
        records.select(F.col(key).alias("k"), F.floor(F.col(size) * (draws / total) + chance).alias("n"))
        .where("n > 0").toPandas()
    )
    bounds = _weighted_quantiles(sample.k.to_numpy(), sample.n.to_numpy(), ranges) if len(sample) else np.zeros(0, "int64")

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="left").astype("int32"))

    # Input columns travel as one, so that none can clash with a column made here.
    ranged = materialize(records.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(size).alias("size"), range_of(key).alias("range")))
    filled = {r: b for r, b in ranged.groupBy("range").agg(F.sum("size")).collect()}
    # An overfull range is cut into parts of its own, each about as large as a range should be.
    parts = [max(1, round(filled.get(r, 0) * ranges / total)) for r in range(len(bounds) + 1)]
    part_count = F.element_at(F.lit(parts) if len(parts) > 1 else F.array(F.lit(parts[0])), F.col("range") + 1)
    ranged = ranged.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), F.col("key")), part_count).cast("int"))
    spark = records.sparkSession
    starts, before = [], 0
    for r, p, b in sorted(map(tuple, ranged.groupBy("range", "part").agg(F.sum("size")).collect())):
        starts.append((r, p, before))
        before += b
    starts = spark.createDataFrame(starts, "range int, part int, start long")

    in_part = Window.partitionBy("range", "part").orderBy("key", "size")
    middle = F.col("start") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = materialize(
        ranged.join(F.broadcast(starts), ["range", "part"])
        .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("key", "size")))
    )
    first, taken = [], {}
    for r, p, s, n in sorted(map(tuple, placed.groupBy("range", "part", "shard").count().collect())):
        first.append((r, p, s, taken.get(s, 0)))
        taken[s] = taken.get(s, 0) + n
    first = spark.createDataFrame(first, "range int, part int, shard int, first long")
    return (
        placed.join(F.broadcast(first), ["range", "part", "shard"])
        .select("row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )


def write_shards(records: DataFrame, path: str) -> None:
    """Write sharded records to ``path``, one folder for each shard, each in slot order.

    Fails if ``path`` exists.
    """
    records.repartition("shard", F.floor(F.col("slot") / RANGE_ROWS)).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
