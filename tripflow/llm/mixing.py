"""Mixing sources to target weights by systematic sampling.

Every document of a source is due the same expected number of copies, its
source's target over its source's size. Documents stand in a line by size; the
running sum of expected copies, shifted by one random offset for the source,
gives a document one copy for each whole number that it crosses. Standing by
size makes the sample take its share of short and long documents alike.

A source's line is cut into slices by size and a hash of the id, so that no
task sorts a whole source; slice counts give each slice its place in the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Size bands for each doubling of the size, slices by hash in each band at least, and rows that a slice may hold.
BANDS, SLICES, SLICE_ROWS = 8, 16, 4_000_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. Together
    they get ``share`` times all sizes; no target passes ``most`` times its
    source's size, and what is above goes to the others by weight.

    In ascending order of ``most`` * size / weight the capped sources come
    first, so one pass finds the common level of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def sample_mix(docs: DataFrame, size: str, source: str, doc_id: str, weights: list[float],
               share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    ``size`` is a non-null long column. Nulls are a source of their own. Copies
    lie between 0 and ``most`` rounded up; a source without words gets none. The
    same rows give the same copies again; of rows that tie in size and id, any
    may be the one taken more often. Columns named like the new ones are
    replaced. ``docs`` is read four times. An empty table stays empty.
    """
    docs = docs.drop("source_size", "target", "copies")
    # Input columns travel as one, so that none can clash with a column made here.
    named = docs.select(
        F.struct("*").alias("row"), F.col(size).alias("size"), F.col(doc_id).alias("id"),
        F.col(source).isNull().alias("unnamed"),
        F.coalesce(F.col(source), F.lit("")).alias("name"),
        F.floor(F.log2(F.col(size) + 1) * BANDS).alias("band"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(max(SLICES, docs.count() // SLICE_ROWS))).alias("slice"),
    )
    line = ["unnamed", "name", "band", "slice"]
    slices = named.groupBy(*line).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    sizes = slices.groupBy("unnamed", "name").agg(F.sum("words").alias("source_size"))
    targets = source_targets(
        sizes.select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size"), weights, share, most)
    targets = targets.select(
        F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target")
    before = Window.partitionBy("unnamed", "name").orderBy(F.desc("band"), "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .join(targets, ["unnamed", "name"]).drop("rows", "words")
    )
    place = F.col("start") + F.row_number().over(Window.partitionBy(*line).orderBy(F.desc("size"), "id"))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("unnamed"), F.col("name")), F.lit(1 << 30)) / (1 << 30)
    return (
        named.join(starts, line).withColumn("place", place)
        .withColumn("copies", F.floor(F.col("place") * due + offset) - F.floor((F.col("place") - 1) * due + offset))
        .select("row.*", "source_size", "target", "copies")
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with ``size``, its number of words, computed once."""
    return materialize(docs.withColumn("size", word_count(F.col(text))).drop(text))


def mix_documents(docs: DataFrame, weights: list[float], doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``sample_mix`` takes it, with its columns.

    Rows that share an id are taken equally often, as the most taken of them.
    """
    sized = measured(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text")))
    taken = sample_mix(sized, "size", "source", "doc_id", weights).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id")).join(taken, F.col("id").eqNullSafe(F.col("doc_id"))) \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
