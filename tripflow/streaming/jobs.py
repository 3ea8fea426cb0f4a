"""Structured Streaming versions of the cleaning, enrichment and report jobs.

Raw trip files are read as they arrive, with declared schemas (never
inferred), up to a given size per micro-batch for each layout; each layout is a file
stream of its own, and the streams are combined with ``unionByName`` after
being brought to the unified raw layout.

* Cleaned and featured trips go to a Parquet file sink: its commit log and
  the query checkpoint make every batch land exactly once, also when the job
  is stopped and restarted at any point.
* Hourly demand and the overall metrics are streaming aggregations of exact
  totals (counts and sums in 1/10000 units) kept in the state store. No watermark is
  set, so a late trip still counts in the hour of its own pickup; the state
  holds one row per hour, so it stays small. After each batch the complete
  result is written with ``foreachBatch`` to one of a few folders in turn, and
  readers take the latest finished one; a replayed batch writes its folder again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning, enrich
from ..operators.reports import (HOURLY_ANALYSIS, OVERALL_METRICS, Report, finish, partial_aggs,
                                 run_report, with_units)
from ..schema import CLEAN_TRIP_SCHEMA, FEATURED_TRIP_SCHEMA, TRIP_LAYOUTS
from ..sources.trips import read_stored_trips, to_raw_layout, trip_tables


# Trip files taken in one micro-batch of a layout, by size: a backlog fills the cluster.
BATCH_BYTES = 64 << 30
# Published results kept at a time, and the column that says which batch one is from.
RESULT_SLOTS = 4
BATCH = "result_batch"
# A pattern of file names and the files' layout, by name or as a schema.
Source = tuple[str, str | T.StructType]


def raw_trip_stream(spark: SparkSession, folder: str, sources: Sequence[Source],
                    bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw trips in the unified layout; columns outside it follow.

    ``sources`` lists ``(file name pattern, layout)`` pairs, the layout being
    a key of :data:`tripflow.schema.TRIP_LAYOUTS` or the files' own schema.
    A stream reads only the columns that its layout names.
    """
    streams = []
    for pattern, layout in sources:
        stream = (
            spark.readStream.schema(TRIP_LAYOUTS[layout] if isinstance(layout, str) else layout)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{folder}/{{{pattern}}}")  # braces make a plain name a pattern too, as a stream needs
        )
        streams.append(to_raw_layout(stream))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_to_table(df: DataFrame, table_path: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clean_trips(spark: SparkSession, folder: str, sources: Sequence[Source],
                       table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean arriving raw trips and append them to the clean table.

    With ``once`` the query processes what has arrived and stops; otherwise
    it keeps running. Either way a restart resumes from the checkpoint.
    """
    stream = cleaning.clean_trips(raw_trip_stream(spark, folder, sources))
    query = _append_to_table(stream, table_path, checkpoint, once)
    if once:
        _run(query)
    return query


def stream_featured_trips(spark: SparkSession, folder: str, sources: Sequence[Source],
                          table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean, enrich and speed-filter arriving raw trips; append to the featured table."""
    stream = enrich.featured_trips(cleaning.clean_trips(raw_trip_stream(spark, folder, sources)))
    query = _append_to_table(stream, table_path, checkpoint, once)
    if once:
        _run(query)
    return query


def _running_report(spark: SparkSession, folder: str, sources: Sequence[Source],
                    report: Report, result_path: str, checkpoint: str, once: bool) -> StreamingQuery:
    featured = enrich.featured_trips(cleaning.clean_trips(raw_trip_stream(spark, folder, sources)))
    keys = list(report.keys)
    totals = with_units(featured, keys, report.sources).groupBy(*keys).agg(
        *partial_aggs(report.sources))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch, report, ordered=False).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        result.coalesce(1).write.mode("overwrite").parquet(f"{result_path}/slot={batch_id % RESULT_SLOTS}")

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        _run(query)
    return query


def stream_hourly_demand(spark: SparkSession, folder: str, sources: Sequence[Source],
                         result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the hourly demand and revenue report current as raw trips arrive."""
    return _running_report(spark, folder, sources, HOURLY_ANALYSIS, result_path, checkpoint, once)


def stream_overall_metrics(spark: SparkSession, folder: str, sources: Sequence[Source],
                           result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the one-row overall metrics current as raw trips arrive."""
    return _running_report(spark, folder, sources, OVERALL_METRICS, result_path, checkpoint, once)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table a stream appended to; empty before the first batch."""
    return read_stored_trips(spark, path, CLEAN_TRIP_SCHEMA)


def read_featured_table(spark: SparkSession, path: str) -> DataFrame:
    """The featured table a stream appended to; empty before the first batch."""
    return read_stored_trips(spark, path, FEATURED_TRIP_SCHEMA)


def read_report(spark: SparkSession, path: str, report: Report) -> DataFrame:
    """The report a running aggregation published; before any trip, the report of no trips."""
    empty = run_report(spark.createDataFrame([], FEATURED_TRIP_SCHEMA), report)
    slots = [slot for slot in trip_tables(spark, path, "slot=*") if trip_tables(spark, slot, "_SUCCESS")]
    if not slots:
        return empty
    stored = spark.read.schema(T.StructType([*empty.schema, T.StructField(BATCH, T.LongType())])).parquet(*slots)
    latest = stored.agg(F.max(BATCH)).first()[0]
    df = stored.where(F.col(BATCH) == latest).drop(BATCH)
    return df.orderBy(*report.order_columns()) if report.order else df
