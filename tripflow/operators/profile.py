"""Profiling raw trip data: files, rows, schema, NULLs, duplicates, partitions.

Every profile is computed by Spark in as few passes as possible: all NULL
counts of a table come from one aggregate, per-file figures from one grouped
aggregate over the file name metadata column, and the duplicate rate from one
grouping on the duplicate key (combined per task, so a key repeated millions
of times costs one row per task in the shuffle). Nothing is collected row by
row; only the schema, which is metadata, is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import ratio2
from ..schema import DUPLICATE_KEY
from ..sources.trips import list_files


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(field: T.StructField) -> Column:
    """True when the value counts as missing: NULL, or NaN in a float or double column."""
    c = F.col(f"`{field.name}`")
    return (c.isNull() | F.isnan(c)) if _is_floating(field.dataType) else c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for each column, same name and order, the count of missing values."""
    return df.agg(*[F.count_if(missing(f)).alias(f.name) for f in df.schema])


def _null_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Per group of ``keys``: rows, then one row per column with its missing count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(f)).alias(f"__n{i}") for i, f in enumerate(df.schema)]
    totals = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__n{i}").alias("null_count"),
        )
        for i, f in enumerate(df.schema)
    ])
    kept = [c for c in totals.columns if not c.startswith("__n")]
    return totals.select(*kept, F.inline(entries)).withColumn(
        "null_pct", ratio2("null_count", "__rows", 100))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, missing count and its percentage of all rows."""
    out = _null_rows(df, [])
    return out.select("column_name", "null_count", "null_pct")


def table_of_path() -> Column:
    """The table a row was read from: its file's name, or that of the table folder around it."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"^.*?/([^/]+)\.parquet(/[^/]*)?$", 1)


def file_null_profile(df: DataFrame, tables: DataFrame | None = None,
                      table_of_file: Column | None = None) -> DataFrame:
    """Per table and column: type, missing count and percentage, in one grouped pass.

    ``df`` is one layout of trip files read together; rows are attributed to
    their table by the file they came from (see :func:`table_of_path`). ``tables`` (column ``table``) lists every
    table expected, so that an empty file still gets its rows, with zero
    counts and NULL percentages.
    """
    if table_of_file is None:
        table_of_file = table_of_path()
    fields = list(df.schema)
    keyed = df.select(*[F.col(f"`{f.name}`") for f in fields], table_of_file.alias("__table"))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(f)).alias(f"__n{i}") for i, f in enumerate(fields)]
    totals = keyed.groupBy("__table").agg(*aggs)
    if tables is not None:
        totals = tables.select(F.col("table").alias("__table")).distinct().join(
            totals, "__table", "left")
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.coalesce(F.col(f"__n{i}"), F.lit(0)).alias("null_count"),
        )
        for i, f in enumerate(fields)
    ])
    rows = F.coalesce(F.col("__rows"), F.lit(0))
    return totals.select(F.col("__table").alias("table"), rows.alias("__rows"),
                         F.inline(entries)).select(
        "table", "position", "column_name", "data_type", "null_count",
        ratio2("null_count", "__rows", 100).alias("null_pct"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row count. All counts run as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per column of each table: position, name, Spark type name, nullability."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for name, schema in tables.items() for i, f in enumerate(schema)]
    return spark.createDataFrame(
        rows, "table string, position int, column_name string, data_type string, nullable boolean")


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as it is read."""
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("partition")
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept independently with ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows, in no set order."""
    return df.limit(n)


def distinct_trips(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One whole input row per duplicate key; NULL matches NULL and NaN matches NaN."""
    return df.dropDuplicates(key or DUPLICATE_KEY)


def duplicate_rate(df: DataFrame, key: list[str] | None = None,
                   rows_name: str = "rows") -> DataFrame:
    """Rows, distinct keys and the percentage of rows that repeat an earlier key.

    Exact: one grouping on the key gives the distinct keys, and the row count
    is the sum of the group sizes, so both come from the same pass.
    """
    groups = df.groupBy(*(key or DUPLICATE_KEY)).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(rows_name),
                        F.count(F.lit(1)).alias("distinct_rows"))
    return totals.select(
        rows_name, "distinct_rows",
        ratio2(f"(`{rows_name}` - distinct_rows)", rows_name, 100)
        .alias("duplicate_pct"),
    )


def duplicate_rate_sampled(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                           key: list[str] | None = None) -> DataFrame:
    """The duplicate rate within a row sample; it misses most pairs, so it understates."""
    return duplicate_rate(sample_rows(df, fraction, seed), key, rows_name="sample_rows")


def file_inventory(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Number and total size of the matching files directly in ``folder``."""
    files = list_files(spark, folder, pattern)
    totals = files.agg(F.count(F.lit(1)).alias("files"),
                       F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
    return totals.select("files", "bytes",
                         ratio2("bytes", f"({1024 ** 3})").alias("gib"))
