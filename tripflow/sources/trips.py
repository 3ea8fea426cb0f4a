"""Reading the raw trip feed.

The feed is a folder of Parquet tables, one or more per month; a table is a
file or a folder of part files. Tables of different layouts (see
:mod:`tripflow.schema`) cannot be read in one scan: Spark refuses to read a
bigint column as double or the other way round. If all tables agree, one scan
of the folder reads them; else each layout is scanned on its own, brought to
the unified raw layout, and the scans are combined with ``unionByName``. That
stays a single narrow stage: no shuffle, and filters and column pruning still
reach each Parquet scan.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..schema import RAW_TRIP_SCHEMA, TIMESTAMP_ALIASES

log = logging.getLogger(__name__)

# Footers read at the same time when tables of several layouts share a folder.
FOOTER_THREADS = 16
# Marks a column that no table of the feed holds.
ABSENT = "absent"


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, the same for every spelling of one place."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", files.resolvePath(place).toString() if files.exists(place) else files.makeQualified(place).toString())


def trip_tables(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> list[str]:
    """Paths of the tables directly in ``folder`` whose name matches ``pattern``, sorted.

    A table is a file or a folder of part files. ``folder`` may itself be a
    single file. Only the names reach the driver. Nothing found gives no paths.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    if files.getFileStatus(place).isFile():
        return [folder]
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(place, pattern))
    return sorted(status.getPath().toString() for status in found)


def list_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """The Parquet files of the tables that :func:`trip_tables` finds.

    Returns ``path, name, length, modified`` without reading any file content: the
    listing runs through Spark's ``binaryFile`` source with the content column
    pruned.
    """
    tables = trip_tables(spark, folder, pattern)
    if not tables:
        return spark.createDataFrame([], "path string, name string, length bigint, modified timestamp")
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(tables).select(
        "path", F.regexp_extract("path", r"([^/]*)$", 1).alias("name"), "length", F.col("modificationTime").alias("modified"))


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename old column names to new ones where the old exists and the new does not."""
    aliases = TIMESTAMP_ALIASES if aliases is None else aliases
    present = {c.lower(): c for c in df.columns}
    renames = {present[old.lower()]: new for old, new in aliases.items() if old.lower() in present and new.lower() not in present}
    return df.withColumnsRenamed(renames) if renames else df


def to_raw_layout(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Bring one layout to the unified raw table.

    Columns are matched without regard to case, renamed, cast where the type
    differs (``try_cast``: a value that does not fit, or NaN into an integer,
    becomes NULL rather than failing the job), filled with NULL where missing,
    and put in the unified order. Columns outside the unified table follow.
    """
    df = normalize_columns(df)
    present = {f.name.lower(): f for f in df.schema}
    cols: list[str] = []
    for field in schema:
        name, target = field.name, field.dataType.simpleString()
        own = present.pop(name.lower(), None)
        if own is None:
            cols.append(f"CAST(NULL AS {target}) AS `{name}`")
        elif own.dataType == field.dataType:
            cols.append(f"`{own.name}` AS `{name}`")
        else:
            cols.append(f"try_cast(`{own.name}` AS {target}) AS `{name}`")
    return df.selectExpr(*cols, *[f"`{f.name}`" for f in present.values()])


def layout_groups(spark: SparkSession, folder: str,
                  pattern: str = "*.parquet") -> list[tuple[T.StructType, list[str]]]:
    """The matching tables of ``folder`` grouped by layout, each with the schema that reads it.

    One merged read of all footers suffices if they agree. If types conflict, or
    both spellings of a timestamp occur, each table's schema is read instead,
    many at a time. A folder that is missing or holds no match is an error.
    """
    tables = trip_tables(spark, folder, pattern)
    if not tables:
        raise FileNotFoundError(f"no trip table {pattern} in {folder}")

    def schema_of(paths: Sequence[str]) -> T.StructType:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema

    try:
        schema = schema_of(tables)
        names = {n.lower() for n in schema.fieldNames()}
        if len(tables) == 1 or not any(old.lower() in names and new.lower() in names for old, new in TIMESTAMP_ALIASES.items()):
            return [(schema, tables)]
    except Exception as err:
        if len(tables) == 1 or "MERGE" not in str(err).upper():
            raise
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        for path, schema in zip(tables, pool.map(lambda t: schema_of([t]), tables)):
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(groups.values())


def read_layouts(spark: SparkSession, groups: Iterable[tuple[T.StructType | None, Sequence[str]]],
                 schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Scan each group of tables with its own schema and combine them in the unified layout."""
    parts, held = [], set()
    for group_schema, paths in groups:
        stored = (spark.read.schema(group_schema) if group_schema is not None else spark.read).parquet(*paths)
        held |= {c.lower() for c in normalize_columns(stored).columns}
        parts.append(to_raw_layout(stored, schema))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    for field in schema:
        if field.name.lower() not in held:
            out = out.withMetadata(field.name, {ABSENT: True})
    return out


def holds(trips: DataFrame, column: str) -> bool:
    """Whether the feed behind ``trips`` has ``column``, and not only NULLs in its place."""
    return column in trips.columns and ABSENT not in trips.schema[column].metadata


def read_raw_trips(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Every raw trip table in ``folder`` as one table in the unified raw layout.

    One output row per input row: nothing is dropped, corrected or
    deduplicated. Files whose name does not match ``pattern`` (by default,
    does not end in ``.parquet``) are ignored.
    """
    groups = layout_groups(spark, folder, pattern)
    log.info("raw trips: %d tables in %d layouts under %s", sum(len(p) for _, p in groups), len(groups), folder)
    return read_layouts(spark, groups)


def read_stored_trips(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A trip table that a job wrote: the columns of ``schema``, then all others that any of its files holds.

    Empty if nothing was written yet.
    """
    if not trip_tables(spark, path, "*"):
        return spark.createDataFrame([], schema)
    known = {name.lower() for name in schema.fieldNames()}
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as err:
        if "infer schema" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    whole = T.StructType([*schema, *[field for field in stored if field.name.lower() not in known]])
    return spark.read.schema(whole).parquet(path).select(*[f"`{name}`" for name in whole.fieldNames()])


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """One trip table (file or folder) as stored, with its own column names and types."""
    return spark.read.parquet(path)
