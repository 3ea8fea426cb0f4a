"""Writing stage tables and report files.

Stage tables are Parquet directories replaced on every run (Spark's default
commit protocol writes a success marker, so a failed write is detectable).
Reports are small, bounded aggregates; each is written as one CSV file with a
header, rows in report order and measures as plain decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, files: int | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    ``files`` caps the number of output files with a shuffle-free
    ``coalesce``; by default every task writes its own file, so the write
    keeps the full parallelism of the job that produces it.
    """
    if files is not None:
        df = df.coalesce(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written_count(spark: SparkSession, path: str) -> int:
    """Row count of a written table, read back from storage (footers only)."""
    return spark.read.parquet(path).count()


def plain_decimal(col: Column, scale: int = 10) -> Column:
    """A double as a plain decimal string: no exponent, no trailing zeros, one decimal at least.

    ``5036877204.83`` stays ``5036877204.83`` (Spark's own text form would be
    ``5.03687720483E9``) and ``12.90`` becomes ``12.9``.
    """
    text = col.try_cast(f"decimal(38,{scale})").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", ".0")


def as_csv_text(df: DataFrame) -> DataFrame:
    """Floating-point columns of a report rendered as plain decimals."""
    cols = []
    for field in df.schema:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_decimal(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> None:
    """Write a report as a single CSV file with a header, replacing earlier output.

    Spark writes it as one part file inside the directory ``path``. Reports
    are bounded aggregates, so one partition holds them; the rows are sorted
    within it to keep the report order. Text is kept exactly: fields with a
    comma or quote are quoted, quotes doubled, leading and trailing blanks kept.
    """
    out = as_csv_text(df).coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (out.write.mode("overwrite")
     .option("header", "true")
     .option("escape", '"')                       # a quote inside a field is doubled
     .option("ignoreLeadingWhiteSpace", "false")  # text is written exactly, blanks kept
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
