"""Reading the zone lookup.

The lookup is small and fixed (one row per zone id). It is normally kept as a
quoted CSV with a header; an already-parsed Parquet copy is read the same way.
Text is kept exactly as stored: the literal strings ``N/A`` and ``Unknown``
are zone values, never NULL, and only an empty CSV field is NULL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schema import ZONE_SCHEMA

log = logging.getLogger(__name__)


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


def read_zones(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame | None:
    """The zone lookup with its declared schema, or ``None`` when there is none.

    ``fmt`` is ``"csv"`` or ``"parquet"``; by default it follows the file
    extension. A missing lookup is not an error: callers skip the zone reports.
    """
    if path is None:
        return None
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    try:
        if fmt == "csv":
            df = (
                spark.read.schema(ZONE_SCHEMA)
                .option("header", "true")
                .option("quote", '"')
                .option("escape", '"')
                .option("mode", "FAILFAST")
                .csv(path)
            )
        else:
            df = spark.read.schema(ZONE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            log.warning("zone lookup %s not found; zone reports are skipped", path)
            return None
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA])
