"""Session helpers: building a session and choosing where jobs write.

Jobs that write tables, checkpoints or streaming state need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Without that setting it is a folder in the session's SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tripflow",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on, wall-clock UTC, and no UI.

    ``checkpoint_dir`` holds only where the configuration names no folder yet.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir and not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    That is ``spark.checkpoint.dir``; a session without it uses a folder in its
    SQL warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small ``df`` once and keep it in the shared checkpoint folder.

    Used for aggregates that feed several outputs: each output reads the
    checkpoint instead of scanning the trips again, and the lineage is cut, so
    a lost executor does not recompute the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
