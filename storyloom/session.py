"""Session helpers: the shared checkpoint folder and sizing of broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be shipped whole to every
# task.  Lookup tables here are word lists, centroid tables and cluster
# statistics; above this bound the callers fall back to shuffle joins.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach.  Only when the setting
    is absent and Spark runs in local mode (tests, notebooks) is a fresh
    private folder made and registered, so no job ever writes to a
    machine-local folder on a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder"
        )
    path = tempfile.mkdtemp(prefix="storyloom-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for ``name``."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job stores its tables when the caller names no folder.

    ``storyloom.output.dir`` wins when set; otherwise the job writes into a
    fresh folder below the shared checkpoint folder.
    """
    base = spark.conf.get("storyloom.output.dir", None)
    if base:
        return os.path.join(base, name)
    return scratch_path(spark, name)


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted, not estimated)."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the row count of ``df``."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row.

    The row is shipped to every task by a broadcast hash join on a constant
    key, so ``df`` is never shuffled; ``one_row`` must come from a global
    aggregation and so holds exactly one row.
    """
    key = "_attach_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
        .drop(key)
    )


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Deal rows over all cores where the scan has fewer partitions, as one small file does.

    Larger inputs come in enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)
