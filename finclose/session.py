"""Session settings and lineage helpers for close jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings the close jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "finclose", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


# Folders of a partitioned table that a task fills side by side. With more it sorts the rest.
OPEN_FOLDERS = 60
_OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` with a folder for each value of ``columns``; only folders that ``df`` has
    rows for are overwritten. Rows go straight to their folder: a task would otherwise sort
    all of its rows first, which spills when there are many."""
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FOLDERS)
    conf.set(_OPEN_FOLDERS, OPEN_FOLDERS)
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    finally:
        conf.set(_OPEN_FOLDERS, before)


def cut_lineage(df: DataFrame, name: str = "stage", partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder,
    when one is set, and continue from the written table.

    The table survives the loss of executors and, unlike an RDD checkpoint, is
    written in one pass and read back with column pruning and statistics. With
    ``partition_by`` it has a folder for each value; every task writes its own rows
    there, so that they aren't shuffled once more.
    Without a checkpoint folder the plan is returned unchanged and Spark
    recomputes from lineage.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base is None:
        return df
    path = f"{base.rstrip('/')}/finclose-stages/{name}-{uuid.uuid4().hex}"
    if partition_by:
        write_partitioned(df, path, [partition_by])
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
