"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.session import checkpoint_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table and read back, so that a lost
    executor costs no more than the stage that was running. The shuffle files of
    the write go as soon as the table is complete."""
    path, conf = work_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_not(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, which
    must be narrow; otherwise as it is, for a shuffle join. Count it from a stored table."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
