"""Cutting lineage reliably, and scratch folders in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a fresh
    local folder is used; on a cluster an unset folder is an error, because
    executors cannot share a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: later actions read its stored columns instead of decoding again."""
    return stored(df, "frame")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/orderlake/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage like ``materialize``, but later reads prune columns and push filters down.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_for_now(df: DataFrame, name: str, *parts: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the folder is removed when the ``with`` block ends.

    Whatever is made from the rows must be stored before that. Rows that differ in the columns
    ``parts`` lie in different files, so that a filter on these reads no others.
    """
    spark, folder = df.sparkSession, scratch_folder(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
