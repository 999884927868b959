"""Session helpers: the shared work folder and table loading by name."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (`spark.checkpoint.dir`). When the session names none, a local run gets
    a fresh local folder as its checkpoint folder; on a cluster this is an error, since executors
    could not share such a folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="cohortkb-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table below a data folder."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named Parquet table below a data folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows by `cols` over at least as many partitions as the cluster has cores.

    Used before Python-heavy steps (chunking, embedding), whose input may arrive in a few large
    partitions. An explicit partition count keeps adaptive execution from merging the
    partitions back into a few tasks. The count comes from the settings, so planning runs no job.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder below the shared root and read them back.

    What follows doesn't compute them again, and a lost executor costs nothing.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
