"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkb.session import new_work_dir


def saved(df: DataFrame, name: str, compression: str = "snappy", group_bytes: int | None = None) -> DataFrame:
    """Write a DataFrame to a new folder of the shared work folder and read it back.

    Cuts the lineage and survives lost executors; what follows reads only the columns it needs.
    Readers and writers hold a whole row group in memory; for rows of megabytes, `group_bytes` keeps it to
    about that size instead of a hundred rows or more.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    writer = df.write.option("compression", compression)
    if group_bytes:
        writer = writer.option("parquet.block.size", group_bytes).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
