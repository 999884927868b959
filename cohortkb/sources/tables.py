"""Case table sources and sinks: CSV and Parquet readers, the Parquet writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schema of the case export as text: the id is a number, everything else is read as text.
RAW_CASE_SCHEMA = (
    "caseid bigint, sex string, ageofonset string, survivalmonths string, diagnosisyear string, "
    "motorsymptomsscore string, gene string, variant string, onsetsite string, familyhistory string, "
    "progressionrate string, target_estagio_real string"
)


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header row.

    Quoted values may hold the separator, doubled quotes and line breaks (RFC 4180), so
    records can span lines; each file is then parsed by one task, and parallelism comes from
    the number of files. For exports without line breaks inside values, set `multi_line` to
    False: large files are then split among tasks. Empty fields come back NULL; other values keep their spaces. Without
    a schema, types are inferred, which costs an extra pass over the data.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a folder of Parquet parts, every part of it."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Store a table as an unpartitioned Parquet folder, replacing what was there."""
    df.write.mode("overwrite").parquet(path)
