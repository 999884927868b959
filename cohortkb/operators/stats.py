"""Table profile and the case statistics the assistant may quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AGE = "ageofonset"
SURVIVAL = "survivalmonths"


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, short type name and the table's row count.

    The count is one global aggregation; the schema rows are literals unpacked with `inline`,
    so no join is needed.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n_rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(rows))


def _no_nan(c: str) -> F.Column:
    """NaN counts as missing, as pandas skips it; integers pass unchanged."""
    col = F.col(c)
    return F.when(~F.isnan(col), col)


def summary_aggregates(approx_median: bool = False, accuracy: int = 10000) -> list[F.Column]:
    """Case count; min, max, mean and median of onset age; mean survival.

    The exact median keeps a count per distinct value (ages have few), merged map-side.
    The approximate one is a quantile sketch whose rank error is at most 1/accuracy.
    """
    age = _no_nan(AGE)
    if approx_median:
        median = F.percentile_approx(age, 0.5, accuracy).cast("double")
    else:
        median = F.median(age).cast("double")
    return [
        F.count(F.lit(1)).alias("n_cases"),
        F.min(age).alias("age_min"),
        F.max(age).alias("age_max"),
        F.avg(age).alias("age_mean"),
        median.alias("age_median"),
        F.avg(_no_nan(SURVIVAL)).alias("survival_mean"),
    ]


def summary_stats(df: DataFrame, approx_median: bool = False) -> DataFrame:
    """One row of case statistics over the whole table."""
    for c in (AGE, SURVIVAL):
        if c not in df.columns:
            raise ValueError(f"required column '{c}' is absent")
    return df.agg(*summary_aggregates(approx_median))


def summary_stats_by(df: DataFrame, key: str, approx_median: bool = False) -> DataFrame:
    """Case statistics per value of `key` (NULL forms its own group).

    Every aggregate is combined map-side before the shuffle, and the median's state is a
    count per distinct age, so a key holding most rows still sends only one small record per
    task.
    """
    return df.groupBy(key).agg(*summary_aggregates(approx_median))


def corpus_counts(corpus: DataFrame) -> DataFrame:
    """Documents per kind plus a total row with kind 'all'; duplicates count each time."""
    return (
        corpus.rollup("kind")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping("kind").alias("__g"))
        .select(F.when(F.col("__g") == 1, F.lit("all")).otherwise(F.col("kind")).alias("kind"), "n")
    )
