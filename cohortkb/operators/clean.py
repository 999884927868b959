"""Cleaning of the case table: column names, integer casts, NULL filters, quarantine, finishing.

Every operator here is a single projection or filter (or one aggregation for the reports), so
Catalyst keeps them inside whole-stage code generation and pushes filters to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortkb.config import CASE_CATEGORIES, CASE_INT_COLUMNS, QUARANTINE_ORDER, REQUIRED_COLUMNS, STAGE_COLUMN
from cohortkb.functions.columns import empty_to_null, strip_ws, to_int32


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; inner characters and order stay.

    Raises ValueError when two names become equal.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns '{seen[name]}' and '{original}' both become '{name}'")
        seen[name] = original
    return df.toDF(*names)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column, as a CSV reader returns them."""
    return df.select(
        *[
            empty_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cast_integers(df: DataFrame, cols: Iterable[str] = CASE_INT_COLUMNS) -> DataFrame:
    """Force the listed columns, where present, to 32-bit integers.

    A value that, trimmed, reads as a decimal number is truncated toward zero; anything else,
    and anything outside 32 bits, becomes NULL. Never raises, also under ANSI mode.
    """
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: to_int32(empty_to_null(F.col(c).cast("string"))) for c in present})


def drop_incomplete(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with NULL (or NaN) in any required column that is present.

    An empty or fully absent list keeps every row.
    """
    present = [c for c in required if c in df.columns]
    if not present:
        return df
    return df.dropna(how="any", subset=present)


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise, naming the first missing column, when a column the job needs is absent."""
    for c in cols:
        if c not in df.columns:
            raise ValueError(f"required column '{c}' is absent")


def clean_raw_cases(df: DataFrame) -> DataFrame:
    """Names normalised, blanks as NULL, number columns as int, incomplete rows dropped."""
    return drop_incomplete(cast_integers(blank_strings_to_null(normalize_columns(df))))


def quarantine_reason(df: DataFrame, order: Sequence[str] = QUARANTINE_ORDER) -> DataFrame:
    """Add `reason`: NULL for a usable row, else 'missing <first NULL column>'."""
    present = [c for c in order if c in df.columns]
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in present], F.lit(None))
    return df.withColumn("reason", reason.cast("string"))


def validate_raw_cases(df: DataFrame) -> DataFrame:
    """Every raw row, cleaned, with the reason it cannot be used (NULL when usable)."""
    cleaned = cast_integers(blank_strings_to_null(normalize_columns(df)))
    return quarantine_reason(cleaned)


def write_quarantine(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable rows to the clean table and rejected rows, with reason, to the quarantine table."""
    validated.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    validated.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def finalize_columns(
    df: DataFrame,
    rename: dict[str, str] | None = None,
    drop: Iterable[str] = ("features_cluster", "features_class"),
    vectors: Iterable[str] = ("rawPrediction", "probability"),
) -> DataFrame:
    """Name the prediction `predicted_risk_group`, drop working vectors, keep scores as arrays.

    Columns named for removal or renaming but absent are ignored.
    """
    rename = {"prediction": "predicted_risk_group"} if rename is None else rename
    out = df.withColumnsRenamed({k: v for k, v in rename.items() if k in df.columns})
    out = out.drop(*[c for c in drop if c in out.columns])
    as_arrays = {c: vector_to_array(F.col(c)) for c in vectors if c in out.columns}
    return out.withColumns(as_arrays) if as_arrays else out


def raw_value_issues(df: DataFrame, int_cols: Iterable[str] = CASE_INT_COLUMNS, key: str = "caseid") -> DataFrame:
    """Per column (but the key): rows, missing values, unreadable numbers and distinct values.

    The table is unpivoted to (column, value) and counted per value first, so the map-side
    partial aggregation collapses frequent values before anything is shuffled; a hot value
    costs no more than a rare one.
    """
    df = normalize_columns(df)
    int_cols = set(int_cols)
    cols = [c for c in df.columns if c != key]
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(i).alias("position"),
                    F.col(c).cast("string").alias("value"),
                    (
                        (F.col(c).isNotNull() & (F.col(c).cast("string") != "") & to_int32(F.col(c)).isNull())
                        if c in int_cols
                        else F.lit(False)
                    ).alias("unreadable"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("cell")
    per_value = (
        df.select(cells)
        .select("cell.*")
        .groupBy("column", "position", "value", "unreadable")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A count of zero for every column, so that an empty table is reported as well.
    zeros = df.sparkSession.createDataFrame([(c, i, None, False, 0) for i, c in enumerate(cols)], per_value.schema)
    per_value = per_value.union(zeros)
    missing = F.col("value").isNull() | (F.col("value") == "")
    return (
        per_value.groupBy("column", "position")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.col("unreadable"), F.col("n")).otherwise(0)).alias("n_unreadable"),
            F.count(F.when(~missing, F.lit(1))).alias("n_distinct"),
        )
        .orderBy("position")
        .select(
            "column",
            F.col("n_rows").cast("bigint"),
            F.col("n_null").cast("bigint"),
            F.col("n_unreadable").cast("bigint"),
            F.col("n_distinct").cast("bigint"),
        )
    )


def conflicting_ids(df: DataFrame, key: str = "caseid") -> DataFrame:
    """Ids held by two or more distinct rows, with the sorted names of the columns that differ.

    Exact copies are removed first, among the rows of repeated ids only. A column differs
    when its minimum and maximum disagree or when NULL and non-NULL values mix; min/max keep
    the aggregation state constant per id, so even an id holding a large share of the rows
    is combined map-side.
    """
    df = normalize_columns(df)
    cols = [c for c in df.columns if c != key]
    # Only ids seen more than once can conflict. Finding them is a narrow count per id,
    # combined map-side; the wide rows of those few ids alone are then deduplicated.
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > 1).select(key)
    distinct_rows = df.join(repeated, on=key, how="left_semi").dropDuplicates()
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs += [
            F.min(c).alias(f"__min_{c}"),
            F.max(c).alias(f"__max_{c}"),
            F.count(c).alias(f"__cnt_{c}"),
        ]
    per_id = distinct_rows.groupBy(key).agg(*aggs).filter(F.col("__n") > 1)

    def differs(c: str) -> F.Column:
        return (F.col(f"__min_{c}") != F.col(f"__max_{c}")) | (
            (F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("__n"))
        )

    names = F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(cols)])
    return per_id.select(
        F.col(key),
        F.col("__n").cast("int").alias("n_rows"),
        F.filter(names, lambda x: x.isNotNull()).alias("columns"),
    )


def recognised(value: Column, known: Mapping[str, Sequence[str]]) -> Column:
    """The name whose spellings hold the value in any case; other text is NULL."""
    lowered, out = F.lower(value), F.lit(None).cast("string")
    for name, others in known.items():
        out = F.when(lowered.isin(name.lower(), *(x.lower() for x in others)), F.lit(name)).otherwise(out)
    return out


def trusted_values(df: DataFrame, int_cols: Iterable[str] = CASE_INT_COLUMNS) -> DataFrame:
    """The raw export with every value typed and in its only spelling, or NULL where it can't be read.

    Number columns become 32-bit integers. Texts lose white space at both ends and are NULL if empty;
    genes are in upper case, and categories hold the values of `CASE_CATEGORIES` only.
    """
    df = normalize_columns(df)
    df = cast_integers(df, int_cols)
    text = {f.name: empty_to_null(strip_ws(F.col(f.name))) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    text |= {c: recognised(text[c], known) for c, known in CASE_CATEGORIES.items() if c in text}
    if "gene" in text:
        text["gene"] = F.upper(text["gene"])
    if STAGE_COLUMN in text:
        text[STAGE_COLUMN] = F.nullif(F.regexp_extract(text[STAGE_COLUMN], r"^(?i:stage )?([1-4])$", 1), F.lit("")).cast("int")
    return df.withColumns(text)


def merge_versions(df: DataFrame, key: str = "caseid") -> tuple[DataFrame, DataFrame]:
    """One row per id, and the disagreements between its rows.

    Each column takes the only distinct non-NULL value among the id's rows, else NULL. Minimum and
    maximum tell whether values differ, so that an id with very many rows is combined before the
    shuffle. The second table has `key`, `column` and the sorted distinct `values` as text.
    """
    cols = [c for c in df.columns if c != key]
    ends = df.groupBy(key).agg(*(f(c).alias(f"{n}_{c}") for c in cols for n, f in (("min", F.min), ("max", F.max))))
    merged = ends.select(key, *(F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), F.col(f"min_{c}")).alias(c) for c in cols))
    differs = F.filter(F.array(*(F.when(F.col(f"min_{c}") != F.col(f"max_{c}"), F.lit(c)) for c in cols)), lambda c: c.isNotNull())
    conflicts = ends.select(key, F.explode(differs).alias("column"))
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols)))
    values = df.join(conflicts.select(key).distinct(), key, "left_semi").select(key, cells.alias("cell")).select(key, "cell.*").filter("value is not null").distinct()
    return merged, values.join(conflicts, [key, "column"], "left_semi").groupBy(key, "column").agg(F.sort_array(F.collect_list("value")).alias("values"))
