"""Prepare a corpus for training: filter, deduplicate and decontaminate documents, then pack them.

Every stage takes the documents that its predecessor kept, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.llm import decontaminate, languages, lines, near_duplicates
from cohortkb.llm.queries import pack
from cohortkb.llm.work import saved
from cohortkb.session import load

#: Documents are rejected if no language has at least this share of their words.
MAIN_LANGUAGE = 0.5


def _keyed(docs: DataFrame) -> DataFrame:
    """`text`, the whole `row`, and as `doc_id` a hash of the id and the text.

    It tells documents apart even if they repeat an id or have none; equal documents share it.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct(*(docs[c] for c in docs.columns)).alias("row"))


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a main language; a missing `lang` is filled with it.

    Each row is judged by its own text: NULL texts and those without letters go, repeated rows and
    rows without an id are kept or dropped like any other.
    """
    found = languages.identify_languages(docs, docs, whole_rows=True).where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE))
    return found.select(*((F.coalesce("row.lang", "lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that came earlier; documents that lose all their words go.

    Of equal rows, one keeps its lines. Rows without an id come after all others. Documents that
    had no words before, NULL texts included, stay.
    """
    found = lines.remove_repeated_lines(docs, whole_rows=True).where(F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.col("n_removed") == 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Equal rows count as one document, whatever their text. Apart from that, texts without words,
    NULL ones included, have no duplicates; rows without an id are compared like any other.
    """
    keyed = _keyed(docs)
    kept = near_duplicates.near_duplicates(keyed).where("kept").select("doc_id").distinct()
    return keyed.select("doc_id", "row").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Each row is judged by its own text, also where ids repeat or are missing; NULL and empty texts stay.
    """
    keyed = _keyed(docs)
    hits = decontaminate.benchmark_hits(keyed, load(spark, sf_dir, "benchmark")).where("contaminated")
    return keyed.select("doc_id", "row").join(hits.select("doc_id"), "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences.

    Every row is packed, repeated ones and those without an id too; a NULL text is its end id alone.
    """
    return pack(docs)


STAGES = [
    ("main language", keep_readable),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, storing the result of each."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
