"""Knowledge-base jobs over the article library and the case table.

Each takes a session and the folder holding the tables and returns a DataFrame. The library
table holds one row per file (path, length, modified_at, content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.operators.documents import chunk_documents, render_rows, render_summary, rows_to_documents
from cohortkb.operators.embed import embed_text
from cohortkb.operators.stats import corpus_counts, summary_stats
from cohortkb.plans.answering import answer_one
from cohortkb.plans.enrich import enrich_cases
from cohortkb.plans.knowledge import (
    article_chunks,
    article_files,
    article_pages,
    build_corpus,
    build_knowledge_base,
    embed_corpus,
    write_index,
)
from cohortkb.session import load, new_work_dir

MEDIAN_QUESTION = "What is the median age of onset?"


def library(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "article_files")


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cases_typed")


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from the library and the cases, publish it in a fresh folder, read it back."""
    index, _ = build_knowledge_base(spark, library(spark, data_dir), cases(spark, data_dir), new_work_dir(spark, "index"))
    return index


def extract_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page texts of every article file; unreadable files give an error row."""
    return article_pages(library(spark, data_dir))


def chunk_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping chunks of at most about 1000 characters of every article page."""
    return article_chunks(library(spark, data_dir))


def render_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case written as one sentence group."""
    return render_rows(cases(spark, data_dir)).select("caseid", "text")


def render_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case statistics written as the retrievable summary text."""
    return render_summary(summary_stats(cases(spark, data_dir)))


def case_record_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record document per case."""
    return rows_to_documents(cases(spark, data_dir))


def assemble_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article chunks, the statistics summary and the case records, duplicates kept."""
    return build_corpus(library(spark, data_dir), cases(spark, data_dir))


def corpus_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per kind and in total."""
    return corpus_counts(assemble_corpus(spark, data_dir))


def embed_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in embedding of every document."""
    return embed_text(assemble_corpus(spark, data_dir)).select("doc_id", "embedding")


def build_knowledge_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published index of the library and the cases, as read back from storage."""
    return stored_index(spark, data_dir)


def write_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the embedded corpus as a new index version and read it back."""
    index = embed_corpus(assemble_corpus(spark, data_dir))
    version = write_index(index, new_work_dir(spark, "index"))
    return spark.read.parquet(version)


def enriched_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index built from the enriched typed cases (kept rows, model columns in metadata)."""
    enriched = enrich_cases(cases(spark, data_dir), typed=True).table
    index, _ = build_knowledge_base(spark, library(spark, data_dir), enriched, new_work_dir(spark, "index"))
    return index


def duplicate_article_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of two or more non-empty article files with identical bytes.

    Files are grouped by length and SHA-256 of their bytes, so the shuffle carries digests
    and paths, not contents, and the grouping is combined map-side.
    """
    files = article_files(library(spark, data_dir)).filter(F.col("length") > 0)
    keyed = files.select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
    return (
        keyed.groupBy("digest", "length")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.size("paths") >= 2)
        .select(
            F.element_at("paths", 1).alias("first_path"),
            "paths",
            F.size("paths").cast("int").alias("n_files"),
            "length",
        )
    )


def article_library_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library file: whether it could be indexed and its pages, blank pages, characters and chunks."""
    files = library(spark, data_dir)
    pages = article_pages(files)
    page_stats = pages.filter(F.col("error").isNull()).groupBy("source").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.count(F.when(F.regexp_replace("text", r"(?U)\s", "") == "", 1)).cast("int").alias("n_blank_pages"),
    )
    chunk_stats = article_chunks(files).groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))
    valid = F.expr("is_valid_utf8(cast(content as string))")
    status = (
        F.when(~F.col("path").endswith(".txt"), "skipped")
        .when(F.col("length") == 0, "empty")
        .when(~valid, "unreadable")
        .otherwise("ok")
    )
    base = files.select(
        "path", status.alias("status"), F.char_length(F.col("content").cast("string")).alias("n_chars")
    )
    joined = base.join(page_stats, base.path == page_stats.source, "left").drop("source")
    joined = joined.join(chunk_stats, joined.path == chunk_stats.source, "left").drop("source")
    ok = F.col("status") == "ok"
    return joined.select(
        "path",
        "status",
        F.when(ok, F.coalesce("n_pages", F.lit(0))).otherwise(0).cast("int").alias("n_pages"),
        F.when(ok, F.coalesce("n_blank_pages", F.lit(0))).otherwise(0).cast("int").alias("n_blank_pages"),
        F.when(ok, F.coalesce("n_chars", F.lit(0))).otherwise(0).cast("bigint").alias("n_chars"),
        F.when(ok, F.coalesce("n_chunks", F.lit(0))).otherwise(0).cast("int").alias("n_chunks"),
    )


def median_age_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'What is the median age of onset?' from the knowledge base, and whether it cites the summary."""
    return answer_one(spark, MEDIAN_QUESTION, stored_index(spark, data_dir))
