"""The knowledge base: article files and case rows turned into an embedded, versioned index.

Index layout: `<root>/versions/<id>/` holds one complete Parquet table per build, and
`<root>/_commits/` holds one small marker file per published version. A build writes its
version in full, checks it, and only then creates its marker; readers take the newest marker.
The old index therefore stays readable until the new one is complete. Nothing is renamed, and
only a version that turns out empty is removed again by the build that wrote it.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.config import ARTICLE_SUFFIX
from cohortkb.operators.documents import (
    CORPUS_COLUMNS,
    chunk_documents,
    chunk_text,
    rows_to_documents,
    summary_document,
    union_corpus,
)
from cohortkb.operators.embed import Embedder, check_uniform
from cohortkb.operators.stats import corpus_counts, summary_stats
from cohortkb.session import spread, stored
from cohortkb.sources.files import Extractor, extract_pages

log = logging.getLogger(__name__)

INDEX_COLUMNS = CORPUS_COLUMNS + ["embedding", "embedder"]


def article_files(files: DataFrame, suffix: str = ARTICLE_SUFFIX) -> DataFrame:
    """Library rows whose path ends with the article suffix."""
    return files.filter(F.col("path").endswith(suffix))


def article_pages(files: DataFrame, suffix: str = ARTICLE_SUFFIX, extractor: Extractor | None = None) -> DataFrame:
    """Page rows of the article files (error rows for unreadable ones)."""
    return extract_pages(article_files(files, suffix).select("path", "content"), extractor)


def article_chunks(files: DataFrame) -> DataFrame:
    """Chunks of every readable article page; pages are spread over all cores first."""
    return page_chunks(article_pages(files))


def page_chunks(pages: DataFrame) -> DataFrame:
    """Chunks of every page that could be read; pages are spread over all cores first."""
    return chunk_text(spread(pages, "source", "page"))


def build_corpus(files: DataFrame | None, cases: DataFrame | None, pages: DataFrame | None = None) -> DataFrame | None:
    """Article chunks, the statistics summary and one record per case; either input may be absent.

    `pages` may take the place of `files` where pages were extracted before.
    """
    if pages is None and files is not None:
        pages = article_pages(files)
    chunks = chunk_documents(page_chunks(pages)) if pages is not None else None
    summary = summary_document(summary_stats(cases)) if cases is not None else None
    records = rows_to_documents(cases) if cases is not None else None
    return union_corpus(chunks, summary, records)


def embed_corpus(corpus: DataFrame, embedder: Embedder = Embedder()) -> DataFrame:
    """Index rows: the corpus with the embedding and the embedder's name.

    Documents are spread over all cores by doc_id first, since embedding is the costly step.
    """
    return embedder.embed(spread(corpus, "doc_id")).select(*INDEX_COLUMNS)


def with_embedder(index: DataFrame, embedder: Embedder) -> DataFrame:
    """The index with vectors of `embedder`: as it is if it has them, else embedded again.

    Raises if the index mixes vectors of several embedders or lengths.
    """
    if check_uniform(index)[1] in ("", embedder.name):
        return index
    log.info("index embedded again by %s", embedder.name)
    return stored(embed_corpus(index.select(*CORPUS_COLUMNS), embedder), "index")


# ---------------------------------------------------------------- versioned storage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under an index root, or None."""
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_commits")
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits) if not s.getPath().getName().startswith("."))
    if not names:
        return None
    return f"{root.rstrip('/')}/versions/{names[-1].split('__', 1)[1]}"


def read_index(spark: SparkSession, root: str) -> DataFrame | None:
    """The published index, or None when nothing was published yet."""
    version = current_version(spark, root)
    return spark.read.parquet(version) if version else None


def write_index(index: DataFrame, root: str) -> str | None:
    """Write a complete new version, check it, then publish it; returns the version path.

    The index is computed once, by the write; the checks read the written version (one
    aggregation). Nothing is published, and None is returned, when the index is empty; the
    job fails, publishing nothing, when embedding lengths differ or more than one embedder
    name occurs. The previous version stays readable throughout.
    """
    spark = index.sparkSession
    version_id = uuid.uuid4().hex
    target = f"{root.rstrip('/')}/versions/{version_id}"
    index.select(*INDEX_COLUMNS).write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    fs, _, jvm = _fs(spark, root)
    if check_uniform(written) == (0, ""):
        fs.delete(jvm.org.apache.hadoop.fs.Path(target), True)
        return None
    marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_commits/{time.time_ns():020d}__{version_id}")
    fs.create(marker, False).close()
    return target


def build_knowledge_base(
    spark: SparkSession,
    files: DataFrame | None,
    cases: DataFrame | None,
    root: str | None = None,
    suffix: str = ARTICLE_SUFFIX,
    extractor: Extractor | None = None,
    embedder: Embedder = Embedder(),
) -> tuple[DataFrame | None, dict]:
    """Build the index from either input or both and, given a root, publish it.

    Articles are the files whose path ends with `suffix`. A supplied `extractor` turns the bytes of a
    file, such as a PDF, into its page texts; without one, files are read as text. Files that can't be
    read add no documents: they are logged and, given a root, listed with their errors in
    `<root>/unreadable`. Returns the index (read back from storage when written) and document counts
    by kind. With no documents at all nothing is written and an existing index stays.
    """
    pages = article_pages(files, suffix, extractor) if files is not None else None
    if pages is not None and extractor is not None:
        pages = stored(pages, "pages")  # a supplied extractor may be costly: it runs once
    corpus = build_corpus(None, cases, pages)
    if corpus is None:
        return None, {}
    index = embed_corpus(corpus, embedder)
    if root is None:
        counts = {r["kind"]: r["n"] for r in corpus_counts(corpus).collect()}
        return index, counts
    version = write_index(index, root)
    if version is None:
        log.info("empty corpus: nothing published")
        return None, {"all": 0}
    if pages is not None:
        unreadable = f"{root.rstrip('/')}/unreadable"
        pages.filter(F.col("error").isNotNull()).select(F.col("source").alias("path"), "error").write.mode("overwrite").parquet(unreadable)
        log.info("%s files could not be read, see %s", spark.read.parquet(unreadable).count(), unreadable)
    published = spark.read.parquet(version)
    counts = {r["kind"]: r["n"] for r in corpus_counts(published).collect()}
    log.info("documents by kind: %s", counts)
    return published, counts


def refresh_knowledge_base(
    spark: SparkSession, root: str, files: DataFrame | None, cases: DataFrame | None
) -> tuple[DataFrame | None, dict]:
    """Bring the index at `root` up to date with the current inputs.

    The current corpus is derived once more (cheap: chunking and rendering), stored and compared with
    the texts of the previous index. Documents that differ are stored too: they are counted for the
    report, and those whose text is new or changed are embedded. The rest keep their stored vectors.
    The result equals a full rebuild. An empty current corpus writes nothing. Returns the published
    index and counts of added, changed, removed and kept documents.
    """
    corpus = build_corpus(files, cases)
    corpus = stored(corpus, "corpus") if corpus is not None else None
    previous = read_index(spark, root)
    if corpus is None or corpus.isEmpty():
        return previous, {"added": 0, "changed": 0, "removed": 0, "kept": 0}
    if previous is None:
        index, _ = build_knowledge_base(spark, files, cases, root)
        n = index.count() if index is not None else 0
        return index, {"added": n, "changed": 0, "removed": 0, "kept": 0}
    same = F.coalesce(F.col("__old_text") == F.col("text"), F.lit(False))
    status = F.when(F.col("kind").isNull(), "removed").when(F.col("__old_text").isNull(), "added").otherwise("changed")
    old = previous.withColumnRenamed("text", "__old_text")
    compared = corpus.join(old.select("doc_id", "__old_text"), on="doc_id", how="full")
    differing = stored(compared.filter(~same).select(*CORPUS_COLUMNS, status.alias("status")), "differing")
    kept = corpus.join(old.select("doc_id", "__old_text", "embedding", "embedder"), on="doc_id").filter(same)
    fresh = embed_corpus(differing.filter(F.col("status") != "removed").select(*CORPUS_COLUMNS))
    version = write_index(kept.select(*INDEX_COLUMNS).unionByName(fresh), root)
    if version is None:
        return previous, {"added": 0, "changed": 0, "removed": 0, "kept": 0}
    published = spark.read.parquet(version)
    report = {"added": 0, "changed": 0, "removed": 0}
    report.update({r["status"]: r["count"] for r in differing.groupBy("status").count().collect()})
    report["kept"] = published.count() - report["added"] - report["changed"]
    log.info("refresh: %s", report)
    return published, report
