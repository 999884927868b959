"""Documents of the knowledge base: article chunks, the statistics summary and case records.

A corpus row is `(doc_id, kind, source, text, metadata map<string,string>)`. Ids are built
from kind, source and natural key, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FloatType, DoubleType, IntegralType, StringType

from cohortkb.config import (
    CASES_SOURCE,
    CHUNK_OVERLAP,
    CHUNK_SEPARATORS,
    CHUNK_SIZE,
    RECORD_TEMPLATE,
    SUMMARY_DOC_ID,
    SUMMARY_METADATA_SOURCE,
    SUMMARY_TEMPLATE,
)
from cohortkb.functions.columns import render_template, template_fields

CORPUS_COLUMNS = ["doc_id", "kind", "source", "text", "metadata"]
CHUNKS_SCHEMA = "source string, page int, chunk int, text string"


# ---------------------------------------------------------------- chunking (per-row helper)


def _split_keeping(text: str, sep: str) -> list[str]:
    """Split before each occurrence of `sep`, so separators start pieces; drop empty pieces."""
    if sep == "":
        return list(text)
    parts = text.split(sep)
    pieces = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in pieces if p]


def _pack(pieces: list[str], size: int, overlap: int) -> list[str]:
    """Greedy packing of one run of short pieces into overlapping windows."""
    out: list[str] = []
    window: list[str] = []
    total = 0
    for piece in pieces:
        n = len(piece)
        if window and total + n > size:
            out.append("".join(window))
            while window and (total > overlap or total + n > size):
                total -= len(window[0])
                window.pop(0)
        window.append(piece)
        total += n
    if window:
        out.append("".join(window))
    return out


def split_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, separators: Sequence[str] = CHUNK_SEPARATORS
) -> list[str]:
    """Recursive character splitting at the coarsest boundary that fits (lengths in code points).

    The first separator occurring in the text is used; a piece of `size` or more is split
    again with the later separators (or kept whole when none remain) and ends the current
    run; each run is packed greedily with `overlap` characters carried over. Chunks are
    stripped of surrounding white space and empty ones are dropped.
    """
    raw = _split_raw(text, size, overlap, list(separators))
    return [c.strip() for c in raw if c.strip()]


def _split_raw(text: str, size: int, overlap: int, separators: list[str]) -> list[str]:
    chosen = len(separators) - 1
    for i, sep in enumerate(separators):
        if sep == "" or sep in text:
            chosen = i
            break
    sep = separators[chosen] if separators else ""
    rest = separators[chosen + 1 :]
    out: list[str] = []
    run: list[str] = []
    for piece in _split_keeping(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            out.extend(_pack(run, size, overlap))
            run = []
        if rest:
            out.extend(_split_raw(piece, size, overlap, rest))
        else:
            out.append(piece)
    if run:
        out.extend(_pack(run, size, overlap))
    return out


def chunk_text(
    pages: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: Sequence[str] = CHUNK_SEPARATORS,
) -> DataFrame:
    """One row per chunk `(source, page, chunk, text)`; chunks never cross pages.

    Runs as `mapInPandas` over Arrow batches: one page in, its chunks out, no shuffle.
    Pages without text are skipped. Only the three needed columns are sent to Python.
    """
    seps = tuple(separators)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sources, page_nos, chunk_nos, texts = [], [], [], []
            for source, page, text in zip(batch["source"], batch["page"], batch["text"]):
                for i, chunk in enumerate(split_text(text, size, overlap, seps)):
                    sources.append(source)
                    page_nos.append(page)
                    chunk_nos.append(i)
                    texts.append(chunk)
            yield pd.DataFrame(
                {
                    "source": pd.Series(sources, dtype=object),
                    "page": pd.Series(page_nos, dtype="int32"),
                    "chunk": pd.Series(chunk_nos, dtype="int32"),
                    "text": pd.Series(texts, dtype=object),
                }
            )

    return pages.filter(F.col("text").isNotNull()).select("source", "page", "text").mapInPandas(run, CHUNKS_SCHEMA)


def chunk_documents(chunks: DataFrame) -> DataFrame:
    """Chunks as corpus rows: id 'chunk/{source}/{page}/{chunk}', metadata {source, page}."""
    return chunks.select(
        F.concat_ws("/", F.lit("chunk"), "source", F.col("page").cast("string"), F.col("chunk").cast("string")).alias(
            "doc_id"
        ),
        F.lit("chunk").alias("kind"),
        F.col("source"),
        F.col("text"),
        F.create_map(F.lit("source"), F.col("source"), F.lit("page"), F.col("page").cast("string")).alias("metadata"),
    )


# ---------------------------------------------------------------- records and summary


def check_template(df: DataFrame, template: str, extra: Iterable[str] = ()) -> None:
    """Raise, naming the field, when a template field names neither a column nor an extra value."""
    known = set(df.columns) | set(extra)
    for name in template_fields(template):
        if name not in known:
            raise ValueError(f"template field '{name}' names no column")


def render_rows(df: DataFrame, template: str = RECORD_TEMPLATE, output: str = "text") -> DataFrame:
    """Append the row written out with the template; checked up front, filled in one pass."""
    check_template(df, template)
    return df.withColumn(output, render_template(template))


def scalar_metadata(df: DataFrame, exclude: Iterable[str] = ()) -> F.Column:
    """Map of column name to value as text for every simple-valued, non-NULL column.

    Strings, booleans, integers and floating numbers qualify; other types never appear.
    """
    excluded = set(exclude)
    simple = (StringType, BooleanType, IntegralType, FloatType, DoubleType)
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, simple) and f.name not in excluded]
    if not names:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def rows_to_documents(
    df: DataFrame,
    id_col: str = "caseid",
    source: str = CASES_SOURCE,
    template: str = RECORD_TEMPLATE,
    kind: str = "record",
) -> DataFrame:
    """One record document per row, never chunked; other simple columns become metadata."""
    check_template(df, template)
    return df.select(
        F.concat(F.lit(f"{kind}/"), F.col(id_col).cast("string")).alias("doc_id"),
        F.lit(kind).alias("kind"),
        F.lit(source).alias("source"),
        render_template(template).alias("text"),
        scalar_metadata(df).alias("metadata"),
    )


def render_summary(stats: DataFrame, template: str = SUMMARY_TEMPLATE) -> DataFrame:
    """The one-row statistics frame written as text; NULL values print 'unknown'."""
    check_template(stats, template)
    return stats.select(render_template(template).alias("text"))


def summary_document(
    stats: DataFrame, template: str = SUMMARY_TEMPLATE, doc_id: str = SUMMARY_DOC_ID, source: str = CASES_SOURCE
) -> DataFrame:
    """The statistics summary as one retrievable corpus row."""
    return render_summary(stats, template).select(
        F.lit(doc_id).alias("doc_id"),
        F.lit("summary").alias("kind"),
        F.lit(source).alias("source"),
        F.col("text"),
        F.create_map(F.lit("source"), F.lit(SUMMARY_METADATA_SOURCE)).alias("metadata"),
    )


def union_corpus(*parts: DataFrame | None) -> DataFrame | None:
    """Append corpus parts by name, keeping duplicates; missing parts are skipped."""
    present = [p.select(*CORPUS_COLUMNS) for p in parts if p is not None]
    if not present:
        return None
    out = present[0]
    for p in present[1:]:
        out = out.unionByName(p)
    return out
