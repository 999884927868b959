"""Article library sources: file listing with bytes, and page extraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote, urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.config import ARTICLE_SUFFIX

#: Turns the bytes of a file into its page texts.
Extractor = Callable[[bytes], list[str]]
PAGES_SCHEMA = "source string, page int, text string, error string"
INVALID_UTF8 = "content is not valid UTF-8"


def scan_files(
    spark: SparkSession, root: str, suffix: str = ARTICLE_SUFFIX, first_only: bool = False
) -> DataFrame:
    """List files at any depth below `root` whose name ends with `suffix`, with their bytes.

    Returns `path` relative to the root, `length` in bytes and `content`. With `first_only`
    only the first path in byte order is kept.

    Spark's reader skips empty files and names that begin with an underscore or a dot. Those are
    taken from a listing of the tree; their bytes are read in tasks, through a file system that
    Arrow can open.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
    )
    key = urlparse(root).path.rstrip("/")
    relative = F.substring(F.col("path"), F.instr(F.col("path"), F.lit(f"{key}/")) + len(key) + 1, F.lit(1 << 30))
    skipped = spark.createDataFrame(_skipped_files(spark, root, suffix), "path string, length long")
    files = files.select("path", "length", "content").union(skipped.mapInPandas(_read_bytes, "path string, length long, content binary"))
    files = files.select(relative.alias("path"), "length", "content")
    if first_only:
        files = files.orderBy("path").limit(1)
    return files


def _passed_over(name: str) -> bool:
    """Whether Spark's reader ignores files and folders of this name."""
    if name.startswith("_"):
        return "=" not in name or name.startswith(("_metadata", "_common_metadata"))
    return name.startswith(".") or name.endswith("._COPYING_")


def _skipped_files(spark: SparkSession, root: str, suffix: str) -> list[tuple[str, int]]:
    """Path and length of the files below `root` that Spark's reader leaves out.

    Lists one folder at a time: a recursive listing also looks up the owner, rights and blocks of every file.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    store = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = store.makeQualified(top)
    inside = len(top.toString().rstrip("/")) + 1
    found, folders = [], [top]
    while folders:
        for status in store.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
                continue
            path, length = status.getPath().toString(), status.getLen()
            if path.endswith(suffix) and (not length or any(map(_passed_over, path[inside:].split("/")))):
                found.append((path, length))
    return found


def _read_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        contents = []
        for path, length in zip(batch["path"], batch["length"]):
            if length:
                store, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
                with store.open_input_stream(name) as stream:
                    contents.append(stream.read())
            else:
                contents.append(b"")
        yield batch.assign(content=contents)


def extract_pages(files: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """Turn each file into page rows `(source, page, text, error)`, pages counted from 0.

    The built-in extractor reads UTF-8 page-text exports whose pages are separated by form
    feeds; it runs as native expressions. A file that is not valid UTF-8 gives one row with
    NULL page and text and an error. A supplied `extractor` (bytes -> page texts) runs in
    Arrow batches, and any exception it raises becomes that file's error row.
    """
    if extractor is not None:
        return _extract_with(files, extractor)
    text = F.col("content").cast("string")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    pages = F.transform(
        F.split(text, "\f", -1),
        lambda t, i: F.struct(i.alias("page"), t.alias("text"), F.lit(None).cast("string").alias("error")),
    )
    failed = F.array(
        F.struct(
            F.lit(None).cast("int").alias("page"),
            F.lit(None).cast("string").alias("text"),
            F.lit(INVALID_UTF8).alias("error"),
        )
    )
    return files.select(
        F.col("path").alias("source"), F.explode(F.when(valid, pages).otherwise(failed)).alias("p")
    ).select("source", "p.page", "p.text", "p.error")


def _extract_with(files: DataFrame, extractor: Extractor) -> DataFrame:
    def run(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    texts = extractor(bytes(content))
                    out.extend((path, i, t, None) for i, t in enumerate(texts))
                except Exception as exc:  # a bad file must not stop the job
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source", "page", "text", "error"]).astype({"page": "Int32"})

    return files.select("path", "content").mapInPandas(run, PAGES_SCHEMA)
