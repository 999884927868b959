"""Token ids of a corpus as Parquet files that can be read selectively.

One row per document in ascending order of its id: `doc_id`, `n_tokens` and the list column
`ids`. The id list is dictionary encoded. Row groups and pages are small and have indexes, so a
reader fetches single documents, or the metadata columns alone, without the other pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkb.llm.encode import encoder
from cohortkb.llm.words import lists, slices

SCHEMA = "doc_id long, n_tokens long, ids array<int>"
#: Text encoded at a time, and text in each file.
BATCH_BYTES, FILE_BYTES = 1 << 20, 64 << 20
WRITER = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in slices(batches, size=BATCH_BYTES):
            ids, cuts = own.encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(cuts)), lists(ids.view(np.int32), cuts)], ["doc_id", "n_tokens", "ids"])

    return run


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole `text` of each document, add `end_id`, and write the ids to `path`.

    `tokenizer` is a tokenizer file that all executors can read. A NULL or empty text gives
    `end_id` alone. Rows without an id come first; repeated ids stay as separate rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(size // FILE_BYTES, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(tokenizer, end_id), SCHEMA).write.options(**WRITER).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; columns that aren't used are never read."""
    return spark.read.schema(SCHEMA).parquet(path)


def crc32s(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the list column `ids` by `ids_crc32`, over little-endian unsigned 32-bit integers."""
    for batch in batches:
        ids = batch.column("ids")
        at = ids.offsets.to_numpy()
        raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        names = [n for n in batch.schema.names if n != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: `start` (ids of all documents before it), `n_tokens`, `ids_crc32`.

    The start is summed up within each file and then over the files, whose names are in order.
    """
    stored = read_token_table(spark, path).select("doc_id", "n_tokens", "ids", F.col("_metadata.file_name").alias("file"))
    sums = stored.mapInArrow(crc32s, "doc_id long, n_tokens long, file string, ids_crc32 long")
    files = read_token_table(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return (
        sums.withColumn("within", within - F.col("n_tokens"))
        .join(before, "file")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
