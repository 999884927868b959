"""Find keys that occur at several places of a corpus, with little data in the shuffle.

Texts are dealt into slices of a few megabytes. A slice sends each of its distinct keys once, as a
sorted list for each bucket of keys; a bucket tells every slice which of its keys other places
have too. A key that fills a third of the corpus counts once for each slice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.words import lists

SLICE_BYTES = 4 << 20
#: Slices of text for each bucket of keys: with a key for every word, some three million keys.
BUCKET_SLICES = 4
ANSWER = "slice int, codes array<long>"


def dealt(docs: DataFrame, *more: str) -> tuple[DataFrame, int]:
    """`doc_id`, `text`, columns named in `more` and the `slice` of each row, about SLICE_BYTES of text in a slice; and how many buckets suit the keys."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(size // SLICE_BYTES, 2 * spark.sparkContext.defaultParallelism)
    buckets = max(n // BUCKET_SLICES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return docs.select("doc_id", "text", *more, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("slice")), buckets


def lists_by_bucket(bucket: np.ndarray, columns: dict[str, np.ndarray], slice_: int) -> pa.Table:
    """One row for each bucket that has entries, with lists of them; `bucket` is in order."""
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    rows = {"bucket": pa.array(bucket[cuts], pa.int32()), "slice": pa.array(np.full(len(cuts), slice_, np.int32))}
    return pa.table(rows | {k: lists(v, np.append(cuts, len(bucket))) for k, v in columns.items()})


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a list column."""
    return column.combine_chunks().flatten().to_numpy() if len(column) else np.zeros(0, np.int64)


def among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes are in `known`."""
    if not len(known):
        return np.zeros(len(codes), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


@dataclass
class SharedKeys:
    """A search for hashes that occur twice or more, at least once where they are marked.

    If `exact`, 61 bits of each hash are compared. Otherwise a hash takes half the room and a few
    others may pass for it, which suits a first selection.
    """

    buckets: int
    exact: bool

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """What is compared of each hash, as longs whose order is that of the buckets."""
        if self.exact:
            return (hashes >> np.uint64(3)).astype(np.int64)
        bucket = (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return (bucket << np.uint64(30) | hashes & np.uint64((1 << 30) - 1)).astype(np.int64)

    def bucket(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> 29) * self.buckets >> 32 if self.exact else codes >> 30

    def sent(self, codes: np.ndarray, marked: np.ndarray, slice_: int) -> pa.Table:
        """A slice's distinct codes: rows of `schema`."""
        order = np.argsort(codes, kind="stable")
        codes, marked = codes[order], marked[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
        several = np.diff(np.append(first, len(codes))) > 1
        mark = np.logical_or.reduceat(marked, first) if len(first) else marked
        codes = codes[first]
        keys = codes << 2 | several << 1 | mark
        return lists_by_bucket(self.bucket(codes), {"keys": keys if self.exact else keys.astype(np.uint32).view(np.int32)}, slice_)

    @property
    def schema(self) -> str:
        return f"bucket int, slice int, keys array<{'long' if self.exact else 'int'}>"

    def answers(self, sent: DataFrame) -> DataFrame:
        """For each slice and bucket, the codes of the slice that were found."""
        exact = self.exact

        def run(rows: pa.Table) -> pa.Table:
            lists_ = rows.column("keys").combine_chunks()
            keys = lists_.flatten().to_numpy()
            keys = keys if exact else keys.view(np.uint32).astype(np.int64) | rows.column("bucket")[0].as_py() << 32
            order = np.argsort(keys)
            codes = keys[order] >> 2
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            flags = np.bitwise_or.reduceat(keys[order] & 3, first)
            found = codes[first][((flags & 2 > 0) | (np.diff(np.append(first, len(codes))) > 1)) & (flags & 1 > 0)]
            keys = keys >> 2
            hit = among(keys, found)
            cuts = np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(lists_.value_lengths().to_numpy()))]
            return pa.table({"slice": rows.column("slice"), "codes": lists(keys[hit], cuts)}).filter(pa.array(np.diff(cuts) > 0))

        return sent.groupBy("bucket").applyInArrow(run, ANSWER)
