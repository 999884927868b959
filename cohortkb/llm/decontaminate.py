"""Benchmark decontamination by winnowing.

Of every run of consecutive k-grams the one with the smallest hash is kept as a fingerprint.
The run is as long as a window of the benchmark, so a shared window always leaves an equal
fingerprint on both sides. Equal fingerprints are then extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.words import ALPHANUMERIC, Words, find_words, lists, mixed, signed, slices, span_hashes
from cohortkb.llm.work import saved

GRAM = 5


def _grams(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept k-grams for windows of a length: position, text and fingerprint."""
    k = min(GRAM, window)
    start, end, text = words.windows(k)
    grams = span_hashes(hashes, start, end)
    run = window - k + 1
    runs = np.flatnonzero(text[run - 1 :] == text[: len(text) - run + 1]) if len(text) >= run else np.zeros(0, int)
    kept = runs.copy()
    for step in range(1, run):
        kept = np.where(grams[runs + step] <= grams[kept], runs + step, kept)
    kept = np.unique(kept)
    return start[kept], text[kept], mixed(grams[kept], window)


def _fingerprints(lengths: list[int], key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            found = [_grams(words, hashes, n)[1:] for n in lengths]
            text = np.concatenate([np.zeros(0, int), *(x[0] for x in found)])
            prints = np.concatenate([np.zeros(0, np.uint64), *(x[1] for x in found)])
            order = np.lexsort((prints, text))
            text, prints = text[order], prints[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
            text, prints = text[new], prints[new]
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(words.counts, pa.int64()), lists(signed(prints), cuts)], [key, "n_words", "prints"])

    return run


def _item_windows(window: int):
    """Hashes of all windows of each item; an item with fewer words is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            start, end, text = words.windows(window, whole_if_short=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(text)), pa.array(end - start, pa.int32()), pa.array(signed(span_hashes(words.hashes(), start, end)))],
                ["item_id", "length", "hash"],
            )

    return run


def _extend(lengths: list[int]):
    """Windows of a document that hold one of its shared fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            shared = batch.column("shared")
            at = shared.offsets.to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(at)).astype(np.uint64)
            shared = np.unique(mixed(shared.flatten().to_numpy().view(np.uint64), 7) + owner)
            for n in lengths:
                start, text, prints = _grams(words, hashes, n)
                hit = np.isin(mixed(prints, 7) + text.astype(np.uint64), shared)
                start, text = start[hit], text[hit]
                first = (start[:, None] + np.arange(min(GRAM, n) - n, 1)).ravel()
                text = np.repeat(text, n - min(GRAM, n) + 1)
                inside = (first >= words.first[text]) & (first + n <= words.first[text + 1])
                first, keep = np.unique(first[inside], return_index=True)
                text = text[inside][keep]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(text)),
                        pa.array(first - words.first[text], pa.int64()),
                        pa.array(np.full(len(first), n), pa.int32()),
                        pa.array(signed(span_hashes(hashes, first, first + n))),
                    ],
                    ["doc_id", "start", "length", "hash"],
                )

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Words of each document that occur in windows shared with benchmark items.

    `docs` has `doc_id` (long, unique) and `text`, `items` has `item_id` and `text`. Words are
    runs of ASCII letters, digits and characters beyond ASCII, in ASCII lower case. A window is
    `window` consecutive words of an item, or a shorter item's whole sequence. Returns one row
    per document: `doc_id`, `n_words`, `n_hit` (words inside any occurrence of a window),
    `items` (ids of the items found, as sorted strings) and `contaminated` (at least `percent` %
    of the words are hit). NULL or empty texts have no words; items without words or ids match
    nothing; repeated items are found each under its own id.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").where("item_id is not null")
    kind = dict(items.dtypes)["item_id"]
    windows = saved(items.mapInArrow(_item_windows(window), f"item_id {kind}, length int, hash long").distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    prints = items.mapInArrow(_fingerprints(lengths, "item_id"), f"item_id {kind}, n_words long, prints array<long>")
    prints = prints.select(F.explode("prints").alias("print")).distinct()
    counted = saved(docs.mapInArrow(_fingerprints(lengths, "doc_id"), "doc_id long, n_words long, prints array<long>"), "fingerprints")
    shared = counted.select("doc_id", F.explode("prints").alias("print")).join(prints, "print", "left_semi")
    shared = shared.groupBy("doc_id").agg(F.collect_set("print").alias("shared"))
    candidates = docs.join(shared, "doc_id").mapInArrow(_extend(lengths), "doc_id long, start long, length int, hash long")
    found = candidates.join(windows, ["length", "hash"])
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct((s.n + F.greatest(F.lit(0), x.end - F.greatest(s.upto, x.start))).alias("n"), F.greatest(s.upto, x.end).alias("upto")),
        lambda s: s.n,
    )
    found = found.groupBy("doc_id").agg(covered.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    none = F.array().cast("array<string>")
    return counted.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        (F.coalesce(F.col("n_hit") > 0, F.lit(False)) & (F.coalesce("n_hit", F.lit(0)) * 100 >= F.col("n_words") * percent)).alias("contaminated"),
    )
