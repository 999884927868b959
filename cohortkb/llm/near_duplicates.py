"""Near-duplicate documents: fast similarity sketches, banding, and exact verification.

A document is its set of distinct word shingles. The sketch has a fixed number of bins that
are filled in rounds: each round hashes every shingle to a bin and a value, earlier rounds
win, and the last rounds aim at one bin each, so that every bin is filled whatever the size of
the set. The share of equal bins estimates the Jaccard similarity with concentration bounds.
Bands of bins give the candidates; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.components import components
from cohortkb.llm.words import find_words, lists, mixed, signed, slices, span_hashes
from cohortkb.llm.work import saved

BANDS, ROWS = 32, 4
#: Bins out of BANDS * ROWS that agree in four bits each. Pairs of a similarity of 0.75 have 98 on average, with a standard deviation
#: below 5, so that one in some millions stays below; of unrelated sets, 8 agree.
ALIKE = 74
#: Whether the sketches of members a and b leave room for a similarity of 0.75: each long has one bit of 64 bins.
MAY_LINK = f"{BANDS * ROWS} - " + " - ".join(f"bit_count({' | '.join(f'(a.b{k} ^ b.b{k})' for k in range(half, 8, 2))})" for half in (0, 1)) + f" >= {ALIKE}"
#: Longs of a set's parity: each shingle flips one of their bits.
PARITY = 16
#: Bits in which the parities of a and b differ: never more than there are shingles in only one of the sets.
DIFFERING = " + ".join(f"bit_count(a.p{k} ^ b.p{k})" for k in range(PARITY))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, and the offset of each text's first."""
    words = find_words(column, lower=True)
    start, end, text = words.windows(size, whole_if_short=True)
    hashes = span_hashes(words.hashes(), start, end)
    cuts = np.searchsorted(text, np.arange(len(column) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def sketches(values: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Sketch of each set, one row of `bins` values; a row of an empty set has no meaning."""
    n = len(offsets) - 1
    unset = np.uint64(2**64 - 1)
    out = np.full(n * bins, unset)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    for turn in range(2 * bins):
        h = mixed(values, turn + 1)
        at = (h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else turn - bins
        value = np.uint64(turn << 40) | (h & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, owner * bins + np.asarray(at).astype(np.int64), value)
        open_ = (out.reshape(n, bins) == unset).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
        if not len(values):
            break
    return out.reshape(n, bins)


def parities(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity of each set, one row of PARITY longs."""
    n, bits = len(offsets) - 1, 64 * PARITY
    at = np.repeat(np.arange(n) * bits, np.diff(offsets)) + (mixed(values, 77) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=n * bits) & 1).astype(bool)).view(np.int64).reshape(n, PARITY)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, offsets = shingle_sets(batch.column("text"), size)
            sizes = np.diff(offsets)
            rows = sketches(values, offsets, BANDS * ROWS).reshape(-1, ROWS)
            bits = (mixed(rows.reshape(-1, BANDS * ROWS), 55) & np.uint64(15)).astype(np.uint8)
            brief = np.concatenate([np.packbits(bits >> k & 1, axis=1) for k in range(4)], axis=1).view(np.int64)
            keys = rows[:, 0]
            for k in range(1, ROWS):
                keys = mixed(keys * np.uint64(31) + rows[:, k], k)
            keys = keys.reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
            total = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum([values, mixed(values, 99)], axis=1, dtype=np.uint64)], axis=1)
            a, b = total[:, offsets[1:]] - total[:, offsets[:-1]]
            full = sizes > 0
            cuts = np.concatenate([[0], np.cumsum(full * BANDS)])
            each = np.arange(len(sizes) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signed(a)), pa.array(signed(b)), lists(signed(mixed(keys[full].ravel())), cuts),
                    lists(brief.ravel(), each * 8), lists(parities(values, offsets).ravel(), each * PARITY),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "brief", "parity"],
            )

    return run


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            sides = [batch.column(x).dictionary_encode() for x in ("text_a", "text_b")]  # a text comes with many others in turn
            (a, at_a), (b, at_b) = (shingle_sets(x.dictionary, size) for x in sides)
            keep = np.zeros(batch.num_rows, bool)
            for k, (i, j) in enumerate(zip(*(x.indices.to_pylist() for x in sides))):
                x, y = a[at_a[i] : at_a[i + 1]], b[at_b[j] : at_b[j + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[k] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))], ["a", "b"])

    return run


def _pairs(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs from the same bucket but different groups, of similar size, sketch and parity.

    Sets of m and n shingles reach a similarity of p % if at most (m + n) * (100 - p) / (100 + p) are in only one of them.
    """
    size = f"least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {percent}"
    apart = f"({DIFFERING}) * {100 + percent} <= (a.n + b.n) * {100 - percent}"
    longs = [F.coalesce(F.col(name)[k], F.lit(0)).alias(f"{name[0]}{k}") for name, n in (("brief", 8), ("parity", PARITY)) for k in range(n)]
    some, others = (x.select("key", "id", "n", "label", *longs) for x in (some, others))
    near = some.alias("a").join(others.alias("b"), F.expr(f"a.key = b.key and a.label != b.label and {size} and {MAY_LINK} and {apart}"))
    return near.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several groups, with their group and the bucket's largest one."""
    members = members.drop("label", "largest").join(groups.withColumnRenamed("component", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    sizes = members.groupBy("key", "label").agg(F.count("*").alias("size")).groupBy("key")
    largest = sizes.agg(F.max_by("label", F.struct("size", "label")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    return saved(members.join(largest.drop("groups"), "key"), "open-buckets")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` % (75 or more).

    `docs` has `doc_id` (long, unique, not NULL) and `text`. Texts are compared in ASCII lower
    case; words are separated by white space. Returns one row per document: `doc_id`,
    `n_shingles`, `component_id` (the smallest `doc_id` reachable over links) and `kept`
    (whether it is that document). NULL texts and texts without words have no shingles and
    link with nothing; a text of fewer words than a shingle is one shingle.

    Equal sets count once. First, all members of each bucket are compared with one of them, the same
    in many buckets, which joins most of a large group of copies at a comparison or two for each copy.
    Copies that are too far from that one meet another in each bucket that still holds several groups.
    Then every pair of a bucket whose members are still in different groups is compared, so that a text
    which is similar to a single member of a large group finds it.
    """
    docs = docs.select("doc_id", "text")
    kind = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, brief array<long>, parity array<long>"
    sketched = saved(docs.mapInArrow(_sketch(shingle_words), kind), "sketches")
    sets = sketched.where("n_shingles > 0").groupBy("set_a", "set_b")
    sets = saved(sets.agg(F.min_by(F.struct("n_shingles", "bands", "brief", "parity"), "doc_id").alias("x"), F.min("doc_id").alias("id")).select("set_a", "set_b", "id", "x.*"), "shingle-sets")
    members = sets.select("id", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    # Sketches follow the few members that share a bucket, not every band of every set.
    described = sets.select("id", F.col("n_shingles").alias("n"), "brief", "parity", F.col("id").alias("label"))
    members = saved(members.join(shared, "key", "left_semi").join(described, "id"), "bucket-members")
    texts = saved(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidate-texts")

    def links(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return saved(sides.mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "links")

    def hubs(*by: str) -> DataFrame:
        """One member of each bucket: the last by a hash of its id and the columns named."""
        last = F.max_by(F.struct("id", "n", "brief", "parity", "label"), F.xxhash64("id", *by))
        return members.groupBy("key").agg(last.alias("hub")).select("key", "hub.*")

    found = links(_pairs(members, hubs(), percent))
    members = _open_buckets(members, components(found))
    found = found.union(links(_pairs(members, hubs("key"), percent)))
    members = _open_buckets(members, components(found))
    # Of two members in different groups, one at least is outside the bucket's largest group.
    found = found.union(links(_pairs(members, members.where("label != largest"), percent)))
    groups = components(found).withColumnRenamed("component", "label")
    classes = sets.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("label", "id").alias("component"))
    return sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
