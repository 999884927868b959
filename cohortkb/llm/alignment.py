"""Alignment of the tokens of two tokenizers over the same texts.

Character offsets of one tokenizer and spans of the other give coarse cuts; inside a character of
several bytes, and for tokens that stand for single bytes, the decoded bytes of the tokens say where
they end. Two tokens are linked if they share a byte; places where tokens of both end cut a text
into groups. How many documents hold a pair of linked ids tells which id of one vocabulary comes
closest to an id of the other.

A text is cut before a space that follows another visible character. No token of either vocabulary
reaches across such a place, so each distinct piece is aligned once in a worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.encode import Pieces, solid_ends
from cohortkb.llm.shared_keys import BUCKET_SLICES, flat, lists_by_bucket
from cohortkb.llm.words import lists, mixed, slices, text_bytes
from cohortkb.llm.work import saved

SPACE = "▁"
#: A link is stored as one number: an id of A, an id of B, and whether either token ends with it.
PAIR, A_ENDS, B_ENDS = 1 << 20, 1, 2
#: Stands for a piece whose bytes the tokens don't give back.
BROKEN = -1
#: Pieces that are encoded as one text.
TOGETHER = 2000


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for many numbers, sorting is faster than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Aligner(Pieces):
    """Aligns pieces of text, each beginning with a space, and remembers the links of each."""

    kind, most = np.int64, 400_000

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = tokenizers.Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        symbols = byte_symbols()
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(symbols.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.visible = np.array([x[-1:] > b" " for x in self.a_bytes])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.single = np.array([self.b.is_byte(i) for i in range(len(names))])
        self.b_bytes = [bytes([int(t[3:5], 16)]) if one else t.replace(SPACE, " ").encode() for t, one in zip(names, self.single)]
        self.a_size, self.b_size = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces that end in white space are encoded alone, the others side by side, as they stand in texts.
        alone = np.array([x[-1].isspace() for x in pieces])
        many = np.flatnonzero(~alone)
        groups = [*(many[k : k + TOGETHER] for k in range(0, len(many), TOGETHER)), *np.flatnonzero(alone)[:, None]]
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        while groups:
            texts, again = ["".join([pieces[k] for k in g]) for g in groups], []
            both = zip(groups, texts, self.a.encode_batch(texts, add_special_tokens=False), self.b.encode([x[1:] for x in texts], return_type="proto", num_threads=1))
            for group, text, one, two in both:
                links = self._align(text.encode(), np.cumsum([len(pieces[k].encode()) for k in group]), one, two)
                if links is None and len(group) > 1:
                    again += np.array_split(group, min(len(group), 20))
                    continue
                for k, x in zip(group, links or [np.array([BROKEN])]):
                    found[k] = x
            groups = again
        return np.concatenate(found), np.array([len(x) for x in found])

    def _align(self, raw: bytes, piece_ends: np.ndarray, one, two) -> list[np.ndarray] | None:
        """Links of each piece of a text; None if the bytes of the tokens aren't those of the text."""
        a = np.array(one.ids, np.int64)
        b, spans = np.array([(p.id, p.end) for p in two.pieces] if len(raw) > 1 else [(self.b.piece_to_id(SPACE), 0)], np.int64).reshape(-1, 2).T
        if b"".join([self.a_bytes[i] for i in one.ids]) != raw or b"".join([self.b_bytes[i] for i in b.tolist()]) != raw:
            return None
        starts, ends = np.array(one.offsets, np.int64).T
        chars = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        clear = self.visible[a] & (np.append(starts[1:], len(raw)) >= ends)  # offsets leave out white space at an end
        a_ends = np.where(clear, chars[ends], np.cumsum(self.a_size[a]))
        b_ends = np.where(self.single[b], np.cumsum(self.b_size[b]), spans + 1)  # spans don't count the first space
        cuts = _distinct(np.concatenate([a_ends, b_ends]))
        of_a, of_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        in_a, in_b = a_ends[of_a] == cuts, b_ends[of_b] == cuts
        last = np.searchsorted(cuts, piece_ends)
        if not (in_a & in_b)[last].all() or (cuts[last] != piece_ends).any():
            return None
        return np.split((a[of_a] * PAIR + b[of_b]) * 4 + in_a * A_ENDS + in_b * B_ENDS, last[:-1] + 1)


def aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker's aligner; kept with the library, as functions and their modules reach each task anew."""
    kept = vars(tokenizers).setdefault("_aligners_by_path", {})
    if (byte_level, pieces) not in kept:
        kept[byte_level, pieces] = Aligner(byte_level, pieces)
    return kept[byte_level, pieces]


#: One row for each slice of the corpus: its documents with how many pieces each has, these pieces, the links of each distinct
#: piece (with a pair's place in `pairs` for the pair itself), and in how many documents each pair of ids is linked.
ALIGNED = "slice long, doc_ids array<long>, doc_pieces array<int>, pieces array<int>, sizes array<int>, links array<int>, pairs array<long>, docs array<int>"


def _aligned(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slice_ = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=1 << 20):
            text = pc.fill_null(batch.column("text"), "")
            data, texts = text_bytes(pc.binary_join_element_wise(pa.scalar(" "), text, pa.scalar("")))
            starts = _distinct(np.append(np.flatnonzero(solid_ends(data)[:-1] & (data[1:] == 0x20)) + 1, texts[:-1]))
            rows, piece = own.look_up(data, starts, np.append(starts[1:], len(data)))
            links, at = own.listed(rows)
            count = np.diff(np.searchsorted(starts, texts))
            doc = np.repeat(np.arange(len(count)), count)
            broken = (np.diff(texts) == 1) | (np.bincount(doc, links[at[:-1]][piece] == BROKEN, len(count)) > 0)
            count, piece, doc = np.where(broken, 0, count), piece[~broken[doc]], doc[~broken[doc]]
            # Each document counts once for a pair: first its distinct pieces, then the distinct pairs of these.
            each = _distinct(doc * len(rows) + piece)
            pairs, local = np.unique(links >> 2, return_inverse=True)
            sizes = np.diff(at)[each % len(rows)]
            done = np.cumsum(sizes)
            link = local[np.repeat(at[each % len(rows)] - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)]
            docs = np.bincount(_distinct(np.repeat(each // len(rows), sizes) * len(pairs) + link) % len(pairs), minlength=len(pairs))
            values = [batch.column("doc_id"), *(pa.array(x, pa.int32()) for x in (count, piece, np.diff(at), local * 4 + (links & 3))), pa.array(pairs), pa.array(docs, pa.int32())]
            rows_ = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array([slice_]), *rows_], [x.split()[0] for x in ALIGNED.split(", ")])
            slice_ += 1

    return run


def _dealt(buckets: int):
    """Deal a slice's pairs by their first id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_, pairs, docs in zip(batch.column("slice").to_pylist(), batch.column("pairs"), batch.column("docs")):
                pairs, docs = pairs.values.to_numpy(), docs.values.to_numpy()
                pairs, docs = pairs[docs > 0], docs[docs > 0]  # others are in documents without tokens only
                bucket = (mixed((pairs // PAIR).astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found = lists_by_bucket(bucket[order], {"pairs": pairs[order], "docs": docs[order]}, 0)
                yield from found.set_column(1, "slice", pa.array(np.full(found.num_rows, slice_))).to_batches()

    return run


def _totals(rows: pa.Table) -> pa.Table:
    """Count each pair of a bucket over all slices and tell each slice; odd numbers mark the highest of the first id."""
    of_slices = rows.column("pairs").combine_chunks()
    pairs, of = np.unique(of_slices.flatten().to_numpy(), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, of, flat(rows.column("docs")))
    first = np.flatnonzero(np.append(True, pairs[1:] // PAIR != pairs[:-1] // PAIR))
    highest = np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pairs))))
    marked = (total * 2 + (total == highest))[of]
    cuts = np.append(0, np.cumsum(of_slices.value_lengths().to_numpy()))
    return pa.table({"slice": rows.column("slice"), "pairs": of_slices, "totals": lists(marked, cuts)})


def _groups(links: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> list[str]:
    """The groups of each piece as text, each followed by a semicolon."""
    a_ends, b_ends = links & A_ENDS > 0, links & B_ENDS > 0
    closed = a_ends & b_ends
    group = np.cumsum(closed) - closed
    ids = np.concatenate([(pairs // PAIR)[links[a_ends] >> 2], (pairs % PAIR)[links[b_ends] >> 2]])
    place = np.concatenate([group[a_ends] * 2, group[b_ends] * 2 + 1])
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], place[order]
    after = np.where(place == np.append(place[1:], -1), 0, 1 + place % 2)
    tokens = [f"{i}{',|;'[k]}" for i, k in zip(ids.tolist(), after.tolist())]
    cuts = np.append(0, np.cumsum(a_ends.astype(np.int64) + b_ends))[at].tolist()  # all tokens of a piece stand in its own groups
    return ["".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:])]


def _counted(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Numbers and groups of each document of a slice."""
    doc_ids = rows.column("doc_ids").combine_chunks().flatten()
    count, piece, sizes, links, pairs = (flat(rows.column(x)) for x in ("doc_pieces", "pieces", "sizes", "links", "pairs"))
    at, cuts = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(count))
    known = np.zeros(len(pairs), np.int64)
    known[np.searchsorted(pairs, flat(totals.column("pairs")))] = flat(totals.column("totals"))
    known = known[links >> 2]

    def summed(values: np.ndarray) -> np.ndarray:
        each = np.diff(np.append(0, np.cumsum(values))[at])
        return np.diff(np.append(0, np.cumsum(each[piece]))[cuts])

    values = {"n_a": links & A_ENDS > 0, "n_b": links & B_ENDS > 0, "n_groups": links & 3 == 3, "n_links": np.ones(len(links), np.int64), "n_best": known & 1, "count_sum": known >> 1}
    texts, which, ends = _groups(links, pairs, at), piece.tolist(), cuts.tolist()
    groups = ["".join([texts[i] for i in which[a:b]])[:-1] for a, b in zip(ends, ends[1:])]
    return pa.table({"doc_id": doc_ids} | {k: summed(v.astype(np.int64)) for k, v in values.items()} | {"groups": pa.array(groups, pa.large_string()).cast(pa.string())})


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens that two tokenizers find in each whole text, with a space put before it.

    `docs` has `doc_id` (long) and `text`. `byte_level` is a file of the tokenizers library with a
    byte-level vocabulary (A), `pieces` a sentencepiece model (B); all executors can read both.
    Returns one row per document: `n_a`, `n_b` (tokens), `n_groups`, `n_links`, `n_best` (links
    whose pair of ids is linked in as many documents as any pair with the same id of A), `count_sum`
    (that number of documents, summed over the links) and `groups`: the ids of each group, such as
    `12,7|30;5|6,8`. NULL and empty texts, and those whose bytes the tokens don't give back, have no
    tokens: zeros and an empty string. Repeated rows count as documents of their own.
    """
    aligned = saved(docs.select("doc_id", "text").mapInArrow(_aligned(byte_level, pieces), ALIGNED), "aligned-pieces", compression="zstd", group_bytes=8 << 20)
    buckets = max(aligned.count() // BUCKET_SLICES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = aligned.select("slice", "pairs", "docs").mapInArrow(_dealt(buckets), "bucket int, slice long, pairs array<long>, docs array<int>")
    totals = sent.groupBy("bucket").applyInArrow(_totals, "slice long, pairs array<long>, totals array<long>")
    kind = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return aligned.drop("docs").groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(_counted, kind)
