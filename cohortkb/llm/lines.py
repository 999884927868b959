"""Remove lines that repeat an earlier line, exactly or but for one word.

A line is compared by its words. Its deletion neighbourhood is the line itself and every variant
with one word left out, each sent as a hashed key. Two lines are one edit apart (a word replaced,
added or removed) if they share a key and the gaps fit. Of such lines the earliest is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkb.llm.shared_keys import SharedKeys, among, dealt, flat
from cohortkb.llm.words import Words, find_words, joined_spans, signed, span_hashes, span_hashes_without

PLACE = ["doc", "slice", "row", "no"]
NO_ID = np.iinfo(np.int64).max


@dataclass
class Lines:
    """The lines of a slice's texts, in the order of their documents."""

    rows: pa.Table
    words: Words
    hashes: np.ndarray  #: of each word
    text: np.ndarray  #: row of each line
    no: np.ndarray  #: its number in the text
    starts: np.ndarray  #: its first byte
    ends: np.ndarray
    first: np.ndarray  #: its first word
    last: np.ndarray  #: the word after it

    @property
    def keys(self) -> np.ndarray:
        return span_hashes(self.hashes, self.first, self.last)

    def places(self, which: np.ndarray) -> dict[str, np.ndarray]:
        """Where the lines stand; lines of documents without an id come last."""
        doc = self.rows.column("doc_id").fill_null(NO_ID).to_numpy()[self.text[which]]
        slice_ = np.full(len(which), self.rows.column("slice")[0].as_py() if len(which) else 0, np.int32)
        return dict(zip(PLACE, [doc, slice_, self.text[which].astype(np.int32), self.no[which].astype(np.int32)]))


def _lines(rows: pa.Table) -> Lines:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = find_words(rows.column("text"))
    data, texts = words.data, words.texts
    breaks = np.flatnonzero(data == 10)
    count = 1 + np.bincount(np.searchsorted(texts, breaks, side="right") - 1, minlength=rows.num_rows)
    text = np.repeat(np.arange(rows.num_rows), count)
    no = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    starts = np.sort(np.concatenate([texts[:-1], breaks + 1]))
    ends = np.where(no == count[text] - 1, texts[text + 1], np.append(starts[1:], 0) - 1)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    return Lines(rows, words, words.hashes(), text, no, starts, ends, first, last)


def _earliest(rows: pa.Table) -> pa.Table:
    """Each distinct line of a slice where it comes first."""
    lines = _lines(rows)
    full = np.flatnonzero(lines.last > lines.first)
    keys, at = np.unique(lines.keys[full], return_index=True)
    return pa.table({"line": signed(keys)} | lines.places(full[at]))


def _listed(lines: Lines, places: pa.Table) -> np.ndarray:
    """Which lines stand at the given places of the slice."""
    code = lambda row, no: row.astype(np.int64) << 32 | no
    return among(code(lines.text, lines.no), code(places.column("row").to_numpy(), places.column("no").to_numpy()))


def _variants(lines: Lines, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with one word left out: line, left-out word (its place in the line) and hash."""
    size = (lines.last - lines.first)[which]
    line = np.repeat(which, size)
    gap = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
    first = lines.first[line]
    return line, gap, span_hashes_without(lines.hashes, first, lines.last[line], first + gap)


def _neighbourhood(least: int, shared: SharedKeys):
    """Keys of the neighbourhoods of all distinct lines."""

    def run(rows: pa.Table, firsts: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return shared.sent(np.zeros(0, np.int64), np.zeros(0, bool), 0)
        lines = _lines(rows)
        which = np.flatnonzero(_listed(lines, firsts) & (lines.last - lines.first >= least))
        line, gap, keys = _variants(lines, which)
        at = lines.first[line] + gap
        after = np.minimum(at + 1, len(lines.hashes) - 1) if len(at) else at
        same = (lines.hashes[at] == lines.hashes[after]) & (at + 1 < lines.last[line])  # leaves the same words as its neighbour
        codes = shared.codes(np.concatenate([lines.keys[which], keys[~same]]))
        return shared.sent(codes, np.ones(len(codes), bool), rows.column("slice")[0].as_py())

    return run


def _candidates(least: int, shared: SharedKeys):
    """Members of neighbourhoods that meet others: key, gap (-1: the whole line) and line."""

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not rows.num_rows:
            rows = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "slice": pa.array([], pa.int32())})
        lines, codes = _lines(rows), flat(found.column("codes"))
        which = np.flatnonzero(lines.last - lines.first >= least)
        line, gap, keys = _variants(lines, which)
        line, gap, keys = np.concatenate([which, line]), np.concatenate([np.full(len(which), -1), gap]), np.concatenate([lines.keys[which], keys])
        hit = np.flatnonzero(among(shared.codes(keys), codes))
        return pa.table({"key": signed(keys[hit]), "gap": gap[hit].astype(np.int32), "line": signed(lines.keys[line[hit]])} | lines.places(line[hit]))

    return run


def _near_earlier(members: DataFrame) -> DataFrame:
    """Lines that are one edit away from an earlier line.

    Lines that are equal but for the word in the same gap differ by a replaced word; a line equal
    to another's variant differs by an added one. Sharing a key with other gaps takes two edits.
    """
    members = members.groupBy("key", "gap", "line").agg(F.min(F.struct(*PLACE)).alias("at"))
    replaced = members.groupBy("key", "gap").agg(F.min("at").alias("same_gap"))
    added = members.groupBy("key").agg(F.min(F.when(F.col("gap") < 0, F.col("at"))).alias("whole"), F.min(F.when(F.col("gap") >= 0, F.col("at"))).alias("longer"))
    near = members.join(replaced, ["key", "gap"]).join(added, "key")
    earlier = F.when(F.col("gap") < 0, F.col("longer") < F.col("at")).otherwise((F.col("same_gap") < F.col("at")) | F.coalesce(F.col("whole") < F.col("at"), F.lit(False)))
    return near.where(earlier).select("line").distinct()


def _keep(rows: pa.Table, kept: pa.Table) -> pa.Table:
    lines = _lines(rows)
    n, text = rows.num_rows, lines.rows.column("text")
    keep = (lines.last == lines.first) | _listed(lines, kept)
    texts = joined_spans(lines.words, lines.starts[keep], lines.ends[keep], lines.text[keep], b"\n")
    known = text.is_valid().to_numpy()
    first = "row" if "row" in rows.column_names else "doc_id"
    return pa.table(
        {
            first: lines.rows.column(first),
            "n_lines": np.bincount(lines.text, minlength=n) * known,
            "n_removed": np.bincount(lines.text[~keep], minlength=n),
            "text": pc.if_else(pa.array(known), texts, pa.scalar(None, pa.string())),
        }
    )


def remove_repeated_lines(docs: DataFrame, near_words: int = 8, whole_rows: bool = False) -> DataFrame:
    """Remove every line that equals an earlier line, or differs from one by a single word.

    `docs` has `doc_id` (long) and `text`. Lines end at line feeds and are compared by their words,
    which are separated by white space. Earlier means a smaller `doc_id`, then a place further up
    in the text. A word replaced, added or removed counts as one edit, allowed between lines of
    `near_words` words or more; shorter ones must be equal. A line goes if any earlier line is that
    near, even if that one goes too. Lines without words stay.

    Returns one row per document: `doc_id`, `n_lines`, `n_removed` and `text` with the lines that
    stay, unchanged. A NULL text has no lines and stays NULL; rows without an id come after all
    others; of rows that repeat an id or a whole document, the first in a fixed order counts as
    earlier. With `whole_rows`, the struct `row` with all columns of `docs` but `text` takes the place
    of `doc_id`, so that no join is needed to go on with the documents.
    """
    if whole_rows:
        docs = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    first = "row" if whole_rows else "doc_id"
    rows, buckets = dealt(docs, *["row"] * whole_rows)
    shared = SharedKeys(buckets, exact=False)
    slices = rows.groupBy("slice")
    place = "doc long not null, slice int not null, row int not null, no int not null"  # else joins add filters, and equal steps run twice
    firsts = slices.applyInArrow(_earliest, f"line long not null, {place}").groupBy("line").agg(F.min(F.struct(*PLACE)).alias("at"))
    firsts = firsts.select("line", "at.slice", "at.row", "at.no")
    keys = slices.cogroup(firsts.groupBy("slice")).applyInArrow(_neighbourhood(near_words, shared), shared.schema)
    members = slices.cogroup(shared.answers(keys).groupBy("slice")).applyInArrow(
        _candidates(near_words, shared), f"key long not null, gap int not null, line long not null, {place}"
    )
    kept = firsts.join(_near_earlier(members), "line", "left_anti")
    return slices.cogroup(kept.groupBy("slice")).applyInArrow(_keep, StructType([docs.schema[first]]).add("n_lines", "long").add("n_removed", "long").add("text", "string"))
