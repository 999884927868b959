"""Remove passages that a corpus repeats, found by anchors at fixed places.

Each document's text is laid out in blocks side by side, which are the index. Blocks are half as long as
the shortest passage, so that every passage holds one. All runs of words of a block's length probe
the index, at every place. Hits are extended to all exact repeats of the passage length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkb.llm.shared_keys import SharedKeys, among, dealt, flat
from cohortkb.llm.words import find_words, joined_spans, span_hashes


def _probes(block: int, keys: SharedKeys):
    """Every run of `block` words, marked where it is a block of the index."""

    def run(rows: pa.Table) -> pa.Table:
        words = find_words(rows.column("text"))
        start, end, text = words.windows(block)
        return keys.sent(keys.codes(span_hashes(words.hashes(), start, end)), (start - words.first[text]) % block == 0, rows.column("slice")[0].as_py())

    return run


def _windows(block: int, window: int, keys: SharedKeys, exact: SharedKeys):
    """All windows around blocks that were found elsewhere."""

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return exact.sent(np.zeros(0, np.int64), np.zeros(0, bool), 0)
        words = find_words(rows.column("text"))
        hashes = words.hashes()
        start, _, text = words.windows(window)
        inside = start + (words.first[text] - start) % block  # the one block within the window
        blocks, which = np.unique(inside, return_inverse=True)
        hit = among(keys.codes(span_hashes(hashes, blocks, blocks + block)), flat(found.column("codes")))[which]
        start = start[hit]
        return exact.sent(exact.codes(span_hashes(hashes, start, start + window)), np.ones(len(start), bool), rows.column("slice")[0].as_py())

    return run


def _remove(window: int, exact: SharedKeys):
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        words = find_words(rows.column("text"))
        start, end, _ = words.windows(window)
        hit = among(exact.codes(span_hashes(words.hashes(), start, end)), flat(found.column("codes")))
        n = len(words.starts)
        covered = np.cumsum(np.bincount(start[hit], minlength=n + 1) - np.bincount(end[hit], minlength=n + 1))
        removed = np.append(0, np.cumsum(covered[:n] > 0))[words.first]
        kept = np.flatnonzero(covered[:n] == 0)
        text = joined_spans(words, words.starts[kept], words.ends[kept], np.searchsorted(words.first, kept, side="right") - 1, b" ")
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": np.diff(removed), "text": text})

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a run of `window` words that also occurs at another place.

    `docs` has `doc_id` (long) and `text`. Words are separated by white space and compared as they
    are; runs lie within one document, and the other place may be in any document, the same one
    included. All occurrences are removed. Returns one row per document: `doc_id`, `n_words`,
    `n_removed` and `text`, the words that stay with one space between them. NULL texts have no
    words; a row that comes twice repeats itself.
    """
    rows, buckets = dealt(docs)
    first, exact = SharedKeys(buckets, exact=False), SharedKeys(buckets, exact=True)
    block = (window + 1) // 2
    groups = rows.groupBy("slice")
    hits = first.answers(groups.applyInArrow(_probes(block, first), first.schema))
    windows = groups.cogroup(hits.groupBy("slice")).applyInArrow(_windows(block, window, first, exact), exact.schema)
    repeats = exact.answers(windows)
    return groups.cogroup(repeats.groupBy("slice")).applyInArrow(_remove(window, exact), "doc_id long, n_words long, n_removed long, text string")
