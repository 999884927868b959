"""Quality rules on repetition inside a document, from a suffix array over its words.

Neighbours in the suffix array share the longest repeated prefix of each suffix, so its
longest-common-prefix values give all maximal repeated word sequences. Their spans are united
to the covered share of the text. Base counts of symbols and lines come from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkb.llm.words import _BYTE, find_words, mixed, slices, span_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def repeat_lengths(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the longest sequence from it on that occurs again in the same text."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    keys = mixed(hashes, 5) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    sorted_ = keys[order]
    rank = np.full(n + 1, -1, np.int64)
    new = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, reach = [], 1
    while True:
        levels.append(rank.copy())
        grouped = np.diff(np.concatenate([np.flatnonzero(new), [n]]))
        open_ = np.flatnonzero(np.repeat(grouped > 1, grouped))  # places whose order isn't settled
        if not len(open_):
            break
        at = order[open_]
        group, then = rank[at], rank[np.minimum(at + reach, n)]
        by = np.argsort(group * (n + 2) + then + 1, kind="stable")
        at, group, then = at[by], group[by], then[by]
        order[open_] = at
        new[open_] = np.concatenate([[True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])])
        rank[at] = np.maximum.accumulate(np.where(new[open_], open_, 0))
        reach *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][a] == levels[level][b]
        step = same * (1 << level)
        common += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in a span; a span of `lengths[i]` words begins at word i."""
    at = np.flatnonzero(lengths)
    edge = np.bincount(at, minlength=len(lengths) + 1) - np.bincount(at + lengths[at], minlength=len(lengths) + 1)
    return np.cumsum(edge)[:-1] > 0


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[cuts[1:]] - total[cuts[:-1]]


def _duplicate_lines(words, n: int) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    data, texts = words.data, words.texts
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(texts[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    text = np.searchsorted(texts, starts, side="right") - 1
    ends = np.minimum(texts[text + 1], np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[full], ends[full], text[full]
    keys = mixed(span_hashes(_BYTE[data], starts, ends), 3) + text.astype(np.uint64)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


FIELDS = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(), "covered_words": pa.int64(), "longest_repeat": pa.int64(), "kept": pa.bool_(),
}


def _measure(repeat: int, covered_percent: int, longest_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            n, count, cuts = batch.num_rows, words.counts, words.first
            longest = repeat_lengths(words.hashes(), np.repeat(np.arange(n), count))
            again = _sums(_covered(np.where(longest >= 3, 3, 0)), cuts)
            covered = _sums(_covered(np.where(longest >= repeat, longest, 0)), cuts)
            top = np.zeros(n, np.int64)
            np.maximum.at(top, np.repeat(np.arange(n), count), longest)
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            failed = (count < 50) | (100 * again > 50 * count)
            bad = (100 * covered > covered_percent * count) | ((top >= repeat) & (100 * top > longest_percent * count))
            columns = [
                count, _sums(chars[words.ends] - chars[words.starts], cuts), _sums(SYMBOLS[words.data], words.texts), _duplicate_lines(words, n),
                again, failed, covered, top, ~failed & ~bad,
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(x, t) for x, t in zip(columns, list(FIELDS.values())[1:]))], list(FIELDS))

    return run


def repetition_rules(docs: DataFrame, repeat: int = 10, covered_percent: int = 20, longest_percent: int = 15) -> DataFrame:
    """Measure repetition in each document and judge whether to keep it.

    `docs` has `doc_id` (long) and `text`. Words are runs of anything but white space. Returns one
    row per document: `n_words`, `word_chars` (code points in words), `n_symbols` (characters of
    `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier one), `n_repeat_words`
    (words in 3-word sequences found twice or more), `base_failed` (fewer than 50 words, or over
    half of them in such sequences), `covered_words` (words inside repeated sequences of at
    least `repeat` words), `longest_repeat` and `kept`: false if the base fails, if the repeated
    sequences cover over `covered_percent` % of the words, or if the longest has over
    `longest_percent` % of them. NULL and empty texts have no words and are not kept.
    """
    kinds = {pa.int64(): "long", pa.bool_(): "boolean"}
    return docs.select("doc_id", "text").mapInArrow(
        _measure(repeat, covered_percent, longest_percent), ", ".join(f"{k} {kinds[t]}" for k, t in FIELDS.items())
    )
