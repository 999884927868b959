"""Words, windows and their hashes for many texts at once, with NumPy over the bytes of a batch.

All word patterns used here separate words at ASCII characters only, so words can be found in
UTF-8 bytes without decoding. A span's hash is a polynomial over its elements modulo 2**64,
taken from prefix sums: every window of every length costs the same few operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = [0x20, *range(0x09, 0x0E)]
_ALNUM = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]

#: Bytes of words between white space (space, tab to carriage return).
SPACED = np.ones(256, bool)
SPACED[_SPACE] = False
#: Bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*_ALNUM, *range(0x80, 0x100)]] = True

#: Bytes of words made of ASCII letters and of all characters beyond ASCII.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Kept(dict):
    """A cache of this process: functions are sent to tasks without its contents."""

    def __reduce__(self):
        return dict, ()


_powers = _Kept()


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit values; each seed gives another hash function."""
    h = h ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span; equal spans have equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n), out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), n + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def span_hashes_without(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash that each span has once the element `at` is taken out of it."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n), out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), n + 1)
    return mixed((sums[at] - sums[starts]) * back[starts] + (sums[ends] - sums[at + 1]) * back[starts + 1])


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  #: bytes of all texts
    texts: np.ndarray  #: byte offset of each text, and the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE[self.data], self.starts, self.ends)

    def windows(self, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, end word and text of every run of `size` words within a text.

        A text with fewer words gives its whole sequence as one window if `whole_if_short`.
        """
        n = np.maximum(self.counts - size + 1, 0)
        if whole_if_short:
            n = np.where((n == 0) & (self.counts > 0), 1, n)
        text = np.repeat(np.arange(len(n)), n)
        start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + self.first[text]
        return start, np.minimum(start + size, self.first[text + 1]), text


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def words_in(data: np.ndarray, texts: np.ndarray, of: np.ndarray = SPACED) -> Words:
    """Find the words: maximal runs of the bytes marked in `of`, never across two texts."""
    inside = of[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = texts[:-1][np.diff(texts) > 0]
    first[edges] = inside[edges]
    edges = texts[1:][np.diff(texts) > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return Words(data, texts, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts))


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the upper-case letters from U+00C0 to U+00DE in lower case."""
    out = _LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    out[accented] += 32
    return out


def find_words(column: pa.Array, of: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of each text of a column, with A-Z in lower case if `lower`."""
    data, texts = text_bytes(column)
    return words_in(_LOWER[data] if lower else data, texts, of)


def joined_spans(words: Words, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, separator: bytes) -> pa.Array:
    """The given byte spans of each text, in order, with one separator between them.

    Spans of a text must have a byte between them; the separator takes its place.
    """
    data = words.data.copy()
    followed = np.append(text[1:] == text[:-1], False)[: len(text)]
    data[ends[followed]] = separator[0]
    edge = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends + followed, minlength=len(data) + 1)
    inside = np.cumsum(edge)[:-1] > 0
    offsets = np.append(0, np.cumsum(inside))[words.texts].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of text, but always whole texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's longs."""
    return np.ascontiguousarray(values).view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list column from flat values and the offset of each row's first value."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
