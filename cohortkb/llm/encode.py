"""Token ids of many texts, encoding each distinct word only once per worker.

A text is cut before white space that follows anything else. The tokenizers used here split
their input at such places too, so the pieces can be encoded on their own and put together.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import tokenizers

from cohortkb.llm.words import _BYTE, SPACED, span_hashes, text_bytes


def solid_ends(data: np.ndarray) -> np.ndarray:
    """Marks bytes that surely don't end white space.

    Characters whose bytes begin with C2 or E1 to E3 may be white space beyond ASCII.
    """
    solid = SPACED[data]
    two, three = data == 0xC2, (data >= 0xE1) & (data <= 0xE3)
    solid[1:] &= ~two[:-1]
    solid[2:] &= ~three[:-2]
    return solid


def _pieces(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Start of each piece: at a text's start, and where white space follows other characters."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = solid_ends(data)[:-1] & ~SPACED[data[1:]]
    cut[texts[:-1]] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class Pieces:
    """Remembers a list of numbers for each distinct piece of text that it has met."""

    kind = np.uint32
    #: Distinct pieces kept; beyond it, those go that were looked up least often.
    most = 800_000

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.known, self.which = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.values = np.zeros(1, np.int64), np.zeros(0, self.kind)
        self.uses = np.zeros(0, np.int32)

    def shrink(self) -> None:
        """Keep the pieces looked up most often, at most half of those allowed."""
        least = np.sort(self.uses)[-(self.most // 2)] + 1
        rows = np.flatnonzero(self.uses >= least)
        place = np.full(len(self.uses), -1)
        place[rows] = np.arange(len(rows))
        self.values, self.ends = self.listed(rows)
        self.uses, which = self.uses[rows], place[self.which]
        self.known, self.which = self.known[which >= 0], which[which >= 0]

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of the pieces, and how many each has."""
        raise NotImplementedError

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row in the table of each distinct piece, and which of these each piece is."""
        hashes, first, piece = np.unique(span_hashes(_BYTE[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self.shrink()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            values, sizes = self.learn([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.known = np.insert(self.known, at[new], hashes[new])
            self.which = np.insert(self.which, at[new], len(self.ends) - 1 + np.arange(len(new)))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.values = np.concatenate([self.values, values.astype(self.kind)])
            self.uses = np.append(self.uses, np.zeros(len(new), np.int32))
            at = np.searchsorted(self.known, hashes)
        rows = self.which[at] if len(hashes) else np.zeros(0, np.int64)
        self.uses[rows] += 1
        return rows, piece

    def listed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the given rows in turn, and the offset of each row's first."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        at = np.append(0, np.cumsum(sizes))
        return self.values[np.repeat(self.ends[rows] - at[:-1], sizes) + np.arange(at[-1])], at


class Encoder(Pieces):
    """Encodes texts with one tokenizer file and remembers the ids of each piece."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(path)

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by `end_id`, and the offset of each text's first."""
        data, texts = text_bytes(column)
        starts = _pieces(data, texts) if len(data) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        rows, piece = self.look_up(data, starts, ends)
        flat, done = self.listed(rows[piece])
        cuts = done[np.searchsorted(starts, texts)]
        cuts[texts == len(data)] = done[-1]
        return np.insert(flat, cuts[1:], end_id), cuts + np.arange(len(cuts))


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file.

    Functions reach the workers by value, so a module's own state is new for every task; kept
    with the tokenizers library, the table serves all tasks that a reused worker runs.
    """
    kept = vars(tokenizers).setdefault("_encoders_by_path", {})
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]
