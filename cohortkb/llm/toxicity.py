"""Toxic spans by a linear-chain conditional random field over words.

Every word is clean or toxic. Its beginning and its whole form vote for a state, and neighbours
influence each other. Training words get their labels from labelled documents: a word is toxic if
it stands in a toxic document and its form is rare in clean ones. Forward-backward marginals
then give each word's probability, the offending spans and the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortkb.llm.samples import labelled_sample
from cohortkb.llm.words import _BYTE, LETTERS, Words, lowered, slices, span_hashes, text_bytes, words_in

CODES = 1 << 20
#: A word's features: its first 4, 5 and 6 bytes, and all of them.
PREFIXES = (4, 5, 6, 1 << 30)
STEPS = 256
#: Texts of each label that the model is fitted on.
SAMPLE_ROWS = 1500


@dataclass
class Model:
    votes: np.ndarray  #: for each feature code, log-odds of toxic against clean
    bias: np.ndarray  #: log-odds of every word
    moves: np.ndarray  #: log-weight of each pair of neighbouring states


def _features(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts in lower case and the feature codes of each, one row per word."""
    data, texts = text_bytes(column)
    words = words_in(lowered(data) if len(data) else data, texts, LETTERS)
    values = _BYTE[words.data]
    codes = [span_hashes(values, words.starts, np.minimum(words.starts + k, words.ends)) + np.uint64(k) for k in PREFIXES]
    return words, (np.stack(codes, axis=1) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)


def _chain(weight: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Odds of toxic against clean at each word, given it and all words before it in its text.

    The words are laid out in columns that are worked on side by side: first each column's effect
    on any state before it, then the columns' first states in turn, and then all words.
    """
    n = len(weight)
    columns = -(-n // STEPS)
    lay = lambda x, rest: np.ascontiguousarray(np.append(x, np.full(columns * STEPS - n, rest)).reshape(columns, STEPS).T)
    w, first = lay(weight, 1.0), lay(begins, False)
    (cc, ct), (tc, tt) = np.exp(moves)  # from clean or toxic to clean or toxic
    cc, ct, tc, tt = (np.where(first, 1.0, x) for x in (cc, ct, tc, tt))
    (a, b), (c, d) = np.ones((2, columns)) * [[1], [0]], np.ones((2, columns)) * [[0], [1]]
    for k in range(STEPS):
        a, b = a * cc[k] + b * tc[k], (a * ct[k] + b * tt[k]) * w[k]
        c, d = c * cc[k] + d * tc[k], (c * ct[k] + d * tt[k]) * w[k]
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    odds, before = 1.0, np.empty(columns)
    for k, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        before[k] = odds
        odds = (q + odds * s) / (p + odds * r)
    out = np.empty((STEPS, columns))
    for k in range(STEPS):
        before = out[k] = w[k] * (ct[k] + before * tt[k]) / (cc[k] + before * tc[k])
    return out.T.ravel()[:n]


def marginals(odds: np.ndarray, text: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each word is toxic, from log-odds of its own; also the odds from either side."""
    if not len(odds):
        return odds, odds, odds
    edge = text[1:] != text[:-1]
    weight = np.exp(np.clip(odds, -30, 30))
    ahead = _chain(weight, np.append(True, edge), moves)
    back = _chain(weight[::-1], np.append(True, edge[::-1]), moves.T)[::-1]
    both = ahead * back / weight
    return both / (1 + both), ahead, back


def _pairs(ahead: np.ndarray, back: np.ndarray, same: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of each pair of states among neighbours in a text."""
    a, b, m = ahead[:-1][same], back[1:][same], np.exp(moves)
    each = np.stack([np.full(len(a), m[0, 0]), m[0, 1] * b, m[1, 0] * a, m[1, 1] * a * b])
    return (each / each.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _label_words(codes: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents have a feature that clean documents hardly have.

    None of a word's other features may be as usual in clean documents as in toxic ones. Of such features in a document, those count that are found in the most toxic documents: others
    are chance, or the wording of a few documents that were copied.
    """
    seen = np.unique(text[:, None].astype(np.int64) * CODES + codes)
    of, code = toxic[seen // CODES], seen % CODES
    bad, good = np.bincount(code[of], minlength=CODES), np.bincount(code[~of], minlength=CODES)
    share = (bad + 0.5) / (toxic.sum() + 1) / ((good + 0.5) / ((~toxic).sum() + 1))
    spread = np.where(share > 15, bad, 0)[codes].max(axis=1, initial=0) * (toxic[text] & (share[codes].min(axis=1, initial=9) >= 2))
    most = np.zeros(len(toxic), np.int64)
    np.maximum.at(most, text, spread)
    return (spread > 2) & (3 * spread >= most[text])


def fit(sample: pa.Table, turns: int = 24, rate: float = 1.0) -> Model | None:
    """Maximise the likelihood of the labelled words by adaptive gradient steps.

    `sample` has `text` and `label` (1: toxic). None if either label is missing.
    """
    toxic = sample.column("label").to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    words, codes = _features(sample.column("text"))
    text = np.repeat(np.arange(len(toxic)), words.counts)
    truth = _label_words(codes, text, toxic)
    same = text[1:] == text[:-1]
    seen = np.bincount(truth[:-1][same] * 2 + truth[1:][same], minlength=4).reshape(2, 2)
    parts = [np.zeros(CODES), np.full(1, -4.0), np.zeros((2, 2))]
    squares = [np.full_like(x, 1e-8) for x in parts]
    flat = codes.ravel()
    for _ in range(turns):
        votes, bias, moves = parts
        chance, ahead, back = marginals(votes[codes].sum(axis=1) + bias, text, moves)
        off = truth - chance
        slopes = [np.bincount(flat, np.repeat(off, len(PREFIXES)), CODES) - 0.01 * votes, off.sum(keepdims=True), seen - _pairs(ahead, back, same, moves)]
        for part, square, slope in zip(parts, squares, slopes):
            square += slope**2
            part += rate * slope / np.sqrt(square)
    return Model(*parts)


def _score(shared: Broadcast[tuple[np.ndarray, np.ndarray, np.ndarray]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in slices(batches):
            n = batch.num_rows
            words, codes = _features(batch.column("text"))
            text = np.repeat(np.arange(n), words.counts)
            chance, _, _ = marginals(model.votes[codes].sum(axis=1, dtype=np.float64) + model.bias, text, model.moves)
            score = np.zeros(n)
            np.maximum.at(score, text, chance)
            hit = np.flatnonzero(chance >= least)
            joined = np.zeros(len(hit), bool)
            joined[1:] = (np.diff(hit) == 1) & (text[hit[1:]] == text[hit[:-1]])
            first, last = hit[~joined], hit[~np.append(joined[1:], False)] if len(hit) else hit
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            zero = chars[words.texts[text[first]]]
            spans = pa.StructArray.from_arrays([pa.array(chars[words.starts[first]] - zero, pa.int64()), pa.array(chars[words.ends[last]] - zero, pa.int64())], ["start", "end"])
            cuts = np.searchsorted(text[first], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.minimum(score, 1.0)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)], ["doc_id", "score", "spans"]
            )

    return run


def toxic_spans(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, least: float = 0.3) -> DataFrame:
    """Find toxic words in each document and score it by the likeliest of them.

    `docs` has `doc_id` (long) and `text`; `labelled` has `text` and `toxic` (0 or 1). The model is
    fitted on about `sample_rows` texts of each label; every document is scored whole. Returns
    `doc_id`, `score` (0 to 1) and `spans`: where runs of words with a probability of `least` or
    more start and end, in characters. NULL texts, texts without letters and, if a label is
    missing from `labelled`, all texts have score 0 and no spans.
    """
    model = fit(labelled_sample(labelled, "toxic", sample_rows)) or Model(np.zeros(CODES), np.full(1, -1e3), np.zeros((2, 2)))
    # Plain arrays: a broadcast is read by workers that may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.votes.astype(np.float32), model.bias, model.moves))
    return docs.select("doc_id", "text").mapInArrow(_score(shared, least), "doc_id long, score double, spans array<struct<start: long, end: long>>")
