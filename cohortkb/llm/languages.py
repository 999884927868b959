"""Language identification as a mixture of languages.

Each language has byte-trigram likelihoods, learned from labelled texts. A document's words are
drawn from a mixture of languages whose proportions are estimated by expectation-maximisation.
Sets of one, two and more languages are compared by their likelihood less a penalty for size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkb.llm.samples import labelled_sample
from cohortkb.llm.words import LETTERS, lowered, slices, text_bytes, words_in

CODES = 1 << 16
UNKNOWN = "und"


def _trigrams(column: pa.Array):
    """Words of the texts, and for each byte a code of it and its neighbours within the word."""
    data, texts = text_bytes(column)
    data = lowered(data) if len(data) else data
    words = words_in(data, texts, LETTERS)
    left, right = np.roll(data, 1).astype(np.uint32), np.roll(data, -1).astype(np.uint32)
    left[words.starts], right[words.ends - 1] = 32, 32
    code = (left * np.uint32(0x9E3779B1)) ^ (data * np.uint32(0x85EBCA77)) ^ (right * np.uint32(0xC2B2AE3D))
    return words, (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def fit(sample: pa.Table) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each trigram code in each of them."""
    names = sorted(set(sample.column("label").to_pylist()))
    tables = np.zeros((len(names), CODES), np.float32)
    labels = np.array(sample.column("label").to_pylist(), object)
    for k, name in enumerate(names):
        words, code = _trigrams(sample.column("text").filter(pa.array(labels == name)))
        counts = np.bincount(code[LETTERS[words.data]], minlength=CODES) + 0.1
        tables[k] = np.log(counts / counts.sum())
    return names, tables


def _mixture(likely: np.ndarray, text: np.ndarray, first: np.ndarray, share: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by expectation-maximisation, and the log-likelihood of each text's words."""
    full = np.flatnonzero(np.diff(first) > 0)
    count = np.diff(first)[full, None]
    for turn in range(turns + 1):
        each = likely * share[text]
        total = each.sum(axis=1, keepdims=True)
        if turn == turns:
            break
        share = share.copy()
        share[full] = np.add.reduceat(each / total, first[full], axis=0) / count
        share = np.maximum(share, 1e-6 * (share > 0))
    fit_ = np.zeros(len(share))
    fit_[full] = np.add.reduceat(np.log(total[:, 0]), first[full])
    return share, fit_


def mixtures(column: pa.Array, tables: np.ndarray, most: int, penalty: float) -> np.ndarray:
    """Proportions of the languages in each text; all 0 where a text has no words."""
    words, code = _trigrams(column)
    n, languages = len(column), len(tables)
    sums = np.zeros((languages, len(code) + 1))
    for k in range(languages):
        np.cumsum(np.where(LETTERS[words.data], tables[k][code], 0), dtype=np.float64, out=sums[k, 1:])
    log = (sums[:, words.ends] - sums[:, words.starts]).T
    text = np.repeat(np.arange(n), words.counts)
    # Words tell languages apart less surely than their trigrams, which overlap, would have it.
    likely = np.exp(np.maximum((log - log.max(axis=1, keepdims=True)) / 2, -30)) if len(log) else log
    share, _ = _mixture(likely, text, words.first, np.full((n, languages), 1 / languages), 6)
    order = np.argsort(-share, axis=1, kind="stable")
    best, chosen = np.full(n, -np.inf), np.zeros((n, languages))
    for size in range(1, min(most, languages) + 1):
        only = np.zeros((n, languages))
        np.put_along_axis(only, order[:, :size], np.take_along_axis(share, order[:, :size], axis=1) + 1e-6, axis=1)
        only /= only.sum(axis=1, keepdims=True)
        tried, fit_ = _mixture(likely + 1e-30, text, words.first, only, 3 if size > 1 else 0)
        fit_ = fit_ - penalty * (size - 1) * np.log(np.maximum(words.counts, 2))
        better = fit_ > best
        best[better], chosen[better] = fit_[better], tried[better]
    return chosen * (words.counts > 0)[:, None]


def _identify(names: list[str], tables: np.ndarray, most: int, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            share = mixtures(batch.column("text"), tables, most, penalty)
            text, which = np.nonzero(share > 0)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            parts = pa.StructArray.from_arrays([pa.array(np.array(names, object)[which], pa.string()), pa.array(share[text, which])], ["lang", "share"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts)], ["row", "languages"])

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = 600, most: int = 3, penalty: float = 3.0, whole_rows: bool = False) -> DataFrame:
    """Estimate which languages each document is written in, and in which proportions.

    `docs` has `doc_id` (long) and `text`; `labelled` has `text` and `lang`. The likelihoods are
    fitted on about `sample_rows` labelled texts a language; every document is scored whole.
    Up to `most` languages are found in one document; each beyond the first must raise the
    log-likelihood by `penalty` times the logarithm of the number of words. Returns `doc_id`,
    `lang_pred` (the language with the largest share), `score` (that share) and `languages`
    (pairs of `lang` and `share`). A NULL text, one without a letter, and any text when
    nothing is labelled give `und` with score 0. With `whole_rows`, the struct `row` with all columns
    of `docs` takes the place of `doc_id`, so that no join is needed to go on with the documents.
    """
    names, tables = fit(labelled_sample(labelled, "lang", sample_rows))
    parts = "array<struct<lang: string, share: double>>"
    row = F.struct(*(docs[c] for c in docs.columns)) if whole_rows else F.col("doc_id")
    readable = docs.select(row.alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if not names:
        found = readable.select("row", F.array().cast(parts).alias("languages"))
    else:
        found = readable.mapInArrow(_identify(names, tables, most, penalty), StructType([readable.schema["row"], *StructType.fromDDL(f"languages {parts}")]))
    top = F.try_element_at(F.array_sort("languages", lambda a, b: F.when(a.share > b.share, -1).when(a.share < b.share, 1).otherwise(0)), F.lit(1))
    return found.select(
        F.col("row").alias("row" if whole_rows else "doc_id"), F.coalesce(top.lang, F.lit(UNKNOWN)).alias("lang_pred"), F.least(F.coalesce(top.share, F.lit(0.0)), F.lit(1.0)).alias("score"), "languages"
    )
