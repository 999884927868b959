"""Secrets in texts, found by patterns and by what compression cannot foresee.

Known forms (assigned passwords and tokens, access keys, long hexadecimal numbers) always count. Other
strings near a word such as `credential` are candidates. Each candidate is measured by the bytes that
it adds to its compressed surroundings, with a Zstandard compressor that knows the identifiers usual
near such words in the whole corpus. Names and repeated values add little; a random key adds about a
byte for each character and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.words import slices, text_bytes
from cohortkb.llm.work import saved

#: Forms that always count, in the order in which they are listed, and the least length of what each must hold.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
NOVEL = "novel"
#: Words that stand near secrets.
_SENSITIVE = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key|authori[sz]ation|bearer|signature"
SENSITIVE = re.compile(_SENSITIVE, re.I | re.A)
#: Candidates must also hold a letter and a digit.
CANDIDATE, LETTER, DIGIT = re.compile(r"[A-Za-z0-9+/_=-]{16,}"), re.compile("[A-Za-z]"), re.compile("[0-9]")
#: What a text must have to be looked at closely.
WORTH_A_LOOK = re.compile(rb"(?i:" + _SENSITIVE.encode() + rb")|AKIA|[0-9a-f]{24}")
#: How far before a candidate the sensitive word may end, and how much text on either side counts as its surroundings.
NEAR, AROUND = 40, 200
#: Bytes of the identifier dictionary, and added bytes for each character from which a candidate is a secret.
DICTIONARY, INCOMPRESSIBLE = 32 << 10, 0.8

FOUND = "doc_id long, found array<struct<kind: string, start: long, end: long, value: string, before: string, after: string>>"
SPANS = "array<struct<kind: string, start: long, end: long, added: long>>"


def candidates(text: str) -> list[dict]:
    """Known forms and other candidates of one text, by start and then in the order of the forms."""
    found, order = [], {k: i for i, k in enumerate([*KNOWN, NOVEL])}
    for kind, (pattern, group, least) in KNOWN.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind, m.start(group), m.end(group)))
    taken = sorted((a, b) for a, b, *_ in found)
    if SENSITIVE.search(text):
        k = 0
        for m in CANDIDATE.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if k < len(taken) and taken[k][0] < m.end() or not (LETTER.search(m[0]) and DIGIT.search(m[0])):
                continue
            if SENSITIVE.search(text, max(m.start() - NEAR, 0), m.start()):
                found.append((*m.span(), NOVEL, *m.span()))
    found.sort(key=lambda x: (x[0], order[x[2]]))
    return [{"kind": kind, "start": a, "end": b, "value": text[p:q], "before": text[max(p - AROUND, 0) : p], "after": text[q : q + AROUND]} for a, b, kind, p, q in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, texts = text_bytes(batch.column("text"))
        hits = np.array([m.start() for m in WORTH_A_LOOK.finditer(data.tobytes())], np.int64)
        found: list[list[dict]] = [[]] * batch.num_rows
        for i in np.unique(np.searchsorted(texts, hits, side="right") - 1).tolist():
            found[i] = candidates(batch.column("text")[i].as_py() or "")
        kind = pa.struct([(k, pa.int64() if k in ("start", "end") else pa.string()) for k in ("kind", "start", "end", "value", "before", "after")])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "found"])


def _measure(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
        size = lambda x: len(packer.compress(x.encode()))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.int64())]))
        for batch in batches:
            out = []
            for found in batch.column("found").to_pylist():
                spans = []
                for x in found:
                    around = (x["before"] + x["after"]).replace(x["value"], "")  # else a key that comes twice would hide itself
                    added = size(around + x["value"]) - size(around)
                    if x["kind"] != NOVEL or added >= INCOMPRESSIBLE * len(x["value"]):
                        spans.append({"kind": x["kind"], "start": x["start"], "end": x["end"], "added": added})
                out.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "secrets"])

    return run


def _identifiers(found: DataFrame) -> bytes:
    """The words most usual around candidates in the whole corpus, the commonest last, up to DICTIONARY bytes."""
    around = found.select(F.explode("found").alias("x")).select(F.explode(F.regexp_extract_all(F.concat_ws(" ", "x.before", "x.after"), F.lit(r"([A-Za-z_]{4,40})"))).alias("word"))
    common = around.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(DICTIONARY // 5).collect()
    words, size = [], 0
    for r in common:
        size += len(r.word) + 1
        if size > DICTIONARY:
            break
        words.append(r.word)
    return " ".join(["password token secret", *reversed(words)]).encode()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in each whole text.

    `docs` has `doc_id` (long) and `text`. Returns one row per document: `doc_id` and `secrets`, an
    array of `kind` (`assign`, `access`, `hex`, or `novel` for candidates found by their novelty),
    `start` and `end` in characters, and `added`: by how many bytes the value lengthens its compressed
    surroundings. The array is ordered by start and then by kind as listed here; spans of different
    kinds may overlap, but novel ones overlap no other. NULL and empty texts have no secrets;
    repeated rows are searched each on its own.
    """
    found = saved(docs.select("doc_id", "text").mapInArrow(_scan, FOUND), "secret-candidates")
    return found.mapInArrow(_measure(_identifiers(found)), f"doc_id long, secrets {SPANS}")
