"""Token tables and packing against the tokenizers library on small made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortkb.llm.encode import Encoder
from cohortkb.llm.packing import pack_documents
from cohortkb.llm.token_table import read_token_table, token_checksums, write_token_table

TEXTS = [
    None, "", " ", "Hello  World", "a\n\n b\t c ", "né  x  　y  ", "it's 12,5 %\r\n", "<|endoftext|> and <|endoftext|>", "漢字 かな  가",
    "word " * 5000, "x" * 3000, "  \u0085 a", "same same", "same same", "É́ é ́x", "\x1c a\x1fb",
]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _expected(name: str) -> list[list[int]]:
    own = Tokenizer.from_file(_path(name))
    return [[*own.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, t in reversed(list(enumerate(TEXTS)))], "doc_id long, text string").repartition(3)


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_table_round_trip(spark, tmp_path, name):
    want, path = _expected(name), str(tmp_path / "ids")
    write_token_table(_frame(spark), path, _path(name), 1)
    assert [r.ids for r in read_token_table(spark, path).orderBy("doc_id").collect()] == want
    starts = np.cumsum([0, *map(len, want)])
    got = token_checksums(spark, path).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, starts[i], len(x), _crc(x)) for i, x in enumerate(want)]


def test_sequences_hold_each_token_once(spark):
    want = _expected("byte_bpe_50k.json")
    rows = pack_documents(_frame(spark), _path("byte_bpe_50k.json"), 1, 256).collect()
    assert all(len(r.ids) == r.length <= 256 and r.length & (r.length - 1) == 0 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert [r.length for r in sorted(rows, key=lambda r: r.sequence_id)] == sorted(r.length for r in rows)
    for i, ids in enumerate(want):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in mine for x in r.ids] == ids and [r.start for r in mine] == list(np.cumsum([0, *(r.length for r in mine)])[:-1])
        assert {r.doc_tokens for r in mine} == {len(ids)}


def test_empty_table(spark, tmp_path):
    write_token_table(_frame(spark).limit(0), str(tmp_path / "ids"), _path("word_bpe_49k.json"), 1)
    assert token_checksums(spark, str(tmp_path / "ids")).count() == 0
    assert pack_documents(_frame(spark).limit(0), _path("byte_bpe_50k.json"), 1).count() == 0


def test_pieces_dropped_from_a_full_table_are_learned_again():
    own, other = Encoder(_path("byte_bpe_50k.json")), Encoder(_path("byte_bpe_50k.json"))
    own.most = 40
    for turn in range(12):
        texts = pa.array([f"often seen words {turn} " + " ".join(f"w{turn * k}" for k in range(20))])
        assert own.encode(texts, 1)[0].tolist() == other.encode(texts, 1)[0].tolist()
    assert len(own.known) < len(other.known)
