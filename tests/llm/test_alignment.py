"""Token alignment against a plain version that encodes whole texts, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkb.llm.alignment import align_tokens, byte_symbols
from cohortkb.llm.work import saved

TEXTS = [
    None, "", " ", "  ", "Hello  World", " a", "a ", "a  \n", "a\n\n b\t c ", "x \n  b  c", "né  x  　y  ", "it's 12,5 %\r\n", "<|endoftext|> <s> </s> <0x0A>", "漢字 かな  가😀 𒀀",
    "word " * 500, "x" * 300, "  \u0085 a", "same same", "same same", "É́ é ́x ﬁ", "\x1c a\x1fb", "under▁score", "\x00 null",
]
KEYS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def _plain(a_path: str, b_path: str) -> list[tuple]:
    """Tokens by whole texts, byte by byte."""
    a, b, symbols = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path), byte_symbols()
    a.encode_special_tokens = True
    found = []
    for text in TEXTS:
        one = a.encode(" " + (text or ""), add_special_tokens=False)
        first = [(i, bytes(symbols[c] for c in t)) for i, t in zip(one.ids, one.tokens)]
        ids = b.encode(text or "")
        second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != raw for side in (first, second)):
            found.append(None)
            continue
        owner = [[k for k, (_, x) in enumerate(side) for _ in x] for side in (first, second)]
        links = sorted(set(zip(*owner)))
        groups, left, right = [], [], []
        for at in range(len(raw)):
            i, j = owner[0][at], owner[1][at]
            ends = [at + 1 == len(raw) or o[at + 1] != o[at] for o in owner]
            left += [str(first[i][0])] * ends[0]
            right += [str(second[j][0])] * ends[1]
            if all(ends):
                groups.append(f"{','.join(left)}|{','.join(right)}")
                left, right = [], []
        found.append((len(first), len(second), groups, [(first[i][0], second[j][0]) for i, j in links]))
    count = Counter(p for x in found if x for p in set(x[3]))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*x[:2], len(x[2]), len(x[3]), sum(count[p] == best[p[0]] for p in x[3]), sum(count[p] for p in x[3]), ";".join(x[2])) if x else (0, 0, 0, 0, 0, 0, "") for x in found]


def test_alignment_equals_plain_version(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, slice int").repartition(3)
    got = {r.doc_id: tuple(r[k] for k in KEYS) for r in align_tokens(docs, *paths).collect()}
    want = _plain(*paths)
    assert [i for i, x in enumerate(want) if got[i] != x] == []
    assert want[4][0] and len(got) == len(TEXTS)
    assert align_tokens(docs.limit(0), *paths).count() == 0


def test_rows_of_megabytes_lie_in_small_row_groups(spark):
    """Readers hold a row group at a time, so their memory doesn't grow with the table."""
    rows = spark.range(0, 60, 1, 1).select(F.expr("transform(sequence(1, 50000), x -> xxhash64(x, id))").alias("numbers"))
    (path,) = saved(rows, "long-rows", group_bytes=1 << 20).inputFiles()
    assert pq.ParquetFile(urlparse(path).path).metadata.num_row_groups > 10
