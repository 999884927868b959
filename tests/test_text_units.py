"""Text helpers: the recursive chunker, the hashing embedder and maximal marginal relevance."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkb.operators.documents import split_text
from cohortkb.operators.embed import _count_slots, embed_text, hash_slots
from cohortkb.operators.retrieve import cosine_matrix, mmr_select


def test_short_text_is_one_chunk():
    assert split_text("  one short page \n") == ["one short page"]


def test_paragraphs_pack_with_overlap():
    para = "word " * 50  # 250 characters
    text = "\n\n".join([para.strip()] * 8)
    chunks = split_text(text, size=1000, overlap=200)
    assert all(len(c) <= 1000 for c in chunks)
    assert len(chunks) >= 2
    # consecutive chunks share a paragraph, because the overlap keeps the last piece(s)
    assert chunks[0].split("\n\n")[-1] == chunks[1].split("\n\n")[0]


def test_unbroken_run_is_cut_to_size():
    run = "a" * 2600
    chunks = split_text(run, size=1000, overlap=200)
    assert [len(c) for c in chunks] == [1000, 1000, 1000]
    assert "".join(c[200:] if i else c for i, c in enumerate(chunks)).startswith("a" * 2600)


def test_separator_starts_next_piece():
    chunks = split_text("alpha\n\nbeta", size=8, overlap=0)
    assert chunks == ["alpha", "beta"]


def test_empty_and_blank_give_nothing():
    assert split_text("") == []
    assert split_text(" \n\n \n") == []


words = st.text(alphabet="abcdefghij", min_size=1, max_size=30)
seps = st.sampled_from([" ", "\n", "\n\n", "  "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(words, seps), min_size=1, max_size=200))
def test_chunks_fit_and_lose_no_word(parts):
    text = "".join(w + s for w, s in parts)
    chunks = split_text(text, size=120, overlap=30)
    assert all(len(c) <= 120 for c in chunks)
    found = set()
    for c in chunks:
        found.update(c.split())
    assert {w for w, _ in parts} <= found


def test_mmr_with_lambda_one_is_top_k():
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 4, size=(20, 16)).astype(np.float32)
    scores = np.sort(rng.random(20))[::-1]
    assert mmr_select(scores, vectors, 5, 1.0) == [0, 1, 2, 3, 4]


def test_mmr_prefers_a_different_document():
    vectors = np.array([[1, 0], [1, 0], [0, 1]], dtype=np.float32)
    scores = np.array([0.9, 0.9, 0.8])
    # the second candidate duplicates the first, so the third is picked next
    assert mmr_select(scores, vectors, 2, 0.7) == [0, 2]


def test_mmr_returns_fewer_when_fewer_candidates():
    vectors = np.eye(3, dtype=np.float32)
    assert mmr_select(np.array([0.5, 0.4, 0.3]), vectors, 5, 0.7) == [0, 1, 2]
    assert mmr_select(np.array([]), np.zeros((0, 3), dtype=np.float32), 5, 0.7) == []


def test_cosine_of_zero_vector_is_zero():
    a = np.array([[0, 0, 0], [1, 2, 2]], dtype=np.float32)
    c = cosine_matrix(a, a)
    assert c[0, 0] == 0 and c[0, 1] == 0
    assert abs(c[1, 1] - 1.0) < 1e-12


def test_slots_are_counted_on_arrow_lists(spark):
    slots = pa.array([[3], [1, 1, 0], [], [2]], pa.list_(pa.int32()))
    counts = [[0, 0, 0, 1], [1, 2, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]]
    count = _count_slots(4).func
    assert count(slots).to_pylist() == counts
    assert count(slots[1:3]).to_pylist() == counts[1:3]
    assert count(slots[:0]).to_pylist() == []


def test_embedding_of_missing_and_repeated_texts(spark):
    texts = [None, "", "?!", "Gene SOD1", "Gene SOD1", "gene, sod1"]
    rows = embed_text(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), dim=512).orderBy("id").collect()
    vectors = [r["embedding"] for r in rows]
    assert {len(v) for v in vectors} == {512}
    assert [sum(v) for v in vectors] == [0, 0, 0, 2, 2, 2]
    assert vectors[3] == vectors[4] == vectors[5]


def test_slots_come_from_the_last_digits_that_count(spark):
    words = [f"word{i}" for i in range(200)]
    df = spark.createDataFrame([(" ".join(words),), (None,)], "text string")
    for dim in (16, 256, 300, 512):
        slots = [r[0] for r in df.select(hash_slots(F.col("text"), dim)).collect()]
        assert slots == [[int(md5(w.encode()).hexdigest()[:8], 16) % dim for w in words], []]
    assert ", 7, 2)" in str(hash_slots(F.col("text"), 256))
