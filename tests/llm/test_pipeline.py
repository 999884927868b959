"""Stages of the corpus pipeline on made-up documents: repeated rows, missing ids, clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, row int, _key string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "house", "river", "stone", "green", "walks", "under", "night"]) + rng.choice("abcdefgh") for _ in range(n))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made-up", len(t or ""), "x", 1, "y") for i, t, lang in rows], KIND)


def _found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", _prose(5, 20))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_language_stage_judges_each_row(spark, tables):
    docs = _frame(spark, [(1, _prose(1, 60), "en"), (1, _prose(1, 60), "en"), (None, _prose(2, 60), None), (2, None, "en"), (3, "12 34", "en")])
    out = pipeline.keep_readable(spark, docs, tables)
    assert out.columns == docs.columns
    assert _found(out) == sorted([(1, _prose(1, 60)), (1, _prose(1, 60)), (None, _prose(2, 60))], key=str)
    assert {r.lang for r in out.collect()} == {"en"}


def test_line_stage_keeps_repeated_lines_once(spark, tables):
    line, other = _prose(3, 12), _prose(4, 12)
    docs = _frame(spark, [(1, line, "en"), (1, line, "en"), (None, f"{line}\n{other}", None), (2, None, "en"), (3, "", None)])
    out = pipeline.drop_repeated_lines(spark, docs, tables)
    assert out.columns == docs.columns
    assert _found(out) == sorted([(1, line), (None, other), (2, None), (3, "")], key=str)
    assert all(r.n_chars == len(r.text) for r in out.collect() if r.text is not None)


def test_near_duplicate_stage_keeps_one_row_of_a_group(spark, tables):
    text = _prose(6, 200)
    docs = _frame(spark, [(1, text, "en"), (1, text, "en"), (None, text + " end", None), (1, _prose(7, 50), "en"), (2, None, "en"), (3, None, None), (3, None, None)])
    out = pipeline.keep_one_of_near_duplicates(spark, docs, tables)
    assert out.columns == docs.columns
    found = _found(out)
    assert len(found) == 4 and {(1, _prose(7, 50)), (2, None), (3, None)} < set(found)


def test_benchmark_stage_judges_each_row(spark, tables):
    bad = f"{_prose(8, 9)} {_prose(5, 20)}"
    docs = _frame(spark, [(1, bad, "en"), (1, bad, "en"), (None, bad, "en"), (1, _prose(9, 30), "en"), (None, None, "en")])
    out = pipeline.drop_contaminated(spark, docs, tables)
    assert out.columns == docs.columns
    assert _found(out) == sorted([(1, _prose(9, 30)), (None, None)], key=str)


def test_packing_stage_packs_every_row(spark, tables):
    docs = _frame(spark, [(1, "a b", "en"), (1, "a b", "en"), (None, None, "en")])
    rows = pipeline.pack_sequences(spark, docs, tables).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 2 * next(r.doc_tokens for r in rows if r.doc_id == 1)
    assert [(r.length, r.doc_tokens) for r in rows if r.doc_id is None] == [(1, 1)]


def test_stages_take_empty_tables(spark, tables):
    docs = _frame(spark, [(1, "a", "en")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
