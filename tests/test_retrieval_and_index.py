"""Vector search against brute force, the versioned index, and the knowledge-base jobs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkb.config import RetrievalConfig
from cohortkb.operators import retrieve
from cohortkb.operators.retrieve import approx_nearest_candidates, cosine_matrix, mmr_rerank, nearest_candidates
from cohortkb.plans import knowledge as K
from cohortkb.plans import answering, knowledge_jobs
from cohortkb.plans.answering import question_vectors
from cohortkb.session import load, new_work_dir


def brute_force(queries, docs, k):
    q = np.array([v for _, v in queries], dtype=np.float32)
    d = np.array([v for _, v in docs], dtype=np.float32)
    scores = cosine_matrix(q, d)
    ids = [i for i, _ in docs]
    out = set()
    for qi, (qid, _) in enumerate(queries):
        order = sorted(range(len(docs)), key=lambda j: (-scores[qi, j], ids[j]))[:k]
        out.update((qid, r + 1, ids[j], round(float(scores[qi, j]), 12)) for r, j in enumerate(order))
    return out


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_nearest_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(7)
    docs = [(f"d{i:03d}", rng.integers(0, 3, size=8).astype(float).tolist()) for i in range(60)]
    docs += [("dzero", [0.0] * 8), ("dcopy", docs[0][1])]
    queries = [(i, rng.integers(0, 3, size=8).astype(float).tolist()) for i in range(9)] + [(99, [0.0] * 8)]
    qdf = spark.createDataFrame(queries, "qid bigint, embedding array<float>")
    ddf = spark.createDataFrame(docs, "doc_id string, embedding array<float>")
    config = RetrievalConfig(query_block_rows=block_rows, doc_block_rows=block_rows)
    got = {
        (r["qid"], r["rank"], r["doc_id"], round(r["score"], 12))
        for r in nearest_candidates(qdf, ddf, "qid", "doc_id", 20, config).collect()
    }
    assert got == brute_force(queries, docs, 20)


def test_search_leaves_out_documents_that_cannot_come_near(monkeypatch):
    """Queries of many words never meet documents of two words, and the hits are those of brute force."""
    rng = np.random.default_rng(5)
    short = np.zeros((3000, 32))
    short[np.arange(3000), rng.integers(0, 16, 3000)] = 1
    short[np.arange(3000), rng.integers(16, 32, 3000)] = 2
    docs = np.concatenate([short, rng.integers(1, 5, (100, 32))])
    queries = np.concatenate([rng.integers(1, 5, (20, 32)), np.zeros((1, 32))])
    vectors = lambda m: pa.array(m.tolist(), pa.list_(pa.float32()))
    q = pa.table({"qid": np.arange(21), "embedding": vectors(queries)})
    d = pa.table({"doc_id": [f"d{i:04d}" for i in range(3100)], "embedding": vectors(docs)})
    scored, dots = [], retrieve._dots
    monkeypatch.setattr(retrieve, "_dots", lambda a, b: scored.append(len(a) * len(b)) or dots(a, b))
    hits = retrieve._top_k_block(q, d, 5, 21 * 200, "cosine").to_pylist()
    scores = cosine_matrix(queries, docs)
    expected = {(i, f"d{j:04d}", round(scores[i, j], 12)) for i in range(21) for j in np.lexsort((np.arange(3100), -scores[i]))[:5]}
    assert {(h["qid"], h["doc_id"], round(h["score"], 12)) for h in hits} == expected
    assert sum(scored[:-1]) < 21 * 3100 / 2


def test_questions_with_equal_vectors_are_searched_once(spark):
    texts = [("a", "How many cases?"), ("b", "how many CASES"), ("c", "cases: how many?"), ("d", "Which genes?")]  # made up for the test
    keys, vectors = question_vectors(spark.createDataFrame(texts, "text_key string, text string"))
    assert vectors.count() == 2
    found = {r["text_key"]: r["vector_key"] for r in keys.collect()}
    assert len(found) == 4 and found["a"] == found["b"] == found["c"] != found["d"]


def test_source_previews_are_put_together_once_per_text(spark, data_root, monkeypatch):
    updates = load(spark, os.path.join(data_root, "sf0.001"), "chat_messages")
    docs = spark.createDataFrame([("a", "s", "Median age of onset"), ("b", "s", "Genes")], "doc_id string, source string, text string")
    counted, summarize = [], answering.summarize_sources
    monkeypatch.setattr(answering, "summarize_sources", lambda hits, key: counted.append(hits.count()) or summarize(hits, key))
    questions = answering.routed_questions(updates)
    assert answering.source_previews(updates, answering.embed_text(docs)).count() == questions.count()
    assert counted == [2 * questions.select("text_key").distinct().count()]


def test_answers_are_computed_once_though_filtered(spark):
    questions = spark.createDataFrame([("a", "What is the median age?"), ("b", "hello")], "text_key string, text string")  # made up for the test
    docs = spark.createDataFrame([("d", "s", "Genes differ. The median age is 58.")], "doc_id string, source string, text string")
    answers = answering.answer_texts(questions, answering.embed_text(docs)).select("text_key", "answer").filter("answer is not null")
    assert answers._jdf.queryExecution().optimizedPlan().toString().count("array_max(") == 1
    assert [tuple(r) for r in answers.collect()] == [("a", "The median age is 58.")]


def test_mismatched_lengths_fail(spark):
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "qid bigint, embedding array<float>")
    ddf = spark.createDataFrame([("a", [1.0, 0.0, 0.0])], "doc_id string, embedding array<float>")
    with pytest.raises(ValueError):
        nearest_candidates(qdf, ddf, "qid")


def test_mmr_lambda_one_equals_top_five(spark):
    rng = np.random.default_rng(11)
    docs = [(f"d{i:02d}", rng.integers(0, 4, size=6).astype(float).tolist()) for i in range(40)]
    queries = [(i, rng.integers(0, 4, size=6).astype(float).tolist()) for i in range(5)]
    qdf = spark.createDataFrame(queries, "qid bigint, embedding array<float>")
    ddf = spark.createDataFrame(docs, "doc_id string, embedding array<float>")
    cands = nearest_candidates(qdf, ddf, "qid", "doc_id", 20)
    top5 = {(r["qid"], r["rank"], r["doc_id"]) for r in cands.filter("rank <= 5").collect()}
    mmr = {(r["qid"], r["rank"], r["doc_id"]) for r in mmr_rerank(cands, ddf, "qid", "doc_id", 5, 1.0).collect()}
    assert mmr == top5


def test_index_publish_and_failed_write(spark):
    root = new_work_dir(spark, "index-test")
    good = spark.createDataFrame(
        [("a", "chunk", "s", "t", {"k": "v"}, [1.0, 0.0], "hash2")],
        "doc_id string, kind string, source string, text string, metadata map<string,string>, "
        "embedding array<float>, embedder string",
    )
    assert K.read_index(spark, root) is None
    K.write_index(good, root)
    bad = good.union(good.withColumn("embedder", F.lit("other")))
    with pytest.raises(ValueError):
        K.write_index(bad, root)
    assert K.read_index(spark, root).collect() == good.collect()
    assert K.write_index(good.limit(0), root) is None
    assert K.read_index(spark, root).count() == 1


def test_index_with_mixed_vectors_is_not_published(spark):
    row = ("a", "chunk", "s", "t", {"k": "v"}, [1.0, 0.0], "hash2")
    schema = "doc_id string, kind string, source string, text string, metadata map<string,string>, embedding array<float>, embedder string"
    index, root = spark.createDataFrame([row, row], schema), new_work_dir(spark, "index-test")
    version = K.write_index(index, root)
    assert spark.read.parquet(version).count() == 2
    with pytest.raises(ValueError, match="more than one embedder"):
        K.write_index(index.union(spark.createDataFrame([(*row[:-1], None)], schema)), root)
    with pytest.raises(ValueError, match="differ in length"):
        K.write_index(index.union(spark.createDataFrame([(*row[:-2], [1.0], "hash2")], schema)), root)
    assert K.current_version(spark, root) == version


def test_median_answer_cites_summary(spark, data_root):
    row = knowledge_jobs.median_age_answer(spark, os.path.join(data_root, "sf0.001")).first()
    cases = load(spark, os.path.join(data_root, "sf0.001"), "cases_typed")
    median = cases.agg(F.median("ageofonset")).first()[0]
    assert row["answer"] == f"Median age of onset: {median:.1f}"
    assert row["cites_summary"] is True


def test_refresh_equals_rebuild(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    files, cases = load(spark, data, "article_files"), load(spark, data, "cases_typed")
    root = new_work_dir(spark, "refresh-test")
    K.build_knowledge_base(spark, files.limit(4), cases.filter(F.col("caseid") % 2 == 0), root)
    refreshed, report = K.refresh_knowledge_base(spark, root, files, cases)
    rebuilt, _ = K.build_knowledge_base(spark, files, cases, None)
    cols = ["doc_id", "kind", "source", "text", "embedding", "embedder"]
    assert sorted(map(tuple, refreshed.select(cols).collect())) == sorted(map(tuple, rebuilt.select(cols).collect()))
    assert report["added"] > 0 and report["kept"] > 0


def test_refresh_reads_the_previous_texts_twice_and_reports_every_document(spark, monkeypatch):
    cases = [(i, "Male", 50 + i, "SOD1", "v", 20, "Slow", "1") for i in range(6)] + [(5, "Male", 55, "SOD1", "v", 20, "Slow", "1")]
    schema = "caseid int, sex string, ageofonset int, gene string, variant string, survivalmonths int, progressionrate string, target_estagio_real string"
    before = spark.createDataFrame(cases, schema)
    after = before.filter("caseid > 0").withColumn("ageofonset", F.when(F.col("caseid") == 1, 80).otherwise(F.col("ageofonset")))
    after = after.union(spark.createDataFrame([(9, None, None, None, None, None, None, None)], schema))
    root = new_work_dir(spark, "refresh-test")
    K.build_knowledge_base(spark, None, before, root)
    joins, join = [], type(before).join
    monkeypatch.setattr(type(before), "join", lambda *args, **named: joins.append(named) or join(*args, **named))
    refreshed, report = K.refresh_knowledge_base(spark, root, None, after)
    assert len(joins) == 2
    # the case that comes twice meets both of its earlier documents; the summary has changed
    assert report == {"added": 1, "changed": 2, "removed": 1, "kept": 7}
    rebuilt, _ = K.build_knowledge_base(spark, None, after)
    columns = ["doc_id", "text", "embedding", "embedder"]
    assert {repr(r) for r in refreshed.select(columns).collect()} == {repr(r) for r in rebuilt.select(columns).collect()}
    _, again = K.refresh_knowledge_base(spark, root, None, after.distinct())
    assert (again["added"], again["changed"], again["removed"]) == (0, 1, 0)


def test_approx_search_recall_and_shape(spark):
    rng = np.random.default_rng(13)
    centres = rng.integers(0, 5, size=(6, 12))
    docs = [(f"d{i:04d}", (centres[i % 6] + rng.integers(0, 2, size=12)).astype(float).tolist()) for i in range(600)]
    queries = [(i, (centres[i % 6] + rng.integers(0, 2, size=12)).astype(float).tolist()) for i in range(30)]
    qdf = spark.createDataFrame(queries, "qid bigint, embedding array<float>")
    ddf = spark.createDataFrame(docs, "doc_id string, embedding array<float>")
    exact = brute_force(queries, docs, 20)
    got, scored = approx_nearest_candidates(qdf, ddf, "qid", "doc_id", 20, budget=200)
    got = got.collect()
    assert {r["qid"]: r["n_scored"] <= 200 for r in scored.collect()} == {q: True for q, _ in queries}
    by_query = {}
    for r in got:
        by_query.setdefault(r["qid"], []).append(r)
    assert set(by_query) == {q for q, _ in queries}
    twentieth = {q: s for q, rank, _, s in exact if rank == 20}
    exact_docs = {(q, d) for q, _, d, _ in exact}
    shares = []
    for q, rows in by_query.items():
        assert sorted(r["rank"] for r in rows) == list(range(1, 21))
        assert len({r["doc_id"] for r in rows}) == 20
        ok = [(q, r["doc_id"]) in exact_docs or abs(r["score"] - twentieth[q]) < 1e-12 for r in rows]
        shares.append(sum(ok) / len(ok))
    assert np.mean(shares) >= 0.9


def test_approx_search_with_a_full_budget_is_exact(spark):
    rng = np.random.default_rng(5)
    docs = [(f"d{i:03d}", rng.integers(0, 4, size=8).astype(float).tolist()) for i in range(90)] + [("zero", [0.0] * 8)]
    queries = [(i, rng.integers(0, 4, size=8).astype(float).tolist()) for i in range(10)] + [(99, [0.0] * 8)]
    qdf, ddf = spark.createDataFrame(queries, "qid bigint, embedding array<float>"), spark.createDataFrame(docs, "doc_id string, embedding array<float>")
    hits, scored = approx_nearest_candidates(qdf, ddf, "qid", "doc_id", 20, budget=91)
    assert {(r["qid"], r["rank"], r["doc_id"]) for r in hits.collect()} == {(q, rank, d) for q, rank, d, _ in brute_force(queries, docs, 20)}
    assert {r["n_scored"] for r in scored.collect()} == {91}


def test_approx_searches_share_their_lists_and_merge_hits_early(spark, monkeypatch):
    """One dealing of the documents serves several budgets; merging after each part loses no hit."""
    rng = np.random.default_rng(3)
    docs = pa.table({"doc_id": [f"d{i:03d}" for i in range(300)], "embedding": pa.array(rng.integers(0, 4, (300, 8)).tolist(), pa.list_(pa.float32())), "part": pa.array(np.arange(300) % 30, pa.int32())})
    queries = pa.table({"qid": np.arange(9), "embedding": pa.array(rng.integers(0, 4, (9, 8)).tolist(), pa.list_(pa.float32())), "parts": pa.array([list(range(30))] * 9, pa.list_(pa.int32()))})
    whole = retrieve._top_k_block(queries, docs, 5, 1 << 12, "cosine").sort_by([("qid", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    monkeypatch.setattr(retrieve, "MERGED_AT", 0)
    assert retrieve._top_k_parts(queries, docs, 5).select(["qid", "doc_id"]).equals(whole.select(["qid", "doc_id"]))
    index, asked = spark.createDataFrame(docs.drop(["part"])), spark.createDataFrame(queries.drop(["parts"]))
    lists = retrieve.deal_to_lists(index)
    monkeypatch.setattr(retrieve, "deal_to_lists", None)
    for budget in (100, 200):
        hits, scored = approx_nearest_candidates(asked, index, "qid", k=5, budget=budget, lists=lists)
        assert hits.count() == 45 and scored.filter(F.col("n_scored") <= budget).count() == 9


def test_euclidean_distance_and_foreign_vectors(spark):
    docs = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 0.0])], "doc_id string, embedding array<float>")
    query = spark.createDataFrame([(1, [0.0, 1.0])], "qid bigint, embedding array<float>")
    got = nearest_candidates(query, docs, "qid", k=3, metric="l2").orderBy("rank").collect()
    assert [(r["doc_id"], round(r["score"], 6)) for r in got] == [("a", 1.0), ("c", 1.0), ("b", round(18**0.5, 6))]
    with pytest.raises(ValueError, match="different embedders"):
        nearest_candidates(query.withColumn("embedder", F.lit("x")), docs.withColumn("embedder", F.lit("y")), "qid")
