"""Nearest-neighbour retrieval over the vector index, and maximal-marginal-relevance reranking.

Exact search is a blocked similarity join. Queries and documents are hashed into blocks;
each query block meets each document block in exactly one co-group, where NumPy scores the
block with one matrix product and keeps only the `k` best documents per query. Only those
survivors are shuffled again and merged with a top-k window (Spark applies the per-task
`WindowGroupLimit` before that shuffle). Documents that can't come near a query any more are left
out by a bound on their cosine. No pair is ever materialised as a row, and block
sizes bound the memory of every task, whatever the sizes of the two sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkb.config import RetrievalConfig
from cohortkb.session import spread, stored

EXACT_FLOAT32 = float(2**24)
#: Queries scored at a time, and room for rounding errors where cosines are compared in single precision.
QUERY_ROWS, ROUNDING = 512, 1e-5
#: Hits that a task of the approximate search gathers before it keeps the best of each query.
MERGED_AT = 1 << 20
#: Groups in which the leaders of lists are fitted.
LEADER_GROUPS = 64


def _stack(values: pd.Series) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0), dtype=np.float32)
    return np.stack([np.asarray(v, dtype=np.float32) for v in values])


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of a block, one in each row."""
    return rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T, exact: in float32 when every partial sum is an integer below 2^24, else in float64."""
    integral = all(x.dtype.kind == "i" or np.array_equal(x, np.round(x)) for x in (a, b))
    bound = float(np.abs(a).sum(axis=1, dtype=np.float64).max(initial=0.0)) * float(np.abs(b).max(initial=0.0))
    kind = np.float32 if integral and bound < EXACT_FLOAT32 else np.float64
    return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _dots(a, b).astype(np.float64)


def cosine_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """dot / sqrt(|a|^2 * |b|^2), 0 where either vector is zero."""
    dots = _dot(a, b)
    na = (a.astype(np.float64) ** 2).sum(axis=1)
    nb = (b.astype(np.float64) ** 2).sum(axis=1)
    denom = np.sqrt(np.outer(na, nb))
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return out


def distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of both matrices."""
    na, nb = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (a, b))
    return np.sqrt(np.maximum(na[:, None] + nb - 2 * _dot(a, b), 0.0))


def _top_k_block(q: pa.Table, d: pa.Table, k: int, tile: int, metric: str) -> pa.Table:
    """The k best documents of a block for each query of a block; for `l2`, scores are negative distances.

    Documents come in tiles, those with most non-zero entries first. The cosine of a query with a
    vector of n such entries is at most the length of the query's n largest entries over its whole
    length, so a query leaves out the tiles that can't reach its k-th best score any more.
    """
    if not q.num_rows or not d.num_rows:
        return pa.table({"qid": q.column("qid").slice(0, 0), "doc_id": d.column("doc_id").slice(0, 0), "score": pa.array([], pa.float64())})
    place = pc.sort_indices(d.column("doc_id")).to_numpy()  # equal scores go by ascending doc_id
    qm, dm = _matrix(q), _matrix(d)
    if qm.shape[1] != dm.shape[1]:
        raise ValueError(f"vector lengths differ: {qm.shape[1]} and {dm.shape[1]}")
    entries = np.count_nonzero(dm, axis=1)
    order = np.argsort(-entries[place], kind="stable")
    block = _Block(dm[place[order]], entries[place[order]], order)
    alike = np.argsort(np.count_nonzero(qm, axis=1), kind="stable")  # queries scored together leave out the same tiles
    rows = min(QUERY_ROWS, len(qm))
    width = max(k, tile // rows)
    found = [_top_k_rows(qm[alike[i : i + rows]], block, k, width, metric) for i in range(0, len(qm), rows)]
    row = alike[np.concatenate([i * rows + r for i, (r, _, _) in enumerate(found)])]
    doc = place[np.concatenate([x for _, x, _ in found])]
    return pa.table({"qid": q.column("qid").take(pa.array(row)), "doc_id": d.column("doc_id").take(pa.array(doc)), "score": np.concatenate([x for _, _, x in found])})


class _Block:
    """Documents of a block, those with most non-zero entries first."""

    def __init__(self, vectors: np.ndarray, entries: np.ndarray, by_id: np.ndarray):
        self.vectors, self.entries, self.by_id = vectors, entries, by_id  #: by_id: place of each by ascending id
        self.squares = np.concatenate([(vectors[i : i + 4096].astype(np.float64) ** 2).sum(axis=1) for i in range(0, len(vectors), 4096)])
        self.inverse = 1 / np.sqrt(np.where(self.squares > 0, self.squares, np.inf))


def _reaching(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the scores that reach their row's `least`; few do, so eight are looked at together."""
    reach = (scores >= least.astype(scores.dtype)[:, None]).ravel()
    if len(reach) % 8:
        at = np.flatnonzero(reach)
    else:
        eights = np.flatnonzero(reach.view(np.uint64))
        at = (eights[:, None] * 8 + np.arange(8))[reach.reshape(-1, 8)[eights]]
    return np.divmod(at, scores.shape[1])


def _top_k_rows(qm: np.ndarray, block: _Block, k: int, width: int, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place of the document by ascending id, and score of the k best documents of each row, in this order."""
    exact = qm.astype(np.float64)
    q2 = (exact**2).sum(axis=1)
    length = np.sqrt(q2)
    reach = np.sqrt(np.cumsum(np.sort(exact**2, axis=1)[:, ::-1], axis=1)) / np.where(length > 0, length, 1)[:, None]
    row, doc, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    worst, last = np.full(len(qm), -np.inf), np.full(len(qm), len(block.by_id))  # score and document of each row's k-th best
    for start in range(0, len(block.by_id), width):
        docs = slice(start, start + width)
        part, d2, by_id = block.vectors[docs], block.squares[docs], block.by_id[docs]
        asks = np.arange(len(qm))
        if metric == "cosine":
            asks = np.flatnonzero(reach[:, max(block.entries[start], 1) - 1] >= worst - ROUNDING)
            if not len(asks):
                break  # all further vectors have fewer entries
        dots = _dots(qm[asks], part)
        if metric == "cosine":
            # Selected by dot / |d| with some room for rounding; what is selected gets its exact score.
            near = dots * block.inverse[docs].astype(dots.dtype)
            room = ROUNDING * length[asks]
            least = np.where(np.isinf(worst[asks]), -np.inf, np.maximum(worst[asks], -2) * length[asks] - room)
        else:
            near = -np.sqrt(np.maximum(q2[asks][:, None] + d2 - 2 * dots, 0.0))
            least, room = worst[asks], 0.0
        if np.isinf(least).any() and len(part) > k:
            least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k] - room)
        i, j = _reaching(near, least)
        if metric == "cosine":
            norms = np.sqrt(q2[asks[i]] * d2[j])
            value = np.where(norms > 0, dots[i, j] / np.where(norms > 0, norms, 1.0), 0.0)
        else:
            value = near[i, j]
        i, j = asks[i], by_id[j]
        better = (value > worst[i]) | (value == worst[i]) & (j < last[i])
        if not better.any():
            continue
        row, doc, score = (np.concatenate([x, y[better]]) for x, y in ((row, i), (doc, j), (score, value)))
        ranked = np.lexsort((doc, -score, row))
        row, doc, score = row[ranked], doc[ranked], score[ranked]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        full = rank == k - 1
        worst[row[full]], last[row[full]] = score[full], doc[full]
        row, doc, score = row[rank < k], doc[rank < k], score[rank < k]
    return row, doc, score


def nearest_candidates(
    queries: DataFrame,
    index: DataFrame,
    query_key: str,
    doc_key: str = "doc_id",
    k: int = 20,
    config: RetrievalConfig = RetrievalConfig(),
    metric: str = "cosine",
) -> DataFrame:
    """The `k` nearest documents per query, exactly; ties by ascending doc key.

    Returns `(query_key, rank, doc_key, score)` with rank from 1. The metric is `cosine` (highest
    first; a zero vector scores 0 against everything) or `l2` (Euclidean distance, lowest first).
    Every query appears. Vectors of different lengths raise, as do those of different models where
    both sides have a column `embedder`.
    """
    if metric not in ("cosine", "l2"):
        raise ValueError(f"unknown metric '{metric}'")
    n_q, n_d = _check_vectors(queries, index)
    if _small_whole_numbers(queries) and _small_whole_numbers(index):
        # A byte for each entry: blocks of the same size hold four times the rows, so fewer copies and hits are shuffled.
        queries, index = (x.withColumn("embedding", F.col("embedding").try_cast("array<tinyint>")) for x in (queries, index))
        config = replace(config, query_block_rows=4 * config.query_block_rows, doc_block_rows=4 * config.doc_block_rows)
    q_blocks, d_blocks = block_counts(n_q, n_d, queries.sparkSession.sparkContext.defaultParallelism, config)
    qtype = queries.schema[query_key].dataType.simpleString()
    dtype = index.schema[doc_key].dataType.simpleString()
    q_rep = queries.select(
        F.col(query_key).alias("qid"),
        F.col("embedding"),
        F.pmod(F.xxhash64(query_key), F.lit(q_blocks)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(d_blocks - 1))).alias("db"),
    )
    d_rep = index.select(
        F.col(doc_key).alias("doc_id"),
        F.col("embedding"),
        F.pmod(F.xxhash64(doc_key), F.lit(d_blocks)).cast("int").alias("db"),
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"),
    )
    return _score_blocks(q_rep, d_rep, ["qb", "db"], q_blocks * d_blocks, qtype, dtype, query_key, doc_key, k, config, metric)


def _small_whole_numbers(vectors: DataFrame) -> bool:
    """Whether every entry is a whole number of one byte, as small token counts are."""
    given = F.col("embedding").cast("array<double>")
    return vectors.filter(~F.coalesce(given == F.col("embedding").try_cast("array<tinyint>").cast("array<double>"), F.lit(False))).isEmpty()


def vector_key(embedding: Column) -> Column:
    """128 bits of hash of a vector, as text: queries with equal vectors have equal hits and need one search."""
    return F.concat(F.hex(F.xxhash64(embedding)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), embedding)))


def block_counts(n_q: int, n_d: int, cores: int, config: RetrievalConfig) -> tuple[int, int]:
    """Numbers of query and document blocks.

    At least enough blocks to respect the row limits of a block; then, while there are fewer
    block pairs than twice the cores and blocks stay above a minimum size, the side whose
    extra block replicates fewer rows is split further (a new document block copies every
    query once more, a new query block every document).
    """
    q_blocks = max(1, math.ceil(n_q / config.query_block_rows))
    d_blocks = max(1, math.ceil(n_d / config.doc_block_rows))
    target = 2 * max(1, cores)
    smallest = config.min_block_rows
    while q_blocks * d_blocks < target:
        can_d = n_d / (d_blocks + 1) >= smallest
        can_q = n_q / (q_blocks + 1) >= smallest
        if can_d and (n_q <= n_d or not can_q):
            d_blocks += 1
        elif can_q:
            q_blocks += 1
        else:
            break
    return q_blocks, d_blocks


def _score_blocks(
    q_rep: DataFrame, d_rep: DataFrame, keys: list, n_parts: int, qtype: str, dtype: str,
    query_key: str, doc_key: str, k: int, config: RetrievalConfig, metric: str = "cosine",
) -> DataFrame:
    """Co-group query and document blocks on `keys`, keep the top k per query in each block,
    then merge the survivors per query with a top-k window."""
    tile = config.tile_scores
    # One partition per block (bounded by the number of blocks): an explicit count keeps
    # adaptive execution from merging the scoring into a few tasks, and both sides share the
    # partitioning, so the co-group needs no further shuffle.
    n_parts = max(1, n_parts)
    q_rep = q_rep.repartition(n_parts, *keys)
    d_rep = d_rep.repartition(n_parts, *keys)

    def score_block(q: pa.Table, d: pa.Table) -> pa.Table:
        return _top_k_block(q, d, k, tile, metric)

    partial = (
        q_rep.groupBy(*keys)
        .cogroup(d_rep.groupBy(*keys))
        .applyInArrow(score_block, f"qid {qtype}, doc_id {dtype}, score double")
    )
    return _merged(partial, query_key, doc_key, k, 1 if metric == "cosine" else -1)


def _merged(partial: DataFrame, query_key: str, doc_key: str, k: int, sign: int = 1) -> DataFrame:
    """The k best of all blocks for each query."""
    order = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(F.col("qid").alias(query_key), "rank", F.col("doc_id").alias(doc_key), (F.col("score") * sign).alias("score"))
    )


@dataclass(frozen=True)
class Lists:
    """The documents of an index in lists, each around a leader."""

    leaders: np.ndarray  #: unit vectors
    parts: np.ndarray  #: number of parts that each list is cut into
    first: np.ndarray  #: number of each list's first part
    sizes: np.ndarray  #: documents of each part

    def probed(self, vectors: np.ndarray, budget: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Parts to compare with each vector, those of the nearest leaders first, within the budget; and their documents."""
        order = np.argsort(-(vectors @ self.leaders.T), axis=1, kind="stable")
        found, scored = [], []
        for lists in order:
            n = self.parts[lists]
            parts = np.repeat(self.first[lists] - np.cumsum(n) + n, n) + np.arange(n.sum())
            total = np.cumsum(self.sizes[parts])
            take = np.searchsorted(total, budget, side="right")
            found.append(parts[:take].astype(np.int32))
            scored.append(int(total[take - 1]) if take else 0)
        return found, np.array(scored, np.int64)


def _units(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return (m / np.where(norms > 0, norms, 1)).astype(np.float32)


def _vector_length(index: DataFrame) -> int:
    return len(index.select("embedding").first()[0])


def _nearest_leader(leaders: Broadcast):
    """Number the list of each document: that of the leader with the highest cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = _units(_matrix(pa.Table.from_batches([batch])))
                near = np.concatenate([np.argmax(m[i : i + 512] @ leaders.value.T, axis=1) for i in range(0, len(m), 512)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], [*batch.schema.names, "list"])

    return run


def _centres(rows: pa.Table) -> pa.Table:
    """The mean direction of each list among the rows."""
    lists, of = np.unique(rows.column("list").to_numpy(), return_inverse=True)
    order = np.argsort(of, kind="stable")
    sums = np.add.reduceat(_units(_matrix(rows))[order], np.searchsorted(of[order], np.arange(len(lists))), axis=0)
    return pa.table({"list": lists, "centre": pa.FixedSizeListArray.from_arrays(pa.array(_units(sums).ravel()), sums.shape[1]).cast(pa.list_(pa.float32()))})


def _fit_leaders(sample: DataFrame, n_lists: int, turns: int = 5) -> np.ndarray:
    """Unit vectors that stand for the vectors near them: k-means by cosine, begun at vectors taken by a hash."""
    spark = sample.sparkSession
    first = sample.dropDuplicates(["embedding"]).orderBy(F.xxhash64("embedding")).limit(n_lists).toArrow()
    leaders = _units(_matrix(first)) if first.num_rows else np.ones((1, 1), np.float32)
    for _ in range(turns if len(leaders) > 1 else 0):
        shared = spark.sparkContext.broadcast(leaders)
        near = sample.mapInArrow(_nearest_leader(shared), "embedding array<float>, list int")
        found = near.groupBy(F.pmod("list", F.lit(LEADER_GROUPS))).applyInArrow(_centres, "list int, centre array<float>").toArrow()
        leaders = leaders.copy()  # a leader without vectors stays where it is
        leaders[found.column("list").to_numpy()] = _matrix(found.rename_columns(["list", "embedding"]))
        shared.unpersist()
    return leaders


def deal_to_lists(index: DataFrame, doc_key: str = "doc_id", config: RetrievalConfig = RetrievalConfig()) -> tuple[DataFrame, np.ndarray]:
    """Deal the documents to lists for the approximate search: `doc_id`, `embedding`, `list`; and the lists' leaders.

    Leaders are the centres of a k-means fit by cosine, one for every `config.list_rows` documents and
    at most `config.max_lists`. It is fitted on about `config.sample_rows` documents, taken by a hash;
    every document is then dealt to its nearest leader.
    """
    n_d = index.count()
    n_lists = min(max(1, n_d // config.list_rows), config.max_lists)
    sample = index.filter(F.pmod(F.xxhash64(doc_key), F.lit(1 << 20)) < (1 << 20) * min(1.0, config.sample_rows / max(n_d, 1)))
    sample = stored(spread(sample.filter(F.exists("embedding", lambda x: x != 0)).select(F.col("embedding").cast("array<float>")), "embedding"), "sample")
    leaders = _fit_leaders(sample, n_lists)
    if leaders.shape[1] == 1:  # no vector but zeros
        leaders = np.ones((1, _vector_length(index)), np.float32)
    dtype = index.schema[doc_key].dataType.simpleString()
    rows = spread(index.select(F.col(doc_key).alias("doc_id"), F.col("embedding").cast("array<float>")), "doc_id")
    shared = index.sparkSession.sparkContext.broadcast(leaders)
    return stored(rows.mapInArrow(_nearest_leader(shared), f"doc_id {dtype}, embedding array<float>, list int"), "lists"), leaders


def _in_parts(dealt: DataFrame, leaders: np.ndarray, budget: int) -> tuple[DataFrame, Lists]:
    """Cut long lists into parts by a hash, so that no part takes more than about an eighth of the budget: `doc_id`, `embedding`, `part`."""
    counts = np.zeros(len(leaders), np.int64)
    for r in dealt.groupBy("list").count().collect():
        counts[r["list"]] = r["count"]
    parts = np.maximum(1, -(-counts // max(1, budget // 8)))
    first = np.cumsum(parts) - parts
    table = dealt.sparkSession.createDataFrame([(i, int(a), int(n)) for i, (a, n) in enumerate(zip(first, parts))], "list int, first int, n int")
    numbered = dealt.join(F.broadcast(table), "list")  # at most config.max_lists rows
    numbered = numbered.select("doc_id", "embedding", (F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("n"))).cast("int").alias("part"))
    sizes = np.zeros(int(parts.sum()), np.int64)
    for r in numbered.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    return numbered, Lists(leaders, parts, first, sizes)


def _sent(blocks: int):
    """Send a query once to each block of documents that holds some of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                asked = some.column("parts")
                row, part = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy()), asked.flatten().to_numpy()
                place = row * blocks + part % blocks
                order = np.argsort(place, kind="stable")
                place, cuts = np.unique(place[order], return_index=True)
                parts = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(part)), pa.int32()), pa.array(part[order]))
                sent = some.select(["qid", "embedding"]).take(pa.array(place // blocks))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array((place % blocks).astype(np.int32)), parts], ["qid", "embedding", "block", "parts"])

    return run


def _top_k_parts(q: pa.Table, d: pa.Table, k: int) -> pa.Table:
    """As `_top_k_block`, but each query meets only the documents of the parts it names."""
    if not q.num_rows or not d.num_rows:
        return pa.table({"qid": q.column("qid").slice(0, 0), "doc_id": d.column("doc_id").slice(0, 0), "score": pa.array([], pa.float64())})
    d = d.sort_by([("part", "ascending"), ("doc_id", "ascending")])
    qm, dm, part = _matrix(q), _matrix(d), d.column("part").to_numpy()
    asked = q.column("parts").combine_chunks()
    row, wanted = np.repeat(np.arange(q.num_rows), asked.value_lengths().to_numpy()), asked.flatten().to_numpy()
    order = np.argsort(wanted, kind="stable")
    row, wanted = row[order], wanted[order]
    rank = np.argsort(np.argsort(d.column("doc_id").to_numpy(zero_copy_only=False), kind="stable"))
    worst, best, more, room = np.full(q.num_rows, -np.inf), np.zeros((3, 0)), [], 0

    def merged() -> np.ndarray:
        """The k best documents of each query so far; `worst` has the score of the last of k."""
        found = np.concatenate([best, *more], axis=1)
        row = found[0].astype(np.int64)
        order = np.lexsort((rank[found[1].astype(np.int64)], -found[2], row))
        found, row = found[:, order], row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        worst[row[place == k - 1]] = found[2, place == k - 1]
        return found[:, place < k]

    for p in np.unique(wanted):
        mine, docs = row[slice(*np.searchsorted(wanted, [p, p + 1]))], np.arange(*np.searchsorted(part, [p, p + 1]))
        scores = cosine_matrix(qm[mine], dm[docs])
        if len(docs):
            least = np.partition(scores, -k, axis=1)[:, -k] if len(docs) > k else np.full(len(mine), -np.inf)
            i, j = _reaching(scores, np.maximum(least, worst[mine]))
            more.append(np.stack([mine[i], docs[j], scores[i, j]]))
            room += len(i)
        if room > MERGED_AT:
            best, more, room = merged(), [], 0
    found, doc, score = merged()
    return pa.table({"qid": q.column("qid").take(pa.array(found.astype(np.int64))), "doc_id": d.column("doc_id").take(pa.array(doc.astype(np.int64))), "score": score})


def approx_nearest_candidates(
    queries: DataFrame,
    index: DataFrame,
    query_key: str,
    doc_key: str = "doc_id",
    k: int = 20,
    budget: int = 10_000,
    config: RetrievalConfig = RetrievalConfig(),
    lists: tuple[DataFrame, np.ndarray] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """About the `k` nearest documents per query by cosine, comparing each with `budget` documents at most.

    Documents lie in lists around leaders; a query meets the lists of its nearest leaders until the
    budget is spent, so its cost doesn't grow with the index. With a budget of the whole index the
    search is exact. Returns the hits `(query_key, rank, doc_key, score)`, whose scores are exact
    cosines, and `(query_key, n_scored)`, the documents compared with each query. `lists` is what
    `deal_to_lists` gives for the index; several searches can share it.
    """
    n_q, n_d = _check_vectors(queries, index)
    if budget >= n_d:
        hits = nearest_candidates(queries, index, query_key, doc_key, k, config)
        return hits, queries.select(query_key, F.lit(n_d).cast("long").alias("n_scored"))
    numbered, known = _in_parts(*(lists or deal_to_lists(index, doc_key, config)), budget)
    qtype, dtype = queries.schema[query_key].dataType.simpleString(), index.schema[doc_key].dataType.simpleString()
    shared = queries.sparkSession.sparkContext.broadcast((known.leaders, known.parts, known.first, known.sizes))
    blocks = max(-(-n_d // config.doc_block_rows), 2 * queries.sparkSession.sparkContext.defaultParallelism)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lists(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                parts, scored = own.probed(_matrix(pa.Table.from_batches([some])), budget)
                cuts = np.cumsum([0, *map(len, parts)])
                named = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, named, pa.array(scored)], ["qid", "embedding", "parts", "n_scored"])

    asked = spread(queries.select(F.col(query_key).alias("qid"), F.col("embedding").cast("array<float>")), "qid")
    probed = stored(asked.mapInArrow(probe, f"qid {qtype}, embedding array<float>, parts array<int>, n_scored long"), "probes")
    sent = probed.mapInArrow(_sent(blocks), f"qid {qtype}, embedding array<float>, block int, parts array<int>")
    documents = numbered.withColumn("block", F.pmod("part", F.lit(blocks)))
    found = sent.groupBy("block").cogroup(documents.groupBy("block")).applyInArrow(lambda q, d: _top_k_parts(q, d, k), f"qid {qtype}, doc_id {dtype}, score double")
    return _merged(found, query_key, doc_key, k), probed.select(F.col("qid").alias(query_key), "n_scored")


def _check_vectors(queries: DataFrame, index: DataFrame) -> tuple[int, int]:
    """Rows of either side; raises if their vectors differ in length or come from different models."""
    named = "embedder" in queries.columns and "embedder" in index.columns
    lengths, names, rows = set(), set(), []
    for df in (queries, index):
        name = F.col("embedder") if named else F.lit(None).cast("string")
        size = F.size("embedding")
        row = df.agg(F.count(F.lit(1)).alias("n"), F.min(size).alias("lo"), F.max(size).alias("hi"), F.min(name).alias("first"), F.max(name).alias("last")).first()
        rows.append(row["n"])
        lengths |= {row["lo"], row["hi"]} - {None}
        names |= {row["first"], row["last"]} - {None}
    if len(names) > 1:
        raise ValueError(f"vectors of different embedders: {sorted(names)}")
    if len(lengths) > 1:
        raise ValueError(f"vector lengths differ: {sorted(lengths)}")
    return rows[0], rows[1]


def mmr_select(scores: np.ndarray, vectors: np.ndarray, k: int, lambda_mult: float) -> list[int]:
    """Maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998) over ranked candidates.

    Starts with the first (most similar) candidate, then repeatedly takes the one maximising
    lambda * score - (1 - lambda) * max similarity to those chosen; ties go to the earlier
    candidate. Returns positions in selection order.
    """
    n = len(scores)
    if n == 0 or k <= 0:
        return []
    sims = cosine_matrix(vectors, vectors)
    diversity = round(1.0 - lambda_mult, 12)
    chosen = [0]
    closest = sims[:, 0].copy()
    remaining = list(range(1, n))
    while len(chosen) < k and remaining:
        best, best_value = None, None
        for j in remaining:
            value = lambda_mult * scores[j] - diversity * closest[j]
            if best_value is None or value > best_value:
                best, best_value = j, value
        chosen.append(best)
        remaining.remove(best)
        closest = np.maximum(closest, sims[:, best])
    return chosen


def mmr_rerank(
    candidates: DataFrame,
    index: DataFrame,
    query_key: str,
    doc_key: str = "doc_id",
    k: int = 5,
    lambda_mult: float = 0.7,
) -> DataFrame:
    """Rerank each query's candidates by maximal marginal relevance; keep `k`.

    Candidate vectors are joined back by key, gathered per query (at most the candidate
    count, a small constant) and reranked in Arrow batches. Returns
    `(query_key, rank, doc_key, score)`, rank in selection order from 1.
    """
    qtype = candidates.schema[query_key].dataType.simpleString()
    dtype = candidates.schema[doc_key].dataType.simpleString()
    with_vectors = candidates.join(index.select(doc_key, "embedding"), on=doc_key, how="inner")
    grouped = with_vectors.groupBy(query_key).agg(
        F.array_sort(F.collect_list(F.struct("rank", doc_key, "score", "embedding"))).alias("cands")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            qids, ranks, docs, scores = [], [], [], []
            for qid, cands in zip(batch[query_key], batch["cands"]):
                cands = list(cands)
                sc = np.array([c["score"] for c in cands], dtype=np.float64)
                vec = _stack(pd.Series([c["embedding"] for c in cands]))
                for r, pos in enumerate(mmr_select(sc, vec, k, lambda_mult), start=1):
                    qids.append(qid)
                    ranks.append(r)
                    docs.append(cands[pos][doc_key])
                    scores.append(sc[pos])
            yield pd.DataFrame(
                {
                    query_key: pd.Series(qids, dtype=batch[query_key].dtype if len(qids) else object),
                    "rank": pd.Series(ranks, dtype="int32"),
                    doc_key: pd.Series(docs, dtype=object),
                    "score": pd.Series(scores, dtype="float64"),
                }
            )

    return grouped.mapInPandas(run, f"{query_key} {qtype}, rank int, {doc_key} {dtype}, score double")
