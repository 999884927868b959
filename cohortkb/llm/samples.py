"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.work import saved


def labelled_sample(rows: DataFrame, label: str, most: int) -> pa.Table:
    """About `most` distinct texts of each label, or all where there are fewer, picked by a hash.

    The result has columns `text` and `label` and is meant for the driver; its size depends on
    `most` and the number of labels alone, as copies of a text count once. Rows with a NULL text
    or label are left out.
    """
    rows = rows.select("text", F.col(label).alias("label"), F.xxhash64("text").alias("hash")).where("text is not null and label is not null")
    counts = rows.groupBy("label").agg(F.approx_count_distinct("hash").alias("n"))
    shares = {r.label: most / r.n for r in counts.collect()}
    if not shares:
        return rows.select("text", "label").limit(0).toArrow()
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("label")]
    picked = rows.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["label", "hash"])
    return picked.select("text", "label").toArrow().combine_chunks()


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """About `most` distinct texts of each label, or all where there are fewer: rows of `text` and `label`.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and the label. Only ids and hashes of texts are
    joined with the labels; the texts are then fetched for the few documents picked.
    """
    known = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash")).join(labels.select("doc_id", label).where(F.col(label).isNotNull()), "doc_id")
    shares = {r[label]: most / r.n for r in known.groupBy(label).agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not shares:
        return docs.select("text", F.lit(None).alias(label)).limit(0)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(label)]
    picked = known.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).groupBy(label, "hash").agg(F.min("doc_id").alias("doc_id"))
    return saved(docs.join(F.broadcast(picked.select("doc_id", label)), "doc_id").select("text", label), "labelled-texts")
