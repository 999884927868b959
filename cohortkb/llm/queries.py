"""The queries on the tables `documents`, `benchmark`, `labels` and `pages` of a folder.

Each applies one operator of this package to a whole table and derives plain columns, such as
counts and checksums, from what the operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.llm import alignment, decontaminate, languages, lines, main_text, near_duplicates, packing, repetition, secrets, substrings, token_table, toxicity, whitening
from cohortkb.llm.samples import labelled_texts
from cohortkb.session import load, new_work_dir

#: Id added after each document's tokens.
END_ID = 1
#: Score from which a document or word counts as toxic.
TOXIC = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Store the corpus as token ids and sum up what the files hold for each document."""
    path = new_work_dir(spark, "token-table")
    token_table.write_token_table(load(spark, root, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_table.token_checksums(spark, path)


def _fold(folds: int) -> Column:
    """A remainder that depends on the document's id alone, to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's main language; a fifth of the documents is held out of training."""
    docs, held_out = load(spark, root, "documents"), _fold(5) == 0
    found = languages.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score each document for toxicity; a quarter of the labelled ones is held out of training."""
    docs, held_out = load(spark, root, "documents"), _fold(4) == 2
    labels = load(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    found = toxicity.toxic_spans(docs, labelled_texts(docs, labels, "toxic", toxicity.SAMPLE_ROWS), least=TOXIC)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove lines that came earlier in the corpus, exactly or but for one word."""
    return lines.remove_repeated_lines(load(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of each web page."""
    return main_text.extract_main_text(load(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages that occur more than once in the corpus and sum up what stays."""
    found = substrings.remove_repeated_passages(load(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents and keep the one with the smallest id of each group."""
    return near_duplicates.near_duplicates(load(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find the documents that hold passages of benchmark items."""
    hits = decontaminate.benchmark_hits(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repetitive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge documents by how much of their text repeats."""
    return repetition.repetition_rules(load(spark, root, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), END_ID)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2048 tokens and sum up each piece."""
    return pack(load(spark, root, "documents")).mapInArrow(
        token_table.crc32s, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long"
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens that two tokenizers find in each document and sum up their links."""
    found = alignment.align_tokens(load(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings along the 16 main directions of their spread: a row for each direction.

    Entries are taken as whole numbers of 1/64, so that counts, sums and distances are exact.
    """
    rows = load(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    found, fit = whitening.whiten(rows.withColumn("vector", F.expr("transform(vector, x -> floor(64 * x) + 1000000L)")))
    explained = F.array(*(F.lit(float(x)) for x in fit.explained)) if fit else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find passwords, keys and other secrets in each document."""
    found = secrets.find_secrets(load(spark, root, "documents"))
    known = F.filter("secrets", lambda x: x.kind != secrets.NOVEL)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    counts = (F.expr(f"cast(size(filter(secrets, x -> x.kind = '{kind}')) as long) as n_{kind}") for kind in secrets.KNOWN)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
