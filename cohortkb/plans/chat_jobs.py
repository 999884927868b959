"""Chat jobs: routing, retrieval, answering and review over the chat updates and the call log.

Each takes a session and the folder holding the tables and returns a DataFrame. Jobs that
retrieve build and publish the knowledge base first, in a fresh folder, and search the stored
index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.operators import messages as msg
from cohortkb.operators.answer import append_events, apply_fallbacks, audit_events, route_messages, screen_answer
from cohortkb.plans.answering import (
    TEXT_KEY,
    VECTOR_KEY,
    answer_questions,
    answer_texts,
    asked_texts,
    context_texts,
    embed_questions,
    question_texts,
    question_vectors,
    retrieve_for_messages,
    routed_questions,
    screened_texts,
    source_previews,
)
from cohortkb.operators.retrieve import approx_nearest_candidates as approx_candidates
from cohortkb.operators.retrieve import deal_to_lists, nearest_candidates
from cohortkb.plans.knowledge_jobs import stored_index
from cohortkb.session import load, new_work_dir, stored


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "chat_messages")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_replies")


def route_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct update routed to question, start or ignore."""
    return route_messages(updates(spark, data_dir))


def latest_message_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every chat message and its number of versions."""
    return msg.latest_message_versions(updates(spark, data_dir))


def embed_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in embedding of every question update."""
    return embed_questions(routed_questions(updates(spark, data_dir)))


def nearest_corpus_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest documents per question update by exact cosine.

    Searched once per distinct question vector and joined back to the updates.
    """
    messages = updates(spark, data_dir)
    index = stored_index(spark, data_dir)
    keys, vectors = question_vectors(question_texts(messages))
    hits = nearest_candidates(vectors, index.select("doc_id", "embedding", "embedder"), VECTOR_KEY)
    asked = asked_texts(messages).join(keys, TEXT_KEY)
    return asked.join(hits, VECTOR_KEY).select("update_id", "rank", "doc_id", "score")


def approx_nearest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest documents per question update, with a fixed budget of comparisons."""
    messages = updates(spark, data_dir)
    index = stored_index(spark, data_dir)
    keys, vectors = question_vectors(question_texts(messages))
    hits, _ = approx_candidates(vectors, index.select("doc_id", "embedding"), VECTOR_KEY)
    asked = asked_texts(messages).join(keys, TEXT_KEY)
    return asked.join(hits, VECTOR_KEY).select("update_id", "rank", "doc_id", "score")


def approx_nearest_candidates_recall(spark: SparkSession, data_dir: str, budgets: tuple[int, ...] = (1000, 10_000, 100_000)) -> DataFrame:
    """Recall of the approximate search for each budget of comparisons, averaged over all questions."""
    messages = updates(spark, data_dir)
    index = stored_index(spark, data_dir).select("doc_id", "embedding")
    keys, vectors = question_vectors(question_texts(messages))
    asked = stored(asked_texts(messages).join(keys, TEXT_KEY).groupBy(VECTOR_KEY).agg(F.count(F.lit(1)).alias("n")), "asked")
    exact = stored(nearest_candidates(vectors, index, VECTOR_KEY).groupBy(VECTOR_KEY).agg(F.count(F.lit(1)).alias("m"), F.min("score").alias("last")), "exact")
    n_documents, rows = index.count(), []
    lists = deal_to_lists(index) if min(budgets) < n_documents else None
    for budget in budgets:
        hits, scored = approx_candidates(vectors, index, VECTOR_KEY, budget=budget, lists=lists)
        right = hits.join(exact, VECTOR_KEY).filter("score >= last").groupBy(VECTOR_KEY).agg(F.count(F.lit(1)).alias("right"))
        each = asked.join(scored, VECTOR_KEY).join(exact, VECTOR_KEY, "left").join(right, VECTOR_KEY, "left")
        weighted = lambda x: F.sum(x * F.col("n")) / F.sum("n")
        rows.append(each.agg(F.sum("n").alias("n_questions"), weighted(F.col("n_scored")).alias("mean_scored"), weighted(F.coalesce(F.least("right", "m") / F.col("m"), F.lit(0.0))).alias("recall")).first())
    table = [(b, n_documents, r.n_questions or 0, r.mean_scored, r.recall) for b, r in zip(budgets, rows)]
    return spark.createDataFrame(table, "budget long, n_documents long, n_questions long, mean_scored double, recall double")


def retrieve_context_for_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five diverse documents per question update (exact top 20, then MMR)."""
    return retrieve_for_messages(updates(spark, data_dir), stored_index(spark, data_dir))


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retrieved context of every question update that has one."""
    messages = updates(spark, data_dir)
    texts = context_texts(question_texts(messages), stored_index(spark, data_dir)).filter(F.col("sources").isNotNull())
    return asked_texts(messages).join(texts, on=TEXT_KEY)


def assemble_retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's retrieved texts in rank order, joined by blank lines."""
    return _contexts(spark, data_dir).select(
        "update_id", "context", F.size("sources").cast("int").alias("n_sources")
    )


def summarize_reply_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preview line of the retrieved sources per question update."""
    return source_previews(updates(spark, data_dir), stored_index(spark, data_dir))


def render_answer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instruction prompt of every question that has a context."""
    return _contexts(spark, data_dir).select("update_id", "prompt")


def screen_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed statuses given before generation (NULL when the question goes to the generator)."""
    messages = updates(spark, data_dir)
    screened = screened_texts(context_texts(question_texts(messages), stored_index(spark, data_dir))).select(TEXT_KEY, "status")
    return asked_texts(messages).join(screened, on=TEXT_KEY, how="left").select("update_id", "status")


def generate_extractive_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in extractive answer of every question that passed the screens."""
    messages = updates(spark, data_dir)
    answers = answer_texts(question_texts(messages), stored_index(spark, data_dir)).select(TEXT_KEY, "answer")
    return asked_texts(messages).join(answers.filter(F.col("answer").isNotNull()), on=TEXT_KEY).select("update_id", "answer")


def answer_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed question and /start answered, with status, reply and sources."""
    return answer_questions(updates(spark, data_dir), stored_index(spark, data_dir))


def document_retrieval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is chosen, and ranked first, across all question updates."""
    index = stored_index(spark, data_dir)
    hits = retrieve_for_messages(updates(spark, data_dir), index)
    return msg.document_retrieval_counts(hits, index)


def screen_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screened status of every logged generator call (copies kept)."""
    return calls(spark, data_dir).select(
        "request_id", "chat_id", "message_id", "attempt",
        screen_answer(F.col("answer"), F.col("context"), F.col("error")).alias("status"),
    )


def apply_reply_fallbacks(spark: SparkSession, data_dir: str, index_ready: bool = True) -> DataFrame:
    """The reply a user receives for every logged call, fixed texts for refusals and errors."""
    screened = calls(spark, data_dir).withColumn(
        "status", screen_answer(F.col("answer"), F.col("context"), F.col("error"))
    )
    return apply_fallbacks(screened, index_ready).select("request_id", "status", "reply")


def audit_reply_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit trail of every distinct call to an audit table and return that table.

    A call leaves its question, then the answer and its sources, or the error.
    """
    return append_events(audit_events(calls(spark, data_dir)), new_work_dir(spark, "audit"))


def reply_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls per model and screened status."""
    return msg.reply_status_counts(calls(spark, data_dir))


def unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question updates whose message never got an answer from the generator."""
    return msg.unanswered_messages(updates(spark, data_dir), calls(spark, data_dir))


def latest_reply_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call that counts for each message: its latest attempt."""
    return msg.latest_reply_per_message(calls(spark, data_dir)).drop("question", "answer")


def question_reply_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question update with the reply its user received, or none."""
    return msg.question_reply_view(updates(spark, data_dir), calls(spark, data_dir))


def reanswer_edited_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages edited after they were answered whose latest text differs from the answered question."""
    return msg.reanswer_edited_messages(updates(spark, data_dir), calls(spark, data_dir))


def exposed_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case ids that the text model gave away in its answers, for privacy review."""
    return msg.exposed_case_records(calls(spark, data_dir))


def knowledge_gap_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that the knowledge base could not answer, to show which topics need articles."""
    return msg.knowledge_gap_questions(calls(spark, data_dir))


def gene_statistics_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed case statistics for every question that names a gene."""
    return msg.gene_statistics_for_questions(updates(spark, data_dir), load(spark, data_dir, "cases_typed"))
