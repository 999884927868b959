"""Answering chat questions against the knowledge base, as one batch plan.

Retrieval depends only on a question's text, and chat traffic repeats the same questions
many times, so search, context, screening and generation run once per distinct text (keyed by
its SHA-256) and the results are joined back to the updates. A text that holds a third of all
updates then costs one search; the join back is a skew-tolerant shuffle join (adaptive
execution splits an oversized partition), or a broadcast when the per-text side is small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.config import PROMPT_TEMPLATE, AnswerPolicy, GenerationConfig, RetrievalConfig, SUMMARY_DOC_ID
from cohortkb.operators.answer import (
    apply_fallbacks,
    extractive_answer,
    question_tokens,
    generate_answers,
    render_prompt,
    route_column,
    route_messages,
    screen_answer,
    screen_question,
    stage_list_flag,
    summarize_sources,
)
from cohortkb.operators.embed import Embedder, embed_text
from cohortkb.operators.retrieve import mmr_rerank, nearest_candidates, vector_key
from cohortkb.plans.knowledge import with_embedder
from cohortkb.session import shared_root, spread, stored

TEXT_KEY, VECTOR_KEY = "text_key", "vector_key"


def text_key(text: F.Column) -> F.Column:
    """Content key of a question text."""
    return F.sha2(text, 256)


def routed_questions(updates: DataFrame) -> DataFrame:
    """Distinct updates routed as questions, with their text key."""
    return route_messages(updates).filter(F.col("route") == "question").withColumn(TEXT_KEY, text_key(F.col("text")))


def question_texts(updates: DataFrame) -> DataFrame:
    """The distinct texts of all question updates, by their text key.

    They are combined before the shuffle, so a text travels at most once from each task, however often it was asked.
    """
    asked = updates.filter(route_column(F.col("text")) == "question")
    return stored(asked.select(text_key(F.col("text")).alias(TEXT_KEY), "text").distinct(), "question-texts")


def asked_texts(updates: DataFrame) -> DataFrame:
    """The text key of every distinct question update. Copies are dropped by key; no text is shuffled."""
    keyed = updates.select("update_id", F.when(route_column(F.col("text")) == "question", text_key(F.col("text"))).alias(TEXT_KEY))
    return keyed.dropDuplicates(["update_id"]).filter(F.col(TEXT_KEY).isNotNull())


def embed_questions(questions: DataFrame) -> DataFrame:
    """Built-in embedding of every question update (same embedder as the documents)."""
    return embed_text(questions).select("update_id", "embedding")


def question_vectors(questions: DataFrame, embedder: Embedder = Embedder()) -> tuple[DataFrame, DataFrame]:
    """The vector key of every distinct question text, and the distinct vectors by this key.

    Many texts share a vector, such as those that differ in case or punctuation alone.
    """
    texts = questions.select(TEXT_KEY, "text").distinct()
    embedded = embedder.embed(spread(texts, TEXT_KEY)).withColumn(VECTOR_KEY, vector_key(F.col("embedding")))
    embedded = stored(embedded.select(TEXT_KEY, VECTOR_KEY, "embedding", "embedder"), "questions")
    vectors = stored(embedded.drop(TEXT_KEY).dropDuplicates([VECTOR_KEY]), "question-vectors")
    return embedded.select(TEXT_KEY, VECTOR_KEY), vectors


def retrieve_texts(
    questions: DataFrame, index: DataFrame, config: RetrievalConfig = RetrievalConfig(), embedder: Embedder = Embedder()
) -> DataFrame:
    """Hits per distinct question text: `(text_key, rank, doc_id, score)`, MMR-selected.

    The 20 nearest documents by exact cosine (ties by doc_id) are reranked to 5 by maximal
    marginal relevance with lambda 0.7, once for each distinct vector. Questions are embedded once;
    their embedder must be that of the index.
    """
    keys, vectors = question_vectors(questions, embedder)
    candidates = nearest_candidates(vectors, index.select("doc_id", "embedding", "embedder"), VECTOR_KEY, "doc_id", config.fetch_k, config)
    chosen = mmr_rerank(candidates, index.select("doc_id", "embedding"), VECTOR_KEY, "doc_id", config.k, config.lambda_mult)
    return keys.join(chosen, VECTOR_KEY).select(TEXT_KEY, "rank", "doc_id", "score")


def retrieve_for_messages(
    updates: DataFrame, index: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Five diverse documents per question update: `(update_id, rank, doc_id, score)`."""
    hits = retrieve_texts(question_texts(updates), index, config)
    return asked_texts(updates).join(hits, on=TEXT_KEY, how="inner").select(
        "update_id", "rank", "doc_id", "score"
    )


def hits_with_text(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with the document's source, text and whether it holds a stage list."""
    return hits.join(index.select("doc_id", "source", "text"), on="doc_id", how="inner")


def once(value: F.Column) -> F.Column:
    """A column that is computed once for each row: filters on it aren't moved to where it would be computed again."""
    return F.explode(F.array(value))


def context_texts(
    questions: DataFrame,
    index: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
    template: str = PROMPT_TEMPLATE,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Per distinct question text: `question`, `context`, `sources` and `prompt`, and whether a source holds a stage list."""
    hits = hits_with_text(retrieve_texts(questions, index, config, embedder), index)
    per_text = hits.groupBy(TEXT_KEY).agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "source", "text"))).alias("sources"),
        F.max(stage_list_flag(F.col("text")).cast("int")).alias("__stage_list"),
    )
    texts = questions.select(TEXT_KEY, F.col("text").alias("question")).distinct().join(per_text, on=TEXT_KEY, how="left")
    texts = texts.withColumn("context", F.array_join(F.transform("sources", lambda d: d["text"]), "\n\n"))
    return texts.withColumn("prompt", render_prompt(F.col("question"), F.col("context"), template))


def screened_texts(texts: DataFrame, policy: AnswerPolicy = AnswerPolicy()) -> DataFrame:
    """Append the fixed `status` given before generation to the rows of `context_texts`; NULL where the generator is asked."""
    status = screen_question(F.col("question"), F.col("context"), F.col("__stage_list") == 1, policy)
    return texts.select("*", once(status).alias("status"))


def answer_texts(
    questions: DataFrame,
    index: DataFrame,
    generator: Callable | None = None,
    policy: AnswerPolicy = AnswerPolicy(),
    config: RetrievalConfig = RetrievalConfig(),
    template: str = PROMPT_TEMPLATE,
    embedder: Embedder = Embedder(),
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Per distinct question text: context, sources, screened status, prompt and answer.

    The retrieved documents are gathered once per text (at most five), and context, sources
    and the stage-list flag all come from that one aggregation. With the built-in generator
    screening, generation and the answer checks need no further shuffle; a supplied generator
    runs only on unscreened texts, over a checkpointed table so retrieval is not repeated.
    """
    screened = screened_texts(context_texts(questions, index, config, template, embedder), policy)
    cols = [TEXT_KEY, "question", "context", "sources", "prompt", "status", "answer", "error"]
    if generator is None:
        answer = F.when(F.col("status").isNull(), extractive_answer(question_tokens(F.col("question")), F.col("context")))
        answered = screened.select("*", once(answer).alias("answer")).withColumn("error", F.lit(None).cast("string"))
        checked = answered.withColumn(
            "status",
            F.coalesce(F.col("status"), screen_answer(F.col("answer"), F.col("context"), F.col("error"), policy.verbatim)),
        )
        return checked.select(*cols)
    shared_root(screened.sparkSession)
    screened = screened.checkpoint(eager=True)
    generated = generate_answers(screened.filter(F.col("status").isNull()), generator, generation, key=TEXT_KEY)
    checked = generated.withColumn(
        "status", screen_answer(F.col("answer"), F.col("context"), F.col("error"), policy.verbatim)
    )
    fixed = screened.filter(F.col("status").isNotNull()).withColumns(
        {"answer": F.lit(None).cast("string"), "error": F.lit(None).cast("string")}
    )
    return checked.select(*cols).unionByName(fixed.select(*cols))


def answer_questions(
    updates: DataFrame,
    index: DataFrame | None,
    generator: Callable | None = None,
    policy: AnswerPolicy = AnswerPolicy(),
    config: RetrievalConfig = RetrievalConfig(),
    embedder: Embedder = Embedder(),
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """One answer per routed update (questions and /start), with status, reply and sources.

    Without an index every reply but the start reply is the no-index fallback. Questions are embedded
    by `embedder`; an index of another embedder is embedded again. A supplied `generator` gets the
    options in `generation`.
    """
    routed = route_messages(updates).filter(F.col("route") != "ignore").withColumn(TEXT_KEY, text_key(F.col("text")))
    base = routed.select("update_id", "chat_id", "message_id", "route", TEXT_KEY, F.col("text").alias("question"))
    source_type = "array<struct<rank:int,doc_id:string,source:string,text:string>>"
    if index is None:
        out = base.withColumns(
            {
                "status": F.when(F.col("route") == "start", "start").otherwise("no_index"),
                "answer": F.lit(None).cast("string"),
                "error": F.lit(None).cast("string"),
                "sources": F.array().cast(source_type),
            }
        )
        out = apply_fallbacks(out, index_ready=False, policy=policy)
    else:
        index = with_embedder(index, embedder)
        per_text = answer_texts(question_texts(updates), index, generator, policy, config, embedder=embedder, generation=generation).select(
            TEXT_KEY, "status", "answer", "error", "sources"
        )
        out = base.join(per_text, on=TEXT_KEY, how="left").withColumn(
            "status", F.when(F.col("route") == "start", F.lit("start")).otherwise(F.col("status"))
        )
        out = apply_fallbacks(out, index_ready=True, policy=policy)
    return out.select(
        "update_id", "chat_id", "message_id", "question", "status", "answer", "reply", "error",
        F.coalesce(F.col("sources").cast(source_type), F.array().cast(source_type)).alias("sources"),
    )


def answer_one(
    spark, question: str, index: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Answer one question with the extractive generator; also says whether the summary is cited."""
    q = spark.createDataFrame([(question,)], "text string").withColumn(TEXT_KEY, text_key(F.col("text")))
    answered = answer_texts(q, index, config=config)
    cites = F.exists(F.coalesce(F.col("sources"), F.array()), lambda s: s["doc_id"] == F.lit(SUMMARY_DOC_ID))
    return answered.select(F.col("question"), F.col("answer"), cites.alias("cites_summary"))


def source_previews(updates: DataFrame, index: DataFrame, config: RetrievalConfig = RetrievalConfig()) -> DataFrame:
    """One log line per question update previewing its retrieved sources, put together once per distinct text."""
    hits = hits_with_text(retrieve_texts(question_texts(updates), index, config), index)
    previews = summarize_sources(hits, TEXT_KEY)
    return asked_texts(updates).join(previews, on=TEXT_KEY, how="inner").select("update_id", "sources")
