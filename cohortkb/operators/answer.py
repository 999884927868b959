"""Question answering as column expressions: routing, context, prompts, screens, generation,
fallbacks and the audit trail.

Everything but a supplied generator runs as native expressions (regular expressions and
higher-order array functions), so it stays in the JVM; the per-question groupings gather at
most the handful of retrieved documents of one question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkb.config import PROMPT_TEMPLATE, AnswerPolicy, GenerationConfig
from cohortkb.functions.columns import preview_list, render_template, strip_ws, tokens

# A command: '/' then a letter, digit or underscore at the very start of the text.
COMMAND_PATTERN = r"^/[\p{L}\p{N}_]"
# The start command in any case, followed by the end, white space or '@' (a bot address).
START_PATTERN = r"(?i)^/start(\z|\p{IsWhite_Space}|@)"
# A numbered stage mention such as 'Stage 2'.
STAGE_MENTION = r"(?i)\bstage\s+([0-9]+)"
# A number as the screens read it: digits, optionally a point and more digits.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
# Sentence units of a context: split at line breaks and after . ! ? followed by white space.
UNIT_SPLIT = r"\r?\n|(?<=[.!?])\p{IsWhite_Space}+"


def route_column(text: Column) -> Column:
    """'ignore' for missing or blank text and for commands, 'start' for /start, else 'question'."""
    blank = text.isNull() | ~text.rlike(r"(?U)\S")
    return (
        F.when(blank, F.lit("ignore"))
        .when(text.rlike(START_PATTERN), F.lit("start"))
        .when(text.rlike(COMMAND_PATTERN), F.lit("ignore"))
        .otherwise(F.lit("question"))
    )


def route_messages(updates: DataFrame) -> DataFrame:
    """One row per distinct update: `(update_id, chat_id, message_id, route, text)`.

    Redelivered copies collapse on `update_id`; edits are updates of their own.
    """
    return updates.dropDuplicates(["update_id"]).select(
        "update_id", "chat_id", "message_id", route_column(F.col("text")).alias("route"), "text"
    )


def assemble_context(hits: DataFrame, key: str, sep: str = "\n\n") -> DataFrame:
    """Per question: the retrieved texts in rank order joined by `sep`, and their number."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "text")))
    return hits.groupBy(key).agg(ordered.alias("__docs")).select(
        key,
        F.array_join(F.transform("__docs", lambda d: d["text"]), sep).alias("context"),
        F.size("__docs").alias("n_sources"),
    )


def summarize_sources(hits: DataFrame, key: str, width: int = 50) -> DataFrame:
    """Per question: 'Doc {rank}: ' + first `width` characters + '...', joined by ' | '."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "text")))
    return hits.groupBy(key).agg(ordered.alias("__docs")).select(
        key, preview_list(F.transform("__docs", lambda d: d["text"]), width).alias("sources")
    )


def render_prompt(question: Column, context: Column, template: str = PROMPT_TEMPLATE) -> Column:
    """The instruction template with {context} and {question} filled in once, verbatim."""
    return render_template(template, {"context": context, "question": question})


def stage_list_flag(text: Column) -> Column:
    """True when a document mentions two or more distinct numbered stages (a stage list)."""
    return F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(STAGE_MENTION), 1))) >= 2


def _alternation(words) -> str:
    return "|".join(w.replace(" ", r"\ ") for w in words)


def screen_question(text: Column, context: Column, has_stage_list: Column, policy: AnswerPolicy = AnswerPolicy()) -> Column:
    """Fixed status before generation; the first match wins, NULL when none applies.

    greeting: the whole text, lower-cased, reduced to letters, digits and single spaces, is a
    greeting; privacy: it asks for raw data, JSON or a dump; no_stages: it asks about stages
    and no retrieved document holds a stage list; no_evidence: the context is empty.
    """
    lowered = F.lower(text)
    reduced = F.trim(F.regexp_replace(F.regexp_replace(lowered, r"[^\p{L}\p{N} ]", ""), " +", " "))
    greeting = reduced.isin(*policy.greetings)
    privacy = F.lit(False)
    for term in policy.privacy_terms:
        privacy = privacy | lowered.contains(term)
    stage_words = text.rlike(r"(?i)\b(" + _alternation(policy.stage_words) + r")\b")
    no_context = context.isNull() | (context == "")
    return (
        F.when(greeting, F.lit("greeting"))
        .when(privacy, F.lit("privacy"))
        .when(stage_words & ~F.coalesce(has_stage_list, F.lit(False)), F.lit("no_stages"))
        .when(no_context, F.lit("no_evidence"))
        .otherwise(F.lit(None).cast("string"))
    )


def question_tokens(question: Column) -> Column:
    """Distinct tokens of a question, for `extractive_answer`."""
    return F.array_distinct(tokens(question))


def extractive_answer(q_tokens: Column, context: Column) -> Column:
    """The context unit sharing most distinct tokens with the question; earliest on ties.

    `q_tokens` is `question_tokens(question)`. Units are the context's lines and sentences,
    trimmed, empty ones dropped; '' when no unit shares a token. No Python.

    A lambda evaluates any expression it references again for every element, but its own argument
    only once. So units are compared with the argument `known`, the question's tokens that the
    context holds, which stay few where a question is long.
    """
    units = F.filter(F.transform(F.split(F.coalesce(context, F.lit("")), UNIT_SPLIT), strip_ws), lambda u: u != "")
    known = F.array_intersect(tokens(F.coalesce(context, F.lit(""))), q_tokens)

    def best(known: Column) -> Column:
        return F.array_max(
            F.transform(
                units,
                lambda u, i: F.struct(
                    F.size(F.array_intersect(known, tokens(u))).alias("shared"), (-i).alias("earliness"), u.alias("unit")
                ),
            )
        )

    found = F.transform(F.transform(F.array(known), best), lambda b: F.when(b["shared"] > 0, b["unit"]).otherwise(F.lit("")))
    return F.element_at(found, 1)


def with_extractive_answer(df: DataFrame, question: str = "question", context: str = "context", output: str = "answer") -> DataFrame:
    """Append the built-in extractive answer of each row's question from its context."""
    return (
        df.withColumn("__q_tokens", question_tokens(F.col(question)))
        .withColumn(output, extractive_answer(F.col("__q_tokens"), F.col(context)))
        .drop("__q_tokens")
    )


def generate_answers(
    df: DataFrame,
    generator: Callable[[str, str, str, dict], str] | None = None,
    config: GenerationConfig = GenerationConfig(),
    key: str = "update_id",
) -> DataFrame:
    """Append `answer` and `error` to rows with `prompt`, `question` and `context`.

    Without a generator the built-in extractive one runs as expressions. A supplied generator
    `(prompt, question, context, options) -> str` runs in Arrow batches; options are `temperature`,
    `max_tokens` and the stop sequences `stop`. The message of an exception becomes that row's error
    and leaves the answer NULL.
    """
    if generator is None:
        return with_extractive_answer(df).withColumn("error", F.lit(None).cast("string"))
    options = asdict(config)
    ktype = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers, errors = [], []
            for prompt, question, context in zip(batch["prompt"], batch["question"], batch["context"]):
                try:
                    answers.append(generator(prompt, question, context, options))
                    errors.append(None)
                except Exception as exc:  # one failing call must not stop the batch
                    answers.append(None)
                    errors.append(str(exc) or type(exc).__name__)
            yield pd.DataFrame({key: batch[key], "answer": answers, "error": errors})

    generated = df.select(key, "prompt", "question", "context").mapInPandas(
        run, f"{key} {ktype}, answer string, error string"
    )
    return df.join(generated, on=key, how="left")


def screen_answer(answer: Column, context: Column, error: Column, verbatim: bool = True) -> Column:
    """Status of a generated answer; the first match wins, comparisons are case-sensitive.

    error: the call failed; raw_record: it looks like JSON, code, a table or a case record;
    no_evidence: empty, a number absent from the context, or (verbatim) not a substring of
    the context; else answered.
    """
    trimmed = strip_ws(answer)
    raw = (
        trimmed.startswith("{")
        | trimmed.startswith("[")
        | answer.contains("```")
        | answer.rlike(r"(?m)^\|")
        | answer.rlike(r"Case [0-9]+:")
    )
    ctx = F.coalesce(context, F.lit(""))
    foreign_number = F.size(
        F.array_except(
            F.regexp_extract_all(answer, F.lit(NUMBER_PATTERN), 0), F.regexp_extract_all(ctx, F.lit(NUMBER_PATTERN), 0)
        )
    ) > 0
    unsupported = (trimmed == "") | foreign_number
    if verbatim:
        unsupported = unsupported | ~F.contains(ctx, answer)
    return (
        F.when(error.isNotNull() | answer.isNull(), F.lit("error"))
        .when(raw, F.lit("raw_record"))
        .when(unsupported, F.lit("no_evidence"))
        .otherwise(F.lit("answered"))
    )


def reply_text(status: Column, answer: Column, index_ready: bool = True, policy: AnswerPolicy = AnswerPolicy()) -> Column:
    """The reply a user receives for a status; the answer itself when answered."""
    replies = policy.replies
    if not index_ready:
        return F.when(status == "start", F.lit(replies["start"])).otherwise(F.lit(replies["no_index"]))
    out = F.when(status == "answered", answer)
    for name, text in replies.items():
        if name != "no_index":
            out = out.when(status == name, F.lit(text))
    return out.otherwise(F.lit(None).cast("string"))


def apply_fallbacks(df: DataFrame, index_ready: bool = True, policy: AnswerPolicy = AnswerPolicy()) -> DataFrame:
    """Set `reply` from `status`; without a knowledge base every status but start is no_index."""
    status = F.col("status")
    if not index_ready:
        status = F.when(status == "start", status).otherwise(F.lit("no_index"))
    return df.withColumn("status", status).withColumn("reply", reply_text(F.col("status"), F.col("answer"), True, policy))


def passage_previews(context: Column, width: int = 50) -> Column:
    """Previews of a context's passages (split at blank lines); '' when there is none."""
    passages = F.filter(F.split(F.coalesce(context, F.lit("")), "\n\n"), lambda p: p != "")
    return preview_list(passages, width)


def audit_event_rows(calls: DataFrame, key: str = "request_id") -> DataFrame:
    """Audit events per call: the question, then the error or the answer and source previews."""

    def event(seq: int, level: str, name: str, detail: Column) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(level).alias("level"), F.lit(name).alias("event"), detail.cast("string").alias("detail")
        )

    question = event(1, "info", "question", F.col("question"))
    events = F.when(
        F.col("error").isNotNull(), F.array(question, event(2, "error", "error", F.col("error")))
    ).otherwise(
        F.array(
            question,
            event(2, "info", "answer", F.col("answer")),
            event(3, "info", "sources", passage_previews(F.col("context"))),
        )
    )
    return calls.select(key, F.inline(events))


def audit_events(calls: DataFrame, key: str = "request_id") -> DataFrame:
    """One event set per distinct call id (copies of a log line count once)."""
    return audit_event_rows(calls.dropDuplicates([key]), key)


def append_events(events: DataFrame, path: str) -> DataFrame:
    """Append audit events to the Parquet table at `path` and return the whole table."""
    events.write.mode("append").parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)
