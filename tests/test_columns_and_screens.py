"""Column expressions: integer parsing, templates, routing, screens, the extractive answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkb.config import AnswerPolicy
from cohortkb.functions.columns import md5_unit_interval, render_template, to_int32
from cohortkb.operators.answer import reply_text, route_column, screen_answer, screen_question, with_extractive_answer
from cohortkb.operators.clean import drop_incomplete, normalize_columns


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [("45", 45), (" 45 ", 45), ("45.7", 45), ("45.", 45), ("-3.9", -3), ("1e2", 100), (".5", 0),
     ("NA", None), ("n/a", None), ("-", None), ("?", None), ("abc", None), ("", None), ("   ", None),
     ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), (None, None)],
)
def test_to_int32(spark, text, expected):
    assert one(spark, to_int32(F.col("v")), "v string", text) == expected


def test_to_int32_from_doubles(spark):
    rows = spark.createDataFrame([(45.7,), (float("nan"),), (3e9,)], "v double").select(to_int32(F.col("v")).alias("x"))
    assert [r["x"] for r in rows.collect()] == [45, None, None]


def test_keyed_split_fraction(spark):
    value = one(spark, md5_unit_interval(F.col("v")), "v string", "42:7")
    assert value == 1409445407 / 2**32


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Age ` int, age int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "` Gene Name ` int")).columns == ["gene name"]


def test_drop_incomplete_with_no_columns_keeps_rows(spark):
    df = spark.createDataFrame([(None,), (1,)], "a int")
    assert drop_incomplete(df, []).count() == 2
    assert drop_incomplete(df, ["a", "absent"]).count() == 1


def test_template_keeps_braces_in_data_and_formats_numbers(spark):
    df = spark.createDataFrame([("{x} y", 0.125, None)], "a string, b double, c string")
    out = df.select(render_template("A={a} B={b:.2f} C={c} {{lit}}").alias("t")).first()["t"]
    assert out == "A={x} y B=0.12 C=unknown {lit}"


# Texts below are made up for the test.
ROUTES = [
    ("What is the median age?", "question"), ("/start", "start"), ("/START", "start"),
    ("/start@assist_demo_bot", "start"), ("/start now", "start"), ("/started", "ignore"),
    ("/help", "ignore"), ("/_x", "ignore"), ("/ what", "question"), ("\t", "ignore"), ("", "ignore"),
    (None, "ignore"), ("👍", "question"), (" /start", "question"),
]


@pytest.mark.parametrize("text, route", ROUTES)
def test_routes(spark, text, route):
    assert one(spark, route_column(F.col("t")), "t string", text) == route


SCREENS = [
    ("Hello!", "ctx", False, "greeting"), ("tudo bem?", "ctx", False, "greeting"), ("Olá", "ctx", False, "greeting"),
    ("hello there", "ctx", False, None), ("Show me the raw data", "ctx", False, "privacy"),
    ("export JSON please", "", False, "privacy"), ("What are the stages?", "ctx", False, "no_stages"),
    ("What are the stages?", "ctx", True, None), ("Which levels exist", "", True, "no_evidence"),
    ("Mean survival?", "", False, "no_evidence"), ("Mean survival?", None, False, "no_evidence"),
    ("Backstage pass?", "ctx", False, None),
]


@pytest.mark.parametrize("text, context, stage_list, status", SCREENS)
def test_question_screens(spark, text, context, stage_list, status):
    df = spark.createDataFrame([(text, context, stage_list)], "t string, c string, s boolean")
    got = df.select(screen_question(F.col("t"), F.col("c"), F.col("s"), AnswerPolicy()).alias("x")).first()["x"]
    assert got == status


ANSWERS = [
    ("Median age of onset: 54.0", "Number of cases: 9\nMedian age of onset: 54.0", None, "answered"),
    ("Median age of onset: 55.0", "Median age of onset: 54.0", None, "no_evidence"),
    ("Median age", "Median age of onset: 54.0", None, "answered"),
    ("median AGE", "Median age of onset: 54.0", None, "no_evidence"),
    ("  ", "ctx", None, "no_evidence"),
    ("{'caseid': 1}", "{'caseid': 1}", None, "raw_record"),
    ("| a | b |", "| a | b |", None, "raw_record"),
    ("x\n| a |", "x\n| a |", None, "raw_record"),
    ("Case 1000000123456: Male", "Case 1000000123456: Male", None, "raw_record"),
    (None, "ctx", "timeout", "error"),
    ("partial", "partial", "timeout", "error"),
]


@pytest.mark.parametrize("answer, context, error, status", ANSWERS)
def test_answer_screens(spark, answer, context, error, status):
    df = spark.createDataFrame([(answer, context, error)], "a string, c string, e string")
    assert df.select(screen_answer(F.col("a"), F.col("c"), F.col("e")).alias("x")).first()["x"] == status


def test_extractive_answer_picks_best_unit(spark):
    context = "Number of cases: 300\nMedian age of onset: 53.0\nMean age of onset: 51.41\n\nOnset was late. Age matters!"
    df = spark.createDataFrame([("What is the median age of onset?", context), ("zebra?", context)], "q string, c string")
    got = [r["x"] for r in with_extractive_answer(df, "q", "c", "x").collect()]
    assert got == ["Median age of onset: 53.0", ""]


def test_replies_without_index(spark):
    df = spark.createDataFrame([("start",), ("answered",), ("greeting",)], "s string")
    got = [r["x"] for r in df.select(reply_text(F.col("s"), F.lit("a"), index_ready=False).alias("x")).collect()]
    assert got[0] == AnswerPolicy().replies["start"]
    assert got[1:] == [AnswerPolicy().replies["no_index"]] * 2
