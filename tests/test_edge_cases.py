"""Empty inputs, unusual file names and white space beyond ASCII."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cohortkb.operators.answer import append_events, route_column
from cohortkb.operators.clean import raw_value_issues
from cohortkb.plans.knowledge import build_knowledge_base
from cohortkb.session import load
from cohortkb.sources.files import _skipped_files, scan_files


def test_scan_returns_every_file(spark, tmp_path):
    files = {
        "a.txt": b"one", "empty.txt": b"", "_drafts/y.txt": b"two", ".h/z.txt": b"three", "a/_n.txt": b"four", "a/b c/\u00e9%20.txt": b"five",
        "x=1/_k=2.txt": b"six", "a/skip.json": b"{}", "_metadata.txt": b"seven", "a/.hidden empty.txt": b"",
    }
    for name, content in files.items():
        os.makedirs((tmp_path / name).parent, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    got = {r.path: (r.length, bytes(r.content)) for r in scan_files(spark, str(tmp_path)).collect()}
    assert got == {k: (len(v), v) for k, v in files.items() if k.endswith(".txt")}
    assert [r.path for r in scan_files(spark, str(tmp_path), first_only=True).collect()] == [min(got, key=str.encode)]


def test_scan_looks_up_no_rights_of_single_files(spark, tmp_path):
    """Where that starts a process, it takes some milliseconds for each file."""
    for i in range(1000):
        (tmp_path / f"{i}.txt").write_bytes(b"text" if i else b"")
    began = time.monotonic()
    assert [length for _, length in _skipped_files(spark, str(tmp_path), ".txt")] == [0]
    assert time.monotonic() - began < 2.5


def test_issues_of_an_empty_table(spark, data_root):
    raw = load(spark, f"{data_root}/sf0.001", "cases_raw")
    got = raw_value_issues(raw.limit(0)).collect()
    assert [r[0] for r in got] == [c for c in raw.columns if c != "caseid"]
    assert {tuple(r)[1:] for r in got} == {(0, 0, 0, 0)}


def test_empty_knowledge_base_leaves_no_files(spark, data_root, tmp_path):
    files = load(spark, f"{data_root}/sf0.001", "article_files").limit(0)
    assert build_knowledge_base(spark, files, None, str(tmp_path / "index"))[0] is None
    assert not [f for _, _, names in os.walk(tmp_path) for f in names]


def test_start_command_before_any_white_space(spark):
    texts = ["/start\u00a0now", "/START\u2003", "/start", "/started", "/start@bot"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(route_column(F.col("text"))).collect()] == ["start", "start", "start", "ignore", "start"]


def test_blank_texts_are_ignored_without_trimming_the_others(spark):
    texts = [None, "", " \t\n", "\u00a0\u2003\u3000\u0085", "\u200b", " a ", "\n?\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(route_column(F.col("text")).alias("route"))
    assert [r[0] for r in rows.collect()] == ["ignore"] * 4 + ["question"] * 3
    assert "regexp_replace" not in rows._jdf.queryExecution().toString()


def test_events_are_appended(spark, tmp_path):
    events = spark.createDataFrame([("r1", 1)], "request_id string, seq int")
    append_events(events, str(tmp_path / "audit"))
    assert append_events(events.withColumn("seq", F.lit(2)), str(tmp_path / "audit")).count() == 2
