"""Enrichment models (the laws their results must satisfy) and streaming restarts."""

from __future__ import annotations

import datetime
import os
import re
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortkb.operators.ml import assemble_features, cluster_kmeans, index_categories, silhouette_score
from cohortkb.plans import case_jobs
from cohortkb.session import load


def test_index_ties_by_code_point(spark):
    df = spark.createDataFrame([("a",), ("B",), ("a",), ("B",), ("c",), ("10",), ("9",)], "v string")
    encoded, _, _ = index_categories(df, ["v"], None)
    codes = dict((r["v"], r["v_index"]) for r in encoded.distinct().collect())
    assert codes == {"B": 0.0, "a": 1.0, "10": 2.0, "9": 3.0, "c": 4.0}


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(5)
    centres = [(30, 90), (50, 45), (70, 15)]
    rows = [(i, int(cx + rng.normal(0, 2)), int(cy + rng.normal(0, 2))) for i in range(300) for cx, cy in [centres[i % 3]]]
    df = spark.createDataFrame(rows, "caseid bigint, ageofonset int, survivalmonths int")
    points, _ = assemble_features(df, ["ageofonset", "survivalmonths"], output="features_cluster")
    clustered, _, found = cluster_kmeans(points)
    assignments = {r["caseid"]: r["cluster_id"] for r in clustered.collect()}
    assert all(assignments[i] == i % 3 for i in range(300))  # numbered by centre, ascending
    means = clustered.groupBy("cluster_id").agg(F.avg("ageofonset"), F.avg("survivalmonths")).collect()
    for r in means:
        assert np.allclose(found[r[0]], [r[1], r[2]])


def test_silhouette_matches_definition(spark):
    rows = [(0, 1.0, 1.0), (0, 1.0, 2.0), (1, 5.0, 5.0), (1, 6.0, 5.0), (2, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "cluster_id int, x double, y double")
    points, _ = assemble_features(df, ["x", "y"], output="features_cluster")
    p = np.array([[x, y] for _, x, y in rows])
    c = np.array([k for k, _, _ in rows])
    d = ((p[:, None, :] - p[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(rows)):
        same = (c == c[i]) & (np.arange(len(rows)) != i)
        if not same.any():
            s.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        s.append((b - a) / max(a, b))
    assert abs(silhouette_score(points) - np.mean(s)) < 1e-9


def test_accuracy_laws(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    acc = {r["split"]: (r["n_rows"], r["accuracy"]) for r in case_jobs.progression_accuracy(spark, data).collect()}
    n_all, a_all = acc["all"]
    n_tr, a_tr = acc["train"]
    n_te, a_te = acc["test"]
    assert n_all == n_tr + n_te
    assert abs(a_all - (n_tr * a_tr + n_te * a_te) / n_all) < 1e-12


def test_enriched_table_shape(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    table = case_jobs.enrich_cases_parquet(spark, data)
    rows = table.collect()
    assert all(abs(sum(r["probability"]) - 1) < 1e-9 for r in rows)
    assert {r["cluster_id"] for r in rows} == {0, 1, 2}
    assert all(r["predicted_risk_group"] == float(np.argmax(r["probability"])) for r in rows)


def _brute_daily_counts(rows):
    """Per (UTC day of first send, chat kind): question messages and their distinct senders."""
    by_message = {}
    for r in rows:
        by_message.setdefault((r[1], r[2]), []).append(r)
    counts = {}
    for (chat_id, _), updates in by_message.items():
        texts = [u[6] for u in updates]
        if not any(t is not None and t.strip() and not re.match(r"/\w", t) for t in texts):
            continue
        sends = [u[4] for u in updates if u[4] is not None]
        day = min(sends).date() if sends else None
        kind = "private" if chat_id is not None and chat_id > 0 else "group"
        n, users = counts.get((day, kind), (0, set()))
        counts[(day, kind)] = (n + 1, users | {u[3] for u in updates if u[3] is not None})
    return sorted((d, k, n, len(u)) for (d, k), (n, u) in counts.items())
