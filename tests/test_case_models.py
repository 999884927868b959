"""Stored enrichment models, cross-validation and exposed case ids against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from cohortkb.config import ModelConfig
from cohortkb.plans import case_jobs
from cohortkb.session import load

SMALL = ModelConfig(num_trees=5, max_depth=5)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _exposed(text: str) -> set[int]:
    found, at = {*re.findall(r"Case ([0-9]+):", text), *re.findall(r"""(?i)\bcaseid[ '":]+([0-9]+)""", text)}, None
    for line in re.split(r"\r?\n", text):
        cells = [c.strip().lower() for c in line.split("|")]
        if not line.startswith("|"):
            at = None
        elif "caseid" in cells:
            at = cells.index("caseid")
        elif at is not None and at < len(cells) and cells[at].isdigit():
            found.add(cells[at])
    return {int(x) for x in found if int(x) < 2**63}


def test_trusted_cases_list_their_conflicts(spark, data_dir):
    from cohortkb.operators.clean import merge_versions, trusted_values

    values = trusted_values(load(spark, data_dir, "cases_raw"))
    _, conflicts = merge_versions(values)
    want = defaultdict(set)
    for r in values.collect():
        for c, v in r.asDict().items():
            if v is not None and c != "caseid":
                want[r.caseid, c].add(str(v))
    got = {(r.caseid, r["column"]): r["values"] for r in conflicts.collect()}
    assert got == {k: sorted(v) for k, v in want.items() if len(v) > 1} and got


def test_forest_contributions_and_new_cases(spark, data_dir):
    rows = case_jobs.train_progression_forest_output(spark, data_dir).collect()
    assert [r.position for r in rows] == list(range(1, 8)) and abs(sum(r.importance for r in rows) - 1) < 1e-9
    new = case_jobs.score_new_cases(spark, data_dir)
    ids = load(spark, data_dir, "cases_raw").select("caseid").distinct().count()
    reasons = Counter((r.reason or "scored").split()[0] for r in new.collect())
    assert sum(reasons.values()) == ids and reasons["scored"] > ids / 2 and reasons["missing"]
