"""Each query that has reference SQL returns exactly the rows DuckDB computes from that SQL,
on the sf0.01 tables and on the small table set with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortkb.plans import case_jobs, chat_jobs, knowledge_jobs
from cohortkb.plans.reference import reference_names, reference_sql
from tests.compare import assert_same

JOBS = {}
for module in (case_jobs, knowledge_jobs, chat_jobs):
    for name in reference_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    assert_same(JOBS[name](spark, data_dir), reference_sql(name), data_dir)
