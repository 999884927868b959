"""Near-duplicates, decontamination and repetition against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from cohortkb.llm import near_duplicates as near_duplicates_module
from cohortkb.llm.decontaminate import benchmark_hits
from cohortkb.llm.near_duplicates import near_duplicates
from cohortkb.llm.repetition import repetition_rules

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with copies, edited copies, repeats, odd spaces and empty values."""
    rng = random.Random(5)
    vocabulary = ["Ab", "çé", "x-1", "of", "the", "ZZ", "né e", "a,b", "&", "|x|", "long", "Δelta", "word", "to", "in"]
    words = lambda n: [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]
    out: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "\n\na b\n\na b\n \n"]
    for _ in range(12):
        base = words(rng.choice([3, 12, 60, 150]))
        out.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 12)):
                copy[rng.randrange(len(copy))] = words(1)[0]
            out.append(rng.choice([" ", "  ", "\n"]).join(copy))
    line = " ".join(words(12))
    out += ["\n".join([line] * 9), "\n".join([line, " ".join(words(80)), line]), " ".join(["the"] * 200), " ".join(words(60) + words(5) * 3)]
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for t in texts:
        w = SPACED.findall(_lower(t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    want = [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]
    assert len({w[2] for w in want}) < len(want)
    assert sorted(map(tuple, near_duplicates(_frame(spark, texts)).collect())) == want


def test_text_similar_to_one_member_of_a_large_group(spark):
    """Made-up texts: 1024 differ in ten words that have two forms each; eight more reach 75 % with one of them only."""
    base = [f"word{k}" for k in range(210)]
    texts = [[f"{w}-{i >> k // 10 & 1}" if k % 10 == 5 and k < 100 else w for k, w in enumerate(base)] for i in range(1024)]
    texts += [texts[i][:150] + [f"new{i}-{k}" for k in range(25)] + texts[i][175:] for i in range(100, 900, 100)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in texts]
    for i, x in enumerate(sets[1024:], 1):
        assert [k for k, y in enumerate(sets[:1024]) if 100 * len(x & y) >= 75 * len(x | y)] == [100 * i]
    found = near_duplicates(_frame(spark, [" ".join(w) for w in texts])).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 1032


def test_large_group_of_edited_copies_takes_few_comparisons(spark, monkeypatch):
    """Made-up texts: 600 copies of one text, each with edits of its own, so that many pairs stay below 75 %."""
    rng, compared, pairs = random.Random(3), [], near_duplicates_module._pairs

    def counted(*args):
        found = pairs(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates_module, "_pairs", counted)
    texts = []
    for i in range(600):
        edits = set(rng.sample(range(0, 300, 6), rng.choice([1, 3, 5, 7])))
        texts.append(" ".join(f"new{i}-{k}" if k in edits else f"word{k}" for k in range(300)))
    found = near_duplicates(_frame(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared[1:]) < len(texts) // 4  # the first turn compares each copy with one or a few


def test_benchmark_hits_equal_plain_search(spark, texts):
    items = [("a", texts[11]), ("b", "Ab1 the2"), ("c", None), ("d", ",;"), (None, "one"), ("e", "one"), ("f", " ".join((texts[20] or "").split()[:40]))]
    want = []
    for i, t in enumerate(texts):
        w, hit, found = PLAIN.findall(_lower(t or "")), set(), set()
        for name, item in items:
            v = PLAIN.findall(_lower(item or ""))
            n = min(13, len(v))
            wins = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n and name else set()
            at = [k for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in wins]
            hit |= {k + j for k in at for j in range(n)}
            found |= {name} if at else set()
        want.append((i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    assert sum(x[4] for x in want) > 3
    got = benchmark_hits(_frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, got.collect())) == want


def test_repetition_equals_plain_counts(spark, texts):
    def longest(w, i):
        return max((next((k for k in range(len(w)) if max(i, j) + k >= len(w) or w[i + k] != w[j + k]), 0) for j in range(len(w)) if j != i), default=0)

    want = []
    for i, t in enumerate(texts):
        w, lines = SPACED.findall(t or ""), [x for x in (t or "").split("\n") if SPACED.search(x)]
        reach = [longest(w, k) for k in range(len(w))]
        again = len({k + j for k, r in enumerate(reach) if r >= 3 for j in range(3)})
        covered = len({k + j for k, r in enumerate(reach) if r >= 10 for j in range(r)})
        top = max(reach, default=0)
        failed = len(w) < 50 or 100 * again > 50 * len(w)
        bad = 100 * covered > 20 * len(w) or (top >= 10 and 100 * top > 15 * len(w))
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), again, failed, covered, top, not failed and not bad))
    assert sorted(map(tuple, repetition_rules(_frame(spark, texts)).collect())) == want


def test_empty_tables(spark, texts):
    none, items = _frame(spark, texts).limit(0), spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates(none).count() == repetition_rules(none).count() == benchmark_hits(none, items).count() == 0
    assert benchmark_hits(_frame(spark, texts), items).where("contaminated or n_hit > 0").count() == 0
