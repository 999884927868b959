"""Secrets in made-up texts; every key and password here is invented for the test."""

from __future__ import annotations

import random
import re

from cohortkb.llm.secrets import find_secrets

KEY = "kJ8+sQ2/vR5xW1zB7nM4cT9yL0pG3hFd"
CODE = "def connect(host, port):\n    client = ServiceClient(host, port)\n    return client.session(timeout=30)\n"


def _plain(text: str) -> list[tuple[str, int, int]]:
    """The known forms, straight from their definition."""
    forms = [
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
        ("access", r"(AKIA[A-Z0-9]+)", 0, 20),
        ("hex", r"([0-9a-f]+)", 0, 24),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, form, flags, least) in enumerate(forms) for m in re.finditer(form, text, flags) if len(m[1]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(3)
    return [r.secrets for r in find_secrets(docs).orderBy("doc_id").collect()]


def test_known_forms_equal_their_definition(spark):
    rng = random.Random(4)
    parts = ["password", "Token", "API_KEY", "apikey", " ", " ", ":", "=", "'", '"', "AKIA", "0123456789abcdef", "ABCD", "é", "\n", "x.y", "tokKen=", "ſecret=abcdefgh"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    got = _found(spark, texts)
    assert [[(x.kind, x.start, x.end) for x in row if x.kind != "novel"] for row in got] == [_plain(t) for t in texts]
    assert sum(map(len, map(_plain, texts))) > 100


def test_novel_strings_near_sensitive_words(spark):
    texts = [
        f"{CODE}# bearer {KEY}\n{CODE}",
        f"{CODE}# identifier {KEY}\n{CODE}",  # nothing sensitive near it
        f"{CODE}# credential ServiceClientSessionTimeout30\n{CODE}",  # made of names around it
        f"é é credentials {KEY} and bearer {KEY}",
    ]
    got = [[texts[i][x.start : x.end] for x in row] for i, row in enumerate(_found(spark, texts))]
    assert got == [[KEY], [], [], [KEY, KEY]]


def test_odd_rows(spark):
    assert _found(spark, [None, "", "token=" + "a" * 50000]) == [[], [], _found(spark, ["token=" + "a" * 50000])[0]]
    assert _found(spark, []) == []
