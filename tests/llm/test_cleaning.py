"""Repeated lines and passages against plain Python; languages, toxic words and pages on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cohortkb.llm import shared_keys, toxicity
from cohortkb.llm.languages import identify_languages
from cohortkb.llm.lines import remove_repeated_lines
from cohortkb.llm.main_text import extract_main_text, main_text
from cohortkb.llm.substrings import remove_repeated_passages
from cohortkb.llm.toxicity import toxic_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented texts whose lines come again, unchanged or with a word replaced, added or left out."""
    rng = random.Random(3)
    words = lambda n: [rng.choice(["a", "é", "bb", "c,", "D"]) + str(rng.randrange(9)) for _ in range(n)]
    lines = [words(rng.choice([1, 4, 8, 9, 12, 40])) for _ in range(25)]
    out: list[str | None] = [None, "", "\n \n"]
    for _ in range(30):
        rows = []
        for line in rng.sample(lines, 6):
            line, at = list(line), rng.randrange(len(line))
            line[at : at + rng.choice([0, 1, 1])] = rng.choice([[], words(1), line[at : at + 1]])
            rows.append(rng.choice([" ", "  "]).join(line))
        out.append("\n".join(rows))
    return out


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, slice string, line int").repartition(3)


def _one_edit(a: tuple, b: tuple) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_lines_equal_plain_search(spark):
    texts, seen, want = _texts(), [], []
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n") if text is not None else []:
            w = tuple(WORD.findall(line))
            if not w or not any(w == x or min(len(w), len(x)) >= 8 and _one_edit(w, x) for x in seen):
                kept.append(line)
            seen += [w] if w else []
        n = text.count("\n") + 1 if text is not None else 0
        want.append((i, n, n - len(kept), "\n".join(kept) if text is not None else None))
    assert sum(x[2] for x in want) > 50
    assert sorted(map(tuple, remove_repeated_lines(_frame(spark, texts)).collect())) == want


def test_passages_equal_plain_search(spark):
    texts, size = _texts(), 9
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[k : k + size]) for w in words for k in range(len(w) - size + 1))
    want = []
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k : k + size])] > 1 for j in range(size)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sum(x[2] for x in want) > 50
    assert sorted(map(tuple, remove_repeated_passages(_frame(spark, texts), size).collect())) == want


def test_key_buckets_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "SLICE_BYTES", 100)
    assert shared_keys.dealt(_frame(spark, ["x" * 1000] * 40))[1] == 100
    test_lines_equal_plain_search(spark)
    test_passages_equal_plain_search(spark)


def test_languages_and_toxic_words(spark):
    english, german = "the cat and the other thing with that", "der Hund und die andere Sache mit einem"
    labelled = spark.createDataFrame([(f"{english} {i}", "en") for i in range(20)] + [(f"{german} {i}", "de") for i in range(20)], "text string, lang string")
    docs = _frame(spark, [english, german, None, "12 !?", f"{english} " * 9 + f"{german} " * 6])
    got = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "en"]
    assert {x.lang for x in got[4].languages} == {"en", "de"} and got[2].score == 0
    rude = spark.createDataFrame([(f"{english} {i}", 0) for i in range(40)] + [(f"{english} blockhead {i}", 1) for i in range(40)], "text string, toxic int")
    got = {r.doc_id: r for r in toxic_spans(_frame(spark, [english, None, "", f"{english} blockhead"]), rude).collect()}
    assert [got[i].score >= 0.3 for i in range(4)] == [False, False, False, True]
    assert [tuple(x) for x in got[3].spans] == [(len(english) + 1, len(english) + 10)]


def test_weak_votes_count_together(spark, monkeypatch):
    model = toxicity.Model(np.full(toxicity.CODES, 0.09), np.full(1, -1.0), np.zeros((2, 2)))
    monkeypatch.setattr(toxicity, "fit", lambda sample: model)
    labelled = spark.createDataFrame([], "text string, toxic int")
    assert abs(toxic_spans(_frame(spark, ["word"]), labelled).first().score - 1 / (1 + np.exp(0.64))) < 1e-4


def test_article_of_a_page(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>First  text,\n with <b>bold</b> words, and more.<p>Second.</article><div id=comments><p>I, too, agree, fully, with this.</div><footer>(c)</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p>")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "A & B\nFirst text, with bold words, and more.\nSecond.", 2: "", 3: ""}


def test_article_is_kept_whole():
    long = "A long text, with commas, and more words than all others. " * 9
    page = f"<body><div class=menu>Home</div><article><h1>T</h1><p>Intro.</p><div><div><p>{long}</p></div></div><h4>More</h4><ul><li>One</li></ul><div>End</div></article><p>Out"
    assert main_text(page).split("\n") == ["T", "Intro.", long.strip(), "More", "One", "End"]
    page = f"<body><div><h2>T</h2><div><p>Intro.</div><div><div><p>{long}</div></div><blockquote>Said</blockquote><ul><li><a href=x>Other page</a></ul></div>"
    assert main_text(page).split("\n") == ["T", "Intro.", long.strip(), "Said"]


def test_article_text_under_names_like_furniture():
    long = "A long text, with commas, and more words than all others. " * 9
    kept = (
        '<h2 class="section-header">Prices</h2><p class="share-price">Up by 3.</p><div class="social-history">Lives alone.</div>'
        '<section id="related-work"><p>Others did.</p></section><h3>Sources</h3><ul><li><a href=x>First source</a></li><li><a href=y>Second</a></li></ul>'
    )
    gone = "".join(f'<div class="{x}">Gone</div>' for x in ("share", "ad", "share-buttons", "comments-area", "related posts", "newsletter-signup"))
    want = ["T", long.strip(), "Prices", "Up by 3.", "Lives alone.", "Others did.", "Sources", "First source", "Second"]
    for element in ("article", "main"):
        assert main_text(f"<nav>Menu</nav><{element}><h1>T</h1><p>{long}</p>{kept}{gone}</{element}><div class='site-header'>Site</div>").split("\n") == want


def test_furniture_ends_where_its_element_does():
    long = "A long text, with commas, and more words. " * 9
    assert main_text(f"<article><p class=notice>Note<p>{long}<ul><li class=share>Share<li>Point</ul>").split("\n") == [long.strip(), "Point"]
    for around in ("div class='page no-sidebar'", "div class='page sidebar'", "form", "head"):
        assert main_text(f"<{around}><h1>T</h1><p>{long}</p><div class=ad>Buy</div>").split("\n") == ["T", long.strip()]
    assert main_text(f"<h1>T</h1><p>Short, but the article.</p><div id=comments><p>{long}</p></div>").split("\n") == ["T", "Short, but the article."]


def test_empty_tables(spark):
    none = _frame(spark, [None]).limit(0)
    labelled = spark.createDataFrame([], "text string, lang string, toxic int")
    for found in (remove_repeated_lines(none), remove_repeated_passages(none), identify_languages(none, labelled), toxic_spans(none, labelled)):
        assert found.count() == 0
    assert identify_languages(_frame(spark, ["a"]), labelled).first().lang_pred == "und"
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
