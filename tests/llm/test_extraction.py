"""Main text of pages made up for the test: asides, left-out end tags, shared passages."""

from __future__ import annotations

import random

import pytest

from telemetra.llm import extraction
from telemetra.llm.extraction import extract_pages, main_text, repeated_runs

TEXT = "What the page is about takes up most of it, as it does on ordinary pages."
COMMENTS = "<article class='comment'>Nice one, thanks for it!</article>" * 9


@pytest.mark.parametrize("page, text", [
    (f"<body class='no-sidebar'><p>{TEXT}</p></body>", TEXT),
    (f"<div class='with-sidebar'><p>{TEXT}</p><div class='sidebar'>Side</div></div>", TEXT),
    (f"<div class='notice'><p>{TEXT}</p><div class='sidebar'>Side</div></div>", TEXT),
    (f"<form id='page'><p>{TEXT}</p></form>", TEXT),
    (f"<article><p class='notice'>Note<p>{TEXT}<p>End</article>", f"{TEXT} End"),
    (f"<article>{TEXT}<ul><li class='share'>Share<li>One<li>Two</ul></article>", f"{TEXT} One Two"),
    (f"<main><article>{TEXT}</article><section class='comments'>{COMMENTS}</section></main>", TEXT),
    (f"<article>{TEXT}<section class='comments'>{COMMENTS}</section>End</article>", f"{TEXT} End"),
    (f"<div>{TEXT}</div><section class='comments'>{COMMENTS}</section>", TEXT),
    (f"<aside><article>Teaser</article></aside><p>{TEXT}</p>", TEXT),
    (f"<article>Short.<div id='userComments'>{COMMENTS}</div></article>", "Short."),
    (f"<main>Short.<section class='comments'>{COMMENTS}</section></main>", "Short."),
    (f"<article>Short.<div class='cookie-notice'>{TEXT}</div></article>", "Short."),
    (f"<article>Short.<form>{TEXT}</form>End</article>", "Short. End"),
    (f"<article>Short.<div class='adBox'>{TEXT}</div></article>", "Short."),
    (f"<main><div class='share-page'><article>{TEXT}</article></div></main>", TEXT),
    (f"<article><header><h1>Title</h1></header>{TEXT}</article>", f"Title {TEXT}"),
    (f"<p title=it's>{TEXT}</p><p \">One</p><p alt='a > b'>Two's</p><p>\"Three\"</p>", f"{TEXT} One Two's \"Three\""),
    ("<div>" * 600 + f"<nav>Menu</nav>{TEXT}", TEXT),
])
def test_only_asides_are_left_out(page, text):
    assert main_text(page) == text


def test_a_page_that_closes_nothing_is_read_to_its_end():
    assert main_text("<div><b class='ad'>" * 20_000 + TEXT).endswith(TEXT)
    assert main_text("<td><i class='ad'>" * 20_000 + "</p></div>" * 20_000 + TEXT).endswith(TEXT)


def test_only_what_most_pages_of_a_host_share_is_boilerplate(spark):
    frame = "these words stand around the text on each page of this host"
    quote = "a passage that two of the pages quote and that is text on both of them"
    texts = [f"p{i} says" + f" {quote}" * (i < 2) for i in range(6)]
    rows = [(i, f"http://h.com/{i}", f"<div>{frame}</div><p>{text}</p>") for i, text in enumerate(texts)]
    rows += [(i, None, f"<p>{quote} {i}</p>") for i in (10, 11)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        **dict(enumerate(texts)), 10: f"{quote} 10", 11: f"{quote} 11"}


@pytest.mark.parametrize("together", [extraction.TOGETHER, 300])
def test_a_passage_that_nearly_all_articles_of_a_host_repeat_is_boilerplate(spark, monkeypatch, together):
    monkeypatch.setattr(extraction, "TOGETHER", together)
    notice = "read more of this and of much else in our weekly letter"
    quote = "a passage that most of the articles quote and that is text on all of them"
    texts = [f"p{i} says" + f" {quote}" * (i < 9) for i in range(12)]
    rows = [(i, f"http://h.com/{i}", f"<article><p>{text}</p><p>{notice}</p></article>") for i, text in enumerate(texts)]
    rows += [(20 + i, f"http://small.com/{i}", f"<article>{i} {notice}</article>") for i in range(3)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        **dict(enumerate(texts)), **{20 + i: f"{i} {notice}" for i in range(3)}}


def test_repeated_runs_equal_those_of_a_plain_count():
    draw = random.Random(5)
    for run in (1, 2, 3, 5, 7):
        texts = [" ".join(draw.choices("abc", k=draw.randint(1, 60))) for _ in range(8)]
        runs = [{" ".join(words[i:i + run]) for i in range(len(words) - run + 1)} for words in map(str.split, texts)]
        assert sorted(repeated_runs(texts, run, 0.5)) == sorted(
            found for found in set().union(*runs) if sum(found in own for own in runs) > 4)
