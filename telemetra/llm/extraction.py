"""Main text of web pages: what neither markup nor the rest of the host marks as boilerplate.

Tags tell asides from text first. Then each page is read against its host: a
suffix array over the words of the host's distinct pages brings equal passages
side by side, and what most of the pages repeat is boilerplate and goes. What only
some pages share, such as a quote, stays. A page with an ``article`` or ``main`` element
says itself where its text is, so there only what nearly all pages repeat goes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import staged, text_of
from telemetra.llm.urls import host_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strong sub sup time u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav footer aside button select menu dialog".split())
#: Words of class, id or role that say the same, unless the element holds most of the text.
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies menu navbar navigation newsletter notice popup promo "
                        "related share sidebar social sponsor sponsored".split())
#: Layout names such as with-sidebar tell what is beside an element, not what it is.
_HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_BESIDE = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_]+[a-z]+")
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELLS = frozenset("table caption td th button object".split())
_TABLE = frozenset("table caption thead tbody tfoot tr td th".split())
_P_ENDS = frozenset("address article aside blockquote center details dialog dd dir div dl dt fieldset "
                    "figcaption figure footer form h header hgroup hr li listing main menu nav ol p pre "
                    "search section summary table ul xmp".split())
#: Elements whose end tag may be left out: what their like ends, and where that stops.
_ENDS = {tag: (frozenset(ended.split()), frozenset(bounds.split())) for tags, ended, bounds in (
    ("li", "li", "ul ol menu table td th"), ("dd dt", "dd dt", "dl table td th"),
    ("td th", "td th", "tr table"), ("tr", "tr td th", "table"),
    ("tbody thead tfoot", "tbody thead tfoot tr td th caption", "table"),
    ("option optgroup", "option", "select"), ("h", "h", "table td th section article div"),
    ("a", "a", "table td th")) for tag in tags.split()}


def _aside_names(attributes: str) -> frozenset[str]:
    """The words by which an element's class, id or role calls it an aside."""
    names = _HUMP.sub("-", " ".join(part for found in _NAMES.findall(attributes) for part in found)).lower()
    return ASIDE_NAMES.intersection(re.split(r"[^a-z]+", _BESIDE.sub(" ", names)))


HIDDEN = -1


class _Open(NamedTuple):
    """An open element, and where text in it stands."""

    tag: str
    aside: int = 0  # the innermost possible aside; 0 is the page, HIDDEN never holds main text
    article: int = -1  # the possible aside in which the innermost article began
    main: bool = False  # in an article or main element
    fixed: bool = False  # an article or main that only its own end tag ends


class _Stack(list[_Open]):
    """The open elements, and for each tag where it is open; no step takes longer on a deep page."""

    def __init__(self) -> None:
        super().__init__([_Open("body")])
        self.places: dict[str, list[int]] = defaultdict(list)

    def open(self, element: _Open) -> None:
        for tag in (element.tag, "fixed") if element.fixed else (element.tag,):
            self.places[tag].append(len(self))
        self.append(element)

    def cut(self, at: int) -> None:
        """Close the element at ``at`` and all within it."""
        for element in self[at:]:
            for tag in (element.tag, "fixed") if element.fixed else (element.tag,):
                self.places[tag].pop()
        del self[at:]

    def last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of ``tags`` is; 0 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def end(self, ended: frozenset[str], bounds: frozenset[str]) -> None:
        """Close the outermost element of ``ended`` that no element of ``bounds`` shields."""
        shield = self.last((*bounds, "fixed"))
        found = [places[at] for places in map(self.places.__getitem__, ended)
                 if (at := bisect_right(places, shield)) < len(places)]
        if found:
            self.cut(min(found))

    def close(self, tag: str) -> None:
        """Apply an end tag; one that fits no open element changes nothing."""
        at = self.last((tag,))
        shields = () if tag in ("article", "main") else ("fixed",)
        if at and self.last((*shields, *(() if tag in _TABLE else ("td", "th")))) <= at:
            self.cut(at)


def _kept_asides(pieces: list[tuple[str, _Open]], asides: list[tuple[int, bool, bool]]) -> list[bool]:
    """Which possible asides hold the text itself: those with most of it, and those around ``main``.

    If an article stands outside one, articles in it are comments or teasers
    and don't count. Within a main element or an article only what holds all text of
    articles can be more than an aside, however long it is.
    """
    held, own, articles, in_main = ([0] * len(asides) for _ in range(4))
    for text, where in pieces:
        size = len(text.strip())
        held[where.aside] += size
        own[where.aside] += size
        in_main[where.aside] += size * where.main
        if where.article >= 0:
            own[where.article] -= size
            articles[where.aside] += size
    for at in range(len(asides) - 1, 0, -1):
        for sums in (held, own, articles, in_main):
            sums[asides[at][0]] += sums[at]
    kept = [True]
    for at, (outer, main, around) in enumerate(asides[1:], 1):
        text = own[at] if articles[at] < articles[0] else (in_main if main else held)[at]
        whole = not main or 0 < articles[at] == articles[0]
        kept.append(kept[outer] and (around or whole and 2 * text > (in_main if main else held)[0]))
    return kept


def main_text(html: str) -> str:
    """The blocks of a page's main element, or else of all of it, without asides.

    Elements whose end tag is left out end where HTML says. Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by one space.
    """
    pieces: list[tuple[str, _Open]] = []
    asides = [(0, False, False)]  # the one around it, whether in a main element, whether around one
    stack = _Stack()
    at = 0
    for mark in _MARKUP.finditer(html):
        now = stack[-1]
        if now.aside != HIDDEN and mark.start() > at:
            pieces.append((html[at:mark.start()], now))
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((" ", stack[0]))
        if tag in VOID and tag != "hr" or tag in ("html", "head", "body"):
            continue
        if len(tag) == 2 and tag[0] == "h" and tag[1].isdigit():
            tag = "h"
        if mark[2]:
            stack.close(tag)
            continue
        if tag in _P_ENDS:
            stack.end(frozenset("p"), _CELLS)
        if tag in _ENDS:
            stack.end(*_ENDS[tag])
        if tag == "hr":
            continue
        now = stack[-1]
        aside, article, main = now.aside, now.article, now.main
        if aside != HIDDEN:
            sectioning = tag in ("article", "main")
            names = _aside_names(mark[4])
            if tag in ASIDE or tag == "header" and not main or main and not names.isdisjoint(("comment", "comments")):
                aside = HIDDEN
            elif (tag == "form" or names) and (not sectioning or tag == "article" and aside):
                asides.append((aside, main, False))
                aside = len(asides) - 1
            elif sectioning:
                main = True
            if tag == "article":
                article = now.aside
            elif tag == "main":
                around = aside
                while around and not asides[around][2]:
                    asides[around] = (*asides[around][:2], True)
                    around = asides[around][0]
        if tag not in INLINE or aside:
            stack.open(_Open(tag, aside, article, main, tag in ("article", "main") and not aside))
    if stack[-1].aside != HIDDEN:
        pieces.append((html[at:], stack[-1]))
    if len(asides) > 1:
        kept = _kept_asides(pieces, asides)
        pieces = [(text, where) for text, where in pieces if kept[where.aside]]
    if any(where.main and not text.isspace() for text, where in pieces):
        pieces = [(text, where) for text, where in pieces if where.main or text == " "]
    return " ".join(unescape("".join(text for text, _ in pieces)).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch["html"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["marked"], texts],
                                         names=["page_id", "url", "marked", "text"])


#: Characters of a host's pages whose suffixes are sorted together.
TOGETHER = 1 << 22
#: Over which share of a host's distinct pages must repeat a passage, and how many pages
#: there must be: without and with an element that marks the main text.
SHARES, PAGES = {False: 0.5, True: 0.9}, {False: 2, True: 10}


def suffix_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """The rank of the suffix at each place, by its first ``depth`` words; equal ones share a rank.

    Ranks by some words give those by up to twice as many, as a suffix goes on
    with another one. ``words`` are numbers from 0.
    """
    ranks, known = words.astype(np.int64) + 1, 1
    while known < depth:
        step = min(known, depth - known)
        following = np.append(ranks[step:], np.zeros(min(step, len(ranks)), np.int64))
        ranks = np.unique(ranks * (ranks.max(initial=0) + 1) + following, return_inverse=True)[1] + 1
        known += step
    return ranks


def repeated_runs(texts: list[str], run: int, share: float) -> list[str]:
    """The runs of ``run`` words that over ``share`` of the texts hold."""
    split = [text.split(" ") for text in texts]
    words = pa.array([word for text in split for word in text], pa.string())
    page = np.repeat(np.arange(len(split)), [len(text) for text in split])
    ranks = suffix_ranks(words.dictionary_encode().indices.to_numpy(), run)
    starts = np.flatnonzero(page[:max(0, len(page) - run + 1)] == page[run - 1:])
    array = starts[np.lexsort((page[starts], ranks[starts]))]  # the suffix array, without ends of pages
    new = np.diff(ranks[array], prepend=-1) != 0
    first = np.flatnonzero(new)
    pages = np.add.reduceat(new | (np.diff(page[array], prepend=-1) != 0), first, dtype=np.int64) if len(first) else first
    return [" ".join(words[at:at + run].to_pylist()) for at in array[first[pages > share * len(texts)]].tolist()]


def boilerplate(pages: DataFrame, run: int) -> DataFrame:
    """(host, marked, runs): the runs of words that most distinct pages of a host repeat.

    Copies of a page are one page, and pages without a host have no others to
    be read against. A large host is dealt out in parts. What most of its pages
    hold, most pages of some part hold too, so only such runs are counted over all parts.
    """
    keys = ["host", "marked"]
    pages = pages.where(F.col("host") != "").select(*keys, "text")
    # small tables are staged, as Spark then knows their size and need not shuffle pages to join them
    parts = staged(pages.groupBy(*keys).agg(
        F.ceil(F.sum(F.char_length("text")) / TOGETHER).alias("parts"),
        F.count("*").alias("rows")).where("rows > 1 AND parts > 0").drop("rows"), "host-parts")
    dealt = (pages.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("text"), "parts"))
             .repartition(*keys, "part"))  # or else a large host would stay together

    def find(key: tuple, table: pa.Table) -> pa.Table:
        host, marked = key[0].as_py(), key[1].as_py()
        texts = table["text"].unique().to_pylist()
        runs = repeated_runs(texts, run, SHARES[marked]) if len(texts) > 1 or key[2].as_py() > 1 else []
        return pa.table({"host": [host], "marked": [marked], "pages": [len(texts)],
                         "runs": pa.array([runs], pa.list_(pa.string()))})

    found = staged(dealt.groupBy(*keys, "parts", "part").applyInArrow(
        find, "host string, marked boolean, pages long, runs array<string>"), "repeated-runs")
    enough = F.when(F.col("marked"), PAGES[True]).otherwise(PAGES[False])
    likely = staged(found.groupBy(*keys).agg(F.sum("pages").alias("of"), F.array_distinct(
        F.flatten(F.collect_list("runs"))).alias("runs")).where((F.size("runs") > 0) & (F.col("of") >= enough)), "likely-runs")
    words = F.split("text", " ")
    own = F.transform(F.sequence(F.lit(1), F.size(words) - run + 1), lambda at: F.array_join(F.slice(words, at, run), " "))
    counts = (pages.join(likely, keys).where(F.size(words) >= run).dropDuplicates([*keys, "text"])
              .select(*keys, "of", F.explode(F.array_intersect(own, "runs")).alias("run"))
              .groupBy(*keys, "run").agg(F.count("*").alias("n"), F.first("of").alias("of")))
    share = F.when(F.col("marked"), SHARES[True]).otherwise(SHARES[False])
    return counts.where(F.col("n") > F.col("of") * share).groupBy(*keys).agg(F.collect_list("run").alias("runs"))


def without_runs(text: str, runs: set[str], run: int) -> str:
    """The text without the words that any of ``runs`` covers."""
    words, kept, covered = text.split(" "), [], 0
    for at, word in enumerate(words):
        if " ".join(words[at:at + run]) in runs:
            covered = at + run
        if at >= covered:
            kept.append(word)
    return " ".join(kept)


def extract_pages(pages: DataFrame, run: int = 10) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Null html counts as empty, and a page without main text has an empty one.
    Repeated rows stay; other columns are left out.
    """
    pages = pages.select("page_id", "url", text_of("html").alias("html"))
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    marked = F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    texts = staged(pages.withColumn("marked", marked).mapInArrow(_extract, f"{kinds}, marked boolean, text string")
                   .withColumn("host", host_of(F.col("url"))), "page-texts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [without_runs(text, set(runs), run) if runs else text
                   for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(cut, pa.string())],
                                             names=["page_id", "url", "text"])

    judged = (texts.join(staged(boilerplate(texts, run), "boilerplate"), ["host", "marked"], "left")
              .select("page_id", "url", "text", "runs"))
    return judged.mapInArrow(clean, f"{kinds}, text string").withColumn("n_chars", F.char_length("text").cast("long"))
