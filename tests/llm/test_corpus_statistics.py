"""Collocations, source divergence and host-level quality rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemetra.llm import collocations, divergence, frequent, quality

DOC = "doc_id long, text string, lang string, source string, n long, rank string"


def _docs(spark, count=300):
    """Texts made up for the test, with hot words, runs, copies, odd characters and nulls."""
    rng = np.random.default_rng(5)
    words = np.array(["a", "A", "the", "The", "ÄB", "äb", "x-y", "1a", "é", "no\x1cbreak", "of"] +
                     [f"w{chr(97 + i)}" for i in range(12)])
    ends = np.array([" ", "  ", "\t", ", ", "\n", "! "])
    texts = []
    for _ in range(count):
        n = int(rng.integers(0, 60))
        picked = words[np.minimum(rng.geometric(0.15, n) - 1, len(words) - 1)]
        texts.append("".join(w + e for w, e in zip(picked, ends[rng.choice(6, n, p=[.8, .04, .04, .04, .04, .04])])))
    texts += ["the " * 80, "the the. " * 30, texts[0], None, "", " \n", "...", "w" * 5000] + [texts[1]] * 20
    langs, sources = ("en", "de", "", None), ("s1", "s2", "s3", "", None, "é")
    rows = [(i // 2, t, langs[min(int(rng.geometric(0.6)) - 1, 3)], sources[int(rng.integers(6))], 7, "own")
            for i, t in enumerate(texts)]
    rows += [(None, None, "xx", "only"), (None, "", "yy", "b"), (None, "...", "yy", "a")]
    return spark.createDataFrame([r if len(r) == 6 else (*r, None, None) for r in rows], DOC)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _brute_collocations(rows, least, longest, top, within):
    count, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(row.text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        held = Counter()
        for phrase, n in f.items():
            if n >= least and len(phrase) > 2:
                for inner in {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}:
                    held[inner] = max(held[inner], n)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * held[phrase] < within * a:
                score, k = min((1000 * a * total[lang] // (f[phrase[:k]] * f[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, within, bits", [(8, 100, 1 << 28), (3, 60, 1 << 16), (10 ** 6, 100, 1 << 16)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, within, bits):
    monkeypatch.setattr(frequent, "MOST_BITS", bits)
    docs = _docs(spark)
    got = collocations.collocations(docs, least=least, top=40, within=within)
    expected = _brute_collocations(docs.collect(), least, 5, 40, within)
    assert bool(expected) == (least < 100)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_a_filter_that_lets_all_pass_changes_no_count(spark, monkeypatch):
    monkeypatch.setattr(frequent.Frequent, "passes", lambda self, names: np.ones(len(names), bool))
    docs = _docs(spark, 60)
    got = collocations.collocations(docs, least=5, top=100)
    assert sorted(tuple(r) for r in got.collect()) == _brute_collocations(docs.collect(), 5, 5, 100, 100)


def _brute_audit(rows, least, top):
    n, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", _lower(row.text))
        groups[lang].add(source)
        n[lang, source].update(found)
        in_docs[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, d in in_docs[lang].items() if d >= least]

        def shares(names):
            total = sum(n[lang, s][t] for s in names for t in kept)
            return {t: 1 + 10 ** 9 * (sum(n[lang, s][t] for s in names) + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources - {s})
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if n[lang, s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", terms))
                    for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits, cells", [(64, 1 << 20), (3, 40)])
def test_source_audit_equals_brute_force_even_if_digests_collide(spark, monkeypatch, bits, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    docs = _docs(spark)
    got = divergence.audit(docs, least_docs=12, top=6, bits=bits)
    expected = _brute_audit(docs.collect(), 12, 6)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_measures_equal_a_plain_count(spark):
    docs = _docs(spark)
    odd = [(1000 + i, t, None, None, None, None) for i, t in enumerate(
        ["a b c d e", "a b c d e a b c d e", "x\nx\n\n \n \nx ", "#*$%&|<> é", "a a a a a a"])]
    docs = docs.union(spark.createDataFrame(odd, DOC))
    expected = []
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        expected.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")),
                         len(lines), len(lines) - len(set(lines)), len(again)))
    got = quality.measures(docs).drop("host").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_a_hosts_record_decides_about_its_doubtful_documents(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    doubtful = clean.replace(" ", "| ")
    rows = [(i, doubtful if i % 2 else clean, "bad") for i in range(60)]
    rows += [(100 + i, clean if i else doubtful, "good") for i in range(400)]
    rows += [(600, doubtful, "new"), (601, clean, None), (602, "too short", "good"), (603, None, "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge(docs, bad=0.2).collect()}
    assert len(got) == len(rows)
    assert not any(got[i].kept for i in range(1, 60, 2)) and all(got[i].kept for i in range(0, 60, 2))
    assert all(got[100 + i].kept for i in range(400)) and got[601].kept
    assert got[602].base_failed and got[603].base_failed and not got[603].kept
    rates = {r.host: r for r in quality.host_rates(quality.measures(docs)).where("rule = 'symbols'").collect()}
    assert 0.4 < rates["bad"].rate < 0.5 and rates["good"].rate < 0.01 and 0.05 < rates["new"].rate < 0.9


def test_equal_hosts_share_one_rate(spark):
    rows = [(i, "word " + "| " * (i % 2), f"h{i // 10}") for i in range(100)]
    measured = quality.measures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {round(r.rate, 9) for r in quality.host_rates(measured).where("rule = 'symbols'").collect()} == {0.5}


def test_no_documents_no_results(spark):
    none = _docs(spark, 2).limit(0)
    assert collocations.collocations(none).count() == 0
    assert divergence.audit(none).count() == 0
    assert quality.judge(none).count() == 0
