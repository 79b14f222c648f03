"""Operators with Python tasks against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm import (
    components, extraction, neighbours, packing, simhash, substrings, toxicity)

DOC = "doc_id long, text string, lang string"


def _docs(spark):
    """Texts made up for the test: copies, near copies, shared passages, runs, odd rows."""
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(500)])
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 200, 40)]
    passage = " ".join(words[:30])
    texts += [texts[0], texts[1] + " end", texts[2] + "\n\n" + passage, passage + "  " + texts[3],
              "the " * 40, "the " * 25 + "end", None, "", " \t", "short", "short <|endoftext|> \x1c x"]
    return spark.createDataFrame([(i * 7, t, "xx") for i, t in enumerate(texts)], DOC)


def test_repeated_passages_equal_brute_force(spark):
    docs = _docs(spark)
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    first: dict[tuple[str, ...], int] = {}
    for row in docs.orderBy("doc_id").collect():
        words = (row.text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), row.doc_id) < row.doc_id:
                gone[at:at + 13] = [True] * 13
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        mine = got[row.doc_id]
        assert (mine.n_words, mine.n_removed) == (len(words), sum(gone))
        assert mine.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert b" ".join(mine.text.encode().split()) == kept
        assert sum(gone) or mine.text == (row.text or "")
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_rows_with_one_doc_id_are_cut_apart(spark):
    """Rows made up for the test: a long and a short text under one doc_id, each after an earlier copy."""
    passage = " ".join(f"p{i}" for i in range(20))
    long = " ".join(f"q{i}" for i in range(200)) + " " + passage
    rows = [(1, passage, ""), (2, long, ""), (2, "a " + passage, ""), (2, "short", ""), (2, None, "")]
    got = substrings.remove_repeats(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.n_words, r.n_removed) for r in got) == [(0, 0), (1, 0), (20, 0), (21, 20), (220, 20)]


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [int(x) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            for x, n in zip(np.repeat(base, 4), rng.integers(0, 7, 240))]
    crowd = [int(base[0]) ^ (1 << i) for i in range(40)]  # longer than a short posting list
    prints = sorted({int(x) for x in (*base, *near, *crowd)})
    table = spark.createDataFrame([(i, int(np.uint64(x).astype(np.int64))) for i, x in enumerate(prints)],
                                  "id long, fingerprint long")
    got = {r.node: r.component for r in components.components(simhash.near_links(table)).collect()}
    values, label = np.array(prints, np.uint64), np.arange(len(prints))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    while True:
        least = np.where(close, label, len(label)).min(axis=1)
        if (least == label).all():
            break
        label = least
    assert [got.get(i, i) for i in range(len(prints))] == label.tolist()


def test_fingerprints_equal_a_vote_of_all_shingles(spark):
    docs = _docs(spark)
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.near_duplicates(docs).collect()}
    for row in docs.collect():
        words = "".join(c.lower() if c.isascii() else c for c in row.text or "").encode().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        votes = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
        assert got[row.doc_id] == sum(1 << bit for bit, n in enumerate(votes) if 2 * n > len(hashes))


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark).union(spark.createDataFrame([(None, "no id", "xx"), (0, "again", "xx")], DOC))
    kept = simhash.deduplicate(docs)
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert kept.columns == docs.columns and None in ids and 40 * 7 not in ids
    assert ids.count(0) == 2 and "again" in {r.text for r in rows}  # two texts with one doc_id
    assert simhash.deduplicate(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.components(links).collect()} == {0}
    assert components.components(links.limit(0)).count() == 0


def test_packing_keeps_every_token_once(spark):
    path, docs = packing.vocabulary_path(), _docs(spark)
    pieces = packing.pack_documents(docs, path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        own = pieces[pieces.doc_id == row.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes())
                                          for s, n in zip(own.start, own.length)]
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - placed.obj.length).equals(placed.obj.offset)
    assert placed.length.sum().max() <= 64


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 5, 5, 3, 3, 4])
    bins = np.array([0, 1, 1, 2, 2, 3, 3])  # 30 tokens in four bins of 10
    fill = np.bincount(packing.empty_bins(lengths, bins, 10), lengths)
    assert fill.max() <= 10 and fill.sum() == 30 and np.count_nonzero(fill) == 3


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((600, 16))
    data[100:130] = data[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1100, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    right = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        distances = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        right += len({*np.lexsort((np.arange(600), distances))[:10]} & {*found.vec_id})
        assert np.allclose(found.score, distances[found.vec_id], rtol=0, atol=1e-12)
    assert right >= 0.9 * 300 and got.query_id.nunique() == 30


def test_vectors_of_any_size_are_searched(spark):
    rows = [(i, [i * size, size]) for size in (1e-170, 1e-300, 1e200) for i in range(3)]
    for at in range(0, 9, 3):
        table = spark.createDataFrame(rows[at:at + 3], "vec_id long, embedding array<double>")
        assert neighbours.nearest(table, F.col("vec_id") == 0).count() == 2


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<body><nav>Menu</nav><header>Top</header><article class='post'><h1>A &amp; B</h1><p>One<b> two</b>"
            "<br>three <script>'</p>'</script><div class='ad'>Buy</div><aside>Side</aside></p>"
            "<div id=comments>Nice</div>last</article><footer>Foot</footer></body>")
    assert extraction.main_text(page) == "A & B One two three last"
    shared = "shared words of the host that come back on each of its pages"
    rows = [(i, f"http://h.com/{i}", f"<div>{shared}</div><p>{name} text</p>")
            for i, name in enumerate(("first", "second"))] + [(2, None, None), (3, "http://h.com/", page)]
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        0: "first text", 1: "second text", 2: "", 3: "A & B One two three last"}


def test_toxic_documents_are_told_from_others(spark):
    rng = np.random.default_rng(4)
    words = np.array([a + b for a in ("lo", "ti", "ra", "en") for b in ("mo", "sta", "ner", "du", "pi")])

    def text(toxic):  # "grobbl" stands for an insult, with an ending of its own each time
        found = list(rng.choice(words, rng.integers(5, 120)))
        for _ in range(1 + len(found) // 40 if toxic else 0):
            found.insert(int(rng.integers(len(found))), "grobbl" + str(rng.choice(words)))
        return " ".join(found)

    labels = [int(i % 4 == 0) for i in range(400)]
    network = toxicity.train([text(y) for y in labels], labels)
    rows = [(i, text(y), None) for i, y in enumerate(labels[:100])] + [(1000, None, None), (1001, "", None)]
    scores = toxicity.score_texts(spark.createDataFrame(rows, DOC), network, "doc_id").collect()
    right = sum((r.score >= 0.7) == bool(labels[r.doc_id]) for r in scores if r.doc_id < 1000)
    assert right >= 90 and all(0 <= r.score < 0.7 for r in scores if r.doc_id >= 1000)
