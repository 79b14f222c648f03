"""The corpus pipeline from end to end, over documents made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def test_toxic_repeated_and_copied_text_leaves_the_corpus(spark, scratch_dir):
    rng = np.random.default_rng(6)
    words = np.array([a + b + c for a in ("lo", "ti", "ra", "en") for b in ("mo", "sta", "ner", "du", "pi")
                      for c in ("", "s", "ri", "ka")])

    def text(toxic):  # "grobbl" stands for an insult, with an ending of its own each time
        found = list(rng.choice(words, 60))
        for _ in range(3 if toxic else 0):
            found.insert(int(rng.integers(len(found))), "grobbl" + str(rng.choice(words)))
        return " ".join(found)

    passage = text(False)
    toxic = [int(i % 4 == 0) for i in range(300)]
    texts = [text(y) for y in toxic]
    texts[5] = texts[9] = texts[1]  # copies
    texts[6], texts[7] = passage + " " + texts[6], texts[7] + "\n" + passage
    rows = [(i, t, "xx", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(1000, None, None, None), (1001, "", "xx", None), (1002, "word " * 5000, "xx", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOC)
    labels = spark.createDataFrame([(i, 1, y) for i, y in enumerate(toxic)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    kept = docs
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.staged(stage(spark, kept, scratch_dir), name.replace(" ", "-"))
        left[name] = kept.toPandas()
        assert name == "packing" or kept.columns == docs.columns
    ids = {name: set(rows["doc_id"]) for name, rows in left.items()}
    assert sum(i in ids["toxicity"] for i in range(300) if toxic[i]) <= 8
    assert sum(i in ids["toxicity"] for i in range(300) if not toxic[i]) >= 217
    assert len(ids["near duplicates"] & {1, 5, 9}) == 1
    texts_left = " ".join(" ".join(t.split()) for t in left["repeated passages"]["text"] if t)
    assert texts_left.count(passage) == 1
    pieces = left["packing"]
    assert set(pieces["doc_id"]) == ids["source mix"] <= ids["repeated passages"]
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
