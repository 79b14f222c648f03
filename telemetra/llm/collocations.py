"""Phrases whose words occur together more often than their parts would by chance.

Set-oriented mining: the occurrences of phrases are a relation of places and
names, written sorted by place. A phrase of one more word is two phrases at
adjacent places that share all but their outer words, so each round merge-joins the
relation with itself, counts the groups, and semi-joins the relation with the
frequent ones before it extends them again. A phrase can only be frequent if
both halves are, so the relation shrinks from round to round.

Names are 64-bit digests, and beyond single words only they and counts are
shuffled. A first count by name alone shows which may be frequent; those are
then counted by the names of both halves, which tell groups apart. The semi-join
asks a Bloom filter of bounded size: what it lets pass wrongly is counted and
found to be rare, so results are exact at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.columns import mix, slices, staged, text_of
from telemetra.llm.frequent import Frequent

#: Bytes of text read together, and occurrences joined together in a task. Words as Python
#: objects take many times their text's memory, in a worker process for each core.
TOGETHER, JOINED = 1 << 21, 1 << 18
#: Seed of Spark's own hash function.
SEED = 42
#: A-Z to a-z, and what ends a piece to line feeds.
_PIECES = bytes(0x0A if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()

Batches = Iterator[pa.RecordBatch]


def pieces(text: bytes) -> list[list[bytes]]:
    """The words of each piece of a UTF-8 text; phrases don't cross pieces."""
    return [piece.split() for piece in text.translate(_PIECES).split(b"\n")]


class Words:
    """The words of some documents: each one's document, place and kind."""

    def __init__(self, part: pa.RecordBatch) -> None:
        docs = [pieces(text.as_buffer().to_pybytes()) for text in part["text"]]
        sizes = np.fromiter((len(piece) for doc in docs for piece in doc), np.int64)
        coded = pa.array(chain.from_iterable(chain.from_iterable(docs)), pa.binary()).dictionary_encode()
        piece = np.repeat(np.arange(len(sizes)), sizes)
        self.doc = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])[piece]
        self.place = np.arange(len(piece)) + piece  # a place stays free after each piece
        langs = part["lang"].dictionary_encode()
        many = max(1, len(coded.dictionary))
        keys = langs.indices.to_numpy().astype(np.int64)[self.doc] * many + coded.indices.to_numpy()
        kinds = pa.array(keys).dictionary_encode()
        self.kind, self.kinds = kinds.indices.to_numpy(), kinds.dictionary.to_numpy()
        self.langs = langs.dictionary.take(pa.array(self.kinds // many))
        self.words = coded.dictionary.take(pa.array(self.kinds % many))

    def names(self) -> np.ndarray:
        """The digest of each kind, as Spark's ``xxhash64(lang, word)`` gives it."""
        seeds: dict[str, int] = {}
        langs = (seeds.get(lang) or seeds.setdefault(lang, xxhash.xxh64_intdigest(lang.encode(), SEED))
                 for lang in self.langs.to_pylist())
        return np.fromiter(map(xxhash.xxh64_intdigest, self.words.to_pylist(), langs), np.uint64, len(self.kinds))


def _count_words(batches: Batches) -> Batches:
    for part in (part for batch in batches for part in slices(batch, TOGETHER)):
        words = Words(part)
        yield pa.RecordBatch.from_arrays([words.langs, words.words, pa.array(np.bincount(
            words.kind, minlength=len(words.kinds)))], names=["lang", "word", "n"])


def _relation(doc: np.ndarray, place: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    """A row per document with its phrases' names, and each one's distance from the place before."""
    sizes = np.bincount(doc)
    ends = pa.array(np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32))
    steps = np.diff(place, prepend=0)
    steps[np.flatnonzero(np.diff(doc, prepend=-1))] = 0  # documents are apart anyway
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(steps.astype(np.int32))),
                                       pa.ListArray.from_arrays(ends, pa.array(names.view(np.int64)))],
                                      names=["steps", "names"])


def _place_words(batches: Batches, frequent: Frequent) -> Batches:
    """The relation of all frequent words."""
    for part in (part for batch in batches for part in slices(batch, TOGETHER)):
        words = Words(part)
        names = words.names()
        kept = frequent.passes(names)[words.kind]
        yield _relation(words.doc[kept], words.place[kept], names[words.kind[kept]])


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Document, place and both names of all phrases at adjacent places."""
    names = batch["names"].flatten().to_numpy().view(np.uint64)
    steps = batch["steps"].flatten().to_numpy()
    doc = np.repeat(np.arange(batch.num_rows), batch["names"].value_lengths().to_numpy())
    left = np.flatnonzero((steps[1:] == 1) & (doc[1:] == doc[:-1]))
    return doc[left], np.cumsum(steps, dtype=np.int64)[left], names[left], names[left + 1]


def _name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + mix(right))


def _count_names(batches: Batches) -> Batches:
    for part in (part for batch in batches for part in slices(batch, JOINED, "names")):
        counts = pa.array(_name(*_joined(part)[2:]).view(np.int64)).value_counts()
        yield pa.RecordBatch.from_arrays(counts.flatten(), names=["name", "n"])


def _count_phrases(batches: Batches, frequent: Frequent) -> Batches:
    for part in (part for batch in batches for part in slices(batch, JOINED, "names")):
        _, _, left, right = _joined(part)
        names = _name(left, right)
        kept = frequent.passes(names)
        table = pa.table({"name": names[kept].view(np.int64), "left": left[kept].view(np.int64),
                          "right": right[kept].view(np.int64)})
        groups = table.group_by(["name", "left", "right"]).aggregate([([], "count_all")])
        yield from groups.select(["name", "left", "right", "count_all"]).rename_columns(
            ["name", "left", "right", "n"]).to_batches()


def _extend(batches: Batches, frequent: Frequent) -> Batches:
    """The relation of phrases of one more word, frequent ones only."""
    for part in (part for batch in batches for part in slices(batch, JOINED, "names")):
        doc, place, left, right = _joined(part)
        names = _name(left, right)
        kept = frequent.passes(names)
        yield _relation(doc[kept], place[kept], names[kept])


def _longer(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their text and the counts of all that they begin and end with."""
    begin = shorter.select(F.col("name").alias("left"), "lang", "phrase", "begins")
    end = shorter.select(F.col("name").alias("right"), "last", "ends")
    return counts.join(begin, "left").join(end, "right").select(
        "name", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
        F.array_append("begins", F.col("n")).alias("begins"), F.array_append("ends", F.col("n")).alias("ends"))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """(lang, total) words per language, and a table of frequent phrases for each length.

    ``begins`` and ``ends`` count what a phrase begins and ends with, by length.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        text_of("text").cast("binary").alias("text"))
    words = staged(texts.mapInArrow(_count_words, "lang string, word binary, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    word = F.col("word").cast("string")
    found = [staged(words.where(F.col("n") >= least).select(
        F.xxhash64("lang", "word").alias("name"), "lang", word.alias("phrase"), word.alias("last"), "n",
        F.array("n").alias("begins"), F.array("n").alias("ends")), "phrases")]
    schema, step = "steps array<int>, names array<long>", partial(_place_words, frequent=Frequent(found[0]))
    relation = texts
    for size in range(2, longest + 1):
        relation = staged(relation.mapInArrow(step, schema), "occurrences")
        likely = (relation.mapInArrow(_count_names, "name long, n long")
                  .groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        frequent = Frequent(staged(likely, "names"))
        if size > 2 and not frequent.any:
            break
        counts = (relation.mapInArrow(partial(_count_phrases, frequent=frequent),
                                      "name long, left long, right long, n long")
                  .groupBy("name", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        found.append(staged(_longer(counts, found[-1]), "phrases"))
        step = partial(_extend, frequent=frequent)
    return words.groupBy("lang").agg(F.sum("n").alias("total")), found


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 within: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Candidates are phrases of 2 to ``longest`` words that occur ``a >= least``
    times. Cut in two, a phrase scores ``1000 * a * n / (l * r)``, rounded down,
    with the counts of both parts and of all words; its lowest cut counts, the
    earliest of equals. A phrase goes if a longer candidate holds it in at
    least ``within`` percent of its occurrences.

    Null texts are empty, a null language is ``und``; repeated rows count each
    time, and other columns take no part.
    """
    totals, found = frequent_phrases(docs, least, longest)
    parts = []
    for size, phrases in enumerate(found[1:], 2):
        cuts = F.array(*(F.struct(
            F.expr(f"(CAST(1000 * n AS DECIMAL(38, 0)) * total) div (CAST(begins[{k - 1}] AS DECIMAL(38, 0))"
                   f" * ends[{size - k - 1}])").alias("score"),
            F.lit(k).alias("k"), F.col("begins")[k - 1].alias("l"), F.col("ends")[size - k - 1].alias("r"))
            for k in range(1, size)))
        if size < len(found):
            around = found[size].select(F.explode(F.array("left", "right")).alias("name"), F.col("n").alias("held"))
            phrases = phrases.join(around.groupBy("name").agg(F.max("held").alias("held")), "name", "left").where(
                F.coalesce(F.col("held") * 100 < F.col("n") * within, F.lit(True)))
        parts.append(phrases.join(totals, "lang").select(
            "lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), F.array_min(cuts).alias("cut")))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
