"""How far the sources of a language differ in their words, and by which words.

Counting words over a corpus moves little more than the words themselves, so
they stay behind: terms are counted per source under 64-bit digests, and only
digests and counts are shuffled. The strings wait in a column of the written
counts, once per task. When it is known which digests are kept, the least and
greatest string of each are looked up there; if these differ, several terms
share the digest, and those few are counted again by their text. The rows of
the report alone are joined back to text.

The distance of two sources is a sum over all kept terms, those that neither
source has included. It is taken in blocks of terms: each task holds a small
table of terms by sources and returns one sum per pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.columns import slices, staged, text_of
from telemetra.llm.frequent import Frequent

#: Bytes of text counted together.
TOGETHER = 1 << 23
#: Cells of a block's table of terms by sources.
CELLS = 1 << 20
#: Shares are whole parts of this, after each term got ``SMOOTHING`` more occurrences.
SCALE, SMOOTHING = 1_000_000_000, 5
#: A-Z to a-z, and all other ASCII characters but letters to spaces.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, all characters beyond ASCII among them."""
    return text.translate(_LETTERS).split()


class Terms:
    """The distinct terms of some documents, with their digests and each document's own."""

    def __init__(self, part: pa.RecordBatch, bits: int) -> None:
        docs = [terms(text.as_buffer().to_pybytes()) for text in part["text"]]
        coded = pa.array(chain.from_iterable(docs), pa.binary()).dictionary_encode()
        self.strings, self.many = coded.dictionary, max(1, len(coded.dictionary))
        self.digests = np.fromiter(map(xxhash.xxh64_intdigest, self.strings.to_pylist()), np.uint64,
                                   len(self.strings)) & np.uint64((1 << bits) - 1)
        doc = np.repeat(np.arange(len(docs)), [len(found) for found in docs])
        codes, own = pd.factorize(doc * self.many + coded.indices.to_numpy())
        self.doc, self.term, self.times = own // self.many, own % self.many, np.bincount(codes)

    def counts(self, groups: np.ndarray, kept: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Group, term, occurrences and documents for ``groups`` of documents, of ``kept`` terms or all."""
        own = slice(None) if kept is None else kept[self.term]
        codes, found = pd.factorize(groups[self.doc[own]] * self.many + self.term[own])
        return (found // self.many, found % self.many,
                np.bincount(codes, self.times[own]).astype(np.int64), np.bincount(codes))


def _groups(part: pa.RecordBatch) -> tuple[np.ndarray, list[tuple[str, str]]]:
    """The number of each document's language and source, and what the numbers stand for."""
    numbers: dict[tuple[str, str], int] = {}
    pairs = zip(part["lang"].to_pylist(), part["source"].to_pylist())
    return np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs]), [*numbers]


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Digests with their counts by group; each group by itself; digests with their strings."""
    for part in (part for batch in batches for part in slices(batch, TOGETHER)):
        found, (groups, names) = Terms(part, bits), _groups(part)
        group, term, times, docs = found.counts(groups)
        digests, alone, strings = pa.array(found.digests.view(np.int64)), len(names), len(found.strings)
        sides = [pa.array(side).take(pa.array(np.append(group, np.arange(alone)))) for side in zip(*names)]
        yield pa.RecordBatch.from_arrays([
            *(pa.concat_arrays([side, pa.nulls(strings, pa.string())]) for side in sides),
            pa.concat_arrays([digests.take(pa.array(term)), pa.nulls(alone, pa.int64()), digests]),
            pa.concat_arrays([pa.nulls(len(group) + alone, pa.binary()), found.strings]),
            *(pa.concat_arrays([pa.array(counts), pa.nulls(alone + strings, pa.int64())]) for counts in (times, docs)),
        ], names=["lang", "source", "digest", "term", "n", "docs"])


def _count_apart(batches: Iterator[pa.RecordBatch], bits: int, shared: Frequent) -> Iterator[pa.RecordBatch]:
    """Counts by group and text of the terms that share a digest."""
    for part in (part for batch in batches for part in slices(batch, TOGETHER)):
        found, (groups, names) = Terms(part, bits), _groups(part)
        group, term, times, docs = found.counts(groups, shared.passes(found.digests))
        term = pa.array(term)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(side).take(pa.array(group)) for side in zip(*names)),
             pa.array(found.digests.view(np.int64)).take(term), found.strings.take(term),
             pa.array(times), pa.array(docs)], names=["lang", "source", "digest", "term", "n", "docs"])


def _passing(batches: Iterator[pa.RecordBatch], kept: Frequent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(kept.passes(batch["digest"].to_numpy().view(np.uint64))))


def _kept(counts: DataFrame, key: list[str], least: int) -> DataFrame:
    """Counts per source of the terms found in enough documents of their language."""
    per_source = counts.groupBy("lang", "source", *key).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", *key)
    return (per_source.withColumns({"lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term)})
            .where(F.col("lang_docs") >= least).drop("docs", "lang_docs"))


def count_terms(docs: DataFrame, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All sources; counts of the kept terms per source; the strings of their digests.

    These are (lang, source), (lang, source, digest, split, n, lang_n) and
    (digest, term). ``split`` is the term itself where several share a digest,
    else null. Null texts, languages and sources are read as ''.
    """
    texts = docs.select(*(text_of(F.col(c).cast("string")).alias(c) for c in ("lang", "source")),
                        text_of("text").cast("binary").alias("text"))
    schema = "lang string, source string, digest long, term binary, n long, docs long"
    counts = staged(texts.mapInArrow(partial(_count, bits=bits), schema), "term-counts")
    kept = staged(_kept(counts.where("n IS NOT NULL"), ["digest"], least).withColumn(
        "split", F.lit(None).cast("binary")), "kept-digests")
    names = Frequent(kept.select(F.col("digest").alias("name")).distinct())
    strings = staged(counts.where("term IS NOT NULL").select("digest", "term")
                     .mapInArrow(partial(_passing, kept=names), "digest long, term binary").distinct()
                     .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other")), "kept-terms")
    shared = strings.where("term < other").select("digest")
    if not shared.isEmpty():
        some = texts.mapInArrow(partial(_count_apart, bits=bits, shared=Frequent(shared.withColumnRenamed(
            "digest", "name"))), schema).join(shared, "digest", "left_semi")
        apart = _kept(some, ["digest", "term"], least).withColumnRenamed("term", "split")
        kept = staged(kept.join(shared, "digest", "left_anti").unionByName(apart), "kept-terms-apart")
    return counts.where("lang IS NOT NULL").select("lang", "source").distinct(), kept, strings.select("digest", "term")


def _share(count: str, total: str, kept: str) -> Column:
    """A term's smoothed share, rounded down to a whole number of parts above zero."""
    return F.expr(f"1 + (CAST({count} + {SMOOTHING} AS DECIMAL(38, 0)) * {SCALE})"
                  f" div nullif(CAST({total} + {SMOOTHING} * {kept} AS DECIMAL(38, 0)), 0)")


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sums of differences between all sources over a block of terms.

    Rows without a term give each source's share for terms that it lacks.
    """
    bare = block[block["digest"].isna()].sort_values("source")
    rows = block[block["digest"].notna()]
    names = bare["source"].to_numpy()
    term = rows.groupby(["digest", "split"], dropna=False, sort=False).ngroup().to_numpy()
    shares = np.tile(bare["share"].to_numpy(np.int64), (term.max() + 1 if len(term) else 0, 1))
    shares[term, np.searchsorted(names, rows["source"].to_numpy())] = rows["share"].to_numpy(np.int64)
    sums = [np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(names))]
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": np.repeat(names, len(names)),
                         "item": np.tile(names, len(names)), "value": np.concatenate(sums)})


def audit(docs: DataFrame, least_docs: int = 30, top: int = 50, bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): distances between sources, and telling terms.

    Kept are the terms that at least ``least_docs`` documents of a language
    have. Part ``pair`` ranks, for each source, the other sources of its language by the
    summed differences of their terms' shares. Part ``term`` ranks the ``top``
    terms whose share exceeds the language's most. Ties go to the lesser item.

    Null texts, languages and sources are read as ''. A source without any
    kept term still takes part. No rows, no report. ``bits`` is the width of digests.
    """
    sources, kept, strings = count_terms(docs, least_docs, bits)
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (kept.dropDuplicates(["lang", "digest", "split"]).groupBy("lang")
             .agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    groups = staged(
        sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")),
            F.count("*").over(Window.partitionBy("lang")).alias("sources"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS))), "sources")

    shared = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    columns = ["lang", "source", "digest", "split", "share", "block"]
    bare = groups.select(
        "lang", "source", F.lit(None).cast("long").alias("digest"), F.lit(None).cast("binary").alias("split"),
        F.coalesce(_share("0", "total", "terms"), F.lit(0)).alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    blocks = shared.withColumn("block", F.pmod("digest", "blocks")).select(columns).unionByName(bare.select(columns))
    pairs = (blocks.groupBy("lang", "block")
             .applyInPandas(_distances, "lang string, source string, item string, value long")
             .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    above = shared.withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    telling = (above.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
               .join(strings, "digest").withColumn("item", F.coalesce("split", "term").cast("string")))
    parts = (pairs.withColumn("part", F.lit("pair")).select("lang", "source", "part", "item", "value")
             .unionByName(telling.withColumn("part", F.lit("term")).select("lang", "source", "part", "item", "value")))
    ranked = parts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
