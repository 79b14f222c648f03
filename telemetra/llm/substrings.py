"""Remove passages that an earlier document has too, found by recompression.

Recompression names text bottom up. Each round first gives every maximal run of
one symbol a name, then every pair whose first symbol hashes to "left" and
whose second to "right". A name is a hash of what it stands for, so all tasks
agree on it without a dictionary. What a symbol becomes depends only on its
neighbours: equal passages get equal symbols wherever they occur, but for a few
at their ends, and each symbol records the words on which it depends.

A window of words is represented by one of the high-level symbols that depend
on nothing outside it (by its own hash, if it has none). Equal windows choose
equal symbols, so windows repeated across documents show as symbols that
several documents share. Only windows under such symbols are then compared, by
two independent hashes of their words, 96 bits in all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.columns import mix, text_of

#: Rounds of naming, and documents that are named together.
ROUNDS, TOGETHER = 2, 128
#: Base of the rolling hashes and its inverse, in 64-bit arithmetic.
FACTOR = np.uint64(0x100000001B3)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: Base of the second hash of windows.
OTHER_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a missing doc_id.
NOWHERE = -(1 << 63)
_GAPS = re.compile(rb"([\x20\x09-\x0D]+)")


class Symbols:
    """A sequence of symbols, each with the first and last word it depends on."""

    def __init__(self, names: np.ndarray) -> None:
        self.names = names
        self.low = np.arange(len(names))
        self.high = self.low

    def name_runs(self) -> None:
        """Replace each maximal run of one symbol by a name for it and its length."""
        ends = np.flatnonzero(self.names[1:] != self.names[:-1])
        first, last = np.append(0, ends + 1), np.append(ends, len(self.names) - 1)
        length = (last - first + 1).astype(np.uint64)
        names = self.names[first]
        self.names = np.where(length > 1, mix(names + length), names)
        self.low = self.low[np.maximum(first - 1, 0)]
        self.high = self.high[np.minimum(last + 1, len(self.high) - 1)]

    def name_pairs(self) -> None:
        """Replace each pair of a left and a right symbol by a name for both."""
        names, end = self.names, len(self.names) - 1
        left = (mix(names) & np.uint64(1)).astype(bool)
        paired = np.append(left[:-1] & ~left[1:], False)
        kept = np.flatnonzero(~np.append(False, paired[:-1]))
        pair, left = paired[kept], left[kept]
        after = np.minimum(kept + 1, end)
        self.names = np.where(pair, mix(names[kept] * np.uint64(3) + mix(names[after])), names[kept])
        self.low = np.where(left, self.low[kept], self.low[np.maximum(kept - 1, 0)])
        self.high = np.where(left, self.high[after], self.high[kept])


class Windows:
    """All windows of ``size`` words of some documents, and their symbols."""

    def __init__(self, texts: list[bytes], size: int) -> None:
        docs = [text.split() for text in texts]
        counts = np.array([len(doc) for doc in docs])
        # a mark that equals nothing stands before, between and after the documents
        self.first = np.cumsum(counts + 1) - counts
        words = np.arange(counts.sum() + len(docs) + 1).astype(np.uint64)
        real = np.ones(len(words), bool)
        real[np.append(0, self.first + counts)] = False
        words[real] = np.fromiter((xxhash.xxh64_intdigest(w) for doc in docs for w in doc),
                                  np.uint64, counts.sum())
        fits = np.maximum(counts - size + 1, 0)
        self.doc = np.repeat(np.arange(len(docs)), fits)
        self.at = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
        self.size, self.words = size, words
        self.starts = starts = self.first[self.doc] + self.at
        self.hashes = self.hashed(starts, FACTOR)
        symbols = Symbols(words)
        for _ in range(ROUNDS):
            symbols.name_runs()
            symbols.name_pairs()
        self.symbols = self._choose(symbols, starts, words)

    def hashed(self, starts: np.ndarray, factor: np.uint64) -> np.ndarray:
        """A hash of the words of each window that begins at one of ``starts``."""
        hashes = np.zeros(len(starts), np.uint64)
        for k in range(self.size):
            hashes = hashes * factor + self.words[starts + k]
        return mix(hashes)

    def _choose(self, symbols: Symbols, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The least of the symbols that depend on a window's words alone.

        Symbols are told apart by all the words they depend on, since many
        stand for a single frequent word.
        """
        count = len(words)
        powers = np.cumprod(np.full(count, FACTOR)) * INVERSE
        sums = np.append(np.uint64(0), np.cumsum(words * powers))
        back = np.cumprod(np.full(count, INVERSE)) * FACTOR
        spans = (sums[symbols.high + 1] - sums[symbols.low]) * back[symbols.low]
        ranks = mix(symbols.names + mix(spans))
        below = np.cumsum(np.bincount(symbols.low + 1, minlength=count + 1))
        within = np.cumsum(np.bincount(symbols.high, minlength=count))
        first, last = below[starts], within[starts + self.size - 1]
        chosen = np.full(len(starts), np.iinfo(np.uint64).max)
        left = np.arange(len(starts))
        for step in range(self.size):
            left = left[first[left] + step < last[left]]
            chosen[left] = np.minimum(chosen[left], ranks[first[left] + step])
        return np.where(first < last, chosen, ~self.hashes)


def _mark(text: bytes) -> int:
    """Tells texts that share a doc_id apart, in the upper half of a place."""
    return xxhash.xxh32_intdigest(text) >> 1 << 32


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, TOGETHER) for i in range(0, batch.num_rows, TOGETHER))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=[*columns])


def _name(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct symbols of each document."""
    for part in (part for batch in batches for part in _groups(batch)):
        windows = Windows(part["text"].to_pylist(), size)
        # neighbouring windows mostly share their symbol
        new = np.ones(len(windows.doc), bool)
        new[1:] = (windows.symbols[1:] != windows.symbols[:-1]) | (windows.doc[1:] != windows.doc[:-1])
        ids = part["doc_id"].to_numpy(zero_copy_only=False)
        yield _table(symbol=windows.symbols[new].view(np.int64), doc_id=ids[windows.doc[new]])


def _compare(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The windows that lie under symbols shared with other documents."""
    for part in (part for batch in batches for part in _groups(batch)):
        texts = part["text"].to_pylist()
        windows, marks = Windows(texts, size), np.array([_mark(text) for text in texts])
        shared = part["shared"]
        lists = np.split(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                         np.cumsum(shared.value_lengths().to_numpy())[:-1])
        bounds = np.searchsorted(windows.doc, np.arange(len(lists) + 1))
        under = np.concatenate([np.isin(windows.symbols[a:b], own)
                                for a, b, own in zip(bounds, bounds[1:], lists)])
        ids = part["doc_id"].to_numpy(zero_copy_only=False)
        both = mix(windows.symbols[under]) ^ windows.hashes[under]
        check = windows.hashed(windows.starts[under], OTHER_FACTOR).astype(np.uint32).view(np.int32)
        yield _table(window=both.view(np.int64), check=check, doc_id=ids[windows.doc[under]],
                     at=windows.at[under] + marks[windows.doc[under]])


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words under the listed windows, with word counts and a digest."""
    for batch in batches:
        rows = []
        for text, covered in zip(batch["text"].to_pylist(), batch["covered"]):
            words = text.split()
            starts = covered.values.to_numpy() - _mark(text) if covered.is_valid else np.empty(0, np.int64)
            starts = starts[(starts >= 0) & (starts <= len(words) - size)]
            if len(starts):
                ends = np.zeros(len(words) + 1, np.int64)
                np.add.at(ends, starts, 1)
                np.add.at(ends, starts + size, -1)
                gone = np.cumsum(ends[:-1]) > 0
                kept = [w for w, g in zip(words, gone) if not g]
                lead, *rest = _GAPS.split(b" " + text.strip())[1:]
                gaps = [*rest[1::2], b""]
                text = b"".join(w + gap for w, gap, g in zip(words, gaps, gone) if not g)
            else:
                kept = words
            rows.append((text, len(words), len(words) - len(kept),
                         hashlib.sha256(b" ".join(kept)).hexdigest()))
        text, words, removed, digest = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(text, pa.binary()), pa.array(words, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
            names=["row", "text", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id has too.

    A word goes if it lies in a window of ``size`` words whose sequence also
    starts in a document with a smaller doc_id. Windows are judged on the
    texts as given, by 96 bits of hashes. What stays keeps its white space; a text
    that loses nothing is returned as it was.

    Adds n_words, n_removed and kept_sha256 (of the kept words, joined by one
    space); columns of ``docs`` with these names are replaced. Null texts count
    as empty. Rows without a doc_id lose nothing, nor does a row because of
    another with the same doc_id.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    texts = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NOWHERE)).alias("doc_id"),
                        text_of("text").cast("binary").alias("text"))
    words = texts.select("doc_id", "text").where(F.col("doc_id") != NOWHERE)
    named = words.mapInArrow(partial(_name, size=size), "symbol long, doc_id long")
    same = Window.partitionBy("symbol")
    shared = (named.select("symbol", "doc_id", F.min("doc_id").over(same).alias("first"),
                           F.max("doc_id").over(same).alias("last"))
              .where("first < last").groupBy("doc_id").agg(F.collect_set("symbol").alias("shared")))
    # both joins take the same columns of the texts, so one shuffle of them serves both
    windows = (texts.join(shared.hint("shuffle_hash"), "doc_id").select("row", "doc_id", "text", "shared")
               .mapInArrow(partial(_compare, size=size), "window long, check int, doc_id long, at long"))
    equal = Window.partitionBy("window", "check")
    covered = (windows.withColumn("first", F.min("doc_id").over(equal)).where("first < doc_id")
               .groupBy("doc_id").agg(F.collect_set("at").alias("covered")))
    row = texts.schema["row"].dataType.simpleString()
    cut = (texts.join(covered.hint("shuffle_hash"), "doc_id", "left")
           .select("row", "doc_id", "text", "covered")
           .mapInArrow(partial(_cut, size=size),
                       f"row {row}, text binary, n_words long, n_removed long, kept_sha256 string"))
    return cut.select(*(F.col("text").cast("string").alias("text") if c == "text" else F.col("row")[c].alias(c)
                        for c in docs.columns), "n_words", "n_removed", "kept_sha256")
