"""SimHash near-duplicates: fingerprints a few bits apart, found by the bytes they share.

Two 64-bit fingerprints that differ in at most ``b`` bits agree in at least
``8 - b`` of their 8 bytes, byte for byte in place. The inverted index lists
fingerprints by what they hold at given positions. A posting list for a single
byte would hold one in 256 of all fingerprints, so lists are kept for the 20
sets of three positions of :data:`TRIPLES` instead: any four positions contain
one of them, so no pair with the guaranteed four bytes in common is missed.
Within a list the shared bytes of a pair are counted, and only pairs that reach
the minimum are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import staged, text_of
from telemetra.llm.components import components

SEED = 42
#: Positions 0-7 in three groups; a triple has all three of a group, or two of one and one of the next.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = tuple(t for i, group in enumerate(_GROUPS) for t in (
    *combinations(group, 3),
    *((*two, one) for two in combinations(group, 2) for one in _GROUPS[(i + 1) % 3])))
#: Longest posting list whose pairs are all compared at once.
SHORT = 16


def simhash(text: bytes, words: int = 4) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if over half the shingle hashes set it.

    A-Z count as a-z, and ASCII white space separates words. A text shorter
    than a shingle is one shingle; without words the fingerprint is 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), "<u8", count)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(t.as_buffer().to_pybytes(), words) for t in batch["text"]],
                          dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["content"], pa.array(prints.view(np.int64))],
            names=["doc_id", "content", "fingerprint"])


def content() -> Column:
    """A digest of a row's text."""
    return F.xxhash64(text_of("text"))


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, content, fingerprint) of every row of ``docs``; null texts count as empty.

    ``content`` is a digest of the text, which tells rows with one doc_id apart.
    """
    texts = docs.select(F.col("doc_id").cast("long"), content().alias("content"),
                        text_of("text").cast("binary").alias("text"))
    return texts.mapInArrow(partial(_fingerprints, words=words), "doc_id long, content long, fingerprint long")


def _near(one: np.ndarray | np.uint64, others: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``others`` share enough bytes with ``one`` and lie within ``bits`` of it."""
    differing = np.bitwise_xor(one, others)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - bits
    near[near] = np.bitwise_count(differing[near]) <= bits
    return near


def _spread(prints: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in a long posting list.

    Each fingerprint is compared with those not reached yet, so a crowd of
    near copies costs little more than its size, and gives a link for each.
    """
    while len(ids) > 1:
        frontier, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        while frontier and len(ids):
            value, node = frontier.pop()
            near = _near(value, prints, bits)
            if near.any():
                yield np.full(near.sum(), node), ids[near]
                frontier.extend(zip(prints[near], ids[near]))
                prints, ids = prints[~near], ids[~near]


def _link_lists(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting list of a partition sorted by ``list``."""
    def link(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(edges)
        found = [pair for at, size in zip(edges[:-1][sizes > SHORT], sizes[sizes > SHORT])
                 for pair in _spread(prints[at:at + size], ids[at:at + size], bits)]
        short = np.repeat(sizes <= SHORT, sizes)
        keys, prints, ids = keys[short], prints[short], ids[short]
        for gap in range(1, SHORT):
            same = np.flatnonzero(keys[gap:] == keys[:-gap])
            if not len(same):
                break
            same = same[_near(prints[same], prints[same + gap], bits)]
            found.append((ids[same], ids[same + gap]))
        a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in
                (zip(*found) if found else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [batch[c].to_numpy(zero_copy_only=False) for c in ("list", "fingerprint", "id")]
        now[1] = now[1].view(np.uint64)
        waiting.append(now)
        if now[0][0] == now[0][-1]:
            continue  # the list may go on
        held = [np.concatenate(parts) for parts in zip(*waiting)]
        done = int(np.searchsorted(held[0], held[0][-1]))
        yield link(*(part[:done] for part in held))
        waiting = [[part[done:] for part in held]]
    if waiting:
        yield link(*(np.concatenate(parts) for parts in zip(*waiting)))


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) of ids that connect all fingerprints at most ``bits`` apart.

    ``prints`` has distinct fingerprints, each with one ``id``. Not every near
    pair gets a link of its own, but any two are connected by links of pairs
    that are near.
    """
    if not 0 <= bits <= 4:
        raise ValueError("the index guarantees pairs up to 4 bits apart")
    value = F.col("fingerprint")
    masks = [sum(0xFF << 8 * position for position in triple) for triple in TRIPLES]
    lists = F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))))
                      for i, mask in enumerate(masks)))
    postings = prints.select(F.explode(lists).alias("list"), "fingerprint", "id")
    return (postings.repartition("list").sortWithinPartitions("list")
            .mapInArrow(partial(_link_lists, bits=bits), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """(doc_id, content, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``bits``
    differing bits reach. Equal fingerprints are one node, however many rows
    have them. Texts without words have fingerprint 0 and are linked like any
    other. Rows without a doc_id get the component of their fingerprint.
    """
    prints = staged(fingerprints(docs, words), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = components(near_links(nodes.where("id is not null"), bits))
    named = (nodes.join(groups, nodes["id"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "content", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each group only.

    Rows without a doc_id stay. Of rows that share a kept doc_id, one of each
    fingerprint stays, as their texts may have nothing in common.
    """
    named = docs.where("doc_id is not null")
    kept = (near_duplicates(named, words, bits).where("doc_id = component_id")
            .groupBy("doc_id", "fingerprint").agg(F.min("content").alias("_content")).drop("fingerprint"))
    left = (named.withColumn("_content", content()).join(kept, ["doc_id", "_content"], "left_semi")
            .dropDuplicates(["doc_id", "_content"]))
    return left.select(docs.columns).union(docs.where("doc_id is null"))
