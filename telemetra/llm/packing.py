"""Pack tokenized documents into training sequences of a fixed length.

Pieces are dealt out to groups of bounded size by a hash. Within a group,
best fit places them, longest first; then a local search takes the emptiest
sequence and moves its pieces to fuller ones, or exchanges one of them for one
or two shorter ones there. Every step raises the sum of squared fills, so the
search ends, and full sequences take up what emptied ones held.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import text_of
from telemetra.llm.tokens import tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: Id that ends every document.
END = b"\0\0\0\0"
#: Documents for each group that one task packs.
GROUP = 16_384
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = tokenizer(path).encode
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = encode(text) + END
            total, start = len(ids) // 4, 0
            length = total % capacity or capacity
            for piece in range(-(-total // capacity)):
                rows.append((doc_id, piece, start, length,
                             zlib.crc32(ids[4 * start:4 * (start + length)])))
                start, length = start + length, capacity
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


def cut_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; the first takes what is left over."""
    texts = docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text"))
    return texts.mapInArrow(partial(_cut, path=path, capacity=capacity), PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece, placed longest first into the fullest bin with room."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some bin has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        if room := room - length:
            with_room[room].append(chosen)
            rooms |= 1 << room
    return bins


def _best_step(x: int, source: int, lengths: np.ndarray, bins: np.ndarray,
               fill: np.ndarray, capacity: int) -> tuple[int, int, list[int]] | None:
    """(gain, bin, pieces to take back) of the best step that sends piece x away."""
    def gain(moved: np.ndarray, to: np.ndarray) -> np.ndarray:
        fits = (moved > 0) & (moved <= capacity - fill[to]) & (to != source) & (fill[to] > 0)
        return np.where(fits, 2 * moved * (fill[to] - fill[source] + moved), 0)

    steps = []
    every = np.arange(len(fill))
    moves = gain(np.full(len(fill), lengths[x]), every)
    steps.append((int(moves.max()), int(moves.argmax()), []))
    order = np.lexsort((lengths, bins))
    size, home = lengths[order], bins[order]
    swaps = gain(lengths[x] - size, home)
    at = int(swaps.argmax())
    steps.append((int(swaps[at]), int(home[at]), [int(order[at])]))
    keys = home * (capacity + 1) + size  # the longest second piece that still leaves a gain
    second = np.searchsorted(keys, home * (capacity + 1) + np.clip(lengths[x] - size - 1, 0, None),
                             side="right") - 1
    second -= second == np.arange(len(keys))
    paired = (second >= 0) & (home[second] == home)
    pairs = np.where(paired, gain(lengths[x] - size - size[second], home), 0)
    at = int(pairs.argmax())
    steps.append((int(pairs[at]), int(home[at]), [int(order[at]), int(order[second[at]])]))
    best = max(steps, key=lambda step: step[0])
    return best if best[0] > 0 else None


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing by moves and exchanges between bins that aren't full.

    Stops when no step helps the emptiest bins any more, or at as few bins as
    the total length allows.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    spare = np.count_nonzero(fill) - -(-int(lengths.sum()) // capacity)
    improved = True
    while spare > 0 and improved:  # a step may make room for one that failed before
        improved, settled = False, (fill >= capacity) | (fill == 0)
        while spare > 0 and not settled.all():
            source = int(np.where(settled, capacity + 1, fill).argmin())
            loose = np.flatnonzero(fill[bins] < capacity)
            own = np.flatnonzero(bins[loose] == source)
            for x in own[np.argsort(-lengths[loose[own]], kind="stable")]:
                if step := _best_step(x, source, lengths[loose], bins[loose], fill, capacity):
                    _, to, back = step
                    moved = lengths[loose[x]] - lengths[loose[back]].sum()
                    bins[loose[x]], bins[loose[back]] = to, source
                    fill[to] += moved
                    fill[source] -= moved
                    improved = True
                    break
            else:
                settled[source] = True
            if not fill[source]:
                settled[source] = True
                spare -= 1
    return bins


def _pack(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lengths = pieces["length"].to_numpy()
    pieces["bin"] = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    pieces = pieces.sort_values(["bin", "length", "doc_id", "piece"], ignore_index=True)
    pieces["offset"] = pieces.groupby("bin")["length"].cumsum() - pieces["length"]
    pieces["sequence_id"] = pieces["group"].astype("int64") * 2**32 + pieces["bin"]
    return pieces[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """One row for each piece of each document: its sequence and its place there.

    A document is the ids of its text (null: empty) and an end id, so every
    row, repeated ones too, has a piece. Only documents longer than
    ``capacity`` are cut. Groups hold about :data:`GROUP` documents whatever
    the size of the table, so its sequences are packed in parallel and at most
    one per group is left underfull for want of pieces. An empty table packs
    into no sequences.
    """
    groups = -(-docs.count() // GROUP) or 1
    pieces = cut_documents(docs, path, capacity).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return _pack(group, capacity)

    return pieces.groupBy("group").applyInPandas(
        pack, f"{PIECES}, sequence_id long, offset long")
