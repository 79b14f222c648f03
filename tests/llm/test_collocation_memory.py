"""Memory that the phrase miner's Python workers take."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from telemetra.llm.collocations import _count_words


def test_words_of_a_large_batch_are_not_all_held_at_once():
    text = b"some words made up for this test, " * 3_000
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 80), pa.array([text] * 80)], names=["lang", "text"])
    tracemalloc.start()
    try:
        counted = sum(sum(part["n"].to_pylist()) for part in _count_words(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 80 * 3_000 * 7
    assert peak < 12 * batch.nbytes, peak / batch.nbytes
