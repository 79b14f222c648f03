"""Quality rules judged together with the record of the host a document comes from.

Some failures settle a document's fate alone: hardly any words, or much of the
text said twice. Others, such as many symbols, also happen to good texts. For
these the host decides: failures are counted per host, and each host's rate is
shrunk towards that of all hosts with a beta prior fitted to the hosts
themselves, so that a host with few documents is neither damned nor cleared by
chance. A document goes if it breaks a rule that its host breaks often; on
other hosts the same failure is forgiven.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import staged, text_of

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a code point in UTF-8.
_CONTINUATION = bytes(range(0x80, 0xC0))
#: Words in the windows that count as repeated.
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rules that the host's record decides, as SQL that holds if a document breaks them.
HOST_RULES = {
    "symbols": "n_symbols * 20 > word_chars",
    "repeated lines": "n_dup_lines * 5 > n_lines",
    "word length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}
#: Rate of failures from which a host is bad at a rule.
BAD_HOST = 0.05


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found at least twice in ``words``."""
    count = len(words)
    if count <= size:
        return 0
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    windows = numbers
    for k in range(1, size):  # number the windows of k + 1 words by those of k and their last word
        windows = pd.factorize(windows[:-1] * count + numbers[k:])[0]
    twice = np.bincount(windows)[windows] > 1
    edges = np.zeros(count + 1, np.int64)
    edges[:len(twice)] += twice
    edges[size:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The :data:`MEASURES` of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).translate(None, _CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(text.as_buffer().to_pybytes()) for text in batch["text"]],
                         np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *map(pa.array, found.T.copy())],
                                         names=["doc_id", "host", *MEASURES])


def measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the :data:`MEASURES` of every row of ``docs``; a null text counts as empty."""
    texts = docs.select("doc_id", F.col(host).cast("string").alias("host"),
                        text_of("text").cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_measure, f"doc_id {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def base_failed() -> Column:
    """Whether a document fails whatever its host: under 10 words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def host_rates(measured: DataFrame, rules: Mapping[str, str] = HOST_RULES) -> DataFrame:
    """(host, rule, documents, failures, rate): how often each host breaks each rule.

    ``rate`` is the mean of the beta distribution that the host's counts make
    of the prior. The prior has the mean of all documents and the spread
    between hosts beyond what chance gives; where hosts differ by chance only,
    all get the common rate. Rows without a host are one host.
    """
    counts = measured.groupBy("host").agg(
        F.count("*").alias("documents"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()))
    hosts = staged(counts.unpivot(["host", "documents"], list(rules), "rule", "failures"), "host-failures")
    mean = F.sum("failures") / F.sum("documents")
    overall = hosts.groupBy("rule").agg(mean.alias("mean"), F.count("*").alias("hosts"),
                                        F.sum("documents").alias("all"),
                                        F.sum(F.col("documents") ** 2).alias("squares"))
    # moments of the beta-binomial distribution, hosts weighted by their documents
    spread = (hosts.join(F.broadcast(overall), "rule").groupBy("rule").agg(
        F.sum(F.col("documents") * (F.col("failures") / F.col("documents") - F.col("mean")) ** 2).alias("between"),
        *(F.first(c).alias(c) for c in ("mean", "hosts", "all", "squares"))))
    chance = F.col("mean") * (1 - F.col("mean"))
    alike = F.greatest(F.lit(0.0), (F.col("between") - (F.col("hosts") - 1) * chance)
                       / F.nullif(F.col("all") - F.col("squares") / F.col("all") - (F.col("hosts") - 1), F.lit(0.0))
                       / F.nullif(chance, F.lit(0.0)))
    # documents that the prior is worth: one at least, null if hosts don't differ
    prior = spread.select("rule", "mean", (1 / F.nullif(F.least(alike, F.lit(0.5)), F.lit(0.0)) - 1).alias("worth"))
    rate = (F.col("failures") + F.col("mean") * F.col("worth")) / (F.col("documents") + F.col("worth"))
    return hosts.join(F.broadcast(prior), "rule").select(
        "host", "rule", "documents", "failures", F.coalesce(rate, "mean").alias("rate"))


def judge(docs: DataFrame, host: str = "source", bad: float = BAD_HOST,
          rules: Mapping[str, str] = HOST_RULES) -> DataFrame:
    """doc_id, the :data:`MEASURES`, ``base_failed`` and ``kept`` of every row of ``docs``.

    A document is kept unless it fails by itself or breaks one of ``rules``
    that its host breaks at a rate of ``bad`` or more. Null texts count as empty and
    fail; repeated rows are judged one by one; other columns are left out.
    """
    measured = staged(measures(docs, host), "quality-measures")
    verdicts = (host_rates(measured, rules).where(F.col("rate") >= bad)
                .groupBy("host").agg(F.collect_set("rule").alias("bad_at"))
                .withColumnRenamed("host", "judged"))
    broken = F.array_compact(F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items())))
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left")
    pattern = F.coalesce(F.arrays_overlap(broken, "bad_at"), F.lit(False))
    return joined.select("doc_id", *MEASURES, base_failed().alias("base_failed"),
                         (~base_failed() & ~pattern).alias("kept"))
