"""Toxicity of documents: a bidirectional recurrent network over all their windows.

Each word enters as the sum of learned vectors for the word itself and for its
character 3- and 5-grams, so a spelling never seen before still resembles those
that were. A gated recurrent layer reads a window of words in both directions,
attention pools its states, and a logistic unit scores the window. Windows
overlap by half and cover the whole text; a document is as toxic as its worst
window. Everything is trained here, in numpy, from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import text_of

#: Words in a window, rows and width of the table of input vectors, recurrent units.
WINDOW, BUCKETS, WIDTH, UNITS = 32, 1 << 16, 16, 8
#: Documents of each label that the network learns from at most.
SAMPLE = 1_500
#: Words whose inputs a Python process keeps, and windows scored at once.
KEPT, BATCH = 200_000, 2_048
#: Windows in a training step.
STEP = 256


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _features(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words and character n-grams: (words that have some, table rows, where each begins)."""
    every = np.arange(len(words))
    yield every, np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS, every
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b" " + b" ".join(words) + b"     ", np.uint8).astype(np.uint64)
    for n in (3, 5):
        own = np.flatnonzero(sizes + 3 > n)
        counts = (sizes + 3 - n)[own]
        if not len(own):
            continue
        codes = np.full(len(text) - n, n, np.uint64)
        for k in range(n):
            codes = codes * np.uint64(0x100000001B3) + text[k:len(text) - n + k]
        begins = np.cumsum(counts) - counts
        at = np.repeat(starts[own] - begins, counts) + np.arange(counts.sum())
        rows = (codes[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        yield own, rows.astype(np.int64) % BUCKETS, begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over one document's word ids, padded with -1."""
    count = max(1, -(-len(ids) * 2 // WINDOW) - 1)
    padded = np.full((count + 1) * WINDOW // 2, -1, np.int64)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::WINDOW // 2]


class Network:
    """Parameters, a forward pass for scoring and a training step."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.p = {
            "table": np.zeros((BUCKETS, WIDTH), np.float32),
            "input": normal(2, WIDTH, 3 * UNITS), "bias": np.zeros((2, 3 * UNITS), np.float32),
            "state": normal(2, UNITS, 3 * UNITS), "attention": np.zeros(2 * UNITS, np.float32),
            "output": normal(2 * UNITS, 1)[:, 0], "offset": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def vectors(self, words: Sequence[bytes]) -> np.ndarray:
        out = np.zeros((len(words), WIDTH), np.float32)
        for own, rows, begins in _features(words):
            counts = np.diff(begins, append=len(rows))
            order = np.argsort(-counts, kind="stable")
            own, begins, counts = own[order], begins[order], -counts[order]
            for k in range(-counts.min(initial=0)):  # the k-th n-gram of every word that has one
                more = np.searchsorted(counts, -k)
                out[own[:more]] += self.p["table"][rows[begins[:more] + k]]
        return out

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What words add to the gates: (direction, word, gate units)."""
        return vectors @ self.p["input"] + self.p["bias"][:, None]

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The logit of each window of word ids; ``keep`` gets what training needs."""
        there = (windows >= 0).astype(np.float32)
        count, u = len(windows), UNITS
        states = np.zeros((WINDOW, count, 2 * u), np.float32)
        for d in range(2):
            h, state = np.zeros((count, u), np.float32), self.p["state"][d]
            for t in range(WINDOW) if d == 0 else reversed(range(WINDOW)):
                a, s = gates[d][windows[:, t]], h @ state
                zr = _sigmoid(a[:, :2 * u] + s[:, :2 * u])
                z, r = zr[:, :u], zr[:, u:]
                new = np.tanh(a[:, 2 * u:] + r * s[:, 2 * u:])
                m = there[:, t, None]
                after = h + m * (1 - z) * (new - h)
                if keep is not None:
                    keep.append((d, t, h, z, r, s[:, 2 * u:], new, m))
                h = after
                states[t, :, d * u:(d + 1) * u] = h
        weight = states @ self.p["attention"] + np.where(there.T > 0, 0, -1e9).astype(np.float32)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["output"] + self.p["offset"]

    def learn(self, words: list[bytes], windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of Adam on windows of indexes into ``words``."""
        used, windows = np.unique(windows, return_inverse=True)
        windows = windows.reshape(-1, WINDOW) - (used[0] < 0)
        used = [words[i] for i in used[used >= 0]]
        vectors = self.vectors(used)
        keep: list = []
        logits = self.forward(self.gates(vectors), windows, keep)
        grads = {k: np.zeros_like(v) for k, v in self.p.items() if k != "table"}
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = keep.pop()
        grads["output"], grads["offset"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["output"]
        to_weight = np.einsum("tbh,bh->tb", states, to_pooled)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grads["attention"] = np.einsum("tb,tbh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["attention"]
        to_vectors = np.zeros_like(vectors)
        u, back, before = UNITS, np.zeros((len(labels), UNITS), np.float32), 1
        for d, t, h, z, r, s, new, m in reversed(keep):
            if d != before:
                back, before = np.zeros_like(back), d
            total = back + to_states[t, :, d * u:(d + 1) * u]
            inner = total * m
            to_new = inner * (1 - z) * (1 - new ** 2)
            to_z, to_r = inner * (h - new) * z * (1 - z), to_new * s * r * (1 - r)
            to_a = np.concatenate([to_z, to_r, to_new], axis=1)
            to_s = np.concatenate([to_z, to_r, to_new * r], axis=1)
            grads["state"][d] += h.T @ to_s
            back = total * (1 - m) + inner * z + to_s @ self.p["state"][d].T
            real = windows[:, t] >= 0
            grads["bias"][d] += to_a.sum(axis=0)
            grads["input"][d] += vectors[windows[real, t]].T @ to_a[real]
            np.add.at(to_vectors, windows[real, t], to_a[real] @ self.p["input"][d].T)
        parts = [(rows, np.repeat(own, np.diff(begins, append=len(rows))))
                 for own, rows, begins in _features(used)]
        rows, own = (np.concatenate(side) for side in zip(*parts))
        touched, rows = np.unique(rows, return_inverse=True)
        cells = rows[:, None] * WIDTH + np.arange(WIDTH)
        grads["table"] = np.bincount(cells.ravel(), to_vectors[own].ravel(), len(touched) * WIDTH).reshape(
            -1, WIDTH).astype(np.float32)
        self.steps += 1
        for k, g in grads.items():
            at = touched if k == "table" else slice(None)
            mean, square = (old[at] for old in self.moments[k])
            mean, square = mean + 0.1 * (g - mean), square + 0.01 * (g * g - square)
            self.moments[k][0][at], self.moments[k][1][at] = mean, square
            self.p[k][at] -= rate * (mean / (1 - 0.9 ** self.steps)) / (
                np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)

    def score(self, logits: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * logits + self.shift)


def _evidence(words: list[bytes], docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per word, how far its most telling feature leans to toxic documents."""
    features = list(_features(words))
    seen = np.zeros((2, BUCKETS))
    per_word: list[list[np.ndarray]] = [[] for _ in words]
    for own, rows, begins in features:
        for i, part in zip(own, np.split(rows, begins[1:])):
            per_word[i].append(part)
    buckets = [np.concatenate(parts) for parts in per_word]
    for doc, label in zip(docs, labels):
        if len(doc):
            seen[int(label), np.unique(np.concatenate([buckets[i] for i in np.unique(doc)]))] += 1
    share = (seen + 1) / (np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 2)
    lean = np.log(share[1] / share[0])
    return np.array([lean[b].max() for b in buckets])


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 0, rounds: int = 3) -> Network:
    """A network fitted to documents with labels 1 (toxic) and 0.

    A label says nothing about where in a document the toxic words are. The
    first round therefore learns from the window around each document's most
    telling word, later ones from the window that the network itself scores
    highest, and from further windows of clean documents.
    """
    rng, network = np.random.default_rng(seed), Network(seed)
    truth = np.array(labels, np.float32)
    if len(set(truth.tolist())) < 2:  # nothing to tell apart
        network.scale, network.shift = 0.0, 4.0 if truth.any() else -4.0
        return network
    known: dict[bytes, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in words_of(t)], np.int64) for t in texts]
    words = list(known)
    lean = np.append(_evidence(words, docs, truth), -np.inf)
    windows = [_windows(doc) for doc in docs]
    whole, owner = np.concatenate(windows), np.repeat(np.arange(len(docs)), [len(w) for w in windows])
    points = lean[whole].max(axis=1)
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    for _ in range(rounds):
        order = np.lexsort((-points, owner))
        worst = order[firsts]
        clean = np.flatnonzero(truth[owner] == 0)
        others = rng.choice(clean, min(len(clean), 2 * len(docs)), replace=False)
        chosen = np.concatenate([worst, worst[truth == 1], others])
        for _ in range(max(2, -(-60 * STEP // len(chosen)))):
            rng.shuffle(chosen)
            for at in range(0, len(chosen), STEP):
                part = chosen[at:at + STEP]
                network.learn(words, whole[part], truth[owner[part]], 0.02)
        gates = network.gates(network.vectors(words))
        points = np.concatenate([network.forward(gates, whole[i:i + BATCH])
                                 for i in range(0, len(whole), BATCH)])
    worst = np.maximum.reduceat(points, firsts)
    # the score is 0.5 midway between the two kinds, and steep enough to part them
    toxic, other = np.quantile(worst[truth == 1], 0.1), np.quantile(worst[truth == 0], 0.99)
    network.scale = float(np.clip(6 / max(toxic - other, 1e-3), 0.2, 2))
    network.shift = float(-network.scale * (toxic + other) / 2)
    return network


class Scorer:
    """Scores texts, keeping what the words seen so far add to the gates."""

    def __init__(self, network: Network) -> None:
        self.network, self.known = network, {}
        self.gates = np.zeros((2, KEPT, 3 * UNITS), np.float32)

    def _ids(self, words: list[bytes]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KEPT:
            self.known, new = {}, set(words)
        if len(new) > self.gates.shape[1]:
            self.gates = np.zeros((2, len(new), 3 * UNITS), np.float32)
        if new:
            first, added = len(self.known), sorted(new)
            self.known.update(zip(added, range(first, first + len(added))))
            self.gates[:, first:first + len(added)] = self.network.gates(self.network.vectors(added))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The score of each text, whole; its windows run in batches."""
        docs = [words_of(t) for t in texts]
        ids = self._ids([w for doc in docs for w in doc])
        ends = np.cumsum([len(doc) for doc in docs])
        windows = [_windows(part) for part in np.split(ids, ends[:-1])]
        owner = np.concatenate([[0], np.cumsum([len(w) for w in windows])[:-1]])
        whole = np.concatenate(windows)
        logits = np.concatenate([self.network.forward(self.gates, whole[i:i + BATCH])
                                 for i in range(0, len(whole), BATCH)])
        return self.network.score(np.maximum.reduceat(logits, owner)).astype(float)


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Network:
    """Train on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic 0 or 1).

    Takes at most ``most`` documents of each label, picked by a hash of
    doc_id, so the sample that reaches the driver has a fixed bound. Rows with
    a null in either table take no part.
    """
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    sample = picked[0].union(picked[1])
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "toxic", "text").collect())
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_texts(docs: DataFrame, network: Network, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` and the ``score`` of its text, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(F.struct(*columns).alias("row"), text_of("text").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(scorer(part["text"].to_pylist()))], names=["row", "score"])

    kept = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(score, f"row {kept}, score double").select("row.*", "score")


def drop_toxic(docs: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    scored = score_texts(docs, network, F.struct("*").alias("kept"))
    return scored.where(F.col("score") < threshold).select("kept.*")
