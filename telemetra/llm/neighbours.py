"""Nearest neighbours by counting collisions in windows around the query.

Every vector is projected on a set of random lines, and each line keeps its
vectors in sorted order. Around a query's own projection a window opens on
every line. A vector that lies in the windows of enough lines is a candidate,
and its true distance is computed. Windows then widen by a fixed factor, which
stands in for hashing again at a larger radius, until the neighbours found are
all nearer than the radius that the windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random lines; a window's half width and the growth of the radius, in radii.
LINES, HALF_WIDTH, GROWTH = 48, 1.5, 1.4
#: Share of the lines on which a candidate has to be in the window. A vector at
#: the radius is in 87% of the windows on average, so one in a thousand is missed.
COLLISIONS = 0.7
#: Vectors and queries that one task compares.
BLOCK, QUERIES = 16_384, 4_096


class LineIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        places = vectors @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.astype(np.int32)
        self.places = np.sort(places, axis=0).T
        # squares of very small numbers are zero; any radius above it will do for them
        self.start = float(np.sqrt((vectors ** 2).sum(axis=1)).mean() or np.ptp(places)) / 16 or 1.0

    def search(self, own: int, query: np.ndarray, k: int) -> Iterator[tuple[int, float]]:
        """(id, distance) of the ``k`` nearest vectors with another id than ``own``."""
        count = len(self.ids)
        at = query @ self.lines
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.places, at)])
        hits = np.zeros(count, np.int64)
        distances = np.full(count, np.inf)
        seen = self.ids == own
        left, radius = count - int(seen.sum()), 0.0
        k = min(k, left)
        nearest = np.inf if k else 0.0
        while nearest > radius and left:
            radius = radius * GROWTH or self.start
            ends = [(np.searchsorted(line, x - HALF_WIDTH * radius),
                     np.searchsorted(line, x + HALF_WIDTH * radius, side="right"))
                    for line, x in zip(self.places, at)]
            wider = [part for line, (a, b), c, d in zip(self.order, ends, low, high)
                     for part in (line[a:c], line[d:b])]
            low, high = (np.minimum(low, [a for a, _ in ends]), np.maximum(high, [b for _, b in ends]))
            hits += np.bincount(np.concatenate(wider), minlength=count)
            new = np.flatnonzero((hits >= COLLISIONS * LINES) & ~seen)
            if len(new):
                distances[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
                seen[new] = True
                left -= len(new)
                nearest = np.partition(distances, k - 1)[k - 1]
        found = np.flatnonzero(distances <= nearest) if k else []
        best = sorted((float(distances[i]), int(self.ids[i])) for i in found)[:k]
        return ((i, distance) for distance, i in best)


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null or zero, all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``score`` is the Euclidean distance
    in double precision, nearest first, ties to the smaller vec_id. Vectors
    that are null, zero or not finite take no part, nor do rows without an id;
    vectors are compared with those of their own length. A query with fewer
    candidates returns them all, and rows that repeat a vec_id are one.

    Vectors and queries are dealt out in blocks of bounded size, and every
    block of vectors meets every block of queries once. Each gives its own
    nearest, from which the nearest overall are picked.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, -(-total // BLOCK)), max(1, -(-asking // QUERIES))
    place = F.xxhash64("vec_id")
    stored = rows.select("vec_id", "embedding", F.lit(False).alias("asks"),
                         F.pmod(place, F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = rows.where("asks").select(
        "vec_id", "embedding", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(place, F.lit(parts)).alias("part"))
    dealt = stored.union(asked).withColumn("length", F.size("embedding"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["asks", "vec_id"])
        asks = group["asks"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            matrix = np.stack(group["embedding"].to_numpy())
            ids = group["vec_id"].to_numpy()
            index = LineIndex(ids[~asks], matrix[~asks])
            found = [(own, i, d) for own, query in zip(ids[asks], matrix[asks])
                     for i, d in index.search(own, query, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    nearest_here = dealt.groupBy("length", "block", "part").applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (nearest_here.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
