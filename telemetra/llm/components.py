"""Connected components of a link table, in rounds of joins that Spark spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import staged


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the least of a and all its partners."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    return pairs.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger partner of a node to the node's least partner."""
    pairs = _to_least(links.union(_turned(links)))
    return pairs.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller partners to the least of them."""
    pairs = _to_least(links)
    return pairs.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                        .alias("link")).select("link.*").where("a > b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it reaches.

    Large-star and small-star steps alternate until nothing changes, which
    takes about as many rounds as the logarithm of the longest chain. Each
    round is written to the shared checkpoint folder, so a lost executor costs
    one round at most. Links from a node to itself are ignored; no links, no rows.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            break
        state = now
        links = staged(_small_star(_large_star(links)).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
