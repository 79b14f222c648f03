"""Mix sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.columns import WORD, staged, text_of

#: Sources up to which the plan goes to all tasks; beyond it, rows meet their source in a shuffle.
BROADCAST = 50_000


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def plan_sources(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                 most: float = 3.0) -> DataFrame:
    """Per ``source`` of a table (source, size): its size, target and rate.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the whole size by them. No target exceeds ``most`` times the size of
    its source; the excess goes to the others by weight. With sources ordered
    by how soon they fill up, the level at which the rest is shared is the
    largest of the levels after each prefix of full sources, so no loop runs.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                               (turn % len(weights) + 1).cast("int")))
    room = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = ranked.withColumn(
        "level", (F.sum("source_size").over(everything) - full) / open_weight)
    return (levels.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(room, F.col("level") * F.col("weight")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies(rate: Column, *key: str, seed: int = 0) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction.

    The draw is a hash of the seed and the key, so reruns agree.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_copies(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (5, 2, 1),
                most: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` (with key, source and size) with source_size, target and copies.

    Rows that are equal in key share one draw. Empty documents count as size
    0; an empty table stays empty. Only one row per source is gathered, so a
    source may hold any share of the rows.
    """
    sources = staged(plan_sources(docs.select("source", "size"), weights, most).select(
        F.col("source").alias("planned"), "source_size", "target", "rate"), "source-plan")
    if sources.count() <= BROADCAST:
        sources = F.broadcast(sources)
    return (docs.drop("source_size", "target", "copies")
            .join(sources, F.col("source").eqNullSafe(F.col("planned")), "left")
            .withColumn("copies", copies(F.col("rate"), key, seed=seed)).drop("planned", "rate"))


def mix(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (5, 2, 1),
        most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the plan says."""
    sized = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), "source",
                        word_count("text").alias("size"))
    return (plan_copies(sized, "key", weights, most, seed)
            .withColumn("copy", F.explode(F.expr("array_repeat(0, int(copies))")))
            .select("row.*"))
