"""Periods in which a sensor sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reporting_gaps(readings: DataFrame, hours: int = 24) -> DataFrame:
    """(feed, id, last_ts, next_ts, silent_seconds): silences longer than ``hours``.

    ``readings`` has feed, id and ts, in any order. A sensor still silent at
    the end of its feed gets a row without ``next_ts``. A gap can't lie inside
    a stretch of ``hours``, so only each sensor's first and last time in every
    such stretch are compared: a busy sensor's readings are combined before
    the shuffle, and none of them is sorted.
    """
    span = hours * 3_600_000_000
    stretch = F.floor(F.unix_micros("ts") / F.lit(span))
    ends = readings.groupBy("feed", "id", stretch.alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    newest = readings.groupBy("feed").agg(F.max("ts").alias("newest"))
    following = F.lead("first").over(Window.partitionBy("feed", "id").orderBy("stretch"))
    pairs = ends.select("feed", "id", F.col("last").alias("last_ts"), following.alias("next_ts"))
    silent = F.unix_micros(F.coalesce("next_ts", "newest")) - F.unix_micros("last_ts")
    return (pairs.join(newest, "feed").where(silent > span)
            .select("feed", "id", "last_ts", "next_ts",
                    F.floor(silent / F.lit(1_000_000)).cast("long").alias("silent_seconds")))
