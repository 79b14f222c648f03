"""The latest version of each row that a stream adds or revises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.streaming.store import VersionedStore


class LatestRows:
    """``foreachBatch`` operator for streams in update mode, with ``keys`` that name a row.

    A micro-batch appends the rows that it changed, and no others; reading picks
    the last version of each key.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]) -> None:
        self.store, self.keys = VersionedStore(spark, root), list(keys)

    def process(self, changed: DataFrame, batch_id: int) -> None:
        self.store.commit("rows", batch_id, changed.withColumn("_batch", F.lit(batch_id).cast("long")))

    def table(self) -> DataFrame:
        """The rows as they stand; the stream must have run before."""
        rows = self.store.spark.read.parquet(f"{self.store.root}/rows/v=*")
        columns = [c for c in rows.columns if c != "_batch"]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "_batch").alias("_row"))
                .select(*(F.col("_row")[c].alias(c) for c in columns)))
