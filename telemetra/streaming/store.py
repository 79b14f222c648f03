"""Versioned state and output tables for ``foreachBatch`` stream operators.

Every micro-batch reads the state committed by the batch before it and
commits its own state and output as new versions: each written to a fresh
staging folder and made visible by one directory rename. A batch that is run
again after a failure finds its committed versions and skips them, so state
and output change exactly once per batch, and a restarted query resumes from
the last committed batch. All paths go through Hadoop's ``FileSystem``, which
must rename a folder in one step, as HDFS does.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructType

_VERSION = re.compile(r"^v=(\d+)$")


def version_of(batch_id: int, final: bool = False) -> int:
    """Version of a micro-batch, or of a flush after it: no later batch has it."""
    return 2 * batch_id + final


def order_type(df: DataFrame, order: str) -> DataType:
    """Type that keeps the arrival order of ``df``: a struct as it is, or else a long."""
    kind = df.schema[order].dataType
    return kind if isinstance(kind, StructType) else LongType()


class VersionedStore:
    """Tables under ``root/<name>/v=<batch>``, one version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @staticmethod
    def version_name(batch_id: int) -> str:
        return f"v={batch_id:012d}"

    def folders(self, name: str, prefix: str = "") -> list[str]:
        """Names of the folders in ``name`` that start with ``prefix``, sorted."""
        folder = self._Path(self._path(name))
        if not self._fs.exists(folder):
            return []
        return sorted(found for status in self._fs.listStatus(folder) if status.isDirectory()
                      and (found := status.getPath().getName()).startswith(prefix))

    def versions(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_VERSION.match, self.folders(name, "v=")) if m)

    def has(self, name: str, batch_id: int) -> bool:
        return bool(self._fs.exists(self._Path(self._path(name, self.version_name(batch_id)))))

    def order_type(self, name: str, order: str) -> DataType:
        """Type of the arrival order in what is stored as ``name``; a long if nothing is."""
        stored = self.versions(name)
        if not stored:
            return LongType()
        return order_type(self.spark.read.parquet(self._path(name, self.version_name(stored[-1]))), order)

    def latest_before(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """The newest version committed before ``batch_id`` (empty if none)."""
        earlier = [v for v in self.versions(name) if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, self.version_name(earlier[-1])))

    def commit(self, name: str, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as version ``batch_id`` of ``name`` unless already there."""
        if self.has(name, batch_id):
            return
        staging = self._path("_staging", f"{name}-{batch_id}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
        target = self._Path(self._path(name, self.version_name(batch_id)))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._Path(staging), target):
            raise RuntimeError(f"could not commit {name} version {batch_id}")

    def read_all(self, name: str, schema: StructType) -> DataFrame:
        """Every committed version of an append-only output, as one table."""
        if not self.versions(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, "v=*"))
