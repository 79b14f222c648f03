"""What keyed stream operators share: Spark's state store, arrival order, flat columns.

The operators keep their state in Spark's own state store, so a micro-batch
writes the keys it touches and no others. Keyed state of this kind needs the
RocksDB store; :func:`state_store` selects it for the queries started within.

State and Python rows hold times as microseconds, which no time zone changes,
and an arrival order that is a struct as one column per field.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Settings of the queries started within :func:`state_store`. A count of all keys, which
#: nothing here reads, would cost a lookup for each key written.
STORE_CONFS = {PROVIDER_CONF: ROCKSDB, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started in this context keep their state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STORE_CONFS}
    for name, value in STORE_CONFS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Order:
    """An arrival order column, taken apart into plain columns that sort alike."""

    def __init__(self, df: DataFrame, column: str) -> None:
        self.column, self.kind = column, df.schema[column].dataType
        fields = self.kind.fields if isinstance(self.kind, StructType) else [df.schema[column]]
        self.parts = [(f"o{i}", f.name, f.dataType) for i, f in enumerate(fields)]
        self.names = [name for name, _, _ in self.parts]

    def _plain(self, field: str, kind: DataType) -> Column:
        value = F.col(self.column)
        value = value.getField(field) if isinstance(self.kind, StructType) else value
        return F.unix_micros(value) if isinstance(kind, TimestampType) else value

    def flat(self) -> list[Column]:
        """The plain columns."""
        return [self._plain(field, kind).alias(name) for name, field, kind in self.parts]

    def schema(self, prefix: str = "") -> str:
        """Names and types of the plain columns."""
        return ", ".join(f"{prefix}{name} " + ("long" if isinstance(kind, TimestampType) else kind.simpleString())
                         for name, _, kind in self.parts)

    def whole(self, prefix: str = "") -> Column:
        """The column put together again from plain ones."""
        values = [(F.timestamp_micros(F.col(prefix + name)) if isinstance(kind, TimestampType)
                   else F.col(prefix + name)).alias(field) for name, field, kind in self.parts]
        return F.struct(*values) if isinstance(self.kind, StructType) else values[0]
