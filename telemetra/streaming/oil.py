"""Oil-quality alerts on a stream, in arrival order, nothing dropped as late.

:func:`stream_oil_alerts` is a streaming DataFrame: the last two readings of each
sensor's metric are state in Spark's state store, kept by groups of sensors, so a pair
that straddles a micro-batch or a restart is still found, and found once.
:class:`OilStream` applies batches one at a time to a table of alerts, for
tables that are kept current without a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType,
)

from telemetra.operators import oil
from telemetra.streaming.keyed import Order
from telemetra.streaming.store import VersionedStore, order_type
from telemetra.streaming.temperature import SENSOR_GROUPS


#: Stands for no event time, as pandas would turn all times beside a null into floats.
NO_TIME = -2**63


def _time(micros: str) -> Column:
    return F.timestamp_micros(F.nullif(F.col(micros), F.lit(NO_TIME)))


class _Rises:
    """Keeps the last two readings of each metric of a group of sensors and gives those that rise over the two before."""

    def __init__(self, order: Order, ratio: float) -> None:
        self.order, self.ratio = order.names, ratio
        self.columns = ["id", "metric", *order.names, "micros", "value"]
        self.state = f"recent array<struct<id string, metric string, {order.schema()}, micros long, value double>>"

    def __call__(self, key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = pd.concat(list(rows))[self.columns].sort_values(self.order, kind="stable")
        if state.exists:
            known = pd.concat([pd.DataFrame([tuple(row) for row in state.get[0]], columns=self.columns), known])
        # one metric of a sensor after another, each with what is known from before first
        series = known.groupby(["id", "metric"], sort=False, dropna=False).ngroup().to_numpy()
        turn = np.argsort(series, kind="stable")
        known, series = known.iloc[turn], series[turn]
        third = series[2:] == series[:-2]
        ends = np.append(~third, [True] * min(2, len(series)))
        state.update(([*known[ends].astype(object).itertuples(index=False, name=None)],))
        columns = {c: known[c].to_numpy() for c in self.columns}
        value, least = columns["value"], columns["value"][:-2] * self.ratio
        at = np.flatnonzero(third & (value[2:] > least) & (value[1:-1] > least)) + 2
        # objects, as Spark adds rows of nulls to what a call gives, and whole numbers would become floats beside them
        yield pd.DataFrame({
            **{c: values[at] for c, values in columns.items()},
            **{f"prev_{c}": columns[c][at - 1] for c in self.columns[2:]}, "prev2_value": value[at - 2]}, dtype=object)


def stream_oil_alerts(readings: DataFrame, tie: str = "seq", metrics=oil.METRICS,
                      ratio: float = oil.RATIO) -> DataFrame:
    """Oil alerts of a stream of readings, two rows per match; a stream too.

    Readings are compared in arrival order, the column ``tie``, and none is late.
    The share of a group of sensors in one micro-batch is sorted in memory. Start
    the query within :func:`telemetra.streaming.keyed.state_store`.
    """
    order = Order(readings, tie)
    rows = oil.sequences(readings, metrics, tie).select(
        F.pmod(F.xxhash64("id"), F.lit(SENSOR_GROUPS)).alias("sensors"), "id", "metric", *order.flat(),
        F.coalesce(F.unix_micros("ts"), F.lit(NO_TIME)).alias("micros"), "value")
    schema = (f"id string, metric string, {order.schema()}, micros long, value double, "
              f"{order.schema('prev_')}, prev_micros long, prev_value double, prev2_value double")
    find = _Rises(order, ratio)
    triples = rows.groupBy("sensors").applyInPandasWithState(
        find, schema, find.state, "append", GroupStateTimeout.NoTimeout)
    rises = triples.select(
        "id", "metric", order.whole().alias(tie), _time("micros").alias("ts"), "value",
        order.whole("prev_").alias(f"prev_{tie}"), _time("prev_micros").alias("prev_ts"),
        "prev_value", "prev2_value")
    return oil.expand_pairs(oil.sustained_rises(rises, ratio, tie), tie)


def _tails_schema(tie: str, kind: DataType) -> StructType:
    return StructType([StructField("id", StringType()), StructField("metric", StringType()),
                       StructField("_rank", IntegerType()), StructField(tie, kind),
                       StructField("ts", TimestampType()), StructField("value", DoubleType())])


def alert_schema(tie: str, kind: DataType) -> StructType:
    return StructType([StructField(f"match_{tie}", kind), StructField("metric", StringType()),
                       StructField("occurrence", IntegerType()), StructField(tie, kind),
                       StructField("id", StringType()), StructField("ts", TimestampType()),
                       StructField("value", DoubleType()), StructField("baseline", DoubleType())])


class OilStream:
    """``foreachBatch`` operator producing oil alert rows (two per match)."""

    def __init__(self, spark: SparkSession, state_dir: str, tie: str = "seq",
                 metrics=oil.METRICS, ratio: float = oil.RATIO):
        self.store = VersionedStore(spark, state_dir)
        self.tie = tie
        self.metrics = tuple(metrics)
        self.ratio = ratio
        self._keep_order(self.store.order_type("tails", tie))

    def _keep_order(self, kind: DataType) -> None:
        self.tails = _tails_schema(self.tie, kind)
        self.alerts_schema = alert_schema(self.tie, kind)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        s, tie = self.store, self.tie
        if s.has("alerts", batch_id) and s.has("tails", batch_id):
            return
        self._keep_order(order_type(batch, tie))
        fresh = (oil.sequences(batch, self.metrics, tie)
                 .select("id", "metric", F.lit(2).alias("_rank"), tie, "ts", "value"))
        seeds = s.latest_before("tails", batch_id, self.tails).withColumn("_rank", F.col("_rank") - 2)
        # Seeds sort first (ranks -2, -1), then this batch's readings by arrival.
        u = seeds.unionByName(fresh)
        w = Window.partitionBy("id", "metric").orderBy("_rank", tie)
        u = u.select(
            "*",
            F.lag("value", 1).over(w).alias("prev_value"), F.lag(tie, 1).over(w).alias(f"prev_{tie}"),
            F.lag("ts", 1).over(w).alias("prev_ts"), F.lag("value", 2).over(w).alias("prev2_value"),
            F.row_number().over(w).alias("_pos"),
            F.count(F.lit(1)).over(Window.partitionBy("id", "metric")).alias("_cnt"),
        ).persist()
        try:
            matches = oil.sustained_rises(u.where(F.col("_rank") == 2), self.ratio, tie)
            alerts = oil.expand_pairs(matches, tie)
            tails = (u.where(F.col("_pos") >= F.col("_cnt") - 1)
                     .select("id", "metric", (F.col("_pos") - F.col("_cnt") + 1).cast("int").alias("_rank"),
                             tie, "ts", "value"))
            s.commit("alerts", batch_id, alerts)
            s.commit("tails", batch_id, tails)
        finally:
            u.unpersist()

    def alerts(self) -> DataFrame:
        return self.store.read_all("alerts", self.alerts_schema)
