"""Temperature alerts and daily report on a stream, with 5 s of disorder.

A reading is late, and dropped, when its event time is more than ``delay``
behind the greatest event time of readings that arrived before it; exactly
``delay`` behind is on time. Two chained queries do the work:

* The first judges each micro-batch in arrival order. Readings on time wait
  until no earlier one can still arrive, then go to a table. Between batches it
  keeps the greatest event time so far and the few seconds of readings that wait.
* The second reads that table as a stream. All that it gets comes after what it
  got before, so Spark's state store holds only the sum and count of each
  sensor's latest day, and a batch writes only the groups of sensors that it touches.

Sums are carried as the exact doubles that a table window would hold, so the
stream's means equal the table's bit for bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues
from pyspark.sql.types import (
    DataType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from telemetra.functions.timeparts import DEFAULT_OFFSET, offset_seconds
from telemetra.operators import temperature
from telemetra.streaming.keyed import Order
from telemetra.streaming.runner import append_stream, read_appended
from telemetra.streaming.store import VersionedStore, order_type, version_of

# The greatest event time seen so far, as epoch microseconds.
CLOCK = StructType([StructField("max_micros", LongType())])


def _reading_schema(tie: str, kind: DataType) -> StructType:
    return StructType([StructField(tie, kind), StructField("id", StringType()),
                       StructField("ts", TimestampType()), StructField("dt", DateType()),
                       StructField("temp", DoubleType())])


def _clock_value(store: VersionedStore, batch_id: int):
    row = store.latest_before("clock", batch_id, CLOCK).first()
    return row["max_micros"] if row else None


def advance_clock(rows: DataFrame, clock):
    """The clock after a batch: the greater of the stored clock and the
    batch's greatest event time (epoch microseconds)."""
    batch_max = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
    return max([t for t in (clock, batch_max) if t is not None], default=None)


def _prior(rows: DataFrame, tie: str, clock) -> DataFrame:
    """Greatest event time before each row: earlier batches (the stored
    clock) and earlier rows of this batch in arrival order."""
    rows = temperature.prior_max(rows, "ts", tie, out="_in_batch")
    carried = F.timestamp_micros(F.lit(clock).cast("long"))
    return rows.withColumn("prior_max_ts", F.greatest("_in_batch", carried)).drop("_in_batch")


#: Groups of sensors that share an entry in the state store. A call for each
#: sensor would wait longer for its state than it works. Checkpoints depend on this number.
SENSOR_GROUPS = 256


class _DayChains(StatefulProcessor):
    """Continues the running means of a group of sensors over new readings, which come after all earlier ones."""

    def __init__(self, order: Order) -> None:
        self.turn = ["micros", *order.names]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chains = handle.getListState("chains", "id string, day int, total double, readings long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        out = pd.concat(list(rows), ignore_index=True)
        out["sensor"], names = pd.factorize(out["id"], use_na_sentinel=False)
        out = out.sort_values(["sensor", *self.turn], kind="stable", ignore_index=True)
        ids = [name if isinstance(name, str) else None for name in names]
        chains = {name: chain for name, *chain in self.chains.get()}
        day, total, readings = map(np.array, zip(*(chains.get(name, (0, 0.0, 0)) for name in ids)))
        days, sums = out["day"].to_numpy(), out["temp"].to_numpy() + 0.0
        new = np.diff(out["sensor"], prepend=-1) != 0
        heads = np.flatnonzero(new)  # each sensor's first reading here
        starts = np.flatnonzero(new | (np.diff(days, prepend=days[0]) != 0))
        lengths = np.diff(starts, append=len(out))
        same_day = days[heads] == day
        sums[heads] += np.where(same_day, total, 0.0)
        for start, end in zip(starts, starts + lengths):
            sums[start:end] = np.cumsum(sums[start:end])  # one by one, from the left
        before = np.zeros(len(starts), dtype=int)
        before[np.searchsorted(starts, heads)] = np.where(same_day, readings, 0)
        counts = np.arange(1, len(out) + 1) - np.repeat(starts - before, lengths)
        means = sums / counts
        baseline = np.append(np.nan, means[:-1])
        baseline[heads] = np.divide(total, readings, out=np.full(len(heads), np.nan), where=readings > 0)
        first = np.zeros(len(out), dtype=bool)
        first[heads] = readings == 0
        last = np.append(heads[1:], len(out)) - 1
        chains.update(zip(ids, zip(days[last].tolist(), sums[last].tolist(), counts[last].tolist())))
        self.chains.put([(name, *chain) for name, chain in chains.items()])
        yield out.assign(first=first, running_avg=means, baseline=baseline).drop(columns="sensor")


def running_means(ready: DataFrame, tie: str = "seq", threshold: float = temperature.THRESHOLD) -> DataFrame:
    """Readings with ``running_avg``, ``baseline`` and ``direction``, as a stream.

    ``ready`` is a stream of readings of which none comes before, in ``(ts, tie)``
    order, what an earlier micro-batch held. The share of a group of sensors in
    one micro-batch is sorted in memory. Start the query within
    :func:`telemetra.streaming.keyed.state_store`.
    """
    order = Order(ready, tie)
    rows = ready.select(
        F.pmod(F.xxhash64("id"), F.lit(SENSOR_GROUPS)).alias("sensors"), "id", *order.flat(),
        F.unix_micros("ts").alias("micros"), F.unix_date("dt").alias("day"), "temp")
    out = rows.groupBy("sensors").transformWithStateInPandas(
        _DayChains(order), f"id string, {order.schema()}, micros long, day int, temp double, first boolean, "
                           "running_avg double, baseline double", "Append", "None")
    # pandas gives a NaN back as null; only a sensor's first reading has no baseline
    real = {c: F.coalesce(c, F.lit(float("nan"))) for c in ("temp", "running_avg", "baseline")}
    return out.select(
        order.whole().alias(tie), "id", F.timestamp_micros("micros").alias("ts"),
        F.date_from_unix_date("day").alias("dt"), real["temp"].alias("temp"),
        real["running_avg"].alias("running_avg"), F.when(~F.col("first"), real["baseline"]).alias("baseline"),
    ).withColumn("direction", temperature.direction(threshold=threshold))


class TemperatureStream:
    """Drops late readings, holds the others for the delay and releases them with their means.

    ``process`` is the first query's ``foreachBatch`` function; ``release``
    starts the second query. Results, appended to and never rewritten:
    ``released`` (readings with ``running_avg``, ``baseline`` and
    ``direction``) and ``late`` (dropped ones with the event time they trailed).
    """

    def __init__(self, spark: SparkSession, state_dir: str, tie: str = "seq",
                 delay_seconds: int = 5, threshold: float = temperature.THRESHOLD):
        self.store = VersionedStore(spark, state_dir)
        self.tie = tie
        self.delay = delay_seconds
        self.threshold = threshold
        self.results = f"{self.store.root}/released"

    def schemas(self, kind: DataType | None = None) -> tuple[StructType, StructType, StructType]:
        """Columns of readings on time, late ones and released ones."""
        kind = kind or self.store.order_type("on_time", self.tie)
        reading = _reading_schema(self.tie, kind)
        late = StructType([reading[self.tie], reading["id"], reading["ts"],
                           StructField("prior_max_ts", TimestampType())])
        return reading, late, StructType(reading.fields + [
            StructField("running_avg", DoubleType()), StructField("baseline", DoubleType()),
            StructField("direction", StringType())])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._judge(batch, version_of(batch_id))

    def _judge(self, batch: DataFrame, version: int, final: bool = False) -> None:
        s = self.store
        if all(s.has(n, version) for n in ("on_time", "held", "late", "clock")):
            return
        reading, late, _ = self.schemas(order_type(batch, self.tie))
        rows = batch.select(*reading.fieldNames()).where(F.col("temp").isNotNull()).persist()
        before = _clock_value(s, version)
        judged = _prior(rows, self.tie, before).withColumn("_late", temperature.is_late(self.delay)).persist()
        try:
            clock = advance_clock(rows, before)
            if final and clock is not None:
                # nothing up to the clock is waited for any longer
                clock += self.delay * 1_000_000 + 1000
            waiting = s.latest_before("held", version, reading).unionByName(
                judged.where("NOT _late").select(*reading.fieldNames()))
            # a reading on time may still come from exactly the delay behind the clock
            due = F.coalesce(F.unix_micros("ts") < F.lit(clock).cast("long") - self.delay * 1_000_000, F.lit(False))
            s.commit("on_time", version, waiting.where(due))
            s.commit("held", version, waiting.where(~due))
            s.commit("late", version, judged.where("_late").select(*late.fieldNames()))
            s.commit("clock", version, s.spark.createDataFrame([(clock,)], CLOCK))
        finally:
            judged.unpersist()
            rows.unpersist()

    def release(self, available_now: bool = True) -> StreamingQuery | None:
        """Start the second query; None while no batch has been judged."""
        if not self.store.versions("on_time"):
            return None
        ready = (self.store.spark.readStream.schema(self.schemas()[0])
                 .parquet(f"{self.store.root}/on_time/*"))
        means = running_means(ready, self.tie, self.threshold)
        return append_stream(means, self.results, f"{self.store.root}/release-checkpoint", available_now)

    def last_batch(self) -> int | None:
        """The last micro-batch that was processed."""
        return max((v // 2 for v in self.store.versions("clock")), default=None)

    def flush(self) -> None:
        """Release every held reading. Batches may follow; what they bring from before is late."""
        last = self.last_batch()
        if last is not None:
            self._judge(self.store.spark.createDataFrame([], self.schemas()[0]), version_of(last, final=True), final=True)

    def released(self) -> DataFrame:
        return read_appended(self.store.spark, self.results, self.schemas()[2])

    def late(self) -> DataFrame:
        return self.store.read_all("late", self.schemas()[1])


OPEN_DAYS = StructType([StructField("dt", DateType()), StructField("readings", LongType()),
                        StructField("total", DoubleType())])


class DailyAverageStream:
    """``foreachBatch`` operator: a one-day local window per date, emitted
    once when it closes.

    A date's window closes once some reading has event time at least
    ``delay`` past the local midnight that ends the date; a reading counts
    unless its date had already closed through readings that arrived before
    it. Readings too late for the alerts may still count here.
    """

    def __init__(self, spark: SparkSession, state_dir: str, tie: str = "seq",
                 delay_seconds: int = 5, offset: str = DEFAULT_OFFSET):
        self.store = VersionedStore(spark, state_dir)
        self.tie = tie
        self.delay = delay_seconds
        self.offset_s = offset_seconds(offset)
        self.out_schema = StructType([StructField("dt", DateType()), StructField("readings", LongType()),
                                      StructField("avg_temp", DoubleType())])

    def _close_micros(self, dt_col):
        # Local midnight ending the date, as UTC epoch microseconds, plus the delay.
        days = F.unix_date(dt_col).cast("long") + F.lit(1)
        return days * F.lit(86_400_000_000) - F.lit(self.offset_s * 1_000_000) + F.lit(self.delay * 1_000_000)

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        s, batch_id = self.store, version_of(batch_id, final)
        if all(s.has(n, batch_id) for n in ("emitted", "open", "clock")):
            return
        rows = batch.select(self.tie, "ts", "dt", "temp").where(F.col("temp").isNotNull()).persist()
        try:
            clock = _clock_value(s, batch_id)
            new_clock = advance_clock(rows, clock)
            judged = _prior(rows, self.tie, clock)
            counts = F.coalesce(F.unix_micros("prior_max_ts") < self._close_micros(F.col("dt")), F.lit(True))
            fresh = judged.where(counts).groupBy("dt").agg(
                F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("total"))
            days = (s.latest_before("open", batch_id, OPEN_DAYS).unionByName(fresh)
                    .groupBy("dt").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total")))
            if final:
                closed = F.lit(True)
            elif new_clock is None:
                closed = F.lit(False)
            else:
                closed = F.lit(new_clock) >= self._close_micros(F.col("dt"))
            emitted = days.where(closed).select(
                "dt", "readings", (F.col("total") / F.col("readings").cast("double")).alias("avg_temp"))
            s.commit("emitted", batch_id, emitted)
            s.commit("open", batch_id, days.where(~closed))
            s.commit("clock", batch_id, rows.sparkSession.createDataFrame([(new_clock,)], CLOCK))
        finally:
            rows.unpersist()

    def last_batch(self) -> int | None:
        """The last micro-batch that was processed."""
        return max((v // 2 for v in self.store.versions("clock")), default=None)

    def flush(self) -> None:
        """Close every open date; batches may follow."""
        last = self.last_batch()
        if last is None:
            return
        empty = self.store.spark.createDataFrame([], StructType([
            StructField(self.tie, LongType()), StructField("ts", TimestampType()),
            StructField("dt", DateType()), StructField("temp", DoubleType())]))
        self.process(empty, last, final=True)

    def emitted(self) -> DataFrame:
        return self.store.read_all("emitted", self.out_schema)
