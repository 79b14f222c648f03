"""Spark's own event-time machinery: watermark and tumbling windows.

``with_event_time`` declares ``ts`` as event time with a bounded disorder.
Spark drops rows at or behind the watermark, so the delay gets one extra
millisecond to keep a row exactly ``delay`` behind. The watermark advances
once per micro-batch (to the greatest event time of earlier batches minus the
delay), so which rows are dropped depends on how batches fall; the
``foreachBatch`` operators in ``temperature`` apply the per-row rule instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timeparts import DEFAULT_OFFSET, offset_seconds


def with_event_time(stream: DataFrame, delay_seconds: int = 5, column: str = "ts") -> DataFrame:
    return stream.withWatermark(column, f"{delay_seconds * 1000 + 1} milliseconds")


def distinct_readings(stream: DataFrame, key: str = "seq", column: str = "arrived_at",
                      delay_seconds: int = 60) -> DataFrame:
    """Each reading once, however often it is delivered.

    Copies agree in ``key`` and in ``column``, the time of arrival, which
    hardly ever runs backwards; so no reading is late by it, whatever its event
    time. Spark forgets a key once the watermark has passed its arrival.
    """
    return with_event_time(stream, delay_seconds, column).dropDuplicates([key, column])


def passed_watermark(stream: DataFrame, key: str = "seq", delay_seconds: int = 5) -> DataFrame:
    """(key, ts) of the readings that a stateful query sees: Spark drops those behind the watermark."""
    readings = stream.where(F.col("temp").isNotNull()).select(key, "ts")
    return with_event_time(readings, delay_seconds).dropDuplicates([key, "ts"])


def day_window_start(offset: str = DEFAULT_OFFSET, align: str = "local") -> str:
    """``startTime`` of a one-day window: local midnight, or UTC midnight."""
    if align == "epoch":
        return "0 seconds"
    if align != "local":
        raise ValueError("align must be 'local' or 'epoch'")
    return f"{(-offset_seconds(offset)) % 86_400} seconds"


def daily_average_windows(stream: DataFrame, offset: str = DEFAULT_OFFSET, align: str = "local",
                          delay_seconds: int = 5) -> DataFrame:
    """Pooled mean per local date in a one-day tumbling event-time window,
    emitted once (append mode) when the watermark passes the window's end."""
    win = F.window("ts", "1 day", "1 day", day_window_start(offset, align))
    return (with_event_time(stream.where(F.col("temp").isNotNull()), delay_seconds)
            .groupBy("dt", win)
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))
            .select("dt", F.col("window.start").alias("window_start"), "readings", "avg_temp"))
