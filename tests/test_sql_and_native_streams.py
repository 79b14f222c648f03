"""The SQL view forms and Spark's native watermark window."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from telemetra.operators import temperature
from telemetra.plans import sql
from telemetra.sources import tables
from telemetra.streaming import native
from tests.oracle import assert_same_rows, spark_frame


def test_sql_view_queries_equal_operators(spark, tiny_dir):
    df = tables.temp_readings(spark, tiny_dir)
    r = temperature.readings(df)
    assert_same_rows(sql.running_average_sql(df), spark_frame(temperature.running_average(r)), rel=0)
    assert_same_rows(sql.daily_average_sql(df), spark_frame(temperature.daily_average(r)))


def test_native_window_emits_closed_days_once(spark, tiny_dir, scratch_dir):
    src = tables.temp_readings(spark, tiny_dir)
    folder = os.path.join(scratch_dir, "in")
    src.repartitionByRange(4, "seq").write.parquet(folder)
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch_dir, "out")
    q = (native.daily_average_windows(stream).writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start(out))
    q.awaitTermination()
    emitted = spark.read.parquet(out)
    got = emitted.collect()
    batch = {r.dt: r.readings for r in temperature.daily_average(temperature.readings(src)).collect()}
    assert len({r.dt for r in got}) == len(got)
    assert got and all(r.readings <= batch[r.dt] for r in got)
    assert max(r.dt for r in got) < max(batch)   # the last day is still open
    # Windows start at local midnight (16:00 UTC for UTC+08:00); the session is UTC.
    assert {r[0] for r in emitted.select(F.hour("window_start")).collect()} == {16}
