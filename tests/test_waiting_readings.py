"""What a temperature stream keeps between micro-batches."""

from __future__ import annotations

import os

from telemetra.streaming.keyed import state_store
from telemetra.streaming.runner import finish
from telemetra.streaming.temperature import TemperatureStream


def test_only_the_last_seconds_of_readings_wait(spark, scratch_dir):
    """Made-up readings, one a second: all but those of the last five seconds can be passed on at once."""
    stream = TemperatureStream(spark, os.path.join(scratch_dir, "s"))
    readings = spark.range(60).selectExpr(
        "id AS seq", "'a' AS id", "timestamp_seconds(1600000000 + id) AS ts", "DATE'2020-09-13' AS dt",
        "CAST(id AS double) AS temp")
    stream.process(readings, 0)
    finish(stream.release())
    held = spark.read.parquet(os.path.join(scratch_dir, "s", "held", "v=*"))
    assert sorted(r.seq for r in held.collect()) == list(range(54, 60))
    assert sorted(r.seq for r in stream.released().collect()) == list(range(54))
    stream.flush()
    finish(stream.release())
    assert sorted((r.seq, r.running_avg) for r in stream.released().collect()) == [(i, i / 2) for i in range(60)]


def test_sensors_share_entries_of_the_state_store(spark, scratch_dir):
    """Made-up readings of 3,000 sensors over two days, released in two parts that meet within the second day."""
    stream = TemperatureStream(spark, os.path.join(scratch_dir, "s"))
    readings = spark.range(12_000).selectExpr(
        "id AS seq", "concat('s', id % 3000) AS id", "timestamp_seconds(1600000000 + 9 * id) AS ts",
        "date_add(DATE'2020-09-13', CAST(id >= 3000 AS int)) AS dt", "id % 7 + id / 3000 AS temp")
    for batch, part in enumerate(("seq < 7500", "seq >= 7500")):
        stream.process(readings.where(part), batch)
        if batch:
            stream.flush()
        finish(stream.release())
    expected = {}
    for sensor in range(3000):
        temps = [seq % 7 + seq / 3000 for seq in range(sensor, 12_000, 3000)]
        means = [temps[0], temps[1], (temps[1] + temps[2]) / 2, (temps[1] + temps[2] + temps[3]) / 3]
        expected |= {sensor + 3000 * i: (f"s{sensor}", m, b) for i, (m, b) in enumerate(zip(means, [None, *means]))}
    assert {r.seq: (r.id, r.running_avg, r.baseline) for r in stream.released().collect()} == expected
    with state_store(spark):
        kept = (spark.read.format("statestore").option("stateVarName", "chains")
                .load(os.path.join(scratch_dir, "s", "release-checkpoint")))
        assert kept.select("key").distinct().count() <= 256


def test_the_state_store_does_not_count_its_keys(spark):
    counting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(counting, None)
    with state_store(spark):
        assert spark.conf.get(counting) == "false"
    assert spark.conf.get(counting, None) == before
