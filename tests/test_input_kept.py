"""No input is lost: after a flush, on a second log, or to a lenient time check."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.functions.formatting import six_decimals
from telemetra.operators import ingest
from telemetra.plans import incremental, jobs
from telemetra.streaming.runner import finish
from telemetra.streaming.temperature import DailyAverageStream, TemperatureStream

READING = "seq long, id string, ts timestamp, dt date, temp double"
LINE = "line_id long, path string, line_no int, line string"


def _batch(spark, *rows):
    """Readings made up for the test: (seq, day, second, temperature)."""
    return spark.createDataFrame(
        [(seq, "T1", dt.datetime(2025, 3, day, 4, 0, second), dt.date(2025, 3, day), temp)
         for seq, day, second, temp in rows], READING)


def test_batches_after_a_flush_are_processed(spark, scratch_dir):
    stream = TemperatureStream(spark, f"{scratch_dir}/alerts")
    daily = DailyAverageStream(spark, f"{scratch_dir}/daily")
    for operator in (stream, daily):
        operator.flush()
        operator.process(_batch(spark, (1, 1, 0, 20.0), (2, 1, 9, 22.0)), 0)
        operator.flush()
        operator.process(_batch(spark, (11, 2, 0, 24.0), (12, 2, 9, 26.0)), 1)
        operator.flush()
        operator.flush()
    finish(stream.release())
    assert sorted(r.seq for r in stream.released().collect()) == [1, 2, 11, 12]
    assert {r.seq: r.baseline for r in stream.released().collect()}[11] == 21.0
    assert sorted((r.dt.day, r.avg_temp) for r in daily.emitted().collect()) == [(1, 21.0), (2, 25.0)]


def test_another_log_in_the_same_folder_is_another_run(spark, scratch_dir):
    def log(day):
        return spark.createDataFrame([(1, "a.log", 1, f"T1,2025-02-0{day} 10:00:00,20.0")], LINE)

    first = jobs.daily_report_job(log(1), scratch_dir)
    second = jobs.daily_report_job(log(2), scratch_dir)
    again = jobs.daily_report_job(log(1), scratch_dir)
    assert [o.result.first().dt.day for o in (first, second, again)] == [1, 2, 1]
    runs = [o.text_dirs["avg"].rpartition("/")[2] for o in (first, second, again)]
    assert runs[0] == runs[2] != runs[1]


def test_a_second_delivery_for_a_day_is_added(spark, scratch_dir):
    """Made-up logs of one day: more lines, then the oil log, then the same again."""
    def log(*lines):
        return spark.createDataFrame([(i, f"gw1/2025-02-01/{name}.log", 1, line) for i, name, line in lines], LINE)

    first = (1, "t1", "T1,2025-02-01 10:00:00,20.0"), (2, "t2", "bad")
    more = (3, "t3", "T1,2025-02-01 10:00:00,21.0"), (4, "t4", "worse")
    oil = (5, "o1", "Q1,2025-02-01 10:00:00,AB:1,AE:2,CE:3"), (6, "o2", "bad oil")
    for temp_lines, oil_lines, ids, bad in (
            (first, (), {1}, [2]), (first + more, (), {3}, [2, 4]), ((), oil, {3, 5}, [2, 4, 6]),
            (first, oil, {3, 5}, [2, 4, 6])):
        history = incremental.measurement_history(log(*temp_lines), log(*oil_lines), scratch_dir)
        assert {r.line_id for r in history.table().collect()} == ids
        assert sorted(r.line_id for r in history.quarantine().collect()) == bad


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_a_time_with_a_line_terminator_is_rejected(spark, end):
    lines = spark.createDataFrame([(1, "a", 1, f"T1,2025-02-01 10:00:00{end},20.0")], LINE)
    assert ingest.classify_temperature_lines(lines).first().reason == "time"


def test_six_decimals_round_the_shortest_decimal_half_up(spark):
    cases = {5e-7: "0.000001", 0.0078125: "0.007813", -1e-9: "-0.000000", 28.3: "28.300000",
             1e22: "10000000000000000000000.000000", float("inf"): "Infinity"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", six_decimals(F.col("x")))
    assert {r[0]: r[1] for r in rows.collect()} == cases
