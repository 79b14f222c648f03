"""Tables kept current by arrival-date batches equal the full computation,
also when a run stops and a new one resumes from the committed batches."""

from __future__ import annotations

import os

from telemetra.operators import oil, temperature
from telemetra.plans.incremental import (
    DailyReportMerge, OilAlertMerge, TemperatureAlertMerge, apply_in_batches, split_by_arrival,
)
from telemetra.sources import tables
from tests.oracle import assert_same_rows, spark_frame


def _resumed(spark, make, batches):
    half = len(batches) // 2
    apply_in_batches(make(), batches[:half], spark)
    return apply_in_batches(make(), batches, spark)   # a new run skips committed batches


def test_temperature_alert_merge(spark, tiny_dir, scratch_dir):
    df = tables.temp_readings(spark, tiny_dir)
    batches = split_by_arrival(df, os.path.join(scratch_dir, "batches"))
    assert len(batches) > 20
    got = _resumed(spark, lambda: TemperatureAlertMerge(spark, os.path.join(scratch_dir, "t")), batches)
    assert_same_rows(got, spark_frame(temperature.temperature_alerts(temperature.readings(df))))


def test_a_batch_recomputes_only_the_sensor_days_it_touches(spark, scratch_dir):
    """Made-up readings: a late one lowers a day's mean, which the next day's first reading is judged by."""
    def batch(*rows):
        return spark.createDataFrame(rows, "seq long, id string, ts string, temp double").selectExpr(
            "seq", "id", "CAST(ts AS timestamp) AS ts", "CAST(ts AS date) AS dt", "temp")

    merge = TemperatureAlertMerge(spark, scratch_dir)
    merge.apply(batch((1, "a", "2025-03-01 10:00", 20.0), (2, "a", "2025-03-02 10:00", 24.0),
                      (3, "b", "2025-03-01 10:00", 20.0), (4, "b", "2025-03-01 11:00", 30.0)), 0)
    assert [r.seq for r in merge.table().collect()] == [4]
    merge.apply(batch((5, "a", "2025-03-01 11:00", 16.0)), 1)
    assert sorted((r.seq, r.baseline) for r in merge.table().collect()) == [(2, 18.0), (4, 20.0)]
    revised = spark.read.parquet(os.path.join(scratch_dir, "marks", "v=000000000001"))
    assert {(r.id, str(r.dt)) for r in revised.collect()} == {("a", "2025-03-01")}
    merge.apply(batch(), 2)  # a day without readings
    assert merge.table().count() == 2


def test_oil_alert_merge(spark, tiny_dir, scratch_dir):
    df = tables.oil_readings(spark, tiny_dir)
    batches = split_by_arrival(df, os.path.join(scratch_dir, "batches"))
    got = _resumed(spark, lambda: OilAlertMerge(spark, os.path.join(scratch_dir, "o")), batches)
    assert_same_rows(got, spark_frame(oil.oil_alerts(df)), rel=0)


def test_daily_report_merge(spark, tiny_dir, scratch_dir):
    df = tables.temp_readings(spark, tiny_dir)
    batches = split_by_arrival(df, os.path.join(scratch_dir, "batches"))
    got = _resumed(spark, lambda: DailyReportMerge(spark, os.path.join(scratch_dir, "d")), batches)
    assert_same_rows(got, spark_frame(temperature.daily_average(temperature.readings(df))))
