"""Edge cases of the temperature, report and oil rules on small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from telemetra.functions.formatting import two_decimals
from telemetra.operators import oil, reports, temperature

DAY = dt.date(2020, 1, 30)


def _temps(spark, series, sensor="T1", day=DAY):
    """(offset seconds, temp[, sensor, day]) tuples as typed readings."""
    rows = []
    base = dt.datetime(2020, 1, 30, 11, 0, 0, tzinfo=dt.timezone.utc)
    for i, item in enumerate(series):
        sec, temp, *rest = item
        sid = rest[0] if rest else sensor
        d = rest[1] if len(rest) > 1 else day
        rows.append((i + 1, sid, base + dt.timedelta(seconds=sec), d, float(temp)))
    return spark.createDataFrame(rows, "seq long, id string, ts timestamp, dt date, temp double")


def _alerts(spark, series):
    out = temperature.temperature_alerts(_temps(spark, series)).orderBy("seq").collect()
    return [(r.temp, r.baseline, r.direction) for r in out]


def test_sample_running_means_and_alert_line(spark):
    df = _temps(spark, [(0, 25), (1, 22), (2, 29)])
    means = [r.running_avg for r in temperature.running_average(df).orderBy("seq").collect()]
    assert means == [25.0, 23.5, 25.333333333333332]
    alerts = temperature.temperature_alerts(df)
    lines = [r.text for r in reports.render_temperature_alerts(alerts).collect()]
    assert lines == ["T1,2020-01-30 19:00:02,29.0; 温度过高"]
    report = [r.text for r in reports.render_daily_report(temperature.daily_average(df)).collect()]
    assert report == ["2020-01-30 25.33"]


@pytest.mark.parametrize("series,expected", [
    ([(0, 100)], []),                                                  # first reading never alerts
    ([(0, 25), (1, 22), (2, 18)], [(18.0, 23.5, "low")]),
    ([(0, 25), (1, 30)], []),                                          # exactly the threshold
    ([(0, 25), (1, 20)], []),
    ([(0, 27.2), (1, 32.2)], [(32.2, 27.2, "high")]),                 # binary doubles decide
    ([(0, 20), (1, 40), (2, 20)], [(40.0, 20.0, "high"), (20.0, 30.0, "low")]),
    ([(0, 25), (0, 31)], [(31.0, 25.0, "high")]),                     # same second, seq order
    ([(0, 25), (1, float("nan")), (2, 40)], []),                       # NaN never alerts
], ids=["T1", "T2", "T3a", "T3b", "T4", "T5", "T7", "T8"])
def test_temperature_rules(spark, series, expected):
    assert _alerts(spark, series) == expected


def test_day_change_compares_with_last_active_day(spark):
    day2 = DAY + dt.timedelta(days=1)
    df = _temps(spark, [(0, 20), (1, 22), (86400, 30, "T1", day2), (86401, 30, "T1", day2)])
    got = [(r.temp, r.baseline, r.baseline_dt) for r in temperature.day_start_alerts(df).collect()]
    assert got == [(30.0, 21.0, DAY)]
    assert len(temperature.temperature_alerts(df).collect()) == 1


def test_two_sensors_do_not_mix(spark):
    df = _temps(spark, [(0, 10, "A"), (1, 50, "B"), (2, 11, "A"), (3, 51, "B")])
    assert temperature.temperature_alerts(df).count() == 0


def test_daily_average_pools_sensors_and_epoch_split(spark):
    df = _temps(spark, [(0, 10, "A"), (1, 10, "A"), (2, 40, "B")])
    assert [r.avg_temp for r in temperature.daily_average(df).collect()] == [20.0]
    # 10 at 07:59:59 and 30 at 08:00:00 local (UTC+8) on one local date.
    base = dt.datetime(2020, 1, 29, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(1, "A", base, DAY, 10.0), (2, "A", base + dt.timedelta(seconds=1), DAY, 30.0)]
    df = spark.createDataFrame(rows, "seq long, id string, ts timestamp, dt date, temp double")
    assert [r.avg_temp for r in temperature.daily_average(df).collect()] == [20.0]
    split = sorted(r.avg_temp for r in temperature.daily_average_epoch(df).collect())
    assert split == [10.0, 30.0]


def test_two_decimal_rendering(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (1234.5,), (-0.001,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["0.12", "0.38", "2.67", "1234.50", "-0.00", "NaN"]


def _oil_series(spark, values, times=None):
    base = dt.datetime(2020, 1, 30, 11, 30, 0, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "Q1", base + dt.timedelta(seconds=(times[i] if times else 10 * i)), float(v), 100.0, 0.11)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, id string, ts timestamp, acidity double, denseness double, "
                                       "moisture double")


def _pairs(spark, values, times=None, order=("seq",)):
    out = oil.oil_alerts(_oil_series(spark, values, times), metrics=("acidity",), order=order)
    rows = out.orderBy("match_seq", "occurrence").collect()
    return [r.value for r in rows]


@pytest.mark.parametrize("values,expected", [
    ([1, 100], []),
    ([100, 150, 100], []),
    ([100, 110, 110], []),
    ([100, 150, 111], [150.0, 111.0]),
    ([100, 120, 140, 160], [120.0, 140.0, 140.0, 160.0]),
    ([100, 120, 120, 120], [120.0, 120.0]),
    ([0, 0.01, 0.01], [0.01, 0.01]),
    ([-10, -10, -10], [-10.0, -10.0]),
    ([100, float("nan"), 150, 160], []),
], ids=["O1", "O2", "O3", "O4", "O5", "O6", "O7", "O8", "NaN"])
def test_oil_rules(spark, values, expected):
    assert _pairs(spark, values) == expected


def test_oil_arrival_order_versus_event_order(spark):
    # 120 at :20, 100 at :10, 120 at :30, in that arrival order.
    assert _pairs(spark, [120, 100, 120], times=[20, 10, 30]) == []
    assert _pairs(spark, [120, 100, 120], times=[20, 10, 30], order=("ts", "seq")) == [120.0, 120.0]


def test_oil_sample_text(spark):
    base = dt.datetime(2020, 1, 30, 11, 30, 0, tzinfo=dt.timezone.utc)
    sample = [(10, 37.8, 100, 0.11), (20, 48.9, 100, 0.11), (25, 37.8, 100, 1.11), (32, 48.9, 111, 1.11),
              (40, 49.9, 113, 0.11)]
    rows = [(i + 1, "Q1", base + dt.timedelta(seconds=s), a, float(d), m) for i, (s, a, d, m) in enumerate(sample)]
    df = spark.createDataFrame(rows, "seq long, id string, ts timestamp, acidity double, denseness double, "
                                     "moisture double")
    alerts = oil.oil_alerts(df)
    text = reports.render_oil_alerts(alerts).orderBy("metric", "match_seq", "occurrence").collect()
    assert [r.text for r in text] == [
        "Q1,2020-01-30 19:30:32,酸度:48.900000, 第一次酸度过高",
        "Q1,2020-01-30 19:30:40,酸度:49.900000, 第二次酸度过高",
        "Q1,2020-01-30 19:30:32,稠度:111.000000, 第一次稠度过高",
        "Q1,2020-01-30 19:30:40,稠度:113.000000, 第二次稠度过高",
        "Q1,2020-01-30 19:30:25,含水量:1.110000, 第一次含水量过高",
        "Q1,2020-01-30 19:30:32,含水量:1.110000, 第二次含水量过高",
    ]


def test_unknown_metric_is_rejected(spark):
    with pytest.raises(ValueError):
        oil.metric_readings(_oil_series(spark, [1, 2, 3]), metrics=("viscosity",))


def test_nan_mean_propagates_for_the_rest_of_the_day(spark):
    df = _temps(spark, [(0, 25), (1, float("nan")), (2, 40)])
    means = [r.running_avg for r in temperature.running_average(df).orderBy("seq").collect()]
    assert means[0] == 25.0 and math.isnan(means[1]) and math.isnan(means[2])
