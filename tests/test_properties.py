"""Property tests: random small series against the sequential models, and
plan shapes of the table detectors."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telemetra.operators import oil, temperature
from telemetra.sources import tables
from tests import models
from tests.oracle import assert_same_rows

BASE = dt.datetime(2025, 3, 1, 15, 50, 0, tzinfo=dt.timezone.utc)

temps = st.one_of(st.integers(-100, 400).map(lambda t: t / 10.0), st.just(float("nan")))
readings = st.lists(st.tuples(st.sampled_from(["A", "B", "a", "A "]), st.integers(0, 3 * 3600), temps),
                    min_size=1, max_size=40)


def _local_day(ts):
    return (ts + dt.timedelta(hours=8)).date()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings, st.integers(1, 5))
def test_temperature_alerts_match_model(spark, rows, partitions):
    data = [(i, sid, BASE + dt.timedelta(seconds=sec), _local_day(BASE + dt.timedelta(seconds=sec)), t)
            for i, (sid, sec, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, ts timestamp, dt date, temp double").repartition(partitions)
    expected = pd.DataFrame(models.temperature_alerts(data), columns=temperature.ALERT_COLUMNS)
    assert_same_rows(temperature.temperature_alerts(df), expected, rel=0)


values = st.one_of(st.integers(0, 300).map(float), st.just(float("nan")), st.none())
oil_rows = st.lists(st.tuples(st.sampled_from(["Q1", "Q2"]), values, values, values), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(oil_rows, st.integers(1, 5), st.sampled_from([1, 3, 10**6]))
def test_oil_alerts_match_model(spark, rows, partitions, rows_per_block):
    data = [(i * 7 + 1, sid, BASE + dt.timedelta(seconds=i), a, d, m) for i, (sid, a, d, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, ts timestamp, acidity double, denseness double, "
                                     "moisture double").repartition(partitions)
    seq = []
    for s, sid, ts, a, d, m in data:
        for metric, v in (("acidity", a), ("denseness", d), ("moisture", m)):
            if v is not None:
                seq.append((s, sid, ts, metric, v))
    expected = pd.DataFrame(models.oil_matches(seq), columns=oil.ALERT_COLUMNS)
    assert_same_rows(oil.oil_alerts(df, rows_per_block=rows_per_block), expected, rel=0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plans_stay_in_the_jvm(spark, tiny_dir):
    t = temperature.temperature_alerts(temperature.readings(tables.temp_readings(spark, tiny_dir)))
    o = oil.oil_alerts(tables.oil_readings(spark, tiny_dir), rows_per_block=100)
    for plan in (_plan(t), _plan(o)):
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # Every window over readings is partitioned by sensor and day / metric and block.
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", _plan(t))
    assert windows and all("id#" in keys for keys in windows)
    assert "PushedFilters: [IsNotNull(temp)]" in _plan(t)


def test_oil_detector_shuffles_readings_once(spark, tiny_dir):
    plan = _plan(oil.oil_alerts(tables.oil_readings(spark, tiny_dir)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One exchange by sensor serves all three metrics (the input fits one block).
    assert len(exchanges) == 1 and exchanges[0].startswith("id#")


def test_temperature_alerts_take_one_pass(spark, tiny_dir):
    alerts = temperature.temperature_alerts(temperature.readings(tables.temp_readings(spark, tiny_dir)))
    alerts.collect()
    plan = _plan(alerts).split("== Initial Plan ==")[0]
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # All readings are exchanged by sensor and day; by sensor alone only alerts and the ends of days.
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert ["dt#" in k for k in keys] == [False, True]
