"""Parsing and quarantine of raw log lines against a line-by-line model."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from telemetra.operators import ingest
from telemetra.sources import tables
from tests import models
from tests.conftest import data_root


def _folders():
    root = data_root()
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def _utc(ts):
    return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _same_float(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("which", [0, 1], ids=["sf0.01", "odd"])
def test_temperature_lines_match_model(spark, which):
    folder = _folders()[which]
    lines = tables.temp_lines(spark, folder)
    raw = {r.line_id: r for r in lines.collect()}
    good = {r.line_id: r for r in ingest.parse_temperature_lines(lines).collect()}
    bad = {r.line_id: r.reason for r in ingest.quarantine_temperature_lines(lines).collect()}
    assert not set(good) & set(bad)
    assert set(good) | set(bad) == set(raw)
    for lid, row in raw.items():
        reason, parsed = models.classify_temp(row.line)
        if reason:
            assert bad.get(lid) == reason, (row.line, bad.get(lid), reason)
        else:
            g = good[lid]
            sid, ts, day, temp = parsed
            assert (g.id, _utc(g.ts), g.dt) == (sid, ts, day), row.line
            assert _same_float(g.temp, temp), row.line


@pytest.mark.parametrize("signed", [False, True], ids=["digits", "signed"])
@pytest.mark.parametrize("which", [0, 1], ids=["sf0.01", "odd"])
def test_oil_lines_match_model(spark, which, signed):
    folder = _folders()[which]
    lines = tables.oil_lines(spark, folder)
    raw = {r.line_id: r for r in lines.collect()}
    good = {r.line_id: r for r in ingest.parse_oil_lines(lines, signed=signed).collect()}
    bad = {r.line_id: r.reason for r in ingest.quarantine_oil_lines(lines, signed=signed).collect()}
    assert not set(good) & set(bad)
    assert set(good) | set(bad) == set(raw)
    for lid, row in raw.items():
        reason, parsed = models.classify_oil(row.line, signed)
        if reason:
            assert bad.get(lid) == reason, (row.line, bad.get(lid), reason)
        else:
            g = good[lid]
            assert (g.id, _utc(g.ts)) == parsed[:2], row.line
            assert [g.acidity, g.denseness, g.moisture] == list(parsed[2:]), row.line


def test_field_rules_on_made_up_lines(spark):
    # Made-up lines covering each rule of the two formats.
    temp = ["T1,2020-01-30 19:00:00,25", "T1,2020-01-30 19:00:01, 25.3 ", "t1 ,2020-01-30 19:00:02,2.53e1",
            "T1,2020-01-30 19:00:03,25,3", "T1,2020-01-30 19:00:04,NaN,fw=2.4.1", "", "id,time,temp",
            "T1,2020-1-30 19:00:00,25", "T1,2025-02-29 10:00:00,25", "T1,2020-01-30 19:00:00,ERR",
            "T1,2020-01-30 24:00:00,25", "T1,2020-01-30 19:00:60,25", "T1,2020-01-30"]
    df = spark.createDataFrame([(i, "f", i + 1, s) for i, s in enumerate(temp)],
                               "line_id long, path string, line_no int, line string")
    rows = {r.line_id: r for r in ingest.classify_temperature_lines(df).collect()}
    assert [rows[i].reason for i in range(len(temp))] == [
        None, None, None, None, None, "fields", "time", "time", "time", "value", "time", "time", "fields"]
    assert rows[1].temp == 25.3 and rows[2].temp == 25.3 and rows[2].id == "t1 "
    assert rows[3].temp == 25.0 and math.isnan(rows[4].temp)
    parsed = {r.line_id: r for r in ingest.parse_temperature_lines(df).collect()}
    assert parsed[0].dt == dt.date(2020, 1, 30) and set(parsed) == {0, 1, 2, 3, 4}

    oil = ["Q1,2020-01-30 19:30:10,AB:-3.5,AB:1e3,A1:37.8", "Q1,2020-01-30 19:30:10,CE:0.11%,37.8,ab:2.83e1,batt=87",
           "Q1,2020-01-30 19:30:10,AB:,AE:1,CE:1", "Q1,2020-01-30 19:30:10,AB:1.2.3,AE:1,CE:1",
           "Q1,2020-01-30 19:30:10,AB:2^3,AE:1,CE:1", "Q1,2020-01-30T19:30:10,AB:1,AE:1,CE:1", "Q1,x,y"]
    df = spark.createDataFrame([(i, "f", i + 1, s) for i, s in enumerate(oil)],
                               "line_id long, path string, line_no int, line string")
    rows = {r.line_id: r for r in ingest.classify_oil_lines(df).collect()}
    assert [rows[i].reason for i in range(len(oil))] == [None, None, "value", "value", "value", "time", "fields"]
    assert (rows[0].acidity, rows[0].denseness, rows[0].moisture) == (3.5, 13.0, 137.8)
    assert (rows[1].acidity, rows[1].denseness, rows[1].moisture) == (0.11, 37.8, 2.831)
    signed = {r.line_id: r for r in ingest.classify_oil_lines(df, signed=True).collect()}
    assert (signed[0].acidity, signed[0].denseness, signed[0].moisture) == (-3.5, 1000.0, 37.8)
    assert signed[1].reason == "value"


def test_quarantine_summary_counts_every_bad_line(spark, small_dir):
    from telemetra.plans import catalog

    rows = catalog.quarantine_summary(spark, small_dir).collect()
    bad_temp = ingest.quarantine_temperature_lines(tables.temp_lines(spark, small_dir)).count()
    bad_oil = ingest.quarantine_oil_lines(tables.oil_lines(spark, small_dir)).count()
    assert sum(r.lines for r in rows if r.log == "temp") == bad_temp
    assert sum(r.lines for r in rows if r.log == "oil") == bad_oil
    assert all(r.gateway.startswith("gw") and r.first_line_id <= r.last_line_id for r in rows)
