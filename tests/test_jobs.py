"""Whole batch jobs: text output, quarantine, and exactly-once commits."""

from __future__ import annotations

import glob
import os

from telemetra.operators import ingest, temperature
from telemetra.plans import jobs
from telemetra.sources import tables
from tests import models


def _text_lines(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*", "*", "part-*")):
        with open(path, encoding="utf-8") as f:
            out += f.read().splitlines()
    return sorted(out)


def test_temperature_alert_job_writes_once(spark, tiny_dir, scratch_dir):
    lines = tables.temp_lines(spark, tiny_dir)
    first = jobs.temperature_alert_job(lines, scratch_dir, run_key="r1")
    rows = first.result.collect()
    parsed = ingest.parse_temperature_lines(lines).collect()
    expected = models.temperature_alerts([(r.line_id, r.id, r.ts, r.dt, r.temp) for r in parsed])
    assert sorted((r.line_id, r.direction) for r in rows) == sorted((e[0], e[6]) for e in expected)
    text = _text_lines(os.path.join(scratch_dir, "output", "temp", "alert"))
    assert text == sorted(r.text for r in rows)
    assert all(t.endswith(("; 温度过高", "; 温度过低")) for t in text)
    # A rerun of the same run commits nothing new.
    jobs.temperature_alert_job(lines, scratch_dir, run_key="r1")
    assert _text_lines(os.path.join(scratch_dir, "output", "temp", "alert")) == text
    bad = first.quarantine.collect()
    assert {r.reason for r in bad} <= {"fields", "time", "value"}
    assert len(bad) + len(parsed) == lines.count()


def test_daily_report_job(spark, tiny_dir, scratch_dir):
    lines = tables.temp_lines(spark, tiny_dir)
    out = jobs.daily_report_job(lines, scratch_dir, run_key="r1").result
    good = ingest.parse_temperature_lines(lines)
    expected = {r.dt: r.avg_temp for r in temperature.daily_average(good).collect()}
    got = {r.dt: r for r in out.collect()}
    assert set(got) == set(expected)
    for d, r in got.items():
        assert r.text.startswith(d.isoformat() + " ")
    assert _text_lines(os.path.join(scratch_dir, "output", "temp", "avg")) == sorted(r.text for r in got.values())


def test_oil_alert_job_one_folder_per_metric(spark, tiny_dir, scratch_dir):
    lines = tables.oil_lines(spark, tiny_dir)
    out = jobs.oil_alert_job(lines, scratch_dir, run_key="r1")
    rows = out.result.collect()
    good = ingest.parse_oil_lines(lines).collect()
    seq = []
    for r in sorted(good, key=lambda x: x.line_id):
        for m in ("acidity", "denseness", "moisture"):
            seq.append((r.line_id, r.id, r.ts, m, getattr(r, m)))
    expected = models.oil_matches(seq)
    assert sorted((r.match_line_id, r.metric, r.occurrence, r.line_id) for r in rows) == \
        sorted((e[0], e[1], e[2], e[3]) for e in expected)
    for metric in ("acidity", "denseness", "moisture"):
        text = _text_lines(os.path.join(scratch_dir, "output", "oil", metric))
        assert text == sorted(r.text for r in rows if r.metric == metric)
