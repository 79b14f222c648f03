"""Analyses of alerts and feeds give the same rows as DuckDB, odd rows included."""

from __future__ import annotations

import os

import pytest

from telemetra.operators import incidents
from telemetra.plans import analysis, jobs
from telemetra.sources import tables
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_frame

PAIRS = {
    "alert_threshold_sweep": analysis.ALERT_THRESHOLD_SWEEP_SQL,
    "late_data_alert_audit": analysis.LATE_DATA_ALERT_AUDIT_SQL,
    "alert_incident_job": analysis.ALERT_INCIDENT_JOB_SQL,
    "reporting_gaps": analysis.REPORTING_GAPS_SQL,
    "sensor_view": analysis.SENSOR_VIEW_SQL,
    "temperature_job": analysis.TEMPERATURE_JOB_SQL,
    "measurement_history_job": analysis.MEASUREMENT_HISTORY_JOB_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_analysis_matches_sql(spark, name, folder):
    folder = os.path.join(data_root(), folder)
    assert_same_rows(getattr(analysis, name)(spark, folder), duckdb_frame(folder, PAIRS[name]))


@pytest.mark.parametrize("rows_per_block", [3, 60])
def test_incidents_go_on_across_blocks(spark, tiny_dir, rows_per_block):
    found = incidents.incidents(tables.temp_readings(spark, tiny_dir), tables.oil_readings(spark, tiny_dir), rows_per_block)
    assert_same_rows(found, duckdb_frame(tiny_dir, analysis.ALERT_INCIDENT_JOB_SQL))


def test_any_sql_runs_over_the_log(spark, tiny_dir):
    answer = analysis.sensor_view(spark, tiny_dir, "SELECT count(DISTINCT id) AS n FROM temp_sensor")
    assert answer.first().n > 0


def test_one_job_writes_alerts_and_report(spark, tiny_dir, scratch_dir):
    out = jobs.temperature_job(tables.temp_lines(spark, tiny_dir), scratch_dir)
    for output, folder in out.text_dirs.items():
        written = sorted(r.value for r in spark.read.text(folder).collect())
        assert written == sorted(r.text for r in out.result.where(out.result.output == output).collect())
    assert out.quarantine.where("reason is null").count() == 0
