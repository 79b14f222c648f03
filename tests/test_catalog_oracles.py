"""Every catalog query that has reference SQL gives the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from telemetra.plans import catalog
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_frame

PAIRS = [
    ("running_average", catalog.RUNNING_AVERAGE_SQL),
    ("previous_baseline", catalog.PREVIOUS_BASELINE_SQL),
    ("temperature_alerts", catalog.TEMPERATURE_ALERTS_SQL),
    ("day_start_alerts", catalog.DAY_START_ALERTS_SQL),
    ("temperature_alerts_for_day", catalog.TEMPERATURE_ALERTS_FOR_DAY_SQL),
    ("alert_counts_by_day", catalog.ALERT_COUNTS_BY_DAY_SQL),
    ("sensor_day_means", catalog.SENSOR_DAY_MEANS_SQL),
    ("sensor_state_snapshot", catalog.SENSOR_STATE_SNAPSHOT_SQL),
    ("daily_average", catalog.DAILY_AVERAGE_SQL),
    ("daily_average_epoch", catalog.DAILY_AVERAGE_EPOCH_SQL),
    ("local_time_readings", catalog.LOCAL_TIME_READINGS_SQL),
    ("late_temperature_readings", catalog.LATE_TEMPERATURE_READINGS_SQL),
    ("oil_metric_readings", catalog.OIL_METRIC_READINGS_SQL),
    ("previous_two_readings", catalog.PREVIOUS_TWO_READINGS_SQL),
    ("sustained_rise_matches", catalog.SUSTAINED_RISE_MATCHES_SQL),
    ("oil_alerts", catalog.OIL_ALERTS_SQL),
    ("oil_alerts_event_order", catalog.OIL_ALERTS_EVENT_ORDER_SQL),
    ("oil_alert_counts_by_day", catalog.OIL_ALERT_COUNTS_BY_DAY_SQL),
    ("oil_sensor_state", catalog.OIL_SENSOR_STATE_SQL),
    ("sensor_data_quality_by_day", catalog.SENSOR_DATA_QUALITY_BY_DAY_SQL),
    ("daily_report_text", catalog.DAILY_REPORT_TEXT_SQL),
    ("temperature_alert_text", catalog.TEMPERATURE_ALERT_TEXT_SQL),
    ("oil_alert_text", catalog.OIL_ALERT_TEXT_SQL),
    ("parse_temperature_lines", catalog.PARSE_TEMPERATURE_LINES_SQL),
    ("quarantine_temperature_lines", catalog.QUARANTINE_TEMPERATURE_LINES_SQL),
    ("parse_oil_lines", catalog.PARSE_OIL_LINES_SQL),
    ("quarantine_oil_lines", catalog.QUARANTINE_OIL_LINES_SQL),
    ("merge_daily_report", catalog.MERGE_DAILY_REPORT_SQL),
    ("temperature_alert_job", catalog.TEMPERATURE_ALERT_JOB_SQL),
    ("daily_report_job", catalog.DAILY_REPORT_JOB_SQL),
    ("oil_alert_job", catalog.OIL_ALERT_JOB_SQL),
    ("parse_oil_lines_signed", catalog.PARSE_OIL_LINES_SIGNED_SQL),
    ("quarantine_summary", catalog.QUARANTINE_SUMMARY_SQL),
    ("oil_data_quality_by_day", catalog.OIL_DATA_QUALITY_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, small_dir, name, sql):
    got = getattr(catalog, name)(spark, small_dir)
    expected = duckdb_frame(small_dir, sql)
    assert_same_rows(got, expected)


ODD_PAIRS = [p for p in PAIRS if not p[0].startswith("merge_")]


@pytest.mark.parametrize("name,sql", ODD_PAIRS, ids=[p[0] for p in ODD_PAIRS])
def test_query_matches_sql_on_odd_rows(spark, name, sql):
    # The odd tables carry nulls, repeated rows and repeated keys.
    folder = os.path.join(data_root(), "odd")
    got = getattr(catalog, name)(spark, folder)
    assert_same_rows(got, duckdb_frame(folder, sql))
