"""Render typed results: the report's text lines, and the rows of a threshold sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.formatting import daily_report_line, oil_alert_line, temperature_alert_line
from telemetra.functions.timeparts import DEFAULT_OFFSET, local_text, local_timestamp_ntz


def local_time_readings(df: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Readings with their event time as local wall-clock time at ``offset``."""
    return df.select(
        "seq", "id", "ts", "temp",
        local_timestamp_ntz("ts", offset).alias("local_ts"),
        local_text("ts", offset).alias("local_text"),
    )


def render_temperature_alerts(alerts: DataFrame, offset: str = DEFAULT_OFFSET, keep=("seq",)) -> DataFrame:
    """``id,local time,temp; <too high|too low>`` per alert."""
    return alerts.select(*keep, temperature_alert_line("id", "ts", "temp", "direction", offset).alias("text"))


def render_daily_report(daily: DataFrame, keep=("dt",)) -> DataFrame:
    """``yyyy-MM-dd mean`` per date, the mean to two decimals half-even."""
    return daily.select(*keep, daily_report_line("dt", "avg_temp").alias("text"))


def render_oil_alerts(alerts: DataFrame, offset: str = DEFAULT_OFFSET,
                      keep=("match_seq", "metric", "occurrence")) -> DataFrame:
    """``id,local time,LABEL:value, <first|second> time LABEL too high`` per alert row."""
    return alerts.select(
        *keep, oil_alert_line("id", "ts", "metric", "value", "occurrence", offset).alias("text"))


def sweep_rows(per_sensor: DataFrame, counts) -> DataFrame:
    """Rows of a sweep from each sensor's counts: (rule, threshold, column) each."""
    totals = per_sensor.agg(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(float(t)).alias("threshold"),
                 F.coalesce(F.sum(n), F.lit(0)).alias("alerts"),
                 F.count_if(n > 0).alias("sensors")).alias(f"_r{i}")
        for i, (rule, t, n) in enumerate(counts)))
    return totals.select(F.inline(F.array(*(F.col(c) for c in totals.columns))))
