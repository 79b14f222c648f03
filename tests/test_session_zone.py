"""Results do not depend on the session time zone, even in a zone with a
daylight-saving gap over the data's dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemetra.plans import catalog

QUERIES = ["local_time_readings", "temperature_alert_text", "oil_alert_text", "parse_temperature_lines",
           "daily_average_epoch", "oil_alert_counts_by_day", "daily_report_text"]


def _rows(df):
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "timestamp":
            cols.append(F.unix_micros(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("name", QUERIES)
def test_same_answer_in_any_session_zone(spark, tiny_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_rows(getattr(catalog, name)(spark, tiny_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
