"""The stream of oil readings: what it keeps between micro-batches, and odd readings."""

import datetime as dt

from telemetra.operators import oil
from telemetra.streaming.oil import stream_oil_alerts
from telemetra.streaming.runner import append_stream, read_table_stream
from telemetra.streaming.temperature import SENSOR_GROUPS

SCHEMA = "seq long, id string, ts timestamp, acidity double, denseness double, moisture double"
NAN, START = float("nan"), dt.datetime(2020, 1, 1)


def _streamed(spark, folder, rows, batches):
    """Alerts of a stream over ``rows``, a file for each micro-batch, and the query's progress."""
    size = -(-len(rows) // batches)
    for i in range(batches):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMA).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/in")
    alerts = stream_oil_alerts(read_table_stream(spark, f"{folder}/in", part.schema, 1))
    query = append_stream(alerts, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/out"), query.recentProgress


def _rows(df):
    return sorted(map(repr, (tuple(row) for row in df.select(oil.ALERT_COLUMNS).collect())))


def test_odd_readings_alert_as_in_a_table(spark, scratch_dir):
    values = [1.0, 1.2, 1.3, NAN, None, 1.0, 1.5, 1.6, 1.6, 2.0, 2.2, 2.5]
    rows = []
    for n, value in enumerate(values):
        for sensor in ("a", None, "b"):
            seq = 2**60 + len(rows)  # doubles don't hold these numbers
            ts = None if n == 6 and sensor == "b" else START + dt.timedelta(seconds=n)
            rows.append((seq, sensor, ts, value, NAN if sensor == "a" else value, None))
    rows += rows[-1:]  # delivered twice
    found, _ = _streamed(spark, scratch_dir, rows, 4)
    expected = _rows(oil.oil_alerts(spark.createDataFrame(rows, SCHEMA)))
    assert expected and _rows(found) == expected


def test_state_has_an_entry_for_a_group_of_sensors(spark, scratch_dir):
    rows = [(n, f"s{n % 600}", START, 1.0 + n, 1.0, None) for n in range(1800)]
    found, progress = _streamed(spark, scratch_dir, rows, 1)
    assert found.count() == 2 * oil.rising_readings(spark.createDataFrame(rows, SCHEMA)).count() > 0
    written = [int(p.stateOperators[0].customMetrics["rocksdbPutCount"]) for p in progress]
    assert 0 < max(written) <= SENSOR_GROUPS
