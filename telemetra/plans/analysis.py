"""Ready-to-run analyses of alerts and feeds over a data folder.

Like the queries of ``catalog``: each takes a session and a folder of tables,
and the ``*_SQL`` constant beside it states the same result for DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import incidents, oil, silence, temperature
from telemetra.plans import catalog, incremental, jobs, sql
from telemetra.session import scratch_folder, staged
from telemetra.sources import tables

DEGREES = tuple(float(t) for t in range(1, 11))
RATIOS = (1.05, 1.1, 1.15, 1.2, 1.3, 1.4, 1.5)

# Running means summed in order, as a threshold met exactly depends on it.
_IN_ORDER = catalog.TEMP_CHAIN_BODY.replace("""avg(temp) OVER (PARTITION BY id, dt ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg""", """list_reduce(
            list(temp) OVER (PARTITION BY id, dt ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            lambda x, y: x + y) / row_number() OVER (PARTITION BY id, dt ORDER BY pos) AS running_avg""")


def alert_threshold_sweep(spark: SparkSession, folder: str, degrees: Sequence[float] = DEGREES,
                          ratios: Sequence[float] = RATIOS) -> DataFrame:
    """Alerts and sensors that other thresholds of both rules would give."""
    readings = temperature.readings(tables.temp_readings(spark, folder))
    entries = oil.with_previous_two(tables.oil_readings(spark, folder))
    return temperature.threshold_sweep(readings, degrees).unionByName(oil.threshold_sweep(entries, ratios))


ALERT_THRESHOLD_SWEEP_SQL = "WITH" + _IN_ORDER.format(source="temp_readings") + """, t AS (
  SELECT CAST(unnest(range(1, 11)) AS DOUBLE) AS threshold
), k AS (
  SELECT unnest(['acidity', 'denseness', 'moisture']) AS rule
), q AS (
  SELECT CAST(unnest([1.05, 1.1, 1.15, 1.2, 1.3, 1.4, 1.5]) AS DOUBLE) AS threshold
), """ + catalog.OIL_SEQ_BODY.replace("{source}", "oil_readings").replace("{order}", "seq").replace(
    "), m AS (", "), matches AS (") + """
SELECT 'temperature' AS rule, threshold, count(id) AS alerts, count(DISTINCT id) AS sensors
FROM t LEFT JOIN a ON NOT isnan(temp - baseline) AND (temp - baseline > threshold OR baseline - temp > threshold)
GROUP BY threshold
UNION ALL
SELECT rule, threshold, count(id) FILTER (rises) AS alerts, count(DISTINCT id) FILTER (rises) AS sensors
FROM (SELECT rule, threshold, id, NOT isnan(value) AND NOT isnan(prev_value) AND NOT isnan(prev2_value)
        AND value > prev2_value * threshold AND prev_value > prev2_value * threshold AS rises
      FROM k CROSS JOIN q LEFT JOIN p ON metric = rule)
GROUP BY rule, threshold
"""


def late_data_alert_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature alerts missed or raised wrongly because late readings are dropped."""
    readings = temperature.readings(tables.temp_readings(spark, folder))
    return temperature.late_data_effect(staged(temperature.prior_max(readings), "arrivals"))


LATE_DATA_ALERT_AUDIT_SQL = """
WITH timed AS (
  SELECT *, coalesce(epoch_us(max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                     - epoch_us(ts) > 5000000, false) AS late
  FROM temp_readings WHERE temp IS NOT NULL
), ontime AS (SELECT * FROM timed WHERE NOT late
), af AS (WITH""" + _IN_ORDER.format(source="timed") + """
  SELECT DISTINCT seq, direction FROM a WHERE direction IS NOT NULL
), al AS (WITH""" + _IN_ORDER.format(source="ontime") + """
  SELECT DISTINCT seq, direction FROM a WHERE direction IS NOT NULL
), d AS (
  SELECT *, 'missed' AS status FROM (FROM af EXCEPT FROM al)
  UNION ALL SELECT *, 'spurious' FROM (FROM al EXCEPT FROM af)
)
SELECT DISTINCT d.seq, direction, status, id, ts, temp, late FROM d JOIN timed ON timed.seq = d.seq
"""


def alert_incident_job(spark: SparkSession, folder: str) -> DataFrame:
    """When sensors of both feeds left their norm, for how long, and how far."""
    return incidents.incidents(tables.temp_readings(spark, folder), tables.oil_readings(spark, folder))


ALERT_INCIDENT_JOB_SQL = "WITH" + _IN_ORDER.format(source="temp_readings") + "," + catalog.OIL_SEQ_BODY.replace(
    "{source}", "oil_readings").replace("{order}", "seq").replace("u AS (", "ou AS (").replace(
    "FROM u ", "FROM ou ").replace("), m AS (", "), rises AS (") + """, alerting AS (
  SELECT 'temperature' AS metric, id, direction, seq, ts, temp AS value, pos FROM a WHERE direction IS NOT NULL
  UNION ALL
  SELECT metric, id, 'high', seq, ts, value, pos FROM p
  WHERE (metric, id, pos) IN (SELECT (metric, id, pos) FROM rises UNION SELECT (metric, id, pos - 1) FROM rises)
), runs AS (
  SELECT *, pos - row_number() OVER (PARTITION BY metric, id, direction ORDER BY pos) AS run FROM alerting
)
SELECT metric, id, direction, arg_min(seq, pos) AS first_seq, arg_min(ts, pos) AS start_ts,
       arg_max(seq, pos) AS last_seq, arg_max(ts, pos) AS end_ts, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value
FROM runs GROUP BY metric, id, direction, run
"""


def reporting_gaps(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Silences of more than ``hours`` of temperature and oil sensors."""
    feeds = [tables.temp_readings(spark, folder).select(F.lit("temperature").alias("feed"), "id", "ts"),
             tables.oil_readings(spark, folder).select(F.lit("oil").alias("feed"), "id", "ts")]
    return silence.reporting_gaps(feeds[0].unionByName(feeds[1]), hours)


REPORTING_GAPS_SQL = """
WITH r AS (
  SELECT DISTINCT 'temperature' AS feed, id, ts FROM temp_readings
  UNION SELECT 'oil', id, ts FROM oil_readings
), p AS (
  SELECT feed, id, ts AS last_ts, lead(ts) OVER (PARTITION BY feed, id ORDER BY ts) AS next_ts,
         max(ts) OVER (PARTITION BY feed) AS newest
  FROM r
)
SELECT feed, id, last_ts, next_ts,
       (epoch_us(coalesce(next_ts, newest)) - epoch_us(last_ts)) // 1000000 AS silent_seconds
FROM p WHERE epoch_us(coalesce(next_ts, newest)) - epoch_us(last_ts) > 86400000000
"""


def sensor_view(spark: SparkSession, folder: str, query: str = sql.SENSOR_DAYS) -> DataFrame:
    """Answer ``query`` over the raw temperature log as view ``temp_sensor``."""
    return sql.ask_log(tables.temp_lines(spark, folder), query)


SENSOR_VIEW_SQL = "WITH l AS (" + catalog.PARSE_TEMPERATURE_LINES_SQL + """), s AS (
  SELECT id, dt, count(*) AS readings, avg(temp) AS mean_temp FROM l WHERE NOT isnan(temp) GROUP BY id, dt
), d AS (SELECT dt, avg(temp) AS day_mean FROM l WHERE NOT isnan(temp) GROUP BY dt)
SELECT id, s.dt, readings, mean_temp, day_mean FROM s JOIN d ON d.dt = s.dt
"""


# The same means as a stream gives them once all lines have arrived.
LIVE_SENSOR_VIEW_SQL = "WITH l AS (" + catalog.PARSE_TEMPERATURE_LINES_SQL + """)
SELECT id, dt, count(*) AS readings, avg(temp) AS mean_temp, max(ts) AS last_ts FROM l GROUP BY id, dt
"""


def temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw temperature log in; alert lines and daily report out; a row for each line."""
    return jobs.temperature_job(tables.temp_lines(spark, folder), scratch_folder(spark, "temperature-job")).result


TEMPERATURE_JOB_SQL = "WITH al AS (" + catalog.TEMPERATURE_ALERT_JOB_SQL + """
), d AS (""" + catalog.DAILY_REPORT_JOB_SQL + """)
SELECT 'alert' AS output, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS dt, line_id, id,
       temp AS value, baseline, text FROM al
UNION ALL SELECT 'avg', dt, NULL, NULL, avg_temp, NULL, text FROM d
"""


# Both outputs of the live job: alerts over lines on time, and each date's mean as it stood when it closed.
TEMPERATURE_LIVE_JOB_SQL = "WITH al AS (" + catalog.TEMPERATURE_STREAM_JOB_SQL + """
), d AS (""" + catalog.DAILY_REPORT_STREAM_JOB_SQL + """)
SELECT 'alert' AS output, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS dt, line_id, id,
       temp AS value, baseline, text FROM al
UNION ALL SELECT 'avg', dt, NULL, NULL, avg_temp, NULL, text FROM d
"""


def measurement_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """One value per metric, sensor and second from both raw logs, applied day by day."""
    history = incremental.measurement_history(
        tables.temp_lines(spark, folder), tables.oil_lines(spark, folder), scratch_folder(spark, "measurements"))
    return history.table()


MEASUREMENT_HISTORY_JOB_SQL = "WITH tl AS (" + catalog.PARSE_TEMPERATURE_LINES_SQL + """
), ol AS (""" + catalog.PARSE_OIL_LINES_SQL + """
), u AS (
  SELECT 'temperature' AS metric, id, ts, temp AS value, line_id FROM tl
  UNION ALL SELECT 'acidity', id, ts, acidity, line_id FROM ol
  UNION ALL SELECT 'denseness', id, ts, denseness, line_id FROM ol
  UNION ALL SELECT 'moisture', id, ts, moisture, line_id FROM ol
)
SELECT metric, id, ts, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS dt,
       arg_max(value, line_id) AS value, max(line_id) AS line_id
FROM u GROUP BY metric, id, ts
"""


# One row for each reading of the temperature feed, however often delivered.
STREAM_DISTINCT_READINGS_SQL = "SELECT DISTINCT seq, id, ts, dt, temp, arrived_at FROM temp_readings"
