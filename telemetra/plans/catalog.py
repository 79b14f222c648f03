"""Ready-to-run queries over a data folder.

Each function takes a session and a folder holding the tables
(``temp_readings``, ``oil_readings``, ``temp_lines``, ``oil_lines``, one
Parquet file each) and returns a DataFrame. Where a query's result can be
stated in plain SQL, the ``*_SQL`` constant beside it says so in DuckDB's
dialect over views named after the tables; the tests run both and compare.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import ingest, oil, reports, temperature
from telemetra.session import scratch_folder, staged
from telemetra.sources import tables
from telemetra.sources.sinks import write_text_committed, write_text_committed_by

# ---------------------------------------------------------------------------
# Shared SQL fragments (DuckDB dialect)

# Temperature readings with one fixed order per sensor; copies of a row get
# distinct positions so that the running mean and the lag agree on them.
TEMP_CHAIN_BODY = """
r AS (
  SELECT seq, id, ts, dt, temp,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS pos
  FROM {source} WHERE temp IS NOT NULL
), m AS (
  SELECT *, avg(temp) OVER (PARTITION BY id, dt ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
  FROM r
), b AS (
  SELECT *, lag(running_avg) OVER (PARTITION BY id ORDER BY pos) AS baseline,
            lag(dt) OVER (PARTITION BY id ORDER BY pos) AS baseline_dt,
            row_number() OVER (PARTITION BY id, dt ORDER BY pos) AS day_pos
  FROM m
), a AS (
  SELECT *, CASE WHEN isnan(temp - baseline) THEN NULL
                 WHEN temp - baseline > 5.0 THEN 'high'
                 WHEN baseline - temp > 5.0 THEN 'low' END AS direction
  FROM b
)
"""

TEMP_CHAIN_SQL = "WITH" + TEMP_CHAIN_BODY.format(source="temp_readings")

OIL_SEQ_BODY = """
u AS (
  SELECT seq, id, ts, 'acidity' AS metric, acidity AS value FROM {source}
  UNION ALL SELECT seq, id, ts, 'denseness', denseness FROM {source}
  UNION ALL SELECT seq, id, ts, 'moisture', moisture FROM {source}
), s AS (
  SELECT *, row_number() OVER (PARTITION BY id, metric ORDER BY {order}) AS pos
  FROM u WHERE value IS NOT NULL
), p AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(seq) OVER w AS prev_seq,
            lag(ts) OVER w AS prev_ts, lag(value, 2) OVER w AS prev2_value
  FROM s WINDOW w AS (PARTITION BY id, metric ORDER BY pos)
), m AS (
  SELECT * FROM p
  WHERE prev2_value IS NOT NULL AND NOT isnan(value) AND NOT isnan(prev_value)
    AND NOT isnan(prev2_value)
    AND value > prev2_value * CAST(1.1 AS DOUBLE) AND prev_value > prev2_value * CAST(1.1 AS DOUBLE)
)
"""

_OIL_SEQ_SQL = "WITH" + OIL_SEQ_BODY.replace("{source}", "oil_readings").replace("{order}", "{order}")

_OIL_PAIRS_SQL = """
SELECT seq AS match_seq, metric, 1 AS occurrence, prev_seq AS seq, id, prev_ts AS ts,
       prev_value AS value, prev2_value AS baseline FROM m
UNION ALL
SELECT seq AS match_seq, metric, 2 AS occurrence, seq, id, ts, value, prev2_value AS baseline FROM m
"""


# ---------------------------------------------------------------------------
# Temperature: typed feed

def _temp(spark: SparkSession, folder: str) -> DataFrame:
    return temperature.readings(tables.temp_readings(spark, folder))


def running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its sensor's running mean for that local date."""
    return temperature.running_average(_temp(spark, folder)).select(
        "seq", "id", "ts", "dt", "temp", "running_avg")


RUNNING_AVERAGE_SQL = TEMP_CHAIN_SQL + "SELECT seq, id, ts, dt, temp, running_avg FROM a"


def previous_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the running mean at its sensor's previous reading."""
    return temperature.previous_baseline(_temp(spark, folder)).select(
        "seq", "id", "ts", "dt", "temp", "running_avg", "baseline")


PREVIOUS_BASELINE_SQL = TEMP_CHAIN_SQL + "SELECT seq, id, ts, dt, temp, running_avg, baseline FROM a"


def temperature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 5 degrees off the running mean before them."""
    return temperature.temperature_alerts(_temp(spark, folder))


TEMPERATURE_ALERTS_SQL = (TEMP_CHAIN_SQL
                          + "SELECT seq, id, ts, dt, temp, baseline, direction FROM a WHERE direction IS NOT NULL")


def day_start_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on a sensor's first reading of a day."""
    return temperature.day_start_alerts(_temp(spark, folder))


DAY_START_ALERTS_SQL = (TEMP_CHAIN_SQL + "SELECT seq, id, ts, dt, temp, baseline, baseline_dt, direction "
                        "FROM a WHERE direction IS NOT NULL AND day_pos = 1")

BACKFILL_DAY = _dt.date(2025, 3, 10)


def temperature_alerts_for_day(spark: SparkSession, folder: str, day=BACKFILL_DAY) -> DataFrame:
    """One local date's alerts, with baselines carried from earlier days."""
    return temperature.alerts_for_day(_temp(spark, folder), day)


TEMPERATURE_ALERTS_FOR_DAY_SQL = (TEMP_CHAIN_SQL + "SELECT seq, id, ts, dt, temp, baseline, direction "
                                  "FROM a WHERE direction IS NOT NULL AND dt = DATE '2025-03-10'")


def alert_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and sensors per local date and direction."""
    return temperature.alert_counts_by_day(temperature.temperature_alerts(_temp(spark, folder)))


ALERT_COUNTS_BY_DAY_SQL = (TEMP_CHAIN_SQL + "SELECT dt, direction, count(*) AS alerts, "
                           "count(DISTINCT id) AS sensors FROM a WHERE direction IS NOT NULL GROUP BY dt, direction")


def sensor_day_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and date: count, final mean, first and last event time."""
    return temperature.sensor_day_means(_temp(spark, folder))


SENSOR_DAY_MEANS_SQL = """
SELECT id, dt, count(*) AS readings, avg(temp) AS mean_temp, min(ts) AS first_ts, max(ts) AS last_ts
FROM temp_readings WHERE temp IS NOT NULL GROUP BY id, dt
"""


def _upserted(spark: SparkSession, purpose: str, readings: DataFrame,
              state: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    """A state table after two deliveries: the first half of a feed, then what sensors with later readings bring."""
    from telemetra.operators.state import upsert
    from telemetra.session import scratch_folder
    from telemetra.streaming.store import VersionedStore

    store = VersionedStore(spark, scratch_folder(spark, purpose))
    middle = readings.agg(F.percentile_approx("seq", 0.5)).first()[0]
    later = F.col("seq") > F.lit(middle)
    upsert(store, "state", 0, state(readings.where(~later)), keys)
    heard = readings.where(later).select("id").distinct()
    return upsert(store, "state", 1, state(readings.join(heard, "id", "left_semi")), keys)


def sensor_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: latest day, its count and running mean, last ts and seq,
    upserted into a state table keyed by sensor."""
    return _upserted(spark, "sensor_state", _temp(spark, folder), temperature.sensor_state, ["id"])


SENSOR_STATE_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM temp_readings WHERE temp IS NOT NULL),
l AS (SELECT id, arg_max(dt, (ts, seq)) AS dt, max((ts, seq)) AS k FROM r GROUP BY id)
SELECT l.id, l.dt, count(*) AS readings, avg(r.temp) AS running_avg,
       l.k[1] AS last_ts, l.k[2] AS last_seq
FROM l JOIN r ON r.id = l.id AND r.dt = l.dt GROUP BY l.id, l.dt, l.k
"""


def daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean temperature per local date."""
    return temperature.daily_average(_temp(spark, folder))


DAILY_AVERAGE_SQL = """
SELECT dt, count(*) AS readings, avg(temp) AS avg_temp FROM temp_readings
WHERE temp IS NOT NULL GROUP BY dt
"""


def daily_average_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled mean per local date and UTC-aligned day window."""
    return temperature.daily_average_epoch(_temp(spark, folder))


DAILY_AVERAGE_EPOCH_SQL = """
SELECT dt, date_trunc('day', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS readings, avg(temp) AS avg_temp
FROM temp_readings WHERE temp IS NOT NULL GROUP BY ALL
"""


def daily_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily report's text lines from the typed feed; return them."""
    report = staged(reports.render_daily_report(temperature.daily_average(_temp(spark, folder))), "report")
    write_text_committed(report, f"{scratch_folder(spark, 'daily-report')}/output/temp/avg", "report")
    return report


def temperature_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """The alert text lines from the typed feed."""
    return reports.render_temperature_alerts(temperature.temperature_alerts(_temp(spark, folder)))


def local_time_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with local wall-clock time at UTC+08:00."""
    return reports.local_time_readings(tables.temp_readings(spark, folder))


LOCAL_TIME_READINGS_SQL = """
SELECT seq, id, ts, temp, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS TIMESTAMP) AS local_ts,
       strftime(CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS local_text
FROM temp_readings
"""


def late_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 5 s behind the latest event time seen before them."""
    return temperature.late_readings(_temp(spark, folder))


LATE_TEMPERATURE_READINGS_SQL = """
WITH r AS (SELECT seq, id, ts FROM temp_readings WHERE temp IS NOT NULL),
p AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM r)
SELECT seq, id, ts, prior_max_ts, CAST(floor(epoch_us(prior_max_ts) - epoch_us(ts)) // 1000000 AS BIGINT) AS lag_seconds
FROM p WHERE epoch_us(prior_max_ts) - epoch_us(ts) > 5000000
"""


# ---------------------------------------------------------------------------
# Oil: typed feed

def _oil(spark: SparkSession, folder: str) -> DataFrame:
    return tables.oil_readings(spark, folder)


def oil_metric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per oil reading and metric."""
    return oil.metric_readings(_oil(spark, folder))


OIL_METRIC_READINGS_SQL = """
SELECT seq, id, ts, 'acidity' AS metric, acidity AS value FROM oil_readings
UNION ALL SELECT seq, id, ts, 'denseness', denseness FROM oil_readings
UNION ALL SELECT seq, id, ts, 'moisture', moisture FROM oil_readings
"""


def previous_two_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each oil reading per metric with the two delivered before it."""
    return oil.with_previous_two(_oil(spark, folder))


PREVIOUS_TWO_READINGS_SQL = (_OIL_SEQ_SQL.format(order="seq")
                             + "SELECT seq, id, ts, metric, value, prev_value, prev_seq, prev_ts, prev2_value FROM p")


def sustained_rise_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Readings where this and the previous both exceed the one before by 10%."""
    return oil.rising_readings(_oil(spark, folder))


SUSTAINED_RISE_MATCHES_SQL = (_OIL_SEQ_SQL.format(order="seq")
                              + "SELECT id, metric, seq, ts, value, prev_seq, prev_ts, prev_value, "
                                "prev2_value AS baseline FROM m")


def oil_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """First and second occurrence rows of every sustained rise."""
    return oil.oil_alerts(_oil(spark, folder))


OIL_ALERTS_SQL = _OIL_SEQ_SQL.format(order="seq") + _OIL_PAIRS_SQL


def oil_alerts_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Oil alerts with readings compared in event-time order."""
    return oil.oil_alerts(_oil(spark, folder), order=("ts", "seq"))


OIL_ALERTS_EVENT_ORDER_SQL = _OIL_SEQ_SQL.format(order="ts, seq") + _OIL_PAIRS_SQL


def oil_alert_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and sensors per local date and metric."""
    matches = oil.rising_readings(_oil(spark, folder))
    return oil.alert_counts_by_day(matches)


OIL_ALERT_COUNTS_BY_DAY_SQL = (_OIL_SEQ_SQL.format(order="seq")
                               + "SELECT CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS dt, metric, "
                                 "count(*) AS matches, count(DISTINCT id) AS sensors FROM m GROUP BY ALL")


def oil_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and metric: last two readings and count, upserted into a
    state table keyed by (id, metric)."""
    return _upserted(spark, "oil_sensor_state", _oil(spark, folder),
                     lambda readings: oil.sensor_state(oil.with_previous_two(readings)), ["id", "metric"])


OIL_SENSOR_STATE_SQL = (_OIL_SEQ_SQL.format(order="seq") + """
SELECT id, metric, arg_max(seq, pos) AS last_seq, arg_max(ts, pos) AS last_ts,
       arg_max(value, pos) AS last_value, arg_max(prev_seq, pos) AS prev_seq,
       arg_max(prev_ts, pos) AS prev_ts, arg_max(prev_value, pos) AS prev_value, count(*) AS readings
FROM p GROUP BY id, metric
""")


def oil_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the oil alert text lines from the typed feed, a folder per metric; return them."""
    alerts = staged(reports.render_oil_alerts(oil.oil_alerts(_oil(spark, folder))), "alerts")
    out = f"{scratch_folder(spark, 'oil-alerts')}/output/oil"
    write_text_committed_by(alerts, "metric", {m: f"{out}/{m}" for m in oil.METRICS}, "alerts")
    return alerts


# ---------------------------------------------------------------------------
# Raw logs

def parse_temperature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the raw temperature log."""
    return ingest.parse_temperature_lines(tables.temp_lines(spark, folder))


def quarantine_temperature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature log lines that cannot be parsed, with the reason."""
    return ingest.quarantine_temperature_lines(tables.temp_lines(spark, folder))


def parse_oil_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the raw oil log (digits-and-points rule)."""
    return ingest.parse_oil_lines(tables.oil_lines(spark, folder))


def parse_oil_lines_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the raw oil log, signs and exponents kept."""
    return ingest.parse_oil_lines(tables.oil_lines(spark, folder), signed=True)


def quarantine_oil_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Oil log lines that cannot be parsed, with the reason."""
    return ingest.quarantine_oil_lines(tables.oil_lines(spark, folder))


# ---------------------------------------------------------------------------
# Whole batch jobs over the raw logs. Output goes to a fresh folder under the
# session's checkpoint root; the typed result is returned.

def temperature_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw temperature log in; alert lines out; typed alerts returned."""
    from telemetra.plans import jobs
    from telemetra.session import scratch_folder

    out = scratch_folder(spark, "temperature_alert_job")
    return jobs.temperature_alert_job(tables.temp_lines(spark, folder), out).result


def daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw temperature log in; daily report lines out; typed report returned."""
    from telemetra.plans import jobs
    from telemetra.session import scratch_folder

    out = scratch_folder(spark, "daily_report_job")
    return jobs.daily_report_job(tables.temp_lines(spark, folder), out).result


def oil_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw oil log in; one alert text folder per metric; typed rows returned."""
    from telemetra.plans import jobs
    from telemetra.session import scratch_folder

    out = scratch_folder(spark, "oil_alert_job")
    return jobs.oil_alert_job(tables.oil_lines(spark, folder), out).result


# ---------------------------------------------------------------------------
# Incremental tables, applied in arrival-date batches

def _batches(spark: SparkSession, df: DataFrame, purpose: str):
    from telemetra.plans.incremental import split_by_arrival
    from telemetra.session import scratch_folder

    root = scratch_folder(spark, purpose)
    return root, split_by_arrival(df, f"{root}/batches")


def merge_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report after applying every arrival-date batch."""
    from telemetra.plans.incremental import DailyReportMerge, apply_in_batches

    root, batches = _batches(spark, tables.temp_readings(spark, folder), "merge_daily_report")
    return apply_in_batches(DailyReportMerge(spark, f"{root}/state"), batches, spark)


MERGE_DAILY_REPORT_SQL = DAILY_AVERAGE_SQL


def merge_temperature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after applying every arrival-date batch."""
    from telemetra.plans.incremental import TemperatureAlertMerge, apply_in_batches

    root, batches = _batches(spark, tables.temp_readings(spark, folder), "merge_temperature_alerts")
    return apply_in_batches(TemperatureAlertMerge(spark, f"{root}/state"), batches, spark)


MERGE_TEMPERATURE_ALERTS_SQL = TEMPERATURE_ALERTS_SQL


def merge_oil_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The oil alert table after applying every arrival-date batch."""
    from telemetra.plans.incremental import OilAlertMerge, apply_in_batches

    root, batches = _batches(spark, tables.oil_readings(spark, folder), "merge_oil_alerts")
    return apply_in_batches(OilAlertMerge(spark, f"{root}/state"), batches, spark)


MERGE_OIL_ALERTS_SQL = (_OIL_SEQ_SQL.format(order="seq") + """
SELECT seq AS match_seq, metric, 1 AS occurrence, prev_seq AS seq, id, prev_ts AS ts,
       prev_value AS value, prev2_value AS baseline FROM m
UNION ALL
SELECT seq AS match_seq, metric, 2 AS occurrence, seq, id, ts, value, prev2_value AS baseline FROM m
""")


# ---------------------------------------------------------------------------
# Feed health

def sensor_data_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and local date: rows, null and NaN temperatures, copies, late arrivals."""
    return temperature.data_quality_by_day(tables.temp_readings(spark, folder))


SENSOR_DATA_QUALITY_BY_DAY_SQL = """
WITH p AS (
  SELECT id, dt, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM temp_readings WHERE temp IS NOT NULL
), late AS (
  SELECT id, dt, count(*) AS late FROM p WHERE epoch_us(prior) - epoch_us(ts) > 5000000 GROUP BY id, dt
), base AS (
  SELECT id, dt, count(*) AS rows, count(*) FILTER (WHERE temp IS NULL) AS null_temps,
         count(*) FILTER (WHERE isnan(temp)) AS nan_temps, count(*) - count(DISTINCT seq) AS copies
  FROM temp_readings GROUP BY id, dt
)
SELECT base.*, coalesce(late.late, 0) AS late FROM base LEFT JOIN late USING (id, dt)
"""


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad log lines per log, gateway folder and reason."""
    temp = ingest.quarantine_summary(ingest.quarantine_temperature_lines(tables.temp_lines(spark, folder)), "temp")
    oil_ = ingest.quarantine_summary(ingest.quarantine_oil_lines(tables.oil_lines(spark, folder)), "oil")
    return temp.unionByName(oil_)


# ---------------------------------------------------------------------------
# Reference SQL for the text and parsing queries (DuckDB dialect)

_LOCAL_TEXT_SQL = "strftime(timezone('UTC', {ts}) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')"

DAILY_REPORT_TEXT_SQL = """
WITH d AS (SELECT dt, avg(temp) AS a FROM temp_readings WHERE temp IS NOT NULL GROUP BY dt)
SELECT dt, strftime(dt, '%Y-%m-%d') || ' ' || CASE WHEN isnan(a) THEN 'NaN' ELSE printf('%.2f', a) END AS text
FROM d
"""

TEMPERATURE_ALERT_TEXT_SQL = TEMP_CHAIN_SQL + """
SELECT seq, id || ',' || """ + _LOCAL_TEXT_SQL.format(ts="ts") + """ || ',' || CAST(temp AS VARCHAR)
       || CASE WHEN direction = 'high' THEN '; 温度过高' ELSE '; 温度过低' END AS text
FROM a WHERE direction IS NOT NULL
"""

OIL_ALERT_TEXT_SQL = _OIL_SEQ_SQL.format(order="seq") + ", pr AS (" + _OIL_PAIRS_SQL + """
), lb AS (
  SELECT *, CASE metric WHEN 'acidity' THEN '酸度' WHEN 'denseness' THEN '稠度' ELSE '含水量' END AS label FROM pr
)
SELECT match_seq, metric, occurrence,
       id || ',' || """ + _LOCAL_TEXT_SQL.format(ts="ts") + """ || ',' || label || ':' || printf('%.6f', value)
       || ', ' || CASE WHEN occurrence = 1 THEN '第一次' ELSE '第二次' END || label || '过高' AS text
FROM lb
"""

_TIME_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

_TEMP_LINES_SQL = """
WITH f AS (SELECT line_id, path, line_no, line, string_split(line, ',') AS p FROM temp_lines),
g AS (
  SELECT *, len(p) AS nf, p[2] AS t2, regexp_replace(p[3], """ + _EDGE + """, '', 'g') AS t3 FROM f
), h AS (
  SELECT *, CASE WHEN regexp_full_match(t2, """ + _TIME_SHAPE + """)
                 THEN try_strptime(t2, '%Y-%m-%d %H:%M:%S') END AS lt,
            CASE WHEN t3 = 'NaN' THEN CAST('NaN' AS DOUBLE)
                 WHEN regexp_full_match(t3, """ + _DECIMAL + """) THEN TRY_CAST(t3 AS DOUBLE) END AS temp
  FROM g
), c AS (
  SELECT *, CASE WHEN nf < 3 THEN 'fields' WHEN lt IS NULL THEN 'time' WHEN temp IS NULL THEN 'value' END AS reason
  FROM h
)
"""

PARSE_TEMPERATURE_LINES_SQL = _TEMP_LINES_SQL + """
SELECT line_id, p[1] AS id, (lt - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts, CAST(lt AS DATE) AS dt, temp FROM c WHERE reason IS NULL
"""

QUARANTINE_TEMPERATURE_LINES_SQL = _TEMP_LINES_SQL + """
SELECT line_id, path, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

_OIL_LINES_SQL = """
WITH f AS (SELECT line_id, path, line_no, line, string_split(line, ',') AS p FROM oil_lines),
g AS (
  SELECT *, len(p) AS nf, p[2] AS t2,
         regexp_replace(p[3], '[^0-9.^]', '', 'g') AS a, regexp_replace(p[4], '[^0-9.^]', '', 'g') AS d,
         regexp_replace(p[5], '[^0-9.^]', '', 'g') AS m
  FROM f
), h AS (
  SELECT *, CASE WHEN regexp_full_match(t2, """ + _TIME_SHAPE + """)
                 THEN try_strptime(t2, '%Y-%m-%d %H:%M:%S') END AS lt,
            CASE WHEN regexp_full_match(a, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(a AS DOUBLE) END AS acidity,
            CASE WHEN regexp_full_match(d, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(d AS DOUBLE) END AS denseness,
            CASE WHEN regexp_full_match(m, '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(m AS DOUBLE) END AS moisture
  FROM g
), c AS (
  SELECT *, CASE WHEN nf < 5 THEN 'fields' WHEN lt IS NULL THEN 'time'
                 WHEN acidity IS NULL OR denseness IS NULL OR moisture IS NULL THEN 'value' END AS reason
  FROM h
)
"""

PARSE_OIL_LINES_SQL = _OIL_LINES_SQL + """
SELECT line_id, p[1] AS id, (lt - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts, acidity, denseness, moisture FROM c WHERE reason IS NULL
"""

QUARANTINE_OIL_LINES_SQL = _OIL_LINES_SQL + """
SELECT line_id, path, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Reference SQL for the whole jobs and the stream results (DuckDB dialect)

_TEMP_ALERT_TEXT = ("id || ',' || " + _LOCAL_TEXT_SQL.format(ts="ts") + " || ',' || CAST(temp AS VARCHAR)"
                    " || CASE WHEN direction = 'high' THEN '; 温度过高' ELSE '; 温度过低' END")
_REPORT_TEXT = "strftime(dt, '%Y-%m-%d') || ' ' || CASE WHEN isnan(a) THEN 'NaN' ELSE printf('%.2f', a) END"

# Valid temperature lines as readings whose arrival order is the line_id.
_PARSED_TEMP = """, parsed AS (
  SELECT line_id AS seq, p[1] AS id, (lt - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts, CAST(lt AS DATE) AS dt, temp
  FROM c WHERE reason IS NULL
)"""

# Greatest event time among readings earlier in arrival order.
_PRIOR = """, timed AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM {source} WHERE temp IS NOT NULL
)"""

# Readings not more than 5 s behind that time.
_ON_TIME = _PRIOR + """, ontime AS (
  SELECT seq, id, ts, dt, temp FROM timed WHERE prior IS NULL OR epoch_us(prior) - epoch_us(ts) <= 5000000
),"""

# Readings whose local date's window (closing 5 s after the local midnight
# ending it) was still open when they arrived.
_COUNTED = _PRIOR + """, counted AS (
  SELECT dt, temp FROM timed
  WHERE prior IS NULL OR epoch_us(prior) < epoch_us(CAST(dt AS TIMESTAMP)) + 86400000000 - 28800000000 + 5000000
)"""

TEMPERATURE_ALERT_JOB_SQL = (_TEMP_LINES_SQL + _PARSED_TEMP + "," + TEMP_CHAIN_BODY.format(source="parsed")
                             + "SELECT seq AS line_id, id, ts, temp, baseline, direction, " + _TEMP_ALERT_TEXT
                             + " AS text FROM a WHERE direction IS NOT NULL")

TEMPERATURE_STREAM_JOB_SQL = (_TEMP_LINES_SQL + _PARSED_TEMP + _ON_TIME.format(source="parsed")
                              + TEMP_CHAIN_BODY.format(source="ontime")
                              + "SELECT seq AS line_id, id, ts, temp, baseline, direction, " + _TEMP_ALERT_TEXT
                              + " AS text FROM a WHERE direction IS NOT NULL")

DAILY_REPORT_JOB_SQL = (_TEMP_LINES_SQL + _PARSED_TEMP
                        + ", d AS (SELECT dt, avg(temp) AS a FROM parsed GROUP BY dt) "
                        + "SELECT dt, a AS avg_temp, " + _REPORT_TEXT + " AS text FROM d")

DAILY_REPORT_STREAM_JOB_SQL = (_TEMP_LINES_SQL + _PARSED_TEMP + _COUNTED.format(source="parsed")
                               + ", d AS (SELECT dt, avg(temp) AS a FROM counted GROUP BY dt) "
                               + "SELECT dt, a AS avg_temp, " + _REPORT_TEXT + " AS text FROM d")

STREAM_TEMPERATURE_ALERTS_SQL = ("WITH src AS (SELECT * FROM temp_readings)" + _ON_TIME.format(source="src")
                                 + TEMP_CHAIN_BODY.format(source="ontime")
                                 + "SELECT seq, id, ts, dt, temp, baseline, direction FROM a WHERE direction IS NOT NULL")

STREAM_RUNNING_AVERAGE_SQL = ("WITH src AS (SELECT * FROM temp_readings)" + _ON_TIME.format(source="src")
                              + TEMP_CHAIN_BODY.format(source="ontime")
                              + "SELECT seq, id, ts, dt, temp, running_avg FROM a")

STREAM_DAILY_AVERAGE_SQL = ("WITH src AS (SELECT * FROM temp_readings)" + _COUNTED.format(source="src")
                            + " SELECT dt, count(*) AS readings, avg(temp) AS avg_temp FROM counted GROUP BY dt")

_PARSED_OIL = """, parsed AS (
  SELECT line_id AS seq, p[1] AS id, (lt - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts, acidity, denseness, moisture
  FROM c WHERE reason IS NULL
),"""

OIL_ALERT_JOB_SQL = (_OIL_LINES_SQL + _PARSED_OIL
                     + OIL_SEQ_BODY.replace("{source}", "parsed").replace("{order}", "seq")
                     + ", pr AS (" + _OIL_PAIRS_SQL + """
), lb AS (
  SELECT *, CASE metric WHEN 'acidity' THEN '酸度' WHEN 'denseness' THEN '稠度' ELSE '含水量' END AS label FROM pr
)
SELECT match_seq AS match_line_id, metric, occurrence, seq AS line_id, id, ts, value, baseline,
       id || ',' || """ + _LOCAL_TEXT_SQL.format(ts="ts") + """ || ',' || label || ':' || printf('%.6f', value)
       || ', ' || CASE WHEN occurrence = 1 THEN '第一次' ELSE '第二次' END || label || '过高' AS text
FROM lb
""")

OIL_STREAM_JOB_SQL = OIL_ALERT_JOB_SQL

STREAM_OIL_ALERTS_SQL = OIL_ALERTS_SQL


def _signed_value_sql(field: str) -> str:
    tail = f"CASE WHEN strpos({field}, ':') > 0 THEN substr({field}, strpos({field}, ':') + 1) ELSE {field} END"
    trimmed = f"regexp_replace({tail}, {_EDGE}, '', 'g')"
    return f"CASE WHEN regexp_full_match({trimmed}, {_DECIMAL}) THEN TRY_CAST({trimmed} AS DOUBLE) END"


PARSE_OIL_LINES_SIGNED_SQL = """
WITH f AS (SELECT line_id, line, string_split(line, ',') AS p FROM oil_lines),
h AS (
  SELECT *, len(p) AS nf,
         CASE WHEN regexp_full_match(p[2], """ + _TIME_SHAPE + """)
              THEN try_strptime(p[2], '%Y-%m-%d %H:%M:%S') END AS lt,
         """ + _signed_value_sql("p[3]") + """ AS acidity,
         """ + _signed_value_sql("p[4]") + """ AS denseness,
         """ + _signed_value_sql("p[5]") + """ AS moisture
  FROM f
)
SELECT line_id, p[1] AS id, (lt - INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS ts, acidity, denseness, moisture
FROM h WHERE nf >= 5 AND lt IS NOT NULL AND acidity IS NOT NULL AND denseness IS NOT NULL AND moisture IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = (
    "WITH tq AS (" + QUARANTINE_TEMPERATURE_LINES_SQL + "), oq AS (" + QUARANTINE_OIL_LINES_SQL + """),
b AS (SELECT 'temp' AS log, * FROM tq UNION ALL SELECT 'oil' AS log, * FROM oq)
SELECT log, split_part(path, '/', 1) AS gateway, reason, count(*) AS lines,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM b GROUP BY ALL
""")

SCAN_LOG_FILES_SQL = """
SELECT 'temp' AS log, path, line_no, line FROM temp_lines
UNION ALL SELECT 'oil' AS log, path, line_no, line FROM oil_lines
"""


def oil_data_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per oil sensor and local date: rows, copies, null/NaN values per metric, fault markers."""
    return oil.data_quality_by_day(_oil(spark, folder))


OIL_DATA_QUALITY_BY_DAY_SQL = """
SELECT id, CAST(timezone('UTC', ts) + INTERVAL 8 HOUR AS DATE) AS dt, count(*) AS rows,
       count(*) - count(DISTINCT seq) AS copies,
       count(*) FILTER (WHERE acidity IS NULL) AS acidity_nulls,
       count(*) FILTER (WHERE isnan(acidity)) AS acidity_nans,
       count(*) FILTER (WHERE denseness IS NULL) AS denseness_nulls,
       count(*) FILTER (WHERE isnan(denseness)) AS denseness_nans,
       count(*) FILTER (WHERE moisture IS NULL) AS moisture_nulls,
       count(*) FILTER (WHERE isnan(moisture)) AS moisture_nans,
       count(*) FILTER (WHERE acidity = -1.0) AS acidity_faults,
       count(*) FILTER (WHERE moisture = 0.0) AS moisture_zeros
FROM oil_readings GROUP BY ALL
"""
