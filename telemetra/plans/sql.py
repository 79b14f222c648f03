"""The temperature queries through Spark SQL over a temporary view.

``sensor_view`` exposes readings to SQL as ``(id, temp, ts, dt, seq)``; the
queries below are the SQL forms of the running mean and the daily report.
Catalyst plans them exactly as the DataFrame operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemetra.operators.ingest import parse_temperature_lines

VIEW = "temp_sensor"

# Running daily mean per sensor, including the current reading.
RUNNING_AVERAGE = """
SELECT seq, id, ts, dt, temp,
       AVG(temp) OVER (PARTITION BY id, dt ORDER BY ts, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM {view}
"""

# Pooled mean of all sensors per local date.
DAILY_AVERAGE = """
SELECT dt, COUNT(*) AS readings, AVG(temp) AS avg_temp FROM {view} GROUP BY dt
"""

# Each sensor's daily mean beside that of all sensors' readings on the date.
SENSOR_DAYS = """
SELECT id, dt, readings, mean_temp,
       SUM(total) OVER (PARTITION BY dt) / SUM(readings) OVER (PARTITION BY dt) AS day_mean
FROM (SELECT id, dt, COUNT(*) AS readings, AVG(temp) AS mean_temp, SUM(temp) AS total
      FROM temp_sensor WHERE NOT isnan(temp) GROUP BY id, dt)
"""


# Each sensor's daily mean so far: what a stream can answer and revise.
SENSOR_DAYS_SO_FAR = """
SELECT id, dt, COUNT(*) AS readings, AVG(temp) AS mean_temp, MAX(ts) AS last_ts FROM temp_sensor GROUP BY id, dt
"""


def ask_log(lines: DataFrame, query: str = SENSOR_DAYS) -> DataFrame:
    """The answer to any SQL ``query`` over a raw temperature log.

    Its valid lines are the view ``temp_sensor`` (id, temp, ts, dt). Where
    ``lines`` is a stream, the answer is one as well, and ``query`` must be one
    that a stream can answer, such as :data:`SENSOR_DAYS_SO_FAR`.
    """
    parse_temperature_lines(lines).select("id", "temp", "ts", "dt").createOrReplaceTempView(VIEW)
    return lines.sparkSession.sql(query)


def sensor_view(df: DataFrame, name: str = VIEW) -> str:
    """Register readings (rows with a temperature) as a temporary view."""
    df.where("temp IS NOT NULL").select("id", "temp", "ts", "dt", "seq").createOrReplaceTempView(name)
    return name


def running_average_sql(df: DataFrame, name: str = VIEW) -> DataFrame:
    return df.sparkSession.sql(RUNNING_AVERAGE.format(view=sensor_view(df, name)))


def daily_average_sql(df: DataFrame, name: str = VIEW) -> DataFrame:
    return df.sparkSession.sql(DAILY_AVERAGE.format(view=sensor_view(df, name)))
