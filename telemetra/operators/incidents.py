"""Incidents: alerts of neighbouring readings of one sensor, told as one event.

Only alerts are windowed here, never all readings. Whether two alerts are
neighbours shows from what the detectors say of them: the place in its series
for an oil reading, the place in its day for a temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators import oil, temperature
from telemetra.operators.blocks import DEFAULT_ROWS_PER_BLOCK


def _numbered(alerts: DataFrame, keys: list[str], order: list[str], goes_on: Column) -> DataFrame:
    """Alerts with the number of their incident; ``goes_on`` tells whether it is that of the alert before."""
    series = Window.partitionBy(*keys).orderBy(*order)
    starts = F.when(goes_on, 0).otherwise(1)
    return alerts.withColumn("_starts", starts).withColumn("_incident", F.sum("_starts").over(
        series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _summed(alerts: DataFrame, keys: list[str], order: Column, first: Column, last: Column, readings: Column,
            low: Column, high: Column) -> DataFrame:
    found = alerts.groupBy(*keys, "_incident").agg(
        F.min_by(first, order).alias("_first"), F.max_by(last, order).alias("_last"),
        readings.cast("long").alias("readings"), F.min(low).alias("min_value"), F.max(high).alias("max_value"))
    return found.select(
        *keys, F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("start_ts"),
        F.col("_last.seq").alias("last_seq"), F.col("_last.ts").alias("end_ts"), "readings", "min_value", "max_value")


def temperature_incidents(readings: DataFrame, threshold: float = temperature.THRESHOLD) -> DataFrame:
    """Runs of neighbouring readings that are all too high, or all too low, per sensor."""
    alerts = temperature.temperature_alerts(readings, threshold, keep_internal=True)
    series = Window.partitionBy("id").orderBy("dt", "_pos")
    day, place = F.lag("dt").over(series), F.lag("_pos").over(series)
    # a day's first reading follows the last one of the day that its baseline is from
    neighbours = (((day == F.col("dt")) & (place == F.col("_pos") - 1))
                  | ((F.col("_pos") == 1) & (day == F.col("baseline_dt")) & F.lag("_last").over(series)))
    found = _numbered(alerts, ["id"], ["dt", "_pos"], neighbours & (F.lag("direction").over(series) == F.col("direction")))
    reading = F.struct("seq", "ts")
    return _summed(found, ["id", "direction"], F.struct("dt", "_pos"), reading, reading, F.count("*"),
                   F.col("temp"), F.col("temp")).select(F.lit("temperature").alias("metric"), "*")


def oil_incidents(readings: DataFrame, ratio: float = oil.RATIO,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Runs of neighbouring readings of a metric that all belong to sustained rises, per sensor."""
    matches = oil.previous_two(oil.sequences(readings), rows_per_block=rows_per_block, place="place").where(
        oil.is_sustained_rise(ratio=ratio))
    keys = ["id", "metric"]
    before = F.lag("place").over(Window.partitionBy(*keys).orderBy("place"))
    # a match covers its own reading and the one before
    found = _numbered(matches, keys, ["place"], F.col("place") - before <= 2)
    return _summed(
        found, keys, F.col("place"), F.struct(F.col("prev_seq").alias("seq"), F.col("prev_ts").alias("ts")),
        F.struct("seq", "ts"), F.max("place") - F.min("place") + 2, F.least("value", "prev_value"),
        F.greatest("value", "prev_value")).withColumn("direction", F.lit("high"))


def incidents(temperatures: DataFrame, oils: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """All incidents of both feeds: a row for each, with its first and last reading and its extremes."""
    found = temperature_incidents(temperature.readings(temperatures))
    return found.unionByName(oil_incidents(oils, rows_per_block=rows_per_block)).select(
        "metric", "id", "direction", "first_seq", "start_ts", "last_seq", "end_ts", "readings", "min_value", "max_value")
