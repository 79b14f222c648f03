"""Temperature operators: running daily means, baselines, deviation alerts,
daily reports and late-arrival detection.

A sensor's running mean restarts on each local date, but its alert baseline
is the running mean at its previous reading on *any* date, so a day's first
reading is judged against the final mean of the sensor's last active day.

Plan shape. The running mean is a window partitioned by ``(id, dt)`` and
ordered by ``(ts, tie)``: a double-precision running sum is order dependent,
so one sensor-day is one ordered chain, and partitioning by day already splits
a busy sensor into one task per day. The cross-day baseline is never a window
over a sensor's whole history: alerts carry it over each day's first and last
reading only, and where every reading is returned, each sensor-day's final mean
goes into a small ``(id, dt)`` table, is lagged there, and joined back on the
same keys the readings are already partitioned by.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.functions.timeparts import utc_day_start
from telemetra.operators.blocks import DEFAULT_ROWS_PER_BLOCK, order_value, plan_blocks
from telemetra.operators.reports import sweep_rows

THRESHOLD = 5.0
ORDER = ("ts", "seq")

ALERT_COLUMNS = ["seq", "id", "ts", "dt", "temp", "baseline", "direction"]


def readings(df: DataFrame, tie: str = "seq") -> DataFrame:
    """Temperature readings: rows with a temperature (NaN is a reading)."""
    return df.where(F.col("temp").isNotNull()).select(tie, "id", "ts", "dt", "temp")


def _day_window(order) -> Window:
    return Window.partitionBy("id", "dt").orderBy(*order)


def running_average(df: DataFrame, order=ORDER) -> DataFrame:
    """Add ``running_avg``: the mean of the sensor's readings on the same
    local date up to and including this one, in ``order``.

    Equal keys in ``order`` are counted one at a time, so two readings in one
    second get different means; once a NaN enters, the rest of that day is NaN.
    """
    return day_chain(df, order).drop("_pos", "_prev_in_day")


def day_chain(df: DataFrame, order=ORDER) -> DataFrame:
    """Running mean plus position in the day (``_pos``) and the previous
    reading's mean on the same day (``_prev_in_day``).

    Every sensor-day is one ordered chain, summed left to right at any size:
    the rule is sequential, so one sensor-day is the work of one task, which
    spills to disk what memory doesn't hold.
    """
    w = _day_window(order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.select("*", F.avg("temp").over(frame).alias("running_avg"),
                    F.row_number().over(w).alias("_pos"))
    return out.withColumn("_prev_in_day", F.lag("running_avg").over(w))


def day_ends(chain: DataFrame) -> DataFrame:
    """One row per sensor-day: reading count and final running mean.

    The chain is already partitioned by ``(id, dt)``, so this aggregate needs
    no exchange.
    """
    return chain.groupBy("id", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by("running_avg", "_pos").alias("day_mean"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _carried(day_ends: DataFrame) -> DataFrame:
    """Per sensor-day, the final mean of the sensor's previous active day."""
    w = Window.partitionBy("id").orderBy("dt")
    return day_ends.select(
        "id", "dt",
        F.lag("day_mean").over(w).alias("_carry_mean"),
    )


def _with_baseline(chain: DataFrame, carried: DataFrame) -> DataFrame:
    first = F.col("_pos") == 1
    return chain.join(carried, ["id", "dt"], "left").withColumn(
        "baseline", F.when(first, F.col("_carry_mean")).otherwise(F.col("_prev_in_day")))


def previous_baseline(df: DataFrame, order=ORDER) -> DataFrame:
    """Add ``running_avg`` and ``baseline``, the running mean that stood at
    the sensor's previous reading, whatever its date (null for the first)."""
    chain = day_chain(df, order)
    out = _with_baseline(chain, _carried(day_ends(chain)))
    return out.drop("_pos", "_prev_in_day", "_carry_mean")


def direction(temp="temp", baseline="baseline", threshold: float = THRESHOLD) -> Column:
    """``'high'`` when temp - baseline > threshold, ``'low'`` when
    baseline - temp > threshold, else null. Strict, in doubles; a NaN on
    either side never alerts (Spark would otherwise order NaN above all)."""
    t, b = F.col(temp), F.col(baseline)
    up, down = t - b, b - t
    ok = ~F.isnan(up)
    return (F.when(ok & (up > F.lit(threshold)), F.lit("high"))
             .when(ok & (down > F.lit(threshold)), F.lit("low")))


def flag_deviation(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep readings that deviate from their baseline, with a direction."""
    return df.withColumn("direction", direction(threshold=threshold)).where(F.col("direction").isNotNull())


def day_marks(df: DataFrame, threshold: float = THRESHOLD, order=ORDER) -> DataFrame:
    """The few readings that decide a sensor-day's alerts: its first, its last
    and those that deviate from the mean before them on the same day."""
    chain = (day_chain(df, order).withColumnRenamed("_prev_in_day", "baseline")
             .withColumn("_last", F.lead("_pos").over(_day_window(order)).isNull()))
    return chain.where((F.col("_pos") == 1) | F.col("_last") | direction(threshold=threshold).isNotNull())


def alerts_of_marks(marks: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The alerts among ``marks`` of all sensor-days: a day's first reading is
    judged against the final mean of the sensor's last active day."""
    first = F.col("_pos") == 1
    days = Window.partitionBy("id").orderBy("dt", "_pos")
    carried = marks.select("*", F.lag("running_avg").over(days).alias("_carry_mean"),
                           F.lag("dt").over(days).alias("_carry_dt"))
    return flag_deviation(carried.withColumns({
        "baseline": F.when(first, F.col("_carry_mean")).otherwise(F.col("baseline")),
        "baseline_dt": F.when(first, F.col("_carry_dt")).otherwise(F.col("dt"))}), threshold)


def temperature_alerts(df: DataFrame, threshold: float = THRESHOLD, order=ORDER,
                       keep_internal: bool = False) -> DataFrame:
    """Readings more than ``threshold`` off the running mean before them.

    One pass over the readings: within a sensor-day only the alerts and the
    day's first and last reading go on, and over those few rows a day's first
    reading finds the final mean of the sensor's last active day.
    """
    out = alerts_of_marks(day_marks(df, threshold, order), threshold)
    if keep_internal:
        return out
    return out.select(*ALERT_COLUMNS)


def day_start_alerts(df: DataFrame, threshold: float = THRESHOLD, order=ORDER) -> DataFrame:
    """Alerts on a sensor's first reading of a day, with the date of the
    earlier day whose final mean they were judged against."""
    out = temperature_alerts(df, threshold, order, keep_internal=True)
    return out.where(F.col("_pos") == 1).select(
        "seq", "id", "ts", "dt", "temp", "baseline", "baseline_dt", "direction")


def alerts_for_day(df: DataFrame, day, threshold: float = THRESHOLD, order=ORDER) -> DataFrame:
    """Backfill one local date's alerts, baselines carried from full history.

    Only the requested day is windowed (the date filter reaches the scan) plus,
    per sensor, the one earlier day whose final mean its first reading needs.
    """
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    the_day = F.lit(day).cast("date")
    todays = df.where(F.col("dt") == the_day)
    last_before = (df.where(F.col("dt") < the_day).groupBy("id")
                   .agg(F.max("dt").alias("dt")))
    # Bound the history read by the oldest day any sensor needs, so a store
    # partitioned or sorted by date skips everything older.
    oldest = last_before.agg(F.min("dt")).first()[0]
    if oldest is None:
        history = df.where(F.lit(False))
    else:
        history = df.where((F.col("dt") >= F.lit(oldest)) & (F.col("dt") < the_day))
    earlier = history.join(last_before, ["id", "dt"], "left_semi")
    carried = (day_ends(day_chain(earlier, order))
               .select("id", F.col("day_mean").alias("_carry_mean"), F.col("dt").alias("_carry_dt")))
    chain = day_chain(todays, order)
    first = F.col("_pos") == 1
    out = (chain.join(carried, ["id"], "left")
           .withColumn("baseline", F.when(first, F.col("_carry_mean")).otherwise(F.col("_prev_in_day"))))
    return flag_deviation(out, threshold).select(*ALERT_COLUMNS)


def sensor_day_means(df: DataFrame, order=ORDER) -> DataFrame:
    """Per sensor and local date: reading count, final running mean (the
    value the next day's first reading is compared with), first and last ts."""
    return day_ends(day_chain(df, order)).select(
        "id", "dt", "readings", F.col("day_mean").alias("mean_temp"), "first_ts", "last_ts")


def sensor_state(df: DataFrame, order=ORDER, tie: str = "seq") -> DataFrame:
    """Per sensor, what the alert rule needs to continue: the latest local
    day, its reading count and running mean, and the last reading's ts and tie."""
    chain = day_chain(df, order)
    day = chain.groupBy("id", "dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by(F.struct("running_avg", *order), "_pos").alias("_last"),
    )
    last = day.groupBy("id").agg(F.max_by(F.struct("dt", "readings", "_last"), "dt").alias("s"))
    return last.select(
        "id", F.col("s.dt").alias("dt"), F.col("s.readings").alias("readings"),
        F.col("s._last.running_avg").alias("running_avg"),
        F.col("s._last.ts").alias("last_ts"), F.col(f"s._last.{tie}").alias(f"last_{tie}"),
    )


def daily_average(df: DataFrame) -> DataFrame:
    """Mean of all sensors' readings per local date, pooled (a partial then a
    final hash aggregate; a busy sensor is combined map-side)."""
    return df.groupBy("dt").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))


def daily_average_epoch(df: DataFrame) -> DataFrame:
    """Pooled mean per local date and UTC-aligned one-day window together,
    as a one-day tumbling window over event time groups it."""
    return df.groupBy("dt", utc_day_start("ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))


def threshold_sweep(df: DataFrame, thresholds) -> DataFrame:
    """(rule, threshold, alerts, sensors): what each threshold would raise.

    Sensors are counted first, so no reading is repeated per threshold; a
    threshold that nothing exceeds gives a row of zeros.
    """
    alerts = temperature_alerts(df, min(thresholds))
    off = F.abs(F.col("temp") - F.col("baseline"))
    per_sensor = alerts.groupBy("id").agg(
        *(F.count_if(off > F.lit(t)).alias(f"_n{i}") for i, t in enumerate(thresholds)))
    return sweep_rows(per_sensor, [("temperature", t, F.col(f"_n{i}")) for i, t in enumerate(thresholds)])


def late_data_effect(df: DataFrame, threshold: float = THRESHOLD, delay_seconds: int = 5) -> DataFrame:
    """Alerts that dropping late readings loses (``missed``) or invents (``spurious``).

    Compares the alerts over all readings with those over on-time ones, one
    row per ``seq`` and direction found in only one of the two, with whether
    the reading itself was late. ``df`` is read twice; pass a stored table.
    """
    judged = df.withColumn("late", is_late(delay_seconds)).drop("prior_max_ts")

    def alerts(rows: DataFrame, where: str) -> DataFrame:
        found = temperature_alerts(rows, threshold, keep_internal=True)
        return found.select("seq", "direction", "id", "ts", "temp", "late", F.lit(where).alias("status"))

    both = alerts(judged, "missed").unionByName(alerts(judged.where(~F.col("late")), "spurious"))
    return (both.groupBy("seq", "direction").agg(
        F.min("status").alias("status"), F.max("status").alias("_other"),
        *(F.first(c).alias(c) for c in ("id", "ts", "temp", "late")))
        .where(F.col("status") == F.col("_other")).drop("_other"))


def alert_counts_by_day(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct sensors per local date and direction."""
    return alerts.groupBy("dt", "direction").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("id").alias("sensors"))


def prior_max(df: DataFrame, value: str = "ts", order: str = "seq",
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, out: str = "prior_max_ts") -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly earlier in
    ``order`` (rows with an equal order value do not see each other).

    The running maximum over the whole input is computed in ordered blocks: a
    window per block for the maximum before each row inside it, and a bounded
    per-block table (one row per block) for the maximum of all earlier blocks.
    """
    spec = plan_blocks(df, order_value(df, order), rows_per_block=rows_per_block)
    rows = df.withColumn("_blk", spec.of(order_value(df, order)))
    inner = Window.partitionBy("_blk").orderBy(order)
    # A struct is the place of a line, which no two rows share.
    placed = isinstance(df.schema[order].dataType, StructType)
    inner = (inner.rowsBetween if placed else inner.rangeBetween)(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value).over(inner))
    before = (rows.groupBy("_blk").agg(F.max(value).alias("_bmax"))
              .withColumn("_earlier", F.max("_bmax").over(
                  Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_blk", "_earlier"))
    return (rows.join(before, "_blk", "left")
            .withColumn(out, F.greatest("_in_block", "_earlier"))
            .drop("_blk", "_in_block", "_earlier"))


def seconds_behind(ts="ts", prior="prior_max_ts") -> Column:
    """Microseconds by which ``ts`` trails ``prior`` (null when no prior)."""
    return F.unix_micros(F.col(prior)) - F.unix_micros(F.col(ts))


def is_late(delay_seconds: int = 5, ts="ts", prior="prior_max_ts") -> Column:
    """More than ``delay_seconds`` behind; exactly the delay is on time."""
    return F.coalesce(seconds_behind(ts, prior) > F.lit(delay_seconds * 1_000_000), F.lit(False))


def late_readings(df: DataFrame, delay_seconds: int = 5, order: str = "seq",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Readings more than ``delay_seconds`` behind the greatest event time of
    readings earlier in ``order``: the rows a streaming job drops as late."""
    rows = prior_max(df.select(order, "id", "ts"), "ts", order, rows_per_block)
    return (rows.where(is_late(delay_seconds))
            .select(order, "id", "ts", "prior_max_ts",
                    F.floor(seconds_behind() / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def data_quality_by_day(df: DataFrame, delay_seconds: int = 5, order: str = "seq",
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per sensor and local date, how healthy the feed is: rows delivered,
    null and NaN temperatures, extra copies of a row (same ``order`` value),
    and readings that arrived more than ``delay_seconds`` behind the latest
    event time already seen (the ones a stream drops).

    Two aggregates on ``(id, dt)`` (the second over the late readings only)
    and one join of their small results.
    """
    base = df.groupBy("id", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("temp").isNull(), 1)).alias("null_temps"),
        F.count(F.when(F.isnan("temp"), 1)).alias("nan_temps"),
        (F.count(F.lit(1)) - F.countDistinct(order)).alias("copies"),
    )
    judged = prior_max(readings(df, order).select(order, "id", "ts", "dt"), "ts", order, rows_per_block)
    late = judged.where(is_late(delay_seconds)).groupBy("id", "dt").agg(F.count(F.lit(1)).alias("late"))
    return (base.join(late, ["id", "dt"], "left")
            .select("id", "dt", "rows", "null_temps", "nan_temps", "copies",
                    F.coalesce("late", F.lit(0)).cast("long").alias("late")))
