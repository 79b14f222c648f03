"""Whole batch jobs: raw log lines in, quarantine, typed results and text out.

Each job parses the log once (``line_id`` is the arrival order, ``path``
and ``line_no`` locate the line) into a committed staging table: typed fields
for good lines, the text and the first failing rule for bad ones. Everything
after reads that compact table instead of the raw text. It writes:

* ``<out>/staged/<log>/<run_key>``: every line classified;
* ``<out>/quarantine/<log>/<run_key>``: the bad lines with their reason;
* ``<out>/results/<job>/<run_key>``: the typed result, as a Parquet table
  that also cuts the lineage before the text is rendered;
* ``<out>/output/...``: the text lines, committed once per run.

The returned DataFrame reads the committed typed result back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timeparts import DEFAULT_OFFSET
from telemetra.operators import ingest, oil, reports, temperature
from telemetra.operators.archive import parse_alert_lines
from telemetra.operators.blocks import order_value, plan_blocks
from telemetra.sources.sinks import (
    input_key, read_text_output, write_table_committed, write_text_committed, write_text_committed_by,
)


@dataclass(frozen=True)
class JobOutput:
    result: DataFrame
    quarantine: DataFrame
    text_dirs: dict


def _readings_from_lines(lines: DataFrame, offset: str) -> tuple[DataFrame, DataFrame]:
    classified = ingest.classify_temperature_lines(lines, offset)
    good = ingest.parse_temperature_lines(lines, offset, classified=classified)
    bad = ingest.quarantine_temperature_lines(lines, offset, classified=classified)
    return good, bad


def temperature_alerts_from_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET,
                                  threshold: float = temperature.THRESHOLD,
                                  good: DataFrame | None = None) -> DataFrame:
    """Typed alerts with their text, ordered per sensor by ``(ts, line_id)``."""
    if good is None:
        good, _ = _readings_from_lines(lines, offset)
    readings = good.withColumnRenamed("line_id", "seq")
    alerts = temperature.temperature_alerts(readings, threshold)
    text = reports.render_temperature_alerts(alerts, offset, keep=("seq", "id", "ts", "temp", "baseline", "direction"))
    return text.withColumnRenamed("seq", "line_id")


def daily_report_from_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET,
                            good: DataFrame | None = None) -> DataFrame:
    """Pooled mean per local date with its report line."""
    if good is None:
        good, _ = _readings_from_lines(lines, offset)
    daily = temperature.daily_average(good)
    return reports.render_daily_report(daily, keep=("dt", "avg_temp"))


def oil_alerts_from_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET, signed: bool = False,
                          metrics=oil.METRICS, ratio: float = oil.RATIO,
                          good: DataFrame | None = None) -> DataFrame:
    """Typed oil alert rows with their text, readings in ``line_id`` order."""
    # The bounds of the arrival order come from the staged table where there is
    # one, and else from the raw lines, which need no parsing for that.
    placed = lines if good is None else good
    blocks = plan_blocks(placed, order_value(placed, "line_id"), fanout=len(metrics))
    if good is None:
        good = ingest.parse_oil_lines(lines, offset, signed)
    alerts = oil.oil_alerts(good, metrics, ratio, order=("line_id",), tie="line_id", blocks=blocks)
    return reports.render_oil_alerts(
        alerts, offset,
        keep=("match_line_id", "metric", "occurrence", "line_id", "id", "ts", "value", "baseline"))


def _quarantine(bad: DataFrame, out_root: str, log: str, run_key: str) -> DataFrame:
    path = write_table_committed(bad, f"{out_root}/quarantine/{log}", run_key)
    return bad.sparkSession.read.parquet(path)


def _stage(classified: DataFrame, typed: list, out_root: str, log: str, run_key: str) -> DataFrame:
    """Write every line once, classified; keep the text of bad lines only."""
    bad = F.col("reason").isNotNull()
    staged = classified.select("line_id", "path", "line_no", "reason", *typed,
                               F.when(bad, F.col("line")).alias("line"))
    path = write_table_committed(staged, f"{out_root}/staged/{log}", run_key)
    return classified.sparkSession.read.parquet(path)


def _stage_temperature(lines: DataFrame, out_root: str, run_key: str, offset: str):
    classified = ingest.classify_temperature_lines(lines, offset).withColumnRenamed("_dt", "dt")
    staged = _stage(classified, ["id", "ts", "dt", "temp"], out_root, "temp", run_key)
    good = staged.where(F.col("reason").isNull()).select("line_id", "id", "ts", "dt", "temp")
    bad = staged.where(F.col("reason").isNotNull()).select(*ingest.QUARANTINE_COLUMNS)
    return good, _quarantine(bad, out_root, "temp", run_key)


def temperature_alert_job(lines: DataFrame, out_root: str, run_key: str | None = None,
                          offset: str = DEFAULT_OFFSET) -> JobOutput:
    """Alerts from a raw temperature log, text under ``output/temp/alert``."""
    run_key = run_key or input_key(lines, "temperature_alert_job")
    good, quarantine = _stage_temperature(lines, out_root, run_key, offset)
    table = write_table_committed(temperature_alerts_from_lines(lines, offset, good=good),
                                  f"{out_root}/results/temperature_alerts", run_key)
    result = lines.sparkSession.read.parquet(table)
    text_dir = write_text_committed(result, f"{out_root}/output/temp/alert", run_key)
    return JobOutput(result, quarantine, {"alert": text_dir})


def daily_report_job(lines: DataFrame, out_root: str, run_key: str | None = None,
                     offset: str = DEFAULT_OFFSET) -> JobOutput:
    """Daily report from a raw temperature log, text under ``output/temp/avg``."""
    run_key = run_key or input_key(lines, "daily_report_job")
    good, quarantine = _stage_temperature(lines, out_root, run_key, offset)
    table = write_table_committed(daily_report_from_lines(lines, offset, good=good),
                                  f"{out_root}/results/daily_report", run_key)
    result = lines.sparkSession.read.parquet(table)
    text_dir = write_text_committed(result, f"{out_root}/output/temp/avg", run_key)
    return JobOutput(result, quarantine, {"avg": text_dir})


def temperature_job(lines: DataFrame, out_root: str, run_key: str | None = None,
                    offset: str = DEFAULT_OFFSET, threshold: float = temperature.THRESHOLD) -> JobOutput:
    """Alerts and the daily report from one reading of a raw temperature log.

    The result has a row for each line written: under ``output/temp/alert``
    and ``output/temp/avg``, as column ``output`` says.
    """
    run_key = run_key or input_key(lines, "temperature_job")
    good, quarantine = _stage_temperature(lines, out_root, run_key, offset)
    alerts = temperature.temperature_alerts(good.withColumnRenamed("line_id", "seq"), threshold)
    alerts = reports.render_temperature_alerts(
        alerts, offset, keep=("dt", F.col("seq").alias("line_id"), "id", F.col("temp").alias("value"), "baseline"))
    daily = reports.render_daily_report(temperature.daily_average(good), keep=(
        "dt", F.lit(None).cast(good.schema["line_id"].dataType).alias("line_id"), F.lit(None).cast("string").alias("id"),
        F.col("avg_temp").alias("value"), F.lit(None).cast("double").alias("baseline")))
    lines_out = (alerts.select(F.lit("alert").alias("output"), "*")
                 .unionByName(daily.select(F.lit("avg").alias("output"), "*")))
    table = write_table_committed(lines_out, f"{out_root}/results/temperature_job", run_key)
    result = lines.sparkSession.read.parquet(table)
    dirs = write_text_committed_by(result, "output", {o: f"{out_root}/output/temp/{o}" for o in ("alert", "avg")},
                                   run_key)
    return JobOutput(result, quarantine, dirs)


def oil_alert_job(lines: DataFrame, out_root: str, run_key: str | None = None,
                  offset: str = DEFAULT_OFFSET, signed: bool = False) -> JobOutput:
    """Oil alerts from a raw oil log, one text folder per metric under
    ``output/oil``. One scan and one exchange serve all three metrics; the
    typed result is written once and each metric's text is cut from it."""
    run_key = run_key or input_key(lines, "oil_alert_job")
    classified = ingest.classify_oil_lines(lines, offset, signed)
    staged = _stage(classified, ["id", "ts", "acidity", "denseness", "moisture"], out_root, "oil", run_key)
    good = staged.where(F.col("reason").isNull()).select("line_id", "id", "ts", "acidity", "denseness", "moisture")
    quarantine = _quarantine(staged.where(F.col("reason").isNotNull()).select(*ingest.QUARANTINE_COLUMNS),
                             out_root, "oil", run_key)
    table = write_table_committed(oil_alerts_from_lines(lines, offset, signed, good=good),
                                  f"{out_root}/results/oil_alerts", run_key)
    result = lines.sparkSession.read.parquet(table)
    dirs = write_text_committed_by(result, "metric",
                                   {m: f"{out_root}/output/oil/{m}" for m in oil.METRICS}, run_key)
    return JobOutput(result, quarantine, dirs)


def alert_archive_job(spark: SparkSession, archive: str, out_root: str, run_key: str,
                      offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Typed alerts from the text files that earlier runs wrote under ``archive``."""
    folders = ["temp/alert", *(f"oil/{m}" for m in oil.METRICS)]
    lines = reduce(DataFrame.unionByName, (
        read_text_output(spark, f"{archive}/output/{folder}").select("value") for folder in folders))
    table = write_table_committed(parse_alert_lines(lines, offset), f"{out_root}/results/alert_archive", run_key)
    return spark.read.parquet(table)
