"""Streaming jobs over raw log lines arriving in a folder.

Each micro-batch of lines (``line_id`` gives arrival order) is parsed once.
Bad lines go to a committed quarantine version, valid readings to the
detectors. ``release`` passes on what can be decided: typed results are
appended to tables, and their text lines to a folder per hour of processing. All
of it is written once per batch, so after a stop a job resumes from its
checkpoints without losing or repeating lines.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.formatting import daily_report_line, oil_alert_line, temperature_alert_line
from telemetra.functions.timeparts import DEFAULT_OFFSET
from telemetra.operators import ingest, oil
from telemetra.streaming.oil import alert_schema, stream_oil_alerts
from telemetra.streaming.runner import append_available, append_text, finish, read_appended
from telemetra.streaming.store import VersionedStore
from telemetra.streaming.temperature import DailyAverageStream, TemperatureStream

#: Results of a temperature log: alert lines and the daily report.
OUTPUTS = ("alert", "avg")


class TemperatureLogStream:
    """Alerts, the daily report or both from one stream of raw lines, 5 s of disorder tolerated."""

    def __init__(self, spark: SparkSession, root: str, offset: str = DEFAULT_OFFSET, delay_seconds: int = 5,
                 outputs: Collection[str] = OUTPUTS):
        self.spark, self.root, self.offset = spark, root.rstrip("/"), offset
        self.quarantine = VersionedStore(spark, f"{self.root}/quarantine/temp")
        self.detector = (TemperatureStream(spark, f"{self.root}/state/temp", tie="line_id",
                                           delay_seconds=delay_seconds) if "alert" in outputs else None)
        self.daily = (DailyAverageStream(spark, f"{self.root}/state/avg", tie="line_id", delay_seconds=delay_seconds,
                                         offset=offset) if "avg" in outputs else None)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_temperature_lines(lines, self.offset).persist()
        try:
            self.quarantine.commit("lines", batch_id,
                                   ingest.quarantine_temperature_lines(lines, self.offset, classified=classified))
            good = ingest.parse_temperature_lines(lines, self.offset, classified=classified)
            for operator in filter(None, (self.detector, self.daily)):
                operator.process(good, batch_id)
        finally:
            classified.unpersist()

    def flush(self) -> None:
        """Let ``release`` pass on all that is held."""
        for operator in filter(None, (self.detector, self.daily)):
            operator.flush()

    def release(self) -> None:
        """Write the results that are due, and their text under ``output/temp``."""
        if self.detector and self.detector.last_batch() is not None:
            finish(self.detector.release())
            self._write("alert", self.detector.results, self.detector.schemas()[2], self._alerts)
        if self.daily and self.daily.last_batch() is not None:
            self._write("avg", f"{self.daily.store.root}/emitted/*", self.daily.out_schema, self._report)

    def _write(self, output, results, schema, render) -> None:
        stream = self.spark.readStream.schema(schema).parquet(results)
        finish(append_text(render(stream), f"{self.root}/output/temp/{output}", f"{self.root}/state/{output}-text"))

    def _alerts(self, released: DataFrame) -> DataFrame:
        return released.where(F.col("direction").isNotNull()).select(
            "line_id", "id", "ts", "dt", "temp", "baseline", "direction",
            temperature_alert_line("id", "ts", "temp", "direction", self.offset).alias("text"))

    def _report(self, emitted: DataFrame) -> DataFrame:
        return emitted.select("dt", "avg_temp", daily_report_line("dt", "avg_temp").alias("text"))

    def alerts(self) -> DataFrame:
        """All alerts so far with their text."""
        return self._alerts(self.detector.released()).drop("dt")

    def report(self) -> DataFrame:
        """The mean of each closed date with its text."""
        return self._report(self.daily.emitted())

    def lines(self) -> DataFrame:
        """A row for each line written to either output."""
        alerts, report = self._alerts(self.detector.released()), self.report()
        none = {"line_id": alerts.schema["line_id"].dataType, "id": "string", "baseline": "double"}
        return alerts.select(F.lit("alert").alias("output"), "dt", "line_id", "id", F.col("temp").alias("value"),
                             "baseline", "text").unionByName(report.select(
            F.lit("avg").alias("output"), "dt", F.col("avg_temp").alias("value"), "text",
            *(F.lit(None).cast(kind).alias(c) for c, kind in none.items())))


class OilLogStream:
    """Oil alerts from a stream of raw lines, in arrival order."""

    def __init__(self, spark: SparkSession, root: str, offset: str = DEFAULT_OFFSET, signed: bool = False):
        self.spark, self.root, self.offset, self.signed = spark, root.rstrip("/"), offset, signed
        self.quarantine = VersionedStore(spark, f"{self.root}/quarantine/oil")
        self.readings = VersionedStore(spark, f"{self.root}/state/oil")
        self.results = f"{self.root}/state/oil/alerts"

    def process(self, lines: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_oil_lines(lines, self.offset, self.signed).persist()
        try:
            self.quarantine.commit("lines", batch_id,
                                   ingest.quarantine_oil_lines(lines, self.offset, classified=classified))
            self.readings.commit("readings", batch_id,
                                 ingest.parse_oil_lines(lines, self.offset, classified=classified))
        finally:
            classified.unpersist()

    def release(self) -> None:
        """Find the alerts of all batches so far, and write their text under ``output/oil/<metric>``."""
        stored = self.readings.versions("readings")
        if not stored:
            return
        folder = f"{self.readings.root}/readings"
        schema = self.spark.read.parquet(f"{folder}/{self.readings.version_name(stored[0])}").schema
        readings = self.spark.readStream.schema(schema).parquet(f"{folder}/*")
        append_available(stream_oil_alerts(readings, "line_id"), self.results, f"{self.root}/state/oil-alerts")
        for metric in oil.METRICS:
            found = self.spark.readStream.schema(self._schema()).parquet(self.results)
            finish(append_text(self._with_text(found.where(F.col("metric") == metric)),
                               f"{self.root}/output/oil/{metric}", f"{self.root}/state/{metric}-text"))

    def _schema(self):
        return alert_schema("line_id", self.readings.order_type("readings", "line_id"))

    def _with_text(self, alerts: DataFrame) -> DataFrame:
        return alerts.select("*", oil_alert_line(
            "id", "ts", "metric", "value", "occurrence", self.offset).alias("text"))

    def alerts(self) -> DataFrame:
        """All alerts so far with their text."""
        return self._with_text(read_appended(self.spark, self.results, self._schema()))
