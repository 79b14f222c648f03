"""Keep result tables current as readings arrive in daily batches.

Readings are applied in batches by the local date of ``arrived_at``. Every
batch commits new versions of its state and result tables (see
``streaming.store``), so a stopped run resumes after its last committed
batch and a repeated batch changes nothing.

* Daily report: per-date counts and sums are added in; a late reading
  revises only its own date's row.
* Temperature alerts: a batch touches some ``(id, dt)`` groups. Only those are
  recomputed, from the stored readings of just their dates. What is kept of a
  group is its alerts and its first and last reading; the newest version of a
  group counts, and on reading each day's first reading is judged against the
  final mean of the sensor's last active day, whichever batch revised it.
* Oil alerts: pairs are judged in arrival order, so each batch continues from
  every sensor's last two readings per metric and only appends new pairs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from telemetra.functions.timeparts import DEFAULT_OFFSET, local_date
from telemetra.operators import ingest, temperature
from telemetra.streaming.oil import OilStream
from telemetra.streaming.store import VersionedStore


def split_by_arrival(df: DataFrame, folder: str, offset: str = DEFAULT_OFFSET) -> list[tuple[int, _dt.date, str]]:
    """Write ``df`` partitioned by local arrival date (one job) and return the
    batches in order as ``(batch_id, date, path)``."""
    df.withColumn("arrival_date", local_date("arrived_at", offset)).write.partitionBy("arrival_date").parquet(folder)
    dates = sorted(r[0] for r in df.sparkSession.read.parquet(folder).select("arrival_date").distinct().collect())
    return [(i, d, f"{folder}/arrival_date={d.isoformat()}") for i, d in enumerate(dates)]


REPORT = StructType([StructField("dt", DateType()), StructField("readings", LongType()),
                     StructField("total", DoubleType())])


class DailyReportMerge:
    """The daily report table, revised batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has("report", batch_id):
            return
        fresh = (batch.where(F.col("temp").isNotNull()).groupBy("dt")
                 .agg(F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("total")))
        old = self.store.latest_before("report", batch_id, REPORT)
        # Dates the batch does not touch keep their row unchanged.
        touched = old.join(fresh.select("dt"), "dt", "left_semi").unionByName(fresh)
        merged = touched.groupBy("dt").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        self.store.commit("report", batch_id, old.join(fresh.select("dt"), "dt", "left_anti").unionByName(merged))

    def table(self) -> DataFrame:
        last = max(self.store.versions("report"), default=-1)
        cur = self.store.latest_before("report", last + 1, REPORT)
        return cur.select("dt", "readings", (F.col("total") / F.col("readings").cast("double")).alias("avg_temp"))


READINGS = StructType([StructField("seq", LongType()), StructField("id", StringType()), StructField("ts", TimestampType()),
                       StructField("temp", DoubleType()), StructField("v", LongType()), StructField("dt", DateType())])
MARKS = StructType([*READINGS[:3], READINGS["dt"], READINGS["temp"], StructField("running_avg", DoubleType()),
                    StructField("_pos", IntegerType()), StructField("baseline", DoubleType()),
                    StructField("_last", BooleanType()), READINGS["v"]])


class TemperatureAlertMerge:
    """The temperature alert table, revised batch by batch.

    A batch costs two writes: its readings, split by date, and the marks of the
    sensor-days that it touches (see ``temperature.day_marks``).
    """

    def __init__(self, spark: SparkSession, root: str, threshold: float = temperature.THRESHOLD):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.threshold = threshold

    def _touched_days(self, batch_id: int) -> DataFrame:
        """All readings so far of the sensor-days that a batch brought readings for."""
        root, version = f"{self.store.root}/readings", self.store.version_name(batch_id)
        days = self.store.folders(f"readings/{version}", "dt=")
        if not days:
            return self.spark.createDataFrame([], READINGS)
        stored = self.spark.read.schema(READINGS).option("basePath", root)
        fresh = stored.parquet(f"{root}/{version}").select("id", "dt").distinct()
        return (stored.parquet(f"{root}/v=*/{{{','.join(days)}}}").where(F.col("v") <= batch_id)
                .join(fresh, ["id", "dt"], "left_semi"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has("marks", batch_id):
            return
        self.store.commit("readings", batch_id, temperature.readings(batch), partition_by=["dt"])
        marks = temperature.day_marks(self._touched_days(batch_id).drop("v"), self.threshold)
        self.store.commit("marks", batch_id, marks.select(*MARKS.fieldNames()[:-1]))

    def table(self) -> DataFrame:
        """Alerts over all readings applied so far."""
        if not self.store.versions("marks"):
            return self.spark.createDataFrame([], "seq long, id string, ts timestamp, dt date, temp double, "
                                                  "baseline double, direction string")
        root = f"{self.store.root}/marks"
        marks = self.spark.read.schema(MARKS).option("basePath", root).parquet(f"{root}/v=*")
        newest = F.max("v").over(Window.partitionBy("id", "dt"))
        current = marks.withColumn("_newest", newest).where("v = _newest").drop("v", "_newest")
        return temperature.alerts_of_marks(current, self.threshold).select(*temperature.ALERT_COLUMNS)


class OilAlertMerge:
    """The oil alert table, appended batch by batch in arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        self.detector = OilStream(spark, root, tie="seq")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.detector.process(batch, batch_id)

    def table(self) -> DataFrame:
        return self.detector.alerts()


HISTORY = "metric string, id string, ts timestamp, dt date, value double, line_id {}"
BAD_LINES = "line_id {}, path string, line_no int, line string, reason string"


class MeasurementHistory:
    """One typed value per metric, sensor and second, from both raw logs.

    A batch holds classified lines of either log. Its values are committed as a
    version, so a batch costs what it brings, however long the history; on
    reading, the value of the greatest line_id of each key counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has("values", batch_id):
            return
        self.store.commit("quarantine", batch_id, batch.where("reason is not null").select(
            "line_id", "path", "line_no", "line", "reason"))
        metrics = ("temperature", "acidity", "denseness", "moisture")
        pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics))
        values = (batch.where("reason is null").select("id", "ts", local_date("ts").alias("dt"), "line_id",
                                                       F.inline(pairs)).where("value is not null"))
        self.store.commit("values", batch_id, self._latest(values))

    @staticmethod
    def _latest(values: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("dt", "value", "line_id"), "line_id").alias("newest")
        return values.groupBy("metric", "id", "ts").agg(newest).select(
            "metric", "id", "ts", "newest.dt", "newest.value", "newest.line_id")

    def _read(self, name: str, schema: str) -> DataFrame:
        order = self.store.order_type(name, "line_id").simpleString()
        return self.store.read_all(name, StructType.fromDDL(schema.format(order)))

    def table(self) -> DataFrame:
        return self._latest(self._read("values", HISTORY))

    def quarantine(self) -> DataFrame:
        """Every bad line once, however many batches brought it."""
        return self._read("quarantine", BAD_LINES).distinct()


def classified_logs(temp_lines: DataFrame, oil_lines: DataFrame) -> DataFrame:
    """Lines of both logs, parsed once, with the date in their path as ``arrival_date``."""
    temp = ingest.classify_temperature_lines(temp_lines).withColumnRenamed("temp", "temperature")
    both = temp.unionByName(ingest.classify_oil_lines(oil_lines), allowMissingColumns=True)
    date = F.regexp_extract("path", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return both.select("line_id", "path", "line_no", "line", "reason", "id", "ts", "temperature", "acidity",
                       "denseness", "moisture", date.alias("arrival_date"))


def measurement_history(temp_lines: DataFrame, oil_lines: DataFrame, root: str) -> MeasurementHistory:
    """Bring the history under ``root`` up to date with both logs, a day's files at a time.

    A day's batch is known by its date and its lines, so lines that come in
    later for the same day are added, and a repeated delivery changes nothing.
    """
    spark = temp_lines.sparkSession
    folder = f"{root}/batches/{uuid.uuid4().hex[:12]}"
    classified_logs(temp_lines, oil_lines).write.partitionBy("arrival_date").parquet(folder)
    lines = spark.read.parquet(folder)
    row = F.xxhash64("line_id", "path", "line_no", "line")
    days = lines.groupBy("arrival_date").agg(
        F.count("*").alias("n"), F.bit_xor(row).alias("mix"), F.sum(F.shiftright(row, 24)).alias("total")).collect()
    history = MeasurementHistory(spark, f"{root}/history")
    for day, *content in sorted(days, key=lambda r: str(r[0])):
        digest = hashlib.sha256(repr((str(day), *content)).encode()).digest()
        date = str(day).replace("-", "") if str(day)[:1].isdigit() else "0"
        batch_id = int(f"{date}{int.from_bytes(digest[:8]):020d}")
        history.apply(lines.where(F.col("arrival_date").eqNullSafe(F.lit(day))), batch_id)
    return history


def apply_in_batches(merge, batches: list[tuple[int, _dt.date, str]], spark: SparkSession) -> DataFrame:
    """Apply each arrival-date batch in order, skipping committed ones, and
    return the table after the last."""
    for batch_id, _, path in batches:
        merge.apply(spark.read.parquet(path), batch_id)
    return merge.table()
