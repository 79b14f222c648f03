"""Turn raw log lines into typed readings, and set aside lines that fail.

Temperature lines are ``id,yyyy-MM-dd HH:mm:ss,temp``; oil lines are
``id,yyyy-MM-dd HH:mm:ss,AB:acidity,AE:denseness,CE:moisture``. Times are
local wall-clock times at a fixed offset. Every line is either parsed or
quarantined with the first rule it breaks, never both, and a bad line never
stops the job. Everything is a projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.parsing import (
    field, fields, local_time_to_instant, signed_oil_value,
    temperature_value, unsigned_oil_value,
)
from telemetra.functions.timeparts import DEFAULT_OFFSET, local_date

LINE_COLUMNS = ["line_id", "path", "line_no", "line"]
QUARANTINE_COLUMNS = ["line_id", "path", "line_no", "line", "reason"]


def _computed(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once per row.

    The optimizer copies a projected expression to every place that uses it,
    filters included; it doesn't look through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _temperature_fields(lines: DataFrame, offset: str) -> DataFrame:
    parts = F.col("_parts")
    return _computed(
        _computed(lines, fields("line").alias("_parts")),
        F.size(parts).alias("_nf"),
        field(parts, 1).alias("id"),
        local_time_to_instant(field(parts, 2), offset).alias("ts"),
        temperature_value(field(parts, 3)).alias("temp"),
    ).drop("_parts").withColumn("_dt", local_date("ts", offset))


def _temperature_reason() -> Column:
    return (F.when(F.col("_nf") < 3, F.lit("fields"))
             .when(F.col("ts").isNull(), F.lit("time"))
             .when(F.col("temp").isNull(), F.lit("value")))


def classify_temperature_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when valid)."""
    return _temperature_fields(lines, offset).withColumn("reason", _temperature_reason())


def parse_temperature_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET,
                            classified: DataFrame | None = None) -> DataFrame:
    """Valid lines as ``line_id, id, ts, dt, temp``.

    Field 1 is the id verbatim (case and spaces kept); field 2 must be strict
    ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, read at ``offset``;
    field 3, trimmed, must be a decimal number or ``NaN``. Extra fields are
    ignored, so ``25,3`` reads as 25.0.
    """
    c = classified if classified is not None else classify_temperature_lines(lines, offset)
    return c.where(F.col("reason").isNull()).select(
        "line_id", "id", "ts", F.col("_dt").alias("dt"), "temp")


def quarantine_temperature_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET,
                                 classified: DataFrame | None = None) -> DataFrame:
    """Lines that cannot be parsed, with the first failing check:
    ``fields`` (fewer than 3), ``time`` or ``value``."""
    c = classified if classified is not None else classify_temperature_lines(lines, offset)
    return c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _oil_fields(lines: DataFrame, offset: str, signed: bool) -> DataFrame:
    parts = F.col("_parts")
    value = signed_oil_value if signed else unsigned_oil_value
    return _computed(
        _computed(lines, fields("line").alias("_parts")),
        F.size(parts).alias("_nf"),
        field(parts, 1).alias("id"),
        local_time_to_instant(field(parts, 2), offset).alias("ts"),
        value(field(parts, 3)).alias("acidity"),
        value(field(parts, 4)).alias("denseness"),
        value(field(parts, 5)).alias("moisture"),
    ).drop("_parts")


def classify_oil_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET, signed: bool = False) -> DataFrame:
    """Every oil line with its parsed fields and ``reason`` (null when valid)."""
    reason = (F.when(F.col("_nf") < 5, F.lit("fields"))
               .when(F.col("ts").isNull(), F.lit("time"))
               .when(F.col("acidity").isNull() | F.col("denseness").isNull()
                     | F.col("moisture").isNull(), F.lit("value")))
    return _oil_fields(lines, offset, signed).withColumn("reason", reason)


def parse_oil_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET, signed: bool = False,
                    classified: DataFrame | None = None) -> DataFrame:
    """Valid oil lines as ``line_id, id, ts, acidity, denseness, moisture``.

    Metrics are taken by position, whatever their tags. By default every
    character but ASCII digits, '.' and '^' is removed and the rest must be
    digits with at most one point (``AB:-28.3`` gives 28.3). With
    ``signed=True`` the value is the number after the field's first colon,
    sign and exponent kept.
    """
    c = classified if classified is not None else classify_oil_lines(lines, offset, signed)
    return c.where(F.col("reason").isNull()).select(
        "line_id", "id", "ts", "acidity", "denseness", "moisture")


def quarantine_oil_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET, signed: bool = False,
                         classified: DataFrame | None = None) -> DataFrame:
    """Oil lines that cannot be parsed: ``fields`` (fewer than 5), ``time``
    or ``value``, the first that fails."""
    c = classified if classified is not None else classify_oil_lines(lines, offset, signed)
    return c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine_summary(bad: DataFrame, log: str) -> DataFrame:
    """Bad lines per gateway folder (the first path segment) and reason, with
    the first and last ``line_id`` seen: a gateway that starts writing bad
    lines shows up as one row with a growing count."""
    gateway = F.substring_index(F.col("path"), "/", 1)
    return bad.groupBy(gateway.alias("gateway"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    ).select(F.lit(log).alias("log"), "gateway", "reason", "lines", "first_line_id", "last_line_id")
