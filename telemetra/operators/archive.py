"""Alert text lines back to typed alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.formatting import OIL_FIRST, OIL_LABELS, OIL_SECOND, TEMP_HIGH_SUFFIX, TEMP_LOW_SUFFIX
from telemetra.functions.parsing import local_time_to_instant
from telemetra.functions.timeparts import DEFAULT_OFFSET

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
#: id, time, label of an oil metric or nothing, value, what is said about it.
LINE_PATTERN = rf"(?s)^(.*),({_TIME}),(?:([^:,]*):)?([^,;]*)([,;] .*)\z"


def parse_alert_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """(metric, id, ts, value, flag) of alert lines in column ``value``.

    The flag is ``high`` or ``low`` for a temperature, ``first`` or ``second``
    for an oil metric. An id may hold commas: the time ends it. Lines of any
    other shape have nulls.
    """
    told = F.inline(F.array(F.struct(*(
        F.regexp_extract("value", LINE_PATTERN, i + 1).alias(name)
        for i, name in enumerate(("id", "time", "label", "number", "said"))))))
    shaped = lines.withColumn("value", F.when(F.col("value").rlike(LINE_PATTERN), F.col("value"))).select(told)
    said, label = F.col("said"), F.col("label")
    metric = F.when(label == "", "temperature")
    for name, printed in OIL_LABELS.items():
        metric = metric.when(label == printed, name)
    flag = (F.when(said == TEMP_HIGH_SUFFIX, "high").when(said == TEMP_LOW_SUFFIX, "low")
            .when(said.startswith(f", {OIL_FIRST}"), "first").when(said.startswith(f", {OIL_SECOND}"), "second"))
    return shaped.select(metric.alias("metric"), "id", local_time_to_instant(F.col("time"), offset).alias("ts"),
                         F.col("number").try_cast("double").alias("value"), flag.alias("flag"))
