"""Column expressions that render typed results as the report text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.functions.timeparts import DEFAULT_OFFSET, local_text

# Alert suffixes of the temperature report: "temperature too high" and
# "temperature too low".
TEMP_HIGH_SUFFIX = "; 温度过高"
TEMP_LOW_SUFFIX = "; 温度过低"

# Oil metric labels as printed: acidity, denseness (viscosity), moisture.
OIL_LABELS = {"acidity": "酸度", "denseness": "稠度", "moisture": "含水量"}

# Oil alert wording: "first time <label> too high" and "second time ...".
OIL_FIRST = "第一次"
OIL_SECOND = "第二次"
OIL_TOO_HIGH = "过高"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shortest_double_text(x) -> Column:
    """A double as the shortest text that reads back to it, with a fraction digit.

    Spark's cast of a double to string gives ``25.0``, ``-4.5`` and switches
    to scientific notation outside [1e-3, 1e7), as a JVM double does.
    """
    return _col(x).cast("string")


def two_decimals(x) -> Column:
    """Round half-even on the exact binary value to two decimals, no grouping.

    ``2.675`` gives ``2.67``, ``0.125`` gives ``0.12``, ``-0.001`` gives
    ``-0.00`` and NaN gives ``NaN``.
    """
    x = _col(x)
    return F.when(F.isnan(x), F.lit("NaN")).otherwise(F.call_function("format_number", x, F.lit("0.00")))


def six_decimals(x) -> Column:
    """A value with exactly six decimals: its shortest decimal, rounded half-up.

    ``5e-7`` gives ``0.000001``. A minus sign stays when the digits are all
    zero. NaN and infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    shortest = _col(x).cast("double").cast("string")
    rounded = F.abs(F.round(shortest.try_cast("decimal(38,18)"), 6))
    # from 10^20 a double has no decimals to round
    digits = F.coalesce(F.call_function("format_number", rounded, F.lit("0.000000")),
                        F.call_function("format_number", F.abs(_col(x)), F.lit("0.000000")))
    special = shortest.isin("NaN", "Infinity", "-Infinity")
    return F.when(special, shortest).otherwise(
        F.concat(F.when(F.startswith(shortest, F.lit("-")), "-").otherwise(""), digits))


def temperature_alert_line(id_col, ts_col, temp_col, direction_col, offset: str = DEFAULT_OFFSET) -> Column:
    """``id,local time,temp; <too high|too low>``."""
    suffix = F.when(_col(direction_col) == "high", F.lit(TEMP_HIGH_SUFFIX)).otherwise(
        F.lit(TEMP_LOW_SUFFIX)
    )
    return F.concat(
        _col(id_col), F.lit(","), local_text(ts_col, offset), F.lit(","),
        shortest_double_text(temp_col), suffix,
    )


def oil_label(metric_col) -> Column:
    """Printed label of a metric name."""
    pairs = []
    for name, label in OIL_LABELS.items():
        pairs += [F.lit(name), F.lit(label)]
    return F.element_at(F.create_map(*pairs), _col(metric_col))


def oil_alert_line(id_col, ts_col, metric_col, value_col, occurrence_col, offset: str = DEFAULT_OFFSET) -> Column:
    """``id,local time,LABEL:value, <first|second> time LABEL too high``."""
    label = oil_label(metric_col)
    which = F.when(_col(occurrence_col) == 1, F.lit(OIL_FIRST)).otherwise(F.lit(OIL_SECOND))
    return F.concat(
        _col(id_col), F.lit(","), local_text(ts_col, offset), F.lit(","),
        label, F.lit(":"), six_decimals(value_col), F.lit(", "), which, label,
        F.lit(OIL_TOO_HIGH),
    )


def daily_report_line(dt_col, avg_col) -> Column:
    """``yyyy-MM-dd mean`` with the mean to two decimals."""
    return F.concat(_col(dt_col).cast("string"), F.lit(" "), two_decimals(avg_col))
