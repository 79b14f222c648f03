"""Time conversions between instants and a fixed-offset local clock.

Every expression here is independent of ``spark.sql.session.timeZone``: local
dates and wall-clock times are derived from epoch microseconds plus a fixed
offset, so a job gives the same answer whatever session it runs in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000

# Local clock of the sensor sites: UTC+08:00, no daylight saving.
DEFAULT_OFFSET = "+08:00"

_OFFSET = re.compile(r"^(UTC|GMT)?([+-])(\d{1,2}):?(\d{2})?$")


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC for a fixed offset such as ``'+08:00'`` or ``'UTC'``."""
    if offset.upper() in ("UTC", "GMT", "Z", "+00:00"):
        return 0
    m = _OFFSET.match(offset.strip())
    if not m:
        raise ValueError(f"not a fixed UTC offset: {offset!r}")
    sign = -1 if m.group(2) == "-" else 1
    return sign * (int(m.group(3)) * 3600 + int(m.group(4) or 0) * 60)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts, offset: str = DEFAULT_OFFSET) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 at ``offset``."""
    return F.unix_micros(_col(ts)) + F.lit(offset_seconds(offset) * 1_000_000)


def local_date(ts, offset: str = DEFAULT_OFFSET) -> Column:
    """Local calendar date of an instant."""
    days = F.floor(local_micros(ts, offset) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_timestamp_ntz(ts, offset: str = DEFAULT_OFFSET) -> Column:
    """Local wall-clock time of an instant as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "MICROSECOND",
        local_micros(ts, offset),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )


def local_text(ts, offset: str = DEFAULT_OFFSET) -> Column:
    """Local wall-clock time written ``yyyy-MM-dd HH:mm:ss`` (whole seconds).

    A zone-free timestamp cast to text never passes through the session time
    zone (``date_format`` would, and shifts times inside a daylight-saving
    gap of that zone).
    """
    micros = local_micros(ts, offset)
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", whole, epoch).cast("string")


def utc_day_start(ts) -> Column:
    """The UTC midnight at or before an instant (a one-day tumbling window start)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))
