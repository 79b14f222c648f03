"""Column expressions that validate and parse the fields of raw log lines.

All checks are native Spark expressions (regular expressions, ``try_*``
constructors and casts), so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.functions.timeparts import DEFAULT_OFFSET

# Strict local time text: four-digit year, then two-digit month, day, hour,
# minute and second.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What is left of an oil value once every character but ASCII digits, '.'
# and '^' is removed must be digits with at most one point.
DIGITS_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Characters dropped from an oil value under the default (unsigned) rule.
NOT_DIGIT_POINT_CARET = r"[^0-9.^]"

# Leading and trailing white space: every character up to U+0020.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def fields(line) -> Column:
    """Split a line at every comma, keeping empty fields (no quoting)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split line; null when the line is shorter."""
    return F.get(parts, position - 1)


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def local_time_to_instant(text: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Instant named by strict ``yyyy-MM-dd HH:mm:ss`` text at ``offset``.

    Null unless the text has exactly that shape and names a real calendar
    date and time (no 29 February in a common year, no hour 24, no second 60).
    """
    # One regular expression checks the shape; the parts then sit at fixed
    # positions, so plain substrings extract them.
    shaped = F.coalesce(text.rlike(TIME_PATTERN), F.lit(False))
    spans = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    part = [F.substr(text, F.lit(pos), F.lit(n)).try_cast("int") for pos, n in spans]
    in_range = (part[3] < 24) & (part[4] < 60) & (part[5] < 60)
    ts = F.try_make_timestamp(
        part[0], part[1], part[2], part[3], part[4], part[5], F.lit(offset)
    )
    return F.when(shaped & in_range, ts)


def temperature_value(text: Column) -> Column:
    """Temperature field: trimmed decimal number or ``NaN``, else null."""
    t = strip_space(text)
    ok = t.rlike(DECIMAL_PATTERN) | (t == F.lit("NaN"))
    return F.when(F.coalesce(ok, F.lit(False)), t.try_cast("double"))


def digits_only(text: Column) -> Column:
    """Keep only ASCII digits, '.' and '^' of an oil value."""
    return F.regexp_replace(text, NOT_DIGIT_POINT_CARET, "")


def unsigned_oil_value(text: Column) -> Column:
    """Oil value under the default rule: tags, signs and exponents dropped.

    ``'AB:-28.3'`` gives 28.3, ``'AB:2.83e1'`` gives 2.831, ``'CE:0.46%'``
    gives 0.46; anything that does not leave digits with at most one point
    gives null.
    """
    d = digits_only(text)
    return F.when(F.coalesce(d.rlike(DIGITS_PATTERN), F.lit(False)), d.try_cast("double"))


def signed_oil_value(text: Column) -> Column:
    """Oil value as written after the field's first colon, sign and exponent kept.

    The whole field is used when it has no colon; surrounding white space is
    removed and the rest must be a decimal number, else null.
    """
    colon = F.instr(text, ":")
    tail = F.when(colon > 0, F.substr(text, colon + 1)).otherwise(text)
    t = strip_space(tail)
    return F.when(F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False)), t.try_cast("double"))
