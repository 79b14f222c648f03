"""Small sequential models of the rules, written independently of Spark.

They process rows one at a time in plain Python, the way a reader of the
rules would, and serve as brute-force expectations in tests.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re

LOCAL = dt.timezone(dt.timedelta(hours=8))
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", re.ASCII)
_DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", re.ASCII)
_DIGITS = re.compile(r"^(\d+\.?\d*|\.\d+)$", re.ASCII)


def parse_time(text):
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if not 1 <= mo <= 12 or y < 1:
        return None
    if not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    if h > 23 or mi > 59 or s > 59 or y < 1:
        return None
    return dt.datetime(y, mo, d, h, mi, s, tzinfo=LOCAL)


def _strip(text):
    i, j = 0, len(text)
    while i < j and ord(text[i]) <= 32:
        i += 1
    while j > i and ord(text[j - 1]) <= 32:
        j -= 1
    return text[i:j]


def temp_value(text):
    t = _strip(text)
    if t == "NaN":
        return float("nan")
    return float(t) if _DECIMAL.match(t) else None


def unsigned_value(text):
    kept = "".join(ch for ch in text if ch in "0123456789.^")
    return float(kept) if _DIGITS.match(kept) else None


def signed_value(text):
    tail = text.split(":", 1)[1] if ":" in text else text
    t = _strip(tail)
    return float(t) if _DECIMAL.match(t) else None


def classify_temp(line):
    """(reason, (id, ts_utc, local_date, temp)) for one temperature line."""
    f = line.split(",")
    if len(f) < 3:
        return "fields", None
    ts = parse_time(f[1])
    if ts is None:
        return "time", None
    v = temp_value(f[2])
    if v is None:
        return "value", None
    return None, (f[0], ts.astimezone(dt.timezone.utc), ts.date(), v)


def classify_oil(line, signed=False):
    f = line.split(",")
    if len(f) < 5:
        return "fields", None
    ts = parse_time(f[1])
    if ts is None:
        return "time", None
    conv = signed_value if signed else unsigned_value
    vals = [conv(x) for x in f[2:5]]
    if any(v is None for v in vals):
        return "value", None
    return None, (f[0], ts.astimezone(dt.timezone.utc), *vals)


def temperature_alerts(readings, threshold=5.0):
    """readings: iterable of (tie, id, ts, day, temp). Returns alert tuples
    (tie, id, ts, day, temp, baseline, direction) following the rules."""
    by_id = {}
    for r in readings:
        by_id.setdefault(r[1], []).append(r)
    out = []
    for rows in by_id.values():
        rows.sort(key=lambda r: (r[2], r[0]))
        day, total, count, last_mean = None, 0.0, 0, None
        for tie, sid, ts, d, temp in rows:
            if last_mean is not None:
                up, down = temp - last_mean, last_mean - temp
                if not math.isnan(up):
                    if up > threshold:
                        out.append((tie, sid, ts, d, temp, last_mean, "high"))
                    elif down > threshold:
                        out.append((tie, sid, ts, d, temp, last_mean, "low"))
            if d != day:
                day, total, count = d, 0.0, 0
            total += temp
            count += 1
            last_mean = total / count
    return out


def oil_matches(readings, ratio=1.1):
    """readings: (tie, id, ts, metric, value) already in order per key.
    Returns (match_tie, metric, occurrence, tie, id, ts, value, baseline)."""
    hist, out = {}, []
    r = float(ratio)
    for tie, sid, ts, metric, v in readings:
        h = hist.setdefault((sid, metric), [])
        if len(h) == 2:
            (t0, s0, v0), (t1, s1, v1) = h
            if not any(math.isnan(x) for x in (v0, v1, v)) and v > v0 * r and v1 > v0 * r:
                out.append((tie, metric, 1, t1, sid, s1, v1, v0))
                out.append((tie, metric, 2, tie, sid, ts, v, v0))
        h.append((tie, ts, v))
        if len(h) > 2:
            h.pop(0)
    return out
