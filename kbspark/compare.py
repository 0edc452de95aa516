"""Compare a DataFrame with rows from another engine as multisets, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

FLOAT_DIGITS = 5


def normalize(value):
    """A hashable, engine-neutral form of one value (floats rounded, times in UTC)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, FLOAT_DIGITS) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def row_multiset(rows, columns: list[str]) -> Counter:
    return Counter(tuple(normalize(r[c]) for c in columns) for r in rows)


def diff(left_rows, right_rows, columns: list[str], show: int = 3) -> str | None:
    """None when equal; else a short description of the difference."""
    a = row_multiset(left_rows, columns)
    b = row_multiset(right_rows, columns)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only left: {only_a}; only right: {only_b}"
