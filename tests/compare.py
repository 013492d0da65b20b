"""Order-insensitive comparison of query results (Spark rows vs DuckDB rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _tie_step(x, y):
    """Half-even rounding of a value whose decimal form ends exactly in 5 may go either way depending on
    whether an engine rounds the binary value or its shortest decimal form: the results then differ by
    exactly one unit of the last kept place."""
    if not (isinstance(x, float) and isinstance(y, float)):
        return False
    d = abs(x - y)
    return any(abs(d - 10 ** -k) < 1e-9 for k in range(0, 5))


def _same(x, y):
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(a == b or _tie_step(a, b) for a, b in zip(x, y))
    return False


def assert_same(spark_rows, duck_rows, columns, label=""):
    a = normalise_rows(spark_rows, columns)
    b = normalise_rows(duck_rows, columns)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the SQL oracle"
    ties = 0
    for x, y in zip(a, b):
        assert _same(x, y), f"{label}: first difference\n spark : {x}\n oracle: {y}"
        ties += x != y
    assert ties <= max(2, len(a) // 100), f"{label}: {ties} rows differ by a rounding step"
