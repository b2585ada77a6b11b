"""Compare a Spark result with rows worked out another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((1, ""))
        elif kind == "f":
            out.append((0, f"{v:.6e}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def differences(df, expected, ordered=False, limit=5):
    """What sets a result apart from the expected rows, which are tuples in column order; empty if nothing does."""
    found = df.collect()
    problems = []
    if len(found) != len(expected):
        problems.append(f"rows: {len(found)}, expected {len(expected)}")
    found, expected = ([[_norm(v) for v in row] for row in rows] for rows in (found, expected))
    if not ordered:
        found.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(found, expected)):
        if not all(_close(x[1], y[1]) for x, y in zip(a, b, strict=True)):
            problems.append(f"row {i}: {[x[1] for x in a]}, expected {[x[1] for x in b]}")
    return problems[:limit]
