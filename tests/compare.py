"""Order-free comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def same(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_tables(left_rows, right_rows, rel: float = 1e-9, abs_: float = 1e-9,
                limit: int = 5) -> list[str]:
    """Differences between two row lists (tuples in the same column order),
    ignoring row order."""
    left = sorted((tuple(_norm(v) for v in r) for r in left_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in right_rows), key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: {len(left)} vs {len(right)}")
    for x, y in zip(left, right):
        if not (len(x) == len(y) and all(same(p, q, rel, abs_) for p, q in zip(x, y))):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
